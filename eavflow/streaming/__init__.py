"""Structured Streaming loads of wide files arriving in a folder."""
