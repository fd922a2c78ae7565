"""eavflow: migrate wide daily time-series tables into a long entity-attribute-value model on Spark.

The library registers new source columns as attributes, flattens normalised lookup tables into a
stock dimension, unpivots wide rows into sparse facts, loads only rows not yet migrated, and purges
and reloads date ranges. Every step is a DataFrame plan; only ``eavflow.sources.lake`` writes.
"""

from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY, Period, WideSource

__all__ = ["INSTRUMENT_DAILY", "STOCK_DAILY", "Period", "WideSource"]
