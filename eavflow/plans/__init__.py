"""Migration jobs: compositions of operators that write the target tables of a lake."""
