"""Small hand-built market tables written as a folder of Parquet files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from eavflow.sources.schemas import DECLARED

D = dt.date
DEC = Decimal


def write_tables(spark, overrides: dict[str, tuple[list, str | None]] | None = None) -> str:
    """A folder holding every market table: empty by default, ``overrides`` maps a table name to
    (rows, schema or None for the declared one)."""
    root = tempfile.mkdtemp(prefix="eavflow-tables-")
    overrides = overrides or {}
    for name, ddl in DECLARED.items():
        rows, schema = overrides.get(name, ([], None))
        spark.createDataFrame(rows, schema or ddl).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


# Registry as it would stand after a first sync of the two declared sources.
REGISTRY = [(1, "close_price", "decimal"), (2, "open_price", "decimal"), (3, "status", "string"),
            (4, "trade_count", "integer"), (5, "vwap", "double"), (6, "volume", "long"),
            (7, "dividend_yield", "decimal"), (8, "turnover", "double"), (9, "ex_dividend", "boolean"),
            (10, "vwap", "decimal")]

STOCKS = [(1, "T1", None, "ON", "s", "ss", "seg"), (2, "T2", "B2", "PN", None, None, None)]
