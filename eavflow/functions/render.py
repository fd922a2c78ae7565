"""Rendering of measure cells as fact text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavflow.functions.types import is_loadable


def render_cell(col: str | Column, dt: T.DataType, name: str = "") -> Column:
    """Text form of one cell, NULL stays NULL.

    Decimals keep their column's scale ('7.05', '0.00'), integers are base 10, booleans
    'true'/'false', strings pass unchanged, doubles read back to the same double: plain for
    1e-3 <= |x| < 1e7, else with exponent ('1.0E7'), NaN as 'NaN'. Spark's cast to string
    does all of this inside generated code, so no Python runs per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not is_loadable(dt):
        raise ValueError(f"column {name or col} of type {dt.simpleString()} cannot hold a fact value")
    if isinstance(dt, T.StringType):
        return c
    return c.cast("string")
