"""Size-checked broadcasting.

A side is broadcast only after counting it and finding it under a row bound; otherwise the
join shuffles and adaptive execution splits skewed partitions. Dimension-sized inputs (stock
ids, active stocks of a period) pass the check; fact-sized inputs never reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of key rows broadcast to every executor. At 16 bytes a key this is ~160 MB
# before compression, well inside an executor's broadcast budget.
BROADCAST_MAX_ROWS = 10_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= (BROADCAST_MAX_ROWS if max_rows is None else max_rows)


def maybe_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df

