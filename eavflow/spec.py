"""Descriptions of wide sources and load periods."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class WideSource:
    """A wide daily table: one row per entity and date, one column per measure.

    ``ignore`` columns are neither registered nor unpivoted (a surrogate ``id``).
    ``exclude`` columns are registered as attributes but never become facts and do not make a
    row pending (the prices of ``stock_daily``, which ``instrument_daily`` already carries).
    """

    name: str
    entity_col: str = "instrument_id"
    date_col: str = "trade_date"
    ignore: tuple[str, ...] = ("id",)
    exclude: tuple[str, ...] = field(default_factory=tuple)

    @property
    def keys(self) -> tuple[str, str]:
        return (self.entity_col, self.date_col)

    def measures(self, df: DataFrame) -> list[str]:
        """Every column except the keys and ignored columns; excluded columns included."""
        skip = set(self.keys) | set(self.ignore)
        return [c for c in df.columns if c not in skip]

    def load_measures(self, df: DataFrame) -> list[str]:
        """Measures that become facts. Raises when an excluded column is missing or none is left."""
        missing = [c for c in self.exclude if c not in df.columns]
        if missing:
            raise ValueError(f"source {self.name} lacks excluded column(s) {missing}")
        out = [c for c in self.measures(df) if c not in self.exclude]
        if not out:
            raise ValueError(f"source {self.name} has no measure column")
        return out

    def check_keys(self, df: DataFrame) -> None:
        missing = [c for c in self.keys if c not in df.columns]
        if missing:
            raise ValueError(f"source {self.name} lacks key column(s) {missing}")


# The two wide daily sources of the market schema. stock_daily repeats the two prices that
# instrument_daily already loads, so they are registered but never loaded from it.
INSTRUMENT_DAILY = WideSource("instrument_daily")
STOCK_DAILY = WideSource("stock_daily", exclude=("open_price", "close_price"))
SOURCES = (INSTRUMENT_DAILY, STOCK_DAILY)


def _as_date(value: _dt.date | str) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Both bounds are required; equal bounds are allowed."""

    start: _dt.date
    end: _dt.date

    def __init__(self, start: _dt.date | str, end: _dt.date | str):
        if start is None or end is None:
            raise ValueError("a period needs both a start and an end date")
        s, e = _as_date(start), _as_date(end)
        if s > e:
            raise ValueError(f"period start {s} is after its end {e}")
        object.__setattr__(self, "start", s)
        object.__setattr__(self, "end", e)

    def months(self) -> list["Period"]:
        """Calendar months overlapping the period, clipped to it, in order."""
        out = []
        cur = self.start
        while cur <= self.end:
            nxt = (cur.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
            out.append(Period(cur, min(self.end, nxt - _dt.timedelta(days=1))))
            cur = nxt
        return out
