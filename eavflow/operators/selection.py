"""Choosing wide rows: by period, by being a stock, by not being loaded yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.functions.sizing import maybe_broadcast
from eavflow.operators.reshape import any_present
from eavflow.spec import Period, WideSource


def filter_period(df: DataFrame, period: Period, date_col: str = "trade_date") -> DataFrame:
    """Rows dated within the inclusive period; the bounds reach the Parquet scan as filters."""
    return df.where(F.col(date_col).between(F.lit(period.start), F.lit(period.end)))


def stock_ids(stock: DataFrame) -> DataFrame:
    """Non-NULL stock ids, broadcast when their count is under the broadcast bound.

    No DISTINCT: a semi join never multiplies rows, and without an aggregate between the join
    and its shuffle, adaptive execution can split a hot stock's partition when the ids are too
    many to broadcast.
    """
    return maybe_broadcast(stock.select(F.col("id").alias("__stock_id")).where("__stock_id IS NOT NULL"))


def restrict_to_stocks(df: DataFrame, stock: DataFrame, entity_col: str = "instrument_id") -> DataFrame:
    """Rows whose entity is a source stock. A semi join: rows never multiply.

    The stock side is dimension-sized and broadcast after a size check, so the hot stock's many
    rows are never shuffled onto one task; beyond the bound the join shuffles and adaptive
    execution splits the skewed partition.
    """
    ids = stock_ids(stock)
    return df.join(ids, F.col(entity_col) == F.col("__stock_id"), "left_semi")


def exclude_loaded(df: DataFrame, fact: DataFrame, source: WideSource) -> DataFrame:
    """Rows whose (entity, date) has no fact yet, under any attribute."""
    return join_loaded_days(df, fact, source, "left_anti")


def on_loaded_days(df: DataFrame, fact: DataFrame, source: WideSource) -> DataFrame:
    """Rows whose (entity, date) has at least one fact."""
    return join_loaded_days(df, fact, source, "left_semi")


def join_loaded_days(df: DataFrame, fact: DataFrame, source: WideSource, how: str) -> DataFrame:
    """Semi or anti join of rows with the days that have facts; each side is read once.

    The facts' keys join without being made distinct first. Both sides then come straight from
    their shuffles, so adaptive execution can split a day that holds a large share of the rows.
    The facts are never broadcast: their files hold a key in a few bits, a hash table in a hundred bytes.
    """
    ent, day = source.keys
    keys = fact.select(F.col("instrument_id").alias("__e"), F.col("trade_date").alias("__d")).hint("merge")
    return df.join(keys, (F.col(ent) == F.col("__e")) & (F.col(day) == F.col("__d")), how)


def pending_candidates(df: DataFrame, source: WideSource) -> DataFrame:
    """Rows with both keys that hold at least one load measure (NaN and '' count as held)."""
    ent, day = source.keys
    return df.where(F.col(ent).isNotNull() & F.col(day).isNotNull() & any_present(df, source.load_measures(df)))


def find_pending(df: DataFrame, stock: DataFrame, fact: DataFrame, source: WideSource) -> DataFrame:
    """Rows of source stocks, with both keys, holding a load measure, whose day has no fact.

    Rows are returned unchanged and once per input row, so repeated rows stay repeated. Rows of other
    instruments go first, so that only rows of stocks are shuffled to meet the facts.
    """
    rows = restrict_to_stocks(pending_candidates(df, source), stock, source.entity_col)
    return exclude_loaded(rows, fact, source)


def extract_period(df: DataFrame, stock: DataFrame, period: Period, source: WideSource) -> DataFrame:
    """Rows of source stocks dated in the period, all columns unchanged, measure or not."""
    ent, day = source.keys
    return restrict_to_stocks(filter_period(df.where(F.col(ent).isNotNull()), period, day), stock, ent)


def active_instruments(sources: list[tuple[WideSource, DataFrame]], stock: DataFrame,
                       period: Period) -> DataFrame:
    """Distinct stock ids with any row, measure or not, in any source within the period."""
    parts = [filter_period(df, period, src.date_col)
             .select(F.col(src.entity_col).alias("instrument_id"))
             .where(F.col("instrument_id").isNotNull())
             for src, df in sources]
    active = parts[0]
    for p in parts[1:]:
        active = active.unionByName(p)
    return restrict_to_stocks(active.distinct(), stock, "instrument_id")
