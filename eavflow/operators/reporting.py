"""Read-side reports over the long fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.functions.sizing import maybe_broadcast

FACT_COLUMNS = ["instrument_id", "attribute_id", "trade_date", "value"]


def labelled(fact: DataFrame, stock: DataFrame, registry: DataFrame) -> DataFrame:
    """Each fact with its stock ticker and attribute name (NULL when unknown), repeats kept.

    Both lookups are keyed by unique ids, so the left joins never multiply facts; they are
    broadcast after a size check and the fact table streams through without a shuffle.
    """
    tick = maybe_broadcast(stock.select(F.col("id").alias("__sid"), "ticker").where("__sid IS NOT NULL"))
    names = maybe_broadcast(registry.select(F.col("id").alias("__rid"), F.col("name").alias("attribute_name"))
                            .where("__rid IS NOT NULL"))
    return (fact.join(tick, F.col("instrument_id") == F.col("__sid"), "left")
                .join(names, F.col("attribute_id") == F.col("__rid"), "left")
                .select("instrument_id", "ticker", "attribute_id", "attribute_name", "trade_date", "value"))


def latest_values(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Distinct values on each (instrument, attribute)'s latest date, optionally on or before
    ``as_of``. The latest date is a partial aggregate per pair; the facts are then matched on
    the full (instrument, attribute, date) key, so the hot stock is spread over its dates."""
    f = fact if as_of is None else fact.where(F.col("trade_date") <= F.lit(as_of))
    latest = (f.groupBy("instrument_id", "attribute_id").agg(F.max("trade_date").alias("trade_date")))
    return f.join(latest, ["instrument_id", "attribute_id", "trade_date"], "left_semi").select(*FACT_COLUMNS).distinct()


def counts_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct instruments per (month, attribute)."""
    return (fact.groupBy(F.trunc("trade_date", "month").alias("month"), "attribute_id")
                .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("instrument_id").alias("instruments")))


def approx_instruments_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct instruments per month (relative error ``rsd``)."""
    return (fact.groupBy(F.trunc("trade_date", "month").alias("month"))
                .agg(F.approx_count_distinct("instrument_id", rsd).cast("bigint").alias("instruments")))


def approx_quantiles(df: DataFrame, measures: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 per numeric measure, NULL and NaN left out. One pass; the
    quantile sketches merge across partitions, so no group is gathered in one task."""
    cells = (df.select(*[F.col(f"`{m}`").cast("double").alias(m) for m in measures])
               .unpivot([], measures, "measure", "x")
               .where(F.col("x").isNotNull() & ~F.isnan("x")))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], accuracy)
    return (cells.groupBy("measure").agg(q.alias("q"))
                 .select("measure", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                         F.col("q")[2].alias("p99")))


def usage(registry: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows and distinct instruments per registry id, zeros for unused ids."""
    used = (fact.groupBy("attribute_id")
                .agg(F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("instrument_id").alias("instruments")))
    return (registry.join(used, F.col("id") == F.col("attribute_id"), "left")
                    .select(F.col("id").alias("attribute_id"), "name", "dtype",
                            F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                            F.coalesce("instruments", F.lit(0)).cast("bigint").alias("instruments")))
