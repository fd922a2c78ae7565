"""Queries that reshape between the wide and the long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavflow.operators import registry as reg
from eavflow.operators.reshape import to_facts, unpivot_cells
from eavflow.queries.catalog import _synced_registry
from eavflow.queries.sqltext import INSTRUMENT_DAILY_CELLS, STOCK_DAILY_CELLS, SYNCED_REGISTRY, cells
from eavflow.sources.tables import Tables
from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """instrument_daily in long form by column name: one row per non-NULL measure cell."""
    t = Tables(spark, tables_dir)
    return unpivot_cells(t.instrument_daily, INSTRUMENT_DAILY)


UNPIVOT_MEASURES_SQL = (f"SELECT * FROM ({cells('instrument_daily', INSTRUMENT_DAILY_CELLS)}) "
                        "WHERE value IS NOT NULL")


def _to_facts(spark: SparkSession, tables_dir: str, source) -> DataFrame:
    t = Tables(spark, tables_dir)
    lookup = reg.lookup_dict(_synced_registry(spark, t), t[source.name])
    df = t[source.name]
    rows = df.where(F.col(source.entity_col).isNotNull() & F.col(source.date_col).isNotNull())
    return to_facts(rows, source, lookup)


def to_facts_instrument_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every instrument_daily row with both keys as long facts keyed by registry id."""
    return _to_facts(spark, tables_dir, INSTRUMENT_DAILY)


def to_facts_stock_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock_daily row with both keys as long facts, prices left out."""
    return _to_facts(spark, tables_dir, STOCK_DAILY)


def _facts_sql(table: str, rendering: dict[str, str]) -> str:
    return (f"WITH {SYNCED_REGISTRY} SELECT c.instrument_id, l.attribute_id, c.trade_date, c.value FROM ("
            f"{cells(table, rendering, 'instrument_id IS NOT NULL AND trade_date IS NOT NULL')}) c "
            "JOIN lookup l ON l.name = c.name WHERE c.value IS NOT NULL")


TO_FACTS_INSTRUMENT_DAILY_SQL = _facts_sql("instrument_daily", INSTRUMENT_DAILY_CELLS)
TO_FACTS_STOCK_DAILY_SQL = _facts_sql("stock_daily", STOCK_DAILY_CELLS)


def pivot_facts_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per (instrument, day) of fact: a map from attribute name to the sorted
    distinct values of that day. Facts of unregistered attributes are left out.

    The first grouping collects distinct values per (instrument, day, name) with map-side partial
    aggregation, so repeated facts collapse before any shuffle; the second gathers at most one
    entry per attribute name. The planner broadcasts the registry while it is small.
    """
    t = Tables(spark, tables_dir)
    names = (t.attribute_registry.where(F.col("id").isNotNull() & F.col("name").isNotNull())
             .select(F.col("id").alias("attribute_id"), "name").distinct())
    named = t.fact.join(names, "attribute_id")
    per_name = (named.groupBy("instrument_id", "trade_date", "name")
                     .agg(F.array_sort(F.collect_set("value")).alias("vals")))
    return (per_name.groupBy("instrument_id", "trade_date")
                    .agg(F.map_from_entries(F.collect_list(F.struct("name", "vals"))).alias("values")))


PIVOT_FACTS_TO_WIDE_SQL = """
WITH names AS (SELECT DISTINCT id, name FROM attribute_registry WHERE id IS NOT NULL AND name IS NOT NULL),
per_name AS (SELECT f.instrument_id, f.trade_date, n.name, list_sort(list(DISTINCT f.value)) AS vals
             FROM fact f JOIN names n ON n.id = f.attribute_id GROUP BY 1, 2, 3)
SELECT instrument_id, trade_date, map_from_entries(list(struct_pack(k := name, v := vals))) AS "values"
FROM per_name GROUP BY 1, 2"""
