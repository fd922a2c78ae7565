"""Reports over the long fact table, as analysts read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eavflow.operators import reporting as rep
from eavflow.operators.selection import restrict_to_stocks
from eavflow.queries.catalog import _synced_registry
from eavflow.queries.sqltext import SYNCED_REGISTRY
from eavflow.sources.tables import Tables

AS_OF = dt.date(2023, 3, 15)


def labelled_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with the stock ticker and attribute name attached."""
    t = Tables(spark, tables_dir)
    return rep.labelled(t.fact, t.stock, t.attribute_registry)


LABELLED_FACTS_SQL = """
SELECT f.instrument_id, s.ticker, f.attribute_id, r.name AS attribute_name, f.trade_date, f.value
FROM fact f LEFT JOIN stock s ON s.id = f.instrument_id LEFT JOIN attribute_registry r ON r.id = f.attribute_id"""


def latest_fact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each instrument and attribute on its latest date."""
    return rep.latest_values(Tables(spark, tables_dir).fact)


LATEST_FACT_VALUES_SQL = """
SELECT DISTINCT f.* FROM fact f JOIN (SELECT instrument_id, attribute_id, MAX(trade_date) AS d FROM fact GROUP BY 1, 2) m
  ON m.instrument_id = f.instrument_id AND m.attribute_id = f.attribute_id AND m.d = f.trade_date"""


def facts_as_of_date(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each instrument's attribute values as known on a date: the latest fact on or before it."""
    return rep.latest_values(Tables(spark, tables_dir).fact, as_of)


FACTS_AS_OF_DATE_SQL = """
SELECT DISTINCT f.* FROM fact f JOIN (SELECT instrument_id, attribute_id, MAX(trade_date) AS d FROM fact
  WHERE trade_date <= DATE '2023-03-15' GROUP BY 1, 2) m
  ON m.instrument_id = f.instrument_id AND m.attribute_id = f.attribute_id AND m.d = f.trade_date"""


def fact_counts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and distinct instruments per month and attribute."""
    return rep.counts_by_month(Tables(spark, tables_dir).fact)


FACT_COUNTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, attribute_id, COUNT(*) AS fact_rows,
       COUNT(DISTINCT instrument_id) AS instruments FROM fact GROUP BY 1, 2"""


def approx_distinct_instruments_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct instruments with facts per month, within 1% relative error typically."""
    return rep.approx_instruments_by_month(Tables(spark, tables_dir).fact)


def approx_measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of instrument_daily's numeric stock measures."""
    t = Tables(spark, tables_dir)
    rows = restrict_to_stocks(t.instrument_daily, t.stock)
    return rep.approx_quantiles(rows, ["open_price", "close_price", "trade_count", "vwap"])


def attribute_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and instruments per registered attribute after a sync."""
    t = Tables(spark, tables_dir)
    return rep.usage(_synced_registry(spark, t), t.fact)


ATTRIBUTE_USAGE_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT r.id AS attribute_id, r.name, r.dtype, COUNT(f.attribute_id) AS fact_rows,
       COUNT(DISTINCT f.instrument_id) AS instruments
FROM registry r LEFT JOIN fact f ON f.attribute_id = r.id GROUP BY 1, 2, 3"""
