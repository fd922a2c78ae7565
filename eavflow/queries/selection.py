"""Queries that choose wide rows: by period, activity, overlap and load state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavflow.operators import selection as sel
from eavflow.queries.sqltext import PENDING_INSTRUMENT_DAILY, PENDING_STOCK_DAILY
from eavflow.sources.tables import Tables
from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY, Period

# The period the reports below use unless told otherwise.
PERIOD_START, PERIOD_END = "2023-03-01", "2023-03-31"


def extract_period_stock_daily(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                               end: str = PERIOD_END) -> DataFrame:
    """stock_daily rows of source stocks dated in an inclusive period, unchanged."""
    t = Tables(spark, tables_dir)
    return sel.extract_period(t.stock_daily, t.stock, Period(start, end), STOCK_DAILY)


def extract_period_instrument_daily(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                                    end: str = PERIOD_END) -> DataFrame:
    """instrument_daily rows of source stocks dated in an inclusive period, unchanged."""
    t = Tables(spark, tables_dir)
    return sel.extract_period(t.instrument_daily, t.stock, Period(start, end), INSTRUMENT_DAILY)


EXTRACT_PERIOD_STOCK_DAILY_SQL = ("SELECT d.* FROM stock_daily d WHERE d.instrument_id IN (SELECT id FROM stock) "
                                  "AND d.trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'")
EXTRACT_PERIOD_INSTRUMENT_DAILY_SQL = EXTRACT_PERIOD_STOCK_DAILY_SQL.replace("stock_daily", "instrument_daily")


def active_instruments(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                       end: str = PERIOD_END) -> DataFrame:
    """Stocks with any row in either source within the period."""
    t = Tables(spark, tables_dir)
    return sel.active_instruments([(INSTRUMENT_DAILY, t.instrument_daily), (STOCK_DAILY, t.stock_daily)],
                                  t.stock, Period(start, end))


ACTIVE_INSTRUMENTS_SQL = """
SELECT instrument_id FROM stock_daily WHERE trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
  AND instrument_id IN (SELECT id FROM stock)
UNION
SELECT instrument_id FROM instrument_daily WHERE trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
  AND instrument_id IN (SELECT id FROM stock)"""


def find_pending_instrument_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """instrument_daily stock rows whose day has no fact yet and that hold a measure."""
    t = Tables(spark, tables_dir)
    return sel.find_pending(t.instrument_daily, t.stock, t.fact, INSTRUMENT_DAILY)


def find_pending_stock_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stock_daily stock rows whose day has no fact yet and that hold a measure besides prices."""
    t = Tables(spark, tables_dir)
    return sel.find_pending(t.stock_daily, t.stock, t.fact, STOCK_DAILY)


FIND_PENDING_INSTRUMENT_DAILY_SQL = PENDING_INSTRUMENT_DAILY
FIND_PENDING_STOCK_DAILY_SQL = PENDING_STOCK_DAILY


def overlapping_source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock days present in both wide sources. A semi join of the two distinct key sets."""
    t = Tables(spark, tables_dir)
    keys = [F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull()]
    a = t.instrument_daily.select("instrument_id", "trade_date").where(keys[0]).distinct()
    b = t.stock_daily.select("instrument_id", "trade_date").where(keys[0]).distinct()
    both = a.join(b, ["instrument_id", "trade_date"], "left_semi")
    return sel.restrict_to_stocks(both, t.stock)


OVERLAPPING_SOURCE_DAYS_SQL = """
SELECT DISTINCT i.instrument_id, i.trade_date FROM instrument_daily i
JOIN stock_daily s ON s.instrument_id = i.instrument_id AND s.trade_date = i.trade_date
WHERE i.instrument_id IN (SELECT id FROM stock)"""


def _pending_counts(t: Tables) -> DataFrame:
    parts = []
    for src, df in [(INSTRUMENT_DAILY, t.instrument_daily), (STOCK_DAILY, t.stock_daily)]:
        measures = src.load_measures(df)
        pending = sel.find_pending(df, t.stock, t.fact, src)
        cells = sum((F.col(f"`{m}`").isNotNull().cast("bigint") for m in measures), F.lit(0).cast("bigint"))
        parts.append(pending.select(F.lit(src.name).alias("source"),
                                    F.trunc(F.col(src.date_col), "month").alias("month"),
                                    cells.alias("cells")))
    return parts[0].unionByName(parts[1])


def pending_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and month: pending rows and the facts an incremental load would append."""
    t = Tables(spark, tables_dir)
    return (_pending_counts(t).groupBy("source", "month")
            .agg(F.count(F.lit(1)).alias("pending_rows"), F.sum("cells").cast("bigint").alias("pending_facts")))


PENDING_SUMMARY_SQL = f"""
SELECT 'instrument_daily' AS source, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       COUNT(*) AS pending_rows,
       SUM((open_price IS NOT NULL)::INT + (close_price IS NOT NULL)::INT + (status IS NOT NULL)::INT
           + (trade_count IS NOT NULL)::INT + (vwap IS NOT NULL)::INT) AS pending_facts
FROM ({PENDING_INSTRUMENT_DAILY}) GROUP BY 1, 2
UNION ALL
SELECT 'stock_daily', CAST(date_trunc('month', trade_date) AS DATE), COUNT(*),
       SUM((volume IS NOT NULL)::INT + (dividend_yield IS NOT NULL)::INT + (turnover IS NOT NULL)::INT
           + (ex_dividend IS NOT NULL)::INT + (vwap IS NOT NULL)::INT)
FROM ({PENDING_STOCK_DAILY}) GROUP BY 1, 2"""


def estimate_load_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts an incremental load of both sources would append, per source and month.

    Counted rather than sampled: the pending test is an anti join on keys and the count is a
    sum of non-NULL indicators, so no fact is rendered or written; a sample would not keep
    every month with at least 1,000 facts within 10%.
    """
    t = Tables(spark, tables_dir)
    return (_pending_counts(t).groupBy("source", "month")
            .agg(F.sum("cells").cast("bigint").alias("estimated_facts")))


def load_coverage_by_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source stock: distinct source days, distinct loaded days, and source days not loaded."""
    t = Tables(spark, tables_dir)
    days = (t.instrument_daily.select("instrument_id", "trade_date")
            .unionByName(t.stock_daily.select("instrument_id", "trade_date"))
            .where(F.col("instrument_id").isNotNull() & F.col("trade_date").isNotNull()).distinct())
    loaded = t.fact.select("instrument_id", "trade_date").distinct().withColumn("__loaded", F.lit(1))
    per_day = days.withColumn("__src", F.lit(1)).join(loaded, ["instrument_id", "trade_date"], "full_outer")
    per_stock = per_day.groupBy("instrument_id").agg(
        F.count("__src").alias("source_days"), F.count("__loaded").alias("loaded_days"),
        F.count(F.when(F.col("__src").isNotNull() & F.col("__loaded").isNull(), 1)).alias("unloaded_days"))
    stocks = t.stock.select(F.col("id").alias("instrument_id")).where("instrument_id IS NOT NULL").distinct()
    return (stocks.join(per_stock, "instrument_id", "left")
            .select("instrument_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("source_days", "loaded_days", "unloaded_days")]))


LOAD_COVERAGE_BY_STOCK_SQL = """
WITH days AS (SELECT DISTINCT instrument_id, trade_date FROM (
        SELECT instrument_id, trade_date FROM instrument_daily UNION ALL SELECT instrument_id, trade_date FROM stock_daily)
      WHERE instrument_id IS NOT NULL AND trade_date IS NOT NULL),
loaded AS (SELECT DISTINCT instrument_id, trade_date FROM fact)
SELECT s.id AS instrument_id,
  (SELECT COUNT(*) FROM days d WHERE d.instrument_id = s.id) AS source_days,
  (SELECT COUNT(*) FROM loaded l WHERE l.instrument_id = s.id) AS loaded_days,
  (SELECT COUNT(*) FROM days d WHERE d.instrument_id = s.id AND NOT EXISTS
     (SELECT 1 FROM loaded l WHERE l.instrument_id = d.instrument_id AND l.trade_date = d.trade_date)) AS unloaded_days
FROM (SELECT DISTINCT id FROM stock) s"""
