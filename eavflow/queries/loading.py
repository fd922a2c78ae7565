"""Queries that run migration jobs into a fresh lake and show the result.

Each run opens a new lake under the session's shared work folder whose target tables start as
the given ones (read in place), runs the job, and returns the table or rows the job changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavflow.plans import jobs
from eavflow.plans.target import DIMENSION, FACT, Migration, open_migration
from eavflow.queries.sqltext import (INSTRUMENT_DAILY_CELLS, PENDING_INSTRUMENT_DAILY, PENDING_STOCK_DAILY,
                                     SOURCE_COLUMNS_CTE, STOCK_DAILY_CELLS, SYNCED_REGISTRY, facts_of)
from eavflow.session import new_folder
from eavflow.sources.lake import Lake
from eavflow.sources.snapshot import snapshot_tables
from eavflow.spec import Period

PERIOD_START, PERIOD_END = "2023-03-01", "2023-03-31"
RANGE_START, RANGE_END = "2023-01-01", "2023-06-30"


def fresh_migration(spark: SparkSession, tables_dir: str, label: str, empty: bool = False) -> Migration:
    return open_migration(spark, tables_dir, new_folder(spark, label), None if empty else tables_dir)


def _counts(spark: SparkSession, counts: dict[str, int], order: list[str]) -> DataFrame:
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "table_name string, rows_written bigint")


def sync_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after registering every unregistered measure column of both sources."""
    m = fresh_migration(spark, tables_dir, "sync")
    jobs.sync_attributes(m)
    return m.registry


SYNC_ATTRIBUTES_SQL = f"WITH {SYNCED_REGISTRY} SELECT id, name, dtype FROM registry"


def _load(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    m = fresh_migration(spark, tables_dir, f"load-{source}")
    before = m.lake.state(FACT)
    jobs.load_incremental(m, [source])
    return m.lake.read_since(FACT, before)


def load_incremental_instrument_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts one incremental load of instrument_daily appends."""
    return _load(spark, tables_dir, "instrument_daily")


def load_incremental_stock_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts one incremental load of stock_daily appends, prices left out."""
    return _load(spark, tables_dir, "stock_daily")


LOAD_INCREMENTAL_INSTRUMENT_DAILY_SQL = (f"WITH {SYNCED_REGISTRY} "
                                         f"{facts_of(PENDING_INSTRUMENT_DAILY, INSTRUMENT_DAILY_CELLS)}")
LOAD_INCREMENTAL_STOCK_DAILY_SQL = f"WITH {SYNCED_REGISTRY} {facts_of(PENDING_STOCK_DAILY, STOCK_DAILY_CELLS)}"


def migrate_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension rows appended for source stocks the dimension lacks."""
    m = fresh_migration(spark, tables_dir, "dimension")
    before = m.lake.state(DIMENSION)
    jobs.migrate_dimension(m)
    return m.lake.read_since(DIMENSION, before)


MIGRATE_DIMENSION_SQL = """
SELECT DISTINCT s.id, i.isin, s.ticker, e.name, m.b3_code, s.bloomberg_code, s.kind, s.sector, s.subsector, s.segment
FROM stock s
LEFT JOIN instrument i ON i.id = s.id
LEFT JOIN financial_element e ON e.id = i.id
LEFT JOIN stock_future sf ON sf.stock_id = s.id
LEFT JOIN future_contract f ON f.id = sf.id
LEFT JOIN index_future xf ON xf.id = sf.id
LEFT JOIN market_index m ON m.id = xf.index_id
WHERE s.id NOT IN (SELECT id FROM stock_dim)"""


def refresh_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after an upsert from the current source stocks."""
    m = fresh_migration(spark, tables_dir, "refresh")
    jobs.refresh_dimension(m)
    return m.dimension


REFRESH_DIMENSION_SQL = f"""
SELECT * FROM stock_dim WHERE id IS NULL OR id NOT IN (SELECT id FROM stock WHERE id IS NOT NULL)
UNION ALL
SELECT * FROM ({MIGRATE_DIMENSION_SQL.split('WHERE s.id NOT IN')[0]})"""


def _purge(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    m = fresh_migration(spark, tables_dir, f"purge-{scope}")
    jobs.purge_facts(m, Period(PERIOD_START, PERIOD_END), scope)
    return m.fact


def purge_facts_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table without any fact, of any date, of a stock active in the period."""
    return _purge(spark, tables_dir, "history")


def purge_facts_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table without the facts of stocks active in the period dated inside it."""
    return _purge(spark, tables_dir, "period")


_ACTIVE = """(SELECT instrument_id FROM stock_daily WHERE trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
      AND instrument_id IN (SELECT id FROM stock)
    UNION SELECT instrument_id FROM instrument_daily WHERE trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'
      AND instrument_id IN (SELECT id FROM stock))"""

PURGE_FACTS_HISTORY_SQL = f"SELECT * FROM fact WHERE instrument_id NOT IN {_ACTIVE}"
PURGE_FACTS_PERIOD_SQL = (f"SELECT * FROM fact WHERE NOT (instrument_id IN {_ACTIVE} "
                          "AND trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31')")


def purge_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension without the rows of stocks active in the period."""
    m = fresh_migration(spark, tables_dir, "purge-dimension")
    active = jobs.active_set(m, Period(PERIOD_START, PERIOD_END))
    kept = m.dimension.join(active.ids, F.col("id") == F.col("__active"), "left_anti")
    m.lake.replace(DIMENSION, kept)
    return m.dimension


PURGE_DIMENSION_SQL = f"SELECT * FROM stock_dim WHERE id IS NULL OR id NOT IN {_ACTIVE}"


def _reload(spark: SparkSession, tables_dir: str, scope: str) -> DataFrame:
    m = fresh_migration(spark, tables_dir, f"reload-{scope}")
    jobs.reload_period(m, Period(PERIOD_START, PERIOD_END), scope)
    return m.fact


def reload_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after purging and reloading the period, other dates kept."""
    return _reload(spark, tables_dir, "period")


def reload_period_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after purging every date of the active stocks and reloading the period."""
    return _reload(spark, tables_dir, "history")


_PERIOD_ROWS = "trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31' AND instrument_id IN (SELECT id FROM stock)"
_RELOADED = (facts_of(f"SELECT * FROM instrument_daily WHERE {_PERIOD_ROWS}", INSTRUMENT_DAILY_CELLS)
             + "\nUNION ALL " + facts_of(f"SELECT * FROM stock_daily WHERE {_PERIOD_ROWS}", STOCK_DAILY_CELLS))

RELOAD_PERIOD_SQL = f"WITH {SYNCED_REGISTRY} {PURGE_FACTS_PERIOD_SQL} UNION ALL {_RELOADED}"
RELOAD_PERIOD_HISTORY_SQL = f"WITH {SYNCED_REGISTRY} {PURGE_FACTS_HISTORY_SQL} UNION ALL {_RELOADED}"


def run_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended per table by one run without a period."""
    m = fresh_migration(spark, tables_dir, "run")
    return _counts(spark, jobs.run_migration(m), ["attribute_registry", "stock_dim", "fact"])


def run_migration_with_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written and purged per table by one run with the period."""
    m = fresh_migration(spark, tables_dir, "run-period")
    counts = jobs.run_migration(m, Period(PERIOD_START, PERIOD_END))
    return _counts(spark, counts, ["attribute_registry", "stock_dim", "stock_dim_purged", "fact", "fact_purged"])


def initial_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after a first full migration into empty targets."""
    m = fresh_migration(spark, tables_dir, "initial", empty=True)
    jobs.run_migration(m)
    return m.fact


def monthly_reload_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after reloading January to June 2023 month by month."""
    m = fresh_migration(spark, tables_dir, "monthly")
    jobs.reload_range(m, Period(RANGE_START, RANGE_END))
    return m.fact


def dedupe_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table rewritten with exact repeats collapsed."""
    m = fresh_migration(spark, tables_dir, "dedupe")
    jobs.dedupe_facts(m)
    return m.fact


DEDUPE_FACTS_SQL = "SELECT DISTINCT * FROM fact"


def upsert_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after merging the current instrument_daily stock rows."""
    m = fresh_migration(spark, tables_dir, "upsert")
    jobs.upsert_facts(m)
    return m.fact


_NEW_FACTS = facts_of("SELECT * FROM instrument_daily WHERE instrument_id IN (SELECT id FROM stock) "
                      "AND trade_date IS NOT NULL", INSTRUMENT_DAILY_CELLS)
UPSERT_FACTS_SQL = f"""WITH {SYNCED_REGISTRY}, new_facts AS (SELECT DISTINCT * FROM ({_NEW_FACTS}))
SELECT f.* FROM fact f WHERE NOT EXISTS (SELECT 1 FROM new_facts n WHERE n.instrument_id = f.instrument_id
  AND n.attribute_id = f.attribute_id AND n.trade_date = f.trade_date)
UNION ALL SELECT * FROM new_facts"""


def backfill_new_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts appended for newly registered measures on days loaded before they existed."""
    m = fresh_migration(spark, tables_dir, "backfill")
    before = m.lake.state(FACT)
    jobs.backfill_new_attributes(m)
    return m.lake.read_since(FACT, before)


def _loaded(table: str) -> str:
    return (f"SELECT * FROM {table} d WHERE d.instrument_id IN (SELECT id FROM stock) AND EXISTS "
            "(SELECT 1 FROM fact f WHERE f.instrument_id = d.instrument_id AND f.trade_date = d.trade_date)")


BACKFILL_NEW_ATTRIBUTES_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT * FROM ({facts_of(_loaded('instrument_daily'), INSTRUMENT_DAILY_CELLS)}
UNION ALL {facts_of(_loaded('stock_daily'), STOCK_DAILY_CELLS)})
WHERE attribute_id IN (SELECT id FROM new_attributes)"""


def snapshot_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the nine source tables into a new lake with their declared schemas; rows read and
    written per table."""
    return snapshot_tables(spark, tables_dir, Lake(spark, new_folder(spark, "snapshot")))


SNAPSHOT_SOURCE_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM {t}"
    for t in ("stock", "instrument", "financial_element", "stock_future", "future_contract", "index_future",
              "market_index", "stock_daily", "instrument_daily"))


def quarantine_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both sources a load cannot use, with one reason each, written to the quarantine
    table of a new lake and read back."""
    m = fresh_migration(spark, tables_dir, "quarantine")
    jobs.quarantine_rows(m)
    return m.lake.read(jobs.QUARANTINE)


QUARANTINE_DAILY_ROWS_SQL = """
SELECT * FROM (SELECT 'instrument_daily' AS source, instrument_id, trade_date, CASE
  WHEN instrument_id IS NULL THEN 'null_instrument' WHEN trade_date IS NULL THEN 'null_date'
  WHEN instrument_id NOT IN (SELECT id FROM stock) AND instrument_id NOT IN (SELECT id FROM instrument) THEN 'unknown_instrument'
  WHEN instrument_id NOT IN (SELECT id FROM stock) THEN 'not_stock'
  WHEN open_price IS NULL AND close_price IS NULL AND status IS NULL AND trade_count IS NULL AND vwap IS NULL THEN 'no_measure'
  END AS reason FROM instrument_daily
UNION ALL SELECT 'stock_daily', instrument_id, trade_date, CASE
  WHEN instrument_id IS NULL THEN 'null_instrument' WHEN trade_date IS NULL THEN 'null_date'
  WHEN instrument_id NOT IN (SELECT id FROM stock) AND instrument_id NOT IN (SELECT id FROM instrument) THEN 'unknown_instrument'
  WHEN instrument_id NOT IN (SELECT id FROM stock) THEN 'not_stock'
  WHEN volume IS NULL AND dividend_yield IS NULL AND turnover IS NULL AND ex_dividend IS NULL AND vwap IS NULL THEN 'no_measure'
  END FROM stock_daily) WHERE reason IS NOT NULL"""


_PENDING_BOTH = (f"{facts_of(PENDING_INSTRUMENT_DAILY, INSTRUMENT_DAILY_CELLS)} UNION ALL "
                 f"{facts_of(PENDING_STOCK_DAILY, STOCK_DAILY_CELLS)}")

RUN_MIGRATION_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT 'attribute_registry' AS table_name, (SELECT COUNT(*) FROM new_attributes) AS rows_written
UNION ALL SELECT 'stock_dim', (SELECT COUNT(*) FROM ({MIGRATE_DIMENSION_SQL}))
UNION ALL SELECT 'fact', (SELECT COUNT(*) FROM ({_PENDING_BOTH}))"""

_IN_PERIOD = "trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'"
_AFTER_RELOAD = f"({PURGE_FACTS_PERIOD_SQL} UNION ALL {_RELOADED})"
_PENDING_AFTER = (PENDING_INSTRUMENT_DAILY.replace("FROM fact f", f"FROM {_AFTER_RELOAD} f"),
                  PENDING_STOCK_DAILY.replace("FROM fact f", f"FROM {_AFTER_RELOAD} f"))
_DIM_AFTER_PURGE = f"(SELECT * FROM stock_dim WHERE id IS NULL OR id NOT IN {_ACTIVE})"

RUN_MIGRATION_WITH_PERIOD_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT 'attribute_registry' AS table_name, (SELECT COUNT(*) FROM new_attributes) AS rows_written
UNION ALL SELECT 'stock_dim', (SELECT COUNT(*) FROM ({MIGRATE_DIMENSION_SQL.replace("FROM stock_dim", "FROM " + _DIM_AFTER_PURGE + " d")}))
UNION ALL SELECT 'stock_dim_purged', (SELECT COUNT(*) FROM stock_dim WHERE id IN {_ACTIVE})
UNION ALL SELECT 'fact', (SELECT COUNT(*) FROM ({_RELOADED}))
  + (SELECT COUNT(*) FROM ({facts_of(_PENDING_AFTER[0], INSTRUMENT_DAILY_CELLS)}))
  + (SELECT COUNT(*) FROM ({facts_of(_PENDING_AFTER[1], STOCK_DAILY_CELLS)}))
UNION ALL SELECT 'fact_purged', (SELECT COUNT(*) FROM fact WHERE instrument_id IN {_ACTIVE} AND {_IN_PERIOD})"""

# A first migration: ids over all measure columns from 1, every usable row of both sources.
_FIRST_LOOKUP = ("lookup AS (SELECT name, MAX(id) AS attribute_id FROM (SELECT CAST(ROW_NUMBER() OVER "
                 "(ORDER BY name, dtype) AS BIGINT) AS id, name, dtype FROM (SELECT DISTINCT name, dtype "
                 "FROM source_columns)) GROUP BY name)")
_USABLE = "instrument_id IN (SELECT id FROM stock) AND trade_date IS NOT NULL"
INITIAL_MIGRATION_SQL = (
    f"WITH {SOURCE_COLUMNS_CTE}, {_FIRST_LOOKUP} "
    + facts_of(f"SELECT * FROM instrument_daily WHERE {_USABLE} AND (open_price IS NOT NULL OR close_price IS NOT NULL "
               "OR status IS NOT NULL OR trade_count IS NOT NULL OR vwap IS NOT NULL)", INSTRUMENT_DAILY_CELLS)
    + " UNION ALL "
    + facts_of(f"SELECT * FROM stock_daily WHERE {_USABLE} AND (volume IS NOT NULL OR dividend_yield IS NOT NULL "
               "OR turnover IS NOT NULL OR ex_dividend IS NOT NULL OR vwap IS NOT NULL)", STOCK_DAILY_CELLS))

_RANGE = "trade_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'"
_ACTIVE_MONTHS = f"""(SELECT DISTINCT instrument_id, date_trunc('month', trade_date) AS m FROM (
    SELECT instrument_id, trade_date FROM stock_daily UNION ALL SELECT instrument_id, trade_date FROM instrument_daily)
  WHERE {_RANGE} AND instrument_id IN (SELECT id FROM stock))"""
MONTHLY_RELOAD_RANGE_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT f.* FROM fact f WHERE NOT EXISTS (SELECT 1 FROM {_ACTIVE_MONTHS} a
  WHERE a.instrument_id = f.instrument_id AND a.m = date_trunc('month', f.trade_date))
UNION ALL {facts_of(f"SELECT * FROM instrument_daily WHERE {_RANGE} AND instrument_id IN (SELECT id FROM stock)", INSTRUMENT_DAILY_CELLS)}
UNION ALL {facts_of(f"SELECT * FROM stock_daily WHERE {_RANGE} AND instrument_id IN (SELECT id FROM stock)", STOCK_DAILY_CELLS)}"""


def facts_for_period(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                     end: str = PERIOD_END) -> DataFrame:
    """The facts dated in the period, after an incremental load of both sources, read through
    the month layout of the fact table."""
    m = fresh_migration(spark, tables_dir, "period-facts")
    jobs.run_migration(m)
    return jobs.facts_in_period(m, Period(start, end))


FACTS_FOR_PERIOD_SQL = (f"WITH {SYNCED_REGISTRY} SELECT * FROM (SELECT * FROM fact UNION ALL {_PENDING_BOTH}) "
                        "WHERE trade_date BETWEEN DATE '2023-03-01' AND DATE '2023-03-31'")


def compact_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after an incremental load of both sources and a compaction of its month
    segments: the same rows, in fewer files."""
    m = fresh_migration(spark, tables_dir, "compact")
    jobs.run_migration(m)
    jobs.compact_facts(m)
    return m.fact


COMPACT_FACTS_SQL = f"WITH {SYNCED_REGISTRY} SELECT * FROM fact UNION ALL {_PENDING_BOTH}"
