"""Queries that run correcting jobs and audits into a fresh lake and show the result."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from eavflow.plans import audit, corrections, jobs
from eavflow.plans.target import FACT, Migration
from eavflow.queries import quality
from eavflow.queries.catalog import ATTRIBUTE_TYPE_DRIFT_SQL
from eavflow.queries.dimension import DIMENSION_CHANGES_SQL
from eavflow.queries.loading import (_ACTIVE, _IN_PERIOD, _PENDING_BOTH, _RELOADED, MIGRATE_DIMENSION_SQL, PERIOD_END, PERIOD_START,
                                     PURGE_FACTS_PERIOD_SQL, QUARANTINE_DAILY_ROWS_SQL, fresh_migration)
from eavflow.queries.sqltext import (INSTRUMENT_DAILY_CELLS, PENDING_INSTRUMENT_DAILY, PENDING_STOCK_DAILY, STOCK_DAILY_CELLS,
                                     SYNCED_REGISTRY, facts_of)
from eavflow.spec import INSTRUMENT_DAILY, Period

PERIOD = Period(PERIOD_START, PERIOD_END)


def facts_lost_by_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts that reloading the period would delete and not bring back."""
    return corrections.facts_lost_by_reload(fresh_migration(spark, tables_dir, "lost"), PERIOD)


_SAME_CELL = "x.instrument_id = f.instrument_id AND x.attribute_id = f.attribute_id AND x.trade_date = f.trade_date"
FACTS_LOST_BY_RELOAD_SQL = f"""WITH {SYNCED_REGISTRY}, reloaded AS ({_RELOADED})
SELECT f.* FROM fact f WHERE f.instrument_id IN {_ACTIVE} AND {_IN_PERIOD} AND NOT EXISTS (SELECT 1 FROM reloaded x WHERE {_SAME_CELL})"""


def merge_renamed_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after the facts of 'Status' have moved to 'status'."""
    m = fresh_migration(spark, tables_dir, "renamed")
    corrections.merge_renamed_attribute(m, "Status", "status")
    return m.fact


MERGE_RENAMED_ATTRIBUTE_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT instrument_id, CASE WHEN attribute_id IN (SELECT id FROM registry WHERE name = 'Status')
  THEN COALESCE((SELECT attribute_id FROM lookup WHERE name = 'status'), attribute_id) ELSE attribute_id END AS attribute_id,
  trade_date, value FROM fact"""


def _added(m: Migration, job) -> DataFrame:
    before = m.lake.state(FACT)
    job()
    return m.lake.read_since(FACT, before)


def load_later_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facts appended by a later delivery of instrument_daily that brought new measures."""
    m = fresh_migration(spark, tables_dir, "delivery")
    return _added(m, lambda: corrections.load_delivery(m, INSTRUMENT_DAILY, m.tables.instrument_daily_v2))


_DELIVERY_CELLS = INSTRUMENT_DAILY_CELLS | {
    "settlement_price": "CAST(settlement_price AS VARCHAR)", "open_interest": "CAST(open_interest AS VARCHAR)"}
_OF_STOCKS = "WHERE instrument_id IN (SELECT id FROM stock) AND trade_date IS NOT NULL"
LOAD_LATER_DELIVERY_SQL = f"""WITH {SYNCED_REGISTRY.replace("'instrument_daily'", "'instrument_daily_v2'")},
delivered AS ({facts_of(f"SELECT * FROM instrument_daily_v2 {_OF_STOCKS}", _DELIVERY_CELLS)})
SELECT f.* FROM delivered f WHERE NOT EXISTS (SELECT 1 FROM fact x WHERE {_SAME_CELL})"""


def recover_dropped_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock_daily prices added after a migration, where no other source gave one."""
    m = fresh_migration(spark, tables_dir, "prices")
    jobs.run_migration(m)
    return _added(m, lambda: corrections.recover_dropped_prices(m))


_PRICES = {c: f"CAST({c} AS VARCHAR)" for c in ("open_price", "close_price")}
RECOVER_DROPPED_PRICES_SQL = f"""WITH {SYNCED_REGISTRY}, migrated AS (SELECT * FROM fact UNION ALL {_PENDING_BOTH}),
prices AS ({facts_of(f"SELECT * FROM stock_daily {_OF_STOCKS}", _PRICES)})
SELECT f.* FROM prices f WHERE NOT EXISTS (SELECT 1 FROM migrated x WHERE {_SAME_CELL})"""


def undo_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after loading both sources in turn and taking back the first load."""
    m = fresh_migration(spark, tables_dir, "undo")
    first = jobs.load_incremental(m, ["instrument_daily"])
    jobs.load_incremental(m, ["stock_daily"])
    corrections.undo_load(m, first.load_id)
    return m.fact


_AFTER_FIRST = f"(SELECT * FROM fact UNION ALL {facts_of(PENDING_INSTRUMENT_DAILY, INSTRUMENT_DAILY_CELLS)})"
UNDO_LOAD_SQL = f"""WITH {SYNCED_REGISTRY}, first AS {_AFTER_FIRST}
SELECT * FROM fact UNION ALL {facts_of(PENDING_STOCK_DAILY.replace("FROM fact f", "FROM first f"), STOCK_DAILY_CELLS)}"""


def publish_reload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which facts a reload of the period changed, with their numbers of rows before and after."""
    m = fresh_migration(spark, tables_dir, "changes")
    corrections.publish_reload_changes(m, PERIOD)
    return m.lake.read(corrections.CHANGES)


PUBLISH_RELOAD_CHANGES_SQL = f"""WITH {SYNCED_REGISTRY}
SELECT instrument_id, attribute_id, trade_date, value, CAST(SUM(b) AS BIGINT) AS rows_before, CAST(SUM(a) AS BIGINT) AS rows_after FROM (
  SELECT *, 1 AS b, 0 AS a FROM fact
  UNION ALL SELECT *, 0, 1 FROM ({PURGE_FACTS_PERIOD_SQL} UNION ALL {_RELOADED}))
GROUP BY ALL HAVING SUM(b) <> SUM(a)"""


def audit_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine checks of the tables that a migration leaves."""
    m = fresh_migration(spark, tables_dir, "audit")
    jobs.run_migration(m)
    return audit.audit(m)


_SOURCE_FACTS = " UNION ALL ".join(
    facts_of(f"SELECT * FROM {t} WHERE instrument_id IN (SELECT id FROM stock)", c)
    for t, c in (("instrument_daily", INSTRUMENT_DAILY_CELLS), ("stock_daily", STOCK_DAILY_CELLS)))
_CHECKS = {
    "find_pending_instrument_daily": PENDING_INSTRUMENT_DAILY,
    "find_pending_stock_daily": PENDING_STOCK_DAILY,
    "duplicate_facts": quality.DUPLICATE_FACTS_SQL,
    "orphan_facts": quality.ORPHAN_FACTS_SQL,
    "invalid_fact_values": quality.INVALID_FACT_VALUES_SQL,
    "attribute_type_drift": ATTRIBUTE_TYPE_DRIFT_SQL,
    "dimension_changes": DIMENSION_CHANGES_SQL,
    "missing_facts": "SELECT * FROM source_facts EXCEPT SELECT * FROM fact",
    "stale_facts": f"SELECT DISTINCT * FROM fact f WHERE EXISTS (SELECT 1 FROM source_facts x WHERE {_SAME_CELL}) "
                   f"AND NOT EXISTS (SELECT 1 FROM source_facts x WHERE {_SAME_CELL} AND x.value = f.value)",
}


def _migrated(sql: str) -> str:
    """``sql`` over the target tables as a migration leaves them."""
    for table, after in (("fact", "migrated"), ("attribute_registry", "registry"), ("stock_dim", "dimension")):
        sql = re.sub(rf"\b(FROM|JOIN) {table}\b", rf"\1 {after}", sql)
    return sql


AUDIT_MIGRATION_SQL = f"""WITH {SYNCED_REGISTRY}, migrated AS (SELECT * FROM fact UNION ALL {_PENDING_BOTH}),
dimension AS (SELECT * FROM stock_dim UNION ALL {MIGRATE_DIMENSION_SQL}),
source_facts AS (SELECT DISTINCT * FROM ({_SOURCE_FACTS}))
SELECT check_name, failures, failures = 0 AS passed FROM (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, (SELECT COUNT(*) FROM ({sql if name == 'attribute_type_drift' else _migrated(sql)})) AS failures"
    for name, sql in _CHECKS.items()) + ")"


def quarantined_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and reason, the rows set aside and the rows that loads skipped."""
    return audit.quarantined_load_report(fresh_migration(spark, tables_dir, "quarantined-loads"))


QUARANTINED_LOAD_REPORT_SQL = f"""SELECT source, reason, COUNT(*) AS quarantined_rows, COUNT(*) AS skipped_rows
FROM ({QUARANTINE_DAILY_ROWS_SQL}) GROUP BY 1, 2"""
