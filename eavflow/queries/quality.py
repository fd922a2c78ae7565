"""Data-quality queries over the facts, the registry and the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavflow.operators import quality as q
from eavflow.operators import registry as reg
from eavflow.queries.catalog import _synced_registry
from eavflow.queries.sqltext import INSTRUMENT_DAILY_CELLS, SYNCED_REGISTRY, cells
from eavflow.sources.tables import Tables
from eavflow.spec import INSTRUMENT_DAILY


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with several rows, counting rows and distinct values."""
    return q.duplicate_facts(Tables(spark, tables_dir).fact)


DUPLICATE_FACTS_SQL = """
SELECT instrument_id, attribute_id, trade_date, COUNT(*) AS row_count, COUNT(DISTINCT value) AS distinct_values
FROM fact GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2"""


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts pointing to an unregistered attribute, an unknown instrument or a non-stock."""
    t = Tables(spark, tables_dir)
    return q.orphan_facts(t.fact, t.attribute_registry, t.stock, t.instrument)


ORPHAN_FACTS_SQL = """
SELECT * FROM (SELECT f.*, CASE
  WHEN f.attribute_id NOT IN (SELECT id FROM attribute_registry WHERE id IS NOT NULL) THEN 'unknown_attribute'
  WHEN f.instrument_id NOT IN (SELECT id FROM stock) AND f.instrument_id NOT IN (SELECT id FROM instrument) THEN 'unknown_instrument'
  WHEN f.instrument_id NOT IN (SELECT id FROM stock) THEN 'not_stock' END AS reason FROM fact f)
WHERE reason IS NOT NULL"""


def invalid_fact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose text does not parse as the registered type of their attribute."""
    t = Tables(spark, tables_dir)
    return q.invalid_fact_values(t.fact, t.attribute_registry)


INVALID_FACT_VALUES_SQL = r"""
SELECT f.*, r.dtype FROM fact f JOIN attribute_registry r ON r.id = f.attribute_id
WHERE NOT COALESCE(CASE r.dtype
  WHEN 'integer' THEN regexp_full_match(f.value, '-?[0-9]+') AND TRY_CAST(f.value AS INTEGER) IS NOT NULL
  WHEN 'long' THEN regexp_full_match(f.value, '-?[0-9]+') AND TRY_CAST(f.value AS BIGINT) IS NOT NULL
  WHEN 'decimal' THEN regexp_full_match(f.value, '-?[0-9]+(\.[0-9]+)?')
  WHEN 'double' THEN regexp_full_match(f.value, '(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|NaN|Infinity|-Infinity)')
  WHEN 'boolean' THEN f.value IN ('true', 'false')
  WHEN 'date' THEN regexp_full_match(f.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f.value AS DATE) IS NOT NULL
  ELSE TRUE END, FALSE)"""


def _cells_and_facts(spark: SparkSession, t: Tables) -> tuple[DataFrame, DataFrame, list[int]]:
    """The cells of instrument_daily as facts, the loaded facts, and the attribute ids of the cells."""
    lookup = reg.lookup_dict(_synced_registry(spark, t), t.instrument_daily)
    ids = sorted({lookup[m] for m in INSTRUMENT_DAILY.load_measures(t.instrument_daily)})
    return q.source_cells(t.instrument_daily, INSTRUMENT_DAILY, t.stock, lookup), t.fact, ids


def reconcile_facts_to_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys on loaded days where instrument_daily's values and the facts' values differ."""
    t = Tables(spark, tables_dir)
    return q.reconcile(*_cells_and_facts(spark, t))


_SOURCE_CELLS = (f"SELECT c.instrument_id, l.attribute_id, c.trade_date, c.value FROM ("
                 f"{cells('instrument_daily', INSTRUMENT_DAILY_CELLS, 'instrument_id IN (SELECT id FROM stock) AND trade_date IS NOT NULL')}"
                 ") c JOIN lookup l ON l.name = c.name WHERE c.value IS NOT NULL")

RECONCILE_FACTS_TO_SOURCE_SQL = f"""WITH {SYNCED_REGISTRY},
ids AS (SELECT attribute_id FROM lookup WHERE name IN ('open_price', 'close_price', 'status', 'trade_count', 'vwap')),
loaded AS (SELECT DISTINCT instrument_id, trade_date FROM fact),
s AS (SELECT DISTINCT c.* FROM ({_SOURCE_CELLS}) c JOIN loaded USING (instrument_id, trade_date)),
f AS (SELECT DISTINCT instrument_id, attribute_id, trade_date, value FROM fact WHERE attribute_id IN (SELECT attribute_id FROM ids)),
keys AS (SELECT instrument_id, attribute_id, trade_date FROM s UNION SELECT instrument_id, attribute_id, trade_date FROM f),
g AS (SELECT k.instrument_id, k.trade_date, k.attribute_id,
        COALESCE((SELECT list_sort(list(value)) FROM s WHERE s.instrument_id = k.instrument_id AND s.attribute_id = k.attribute_id AND s.trade_date = k.trade_date), []) AS source_values,
        COALESCE((SELECT list_sort(list(value)) FROM f WHERE f.instrument_id = k.instrument_id AND f.attribute_id = k.attribute_id AND f.trade_date = k.trade_date), []) AS fact_values
      FROM keys k)
SELECT instrument_id, trade_date, attribute_id,
  CASE WHEN len(fact_values) = 0 THEN 'missing' WHEN len(source_values) = 0 THEN 'extra' ELSE 'differs' END AS status,
  source_values, fact_values
FROM g WHERE source_values <> fact_values"""


def detect_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose value matches none of the current source values for their key."""
    t = Tables(spark, tables_dir)
    return q.corrections(*_cells_and_facts(spark, t))


DETECT_CORRECTIONS_SQL = f"""WITH {SYNCED_REGISTRY},
s AS (SELECT DISTINCT * FROM ({_SOURCE_CELLS})),
sv AS (SELECT instrument_id, attribute_id, trade_date, list_sort(list(value)) AS source_values FROM s GROUP BY 1, 2, 3)
SELECT f.instrument_id, f.attribute_id, f.trade_date, f.value, sv.source_values
FROM (SELECT DISTINCT instrument_id, attribute_id, trade_date, value FROM fact) f
JOIN sv USING (instrument_id, attribute_id, trade_date)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.instrument_id = f.instrument_id AND s.attribute_id = f.attribute_id
                  AND s.trade_date = f.trade_date AND s.value = f.value)"""


def hidden_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """instrument_daily rows on loaded days with a cell no fact holds."""
    t = Tables(spark, tables_dir)
    lookup = reg.lookup_dict(_synced_registry(spark, t), t.instrument_daily)
    return q.hidden_rows(t.instrument_daily, INSTRUMENT_DAILY, t.stock, t.fact, lookup)


HIDDEN_SOURCE_ROWS_SQL = f"""WITH {SYNCED_REGISTRY},
rows AS (SELECT d.* FROM instrument_daily d WHERE d.instrument_id IN (SELECT id FROM stock) AND d.trade_date IS NOT NULL
         AND EXISTS (SELECT 1 FROM fact f WHERE f.instrument_id = d.instrument_id AND f.trade_date = d.trade_date)),
numbered AS (SELECT *, ROW_NUMBER() OVER () AS rid FROM rows),
cells AS ({cells('numbered', INSTRUMENT_DAILY_CELLS, extra=', rid')}),
bad AS (SELECT DISTINCT c.rid FROM cells c JOIN lookup l ON l.name = c.name WHERE c.value IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.instrument_id = c.instrument_id AND f.trade_date = c.trade_date
                        AND f.attribute_id = l.attribute_id AND f.value = c.value))
SELECT instrument_id, trade_date, open_price, close_price, status, trade_count, vwap FROM numbered
WHERE rid IN (SELECT rid FROM bad)"""
