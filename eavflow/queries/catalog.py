"""Queries about columns, types and the attribute registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavflow.functions.types import dtype_family, is_loadable
from eavflow.operators import registry as reg
from eavflow.queries.sqltext import DTYPE_FAMILY, NEW_ATTRIBUTES_CTE, SOURCE_COLUMNS_CTE, SYNCED_REGISTRY
from eavflow.sources.tables import Tables
from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY


def _sources(t: Tables):
    return [(INSTRUMENT_DAILY, t.instrument_daily), (STOCK_DAILY, t.stock_daily)]


def _columns(spark: SparkSession, t: Tables) -> DataFrame:
    return reg.describe_columns(spark, _sources(t))


def _synced_registry(spark: SparkSession, t: Tables) -> DataFrame:
    """Registry rows after a sync, without writing: the given rows plus the new ones."""
    return t.attribute_registry.unionByName(reg.new_attributes(t.attribute_registry, _columns(spark, t)))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows (source, name, dtype) of each wide source's measure columns."""
    return _columns(spark, Tables(spark, tables_dir))


DESCRIBE_COLUMNS_SQL = f"WITH {SOURCE_COLUMNS_CTE} SELECT source, name, dtype FROM source_columns"


def union_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (name, dtype) measure pairs over both wide sources."""
    return reg.union_columns(_columns(spark, Tables(spark, tables_dir)))


UNION_COLUMNS_SQL = f"WITH {SOURCE_COLUMNS_CTE} SELECT DISTINCT name, dtype FROM source_columns"


def new_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows a sync would add, numbered after the current maximum id."""
    t = Tables(spark, tables_dir)
    return reg.new_attributes(t.attribute_registry, _columns(spark, t))


NEW_ATTRIBUTES_SQL = f"WITH {SOURCE_COLUMNS_CTE},\n{NEW_ATTRIBUTES_CTE} SELECT id, name, dtype FROM new_attributes"


def max_attribute_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest registry id, 0 when there is none."""
    return reg.max_id(Tables(spark, tables_dir).attribute_registry)


MAX_ATTRIBUTE_ID_SQL = "SELECT CAST(COALESCE(MAX(id), 0) AS BIGINT) AS max_id FROM attribute_registry"


def attribute_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered name (after a sync) with the one id facts use for it."""
    t = Tables(spark, tables_dir)
    return reg.attribute_lookup(_synced_registry(spark, t))


ATTRIBUTE_LOOKUP_SQL = f"WITH {SYNCED_REGISTRY} SELECT name, attribute_id FROM lookup"


def attribute_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source measure columns whose type family differs from the one registered for the name."""
    t = Tables(spark, tables_dir)
    return reg.type_drift(_columns(spark, t), _synced_registry(spark, t))


ATTRIBUTE_TYPE_DRIFT_SQL = f"""WITH {SYNCED_REGISTRY},
top AS (SELECT name, id, dtype FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY id DESC) rn
        FROM registry WHERE name IS NOT NULL AND id IS NOT NULL) WHERE rn = 1)
SELECT c.source, c.name, c.dtype AS source_dtype, t.dtype AS registered_dtype, t.id AS attribute_id
FROM source_columns c JOIN top t ON t.name = c.name WHERE c.dtype <> t.dtype"""


def validate_source_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per column of each wide source: key, ignored, measure or rejected.

    Fails when a source lacks a key column or has no measure, or when stock_daily lacks a price.
    """
    t = Tables(spark, tables_dir)
    rows = []
    for src, df in _sources(t):
        src.check_keys(df)
        if not any(is_loadable(df.schema[c].dataType) for c in src.load_measures(df)):
            raise ValueError(f"source {src.name} has no measure column of a type that facts can hold")
        for f in df.schema.fields:
            if f.name in src.keys:
                verdict = "key"
            elif f.name in src.ignore:
                verdict = "ignored"
            elif is_loadable(f.dataType):
                verdict = "measure"
            else:
                verdict = "rejected"
            rows.append((src.name, f.name, dtype_family(f.dataType), verdict))
    return spark.createDataFrame(rows, "source string, name string, dtype string, verdict string")


VALIDATE_SOURCE_SCHEMAS_SQL = f"""
SELECT DISTINCT table_name AS source, column_name AS name, {DTYPE_FAMILY} AS dtype,
  CASE WHEN column_name IN ('instrument_id', 'trade_date') THEN 'key' WHEN column_name = 'id' THEN 'ignored'
       WHEN data_type LIKE 'STRUCT%' OR data_type LIKE 'MAP%' OR data_type LIKE '%[]' OR data_type = 'BLOB'
            OR data_type LIKE 'INTERVAL%' THEN 'rejected' ELSE 'measure' END AS verdict
FROM information_schema.columns WHERE table_name IN ('instrument_daily', 'stock_daily')"""


def measure_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of non-NULL cells per measure column of each source, in one scan per source."""
    t = Tables(spark, tables_dir)
    parts = []
    for src, df in _sources(t):
        cols = [c for c in df.columns if c not in src.keys]
        agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
        long = agg.unpivot(["__rows"], cols, "name", "filled")
        parts.append(long.select(F.lit(src.name).alias("source"), "name",
                                 F.col("__rows").cast("bigint").alias("row_count"),
                                 F.col("filled").cast("bigint").alias("filled"),
                                 F.try_divide(F.col("filled"), F.col("__rows")).cast("double").alias("fill_rate")))
    return parts[0].unionByName(parts[1])


MEASURE_FILL_RATES_SQL = """
SELECT 'instrument_daily' AS source, name, row_count, filled, filled / row_count AS fill_rate FROM (
  SELECT COUNT(*) AS row_count, COUNT(open_price) AS open_price, COUNT(close_price) AS close_price,
         COUNT(status) AS status, COUNT(trade_count) AS trade_count, COUNT(vwap) AS vwap
  FROM instrument_daily) UNPIVOT (filled FOR name IN (open_price, close_price, status, trade_count, vwap))
UNION ALL
SELECT 'stock_daily', name, row_count, filled, filled / row_count FROM (
  SELECT COUNT(*) AS row_count, COUNT(open_price) AS open_price, COUNT(close_price) AS close_price,
         COUNT(volume) AS volume, COUNT(dividend_yield) AS dividend_yield, COUNT(turnover) AS turnover,
         COUNT(ex_dividend) AS ex_dividend, COUNT(vwap) AS vwap
  FROM stock_daily) UNPIVOT (filled FOR name IN (open_price, close_price, volume, dividend_yield, turnover,
                                                 ex_dividend, vwap))"""
