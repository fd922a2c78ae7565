"""Queries over the stock dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavflow.operators import dimension as dim
from eavflow.sources.tables import Tables


def _flat(t: Tables) -> DataFrame:
    return dim.denormalize_stocks(t.stock, t.instrument, t.financial_element, t.stock_future,
                                  t.index_future, t.market_index)


def denormalize_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source stock flattened with ISIN, issuer name and index codes."""
    return _flat(Tables(spark, tables_dir))


FLATTENED_STOCKS_SQL = """
SELECT DISTINCT s.id, i.isin, s.ticker, e.name, m.b3_code, s.bloomberg_code, s.kind, s.sector, s.subsector, s.segment
FROM stock s
LEFT JOIN instrument i ON i.id = s.id
LEFT JOIN financial_element e ON e.id = i.id
LEFT JOIN stock_future sf ON sf.stock_id = s.id
LEFT JOIN future_contract f ON f.id = sf.id
LEFT JOIN index_future xf ON xf.id = sf.id
LEFT JOIN market_index m ON m.id = xf.index_id"""

DENORMALIZE_STOCKS_SQL = FLATTENED_STOCKS_SQL


def dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks the dimension lacks ('added'), holds in excess ('removed') or holds differently."""
    t = Tables(spark, tables_dir)
    return dim.dimension_changes(_flat(t), t.stock_dim)


DIMENSION_CHANGES_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM ({FLATTENED_STOCKS_SQL}) WHERE id IS NOT NULL),
dm AS (SELECT DISTINCT * FROM stock_dim WHERE id IS NOT NULL),
diff AS (SELECT id FROM (SELECT * FROM src EXCEPT SELECT * FROM dm)
         UNION SELECT id FROM (SELECT * FROM dm EXCEPT SELECT * FROM src))
SELECT id, CASE WHEN id NOT IN (SELECT id FROM dm) THEN 'added'
                WHEN id NOT IN (SELECT id FROM src) THEN 'removed' ELSE 'changed' END AS change
FROM diff"""
