"""Opening a migration: the source tables and the target lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavflow.session import work_root
from eavflow.sources.lake import Lake
from eavflow.sources.schemas import DECLARED, TARGET_TABLES
from eavflow.sources.tables import Tables, table_path
from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY, WideSource

REGISTRY, DIMENSION, FACT = "attribute_registry", "stock_dim", "fact"


class Migration:
    """Source tables read from ``sources_root`` and target tables kept in ``lake``."""

    def __init__(self, spark: SparkSession, sources_root: str, lake: Lake):
        self.spark = spark
        self.tables = Tables(spark, sources_root)
        self.lake = lake

    def sources(self) -> list[tuple[WideSource, DataFrame]]:
        return [(INSTRUMENT_DAILY, self.tables.instrument_daily), (STOCK_DAILY, self.tables.stock_daily)]

    def source(self, name: str) -> tuple[WideSource, DataFrame]:
        for src, df in self.sources():
            if src.name == name:
                return src, df
        raise KeyError(name)

    @property
    def registry(self) -> DataFrame:
        return self.lake.read(REGISTRY)

    @property
    def dimension(self) -> DataFrame:
        return self.lake.read(DIMENSION)

    @property
    def fact(self) -> DataFrame:
        return self.lake.read(FACT)


def open_migration(spark: SparkSession, sources_root: str, lake_root: str,
                   target_root: str | None = None) -> Migration:
    """A migration whose lake starts from the target tables in ``target_root`` (read in place,
    never copied), or from empty targets when ``target_root`` is None. An existing lake at
    ``lake_root`` is reopened as it stands. The session must name a shared checkpoint folder
    (``spark.checkpoint.dir``), where jobs cut lineage."""
    work_root(spark)
    lake = Lake(spark, lake_root)
    for name in TARGET_TABLES:
        if lake.exists(name):
            continue
        paths = [table_path(target_root, name)] if target_root else []
        lake.create(name, DECLARED[name], paths, month_col="trade_date" if name == FACT else None)
    return Migration(spark, sources_root, lake)
