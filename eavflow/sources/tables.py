"""Reading the market tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavflow.sources.schemas import DECLARED, ddl_fields


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, declared: bool = False) -> DataFrame:
    """Read one table with the schema its files carry, so new source columns are discovered.

    With ``declared=True`` the table's declared schema is imposed instead, and a missing or
    retyped column fails the read.
    """
    if declared:
        df = spark.read.parquet(table_path(root, name))
        check_declared(name, df)
        return spark.read.schema(DECLARED[name]).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))


def check_declared(name: str, df: DataFrame) -> None:
    """Raise when ``df`` lacks a declared column of table ``name`` or holds it with another type."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for item in ddl_fields(DECLARED[name]):
        col, typ = item.split(" ", 1)
        if col not in have:
            raise ValueError(f"table {name} lacks declared column {col}")
        if have[col].replace(" ", "") != typ.replace(" ", "").replace("integer", "int"):
            raise ValueError(f"table {name} column {col} is {have[col]}, declared {typ}")


# Tables whose columns never change: read with their declared schema, which spares a footer
# inference job per table. The wide daily sources are always inferred so new measure columns
# are discovered.
FIXED_SCHEMA = ("stock", "instrument", "financial_element", "stock_future", "future_contract",
                "index_future", "market_index", "attribute_registry", "stock_dim", "fact")


class Tables:
    """Lazy accessor: ``Tables(spark, root).stock`` reads ``{root}/stock.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            if name in FIXED_SCHEMA:
                self._cache[name] = self.spark.read.schema(DECLARED[name]).parquet(table_path(self.root, name))
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
