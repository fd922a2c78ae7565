"""The attribute registry: which measure names exist, and which id facts use for each.

The registry is catalog-sized (one row per measure column ever seen), so its lookup is brought
to the driver under a row bound and compiled into the unpivot as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eavflow.functions.types import dtype_family
from eavflow.spec import WideSource

def describe_columns(spark: SparkSession, sources: list[tuple[WideSource, DataFrame]]) -> DataFrame:
    """One catalog row (source, name, dtype) per measure column of each source, prices included.

    Only schemas are read, never rows.
    """
    rows = []
    for src, df in sources:
        src.check_keys(df)
        for f in df.schema.fields:
            if f.name in src.keys or f.name in src.ignore:
                continue
            rows.append((src.name, f.name, dtype_family(f.dataType)))
    return spark.createDataFrame(rows, "source string, name string, dtype string")


def union_columns(columns: DataFrame) -> DataFrame:
    """Distinct (name, dtype) pairs over all sources: a name typed differently gives two rows."""
    return columns.select("name", "dtype").distinct()


def max_id(registry: DataFrame) -> DataFrame:
    """One row: the highest non-NULL registry id, 0 for an empty registry."""
    return registry.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"))


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is NOT IN ``other.other_col``, with SQL's NULL semantics:
    once ``other`` holds a NULL nothing qualifies, and a NULL ``col`` never qualifies.

    The NULL probe is a cheap filtered scan of one column; the anti join itself is an ordinary
    hash or sort-merge join, so it scales where a null-aware nested-loop join would not.
    """
    has_null = other.where(F.col(other_col).isNull()).limit(1).count() > 0
    if has_null:
        return df.limit(0)
    keys = other.select(F.col(other_col).alias("__k")).distinct()
    return (df.where(F.col(col).isNotNull())
              .join(keys, F.col(col) == F.col("__k"), "left_anti"))


def new_attributes(registry: DataFrame, columns: DataFrame) -> DataFrame:
    """Registry rows a sync would add: unregistered (name, dtype) pairs, numbered after the max id
    in order of name then dtype. Names compare exactly and case-sensitively."""
    stats = registry.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("max_id"),
                         F.count(F.when(F.col("name").isNull(), 1)).alias("null_names")).first()
    top = int(stats["max_id"])
    if stats["null_names"] > 0:
        return columns.sparkSession.createDataFrame([], "id bigint, name string, dtype string")
    keys = registry.select(F.col("name").alias("__k")).distinct()
    fresh = union_columns(columns).join(keys, F.col("name") == F.col("__k"), "left_anti")
    # One row per new source column: a global window over a schema-sized set.
    w = Window.orderBy("name", "dtype")
    return fresh.select((F.lit(top) + F.row_number().over(w)).cast("bigint").alias("id"), "name", "dtype")


def attribute_lookup(registry: DataFrame) -> DataFrame:
    """(name, attribute_id): the highest id registered under exactly that name."""
    return (registry.where(F.col("name").isNotNull())
                    .groupBy("name").agg(F.max("id").cast("bigint").alias("attribute_id")))


def lookup_dict(registry: DataFrame, *sources: DataFrame) -> dict[str, int]:
    """The ids of the columns of ``sources``: as small as their schemas, however large the registry is."""
    names = sorted({c for df in sources for c in df.columns})
    rows = attribute_lookup(registry.where(F.col("name").isin(names))).collect()
    return {r["name"]: int(r["attribute_id"]) for r in rows if r["attribute_id"] is not None}


def registry_dtypes(registry: DataFrame) -> DataFrame:
    """(name, attribute_id, dtype): the dtype registered under a name's highest id."""
    w = Window.partitionBy("name").orderBy(F.col("id").desc())
    return (registry.where(F.col("name").isNotNull() & F.col("id").isNotNull())
                    .withColumn("rn", F.row_number().over(w)).where("rn = 1")
                    .select("name", F.col("id").alias("attribute_id"), "dtype"))


def type_drift(columns: DataFrame, registry: DataFrame) -> DataFrame:
    """Source measure columns whose type family differs from the one registered for the name."""
    registered = registry_dtypes(registry).withColumnRenamed("dtype", "registered_dtype")
    return (columns.withColumnRenamed("dtype", "source_dtype").join(registered, "name")
            .where(F.col("source_dtype") != F.col("registered_dtype"))
            .select("source", "name", "source_dtype", "registered_dtype", "attribute_id"))
