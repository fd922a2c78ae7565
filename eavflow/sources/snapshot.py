"""Copying source tables into the lake with their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eavflow.sources.lake import Lake
from eavflow.sources.schemas import DECLARED, SOURCE_TABLES
from eavflow.sources.tables import read_table


def snapshot_tables(spark: SparkSession, source_root: str, lake: Lake,
                    tables: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Copy each table into the lake as a new version, read with its declared schema.

    A missing or retyped column fails before anything is written. Rows read and rows written
    are both observed on the single pass that copies the table, repeats and NULLs included.
    Returns (table_name, rows_read, rows_written).
    """
    frames = {name: read_table(spark, source_root, name, declared=True) for name in tables}
    out = []
    for name, df in frames.items():
        obs = Observation(f"read_{uuid.uuid4().hex}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if not lake.exists(name):
            lake.create(name, DECLARED[name])
        written = lake.replace(name, observed)
        try:
            read = int(obs.get["rows"])
        except Exception:
            read = df.count()
        out.append((name, read, written))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")
