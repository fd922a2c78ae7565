"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write new table versions and cut lineage there, never in a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d and d.startswith("file:"):
        d = d[len("file:"):]
    if not d:
        raise RuntimeError("spark.checkpoint.dir is unset; point it at a folder every executor shares")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root, for one run's tables."""
    return f"{work_root(spark)}/eavflow/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, checkpoint_dir: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "eavflow") -> SparkSession:
    """A single-machine session for tests and timing: AQE on, UI off, UTC, Arrow on.

    ``checkpoint_dir`` is applied only where the session has none yet.
    """
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.driver.memory", "16g"))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not (spark.conf.get("spark.checkpoint.dir", None)
                               or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
