"""Intermediate tables in the folder that all executors share, and how documents are found again in them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.session import new_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read again: what it cost is paid once,
    and a lost executor takes nothing of it along."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """What every row of a table with doc_id and text can be found by. Rows share it only if they repeat both, nulls included."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(F.col("text").cast("string")).cast("string"))


def parts_for(df: DataFrame, text: str, part_bytes: int) -> int:
    """How many parts of about ``part_bytes`` of text ``df`` makes."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / part_bytes))
