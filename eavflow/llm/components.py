"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import saved


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour. Keyed by the node's negative, so that Spark shuffles it anew
    for the join with ``edges`` and may split the rows of a node with very many links."""
    return edges.groupBy("u").agg(F.min("v").alias("low")).select((-F.col("u")).alias("key"), "low")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component`` (the smallest node it is connected to) for every node of ``links``
    that has a link to another node; nulls link nothing.

    Each turn ties a node's larger neighbours to its smallest one, then its smaller ones, which
    halves path lengths; it ends when no link changes. Every turn's links are a written table.
    """
    edges = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    sign = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == sign or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        sign = now
        both = edges.union(edges.select("v", "u"))
        large = both.join(_nearest(both), -F.col("u") == F.col("key")).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "low").alias("v"))
        low = _nearest(large)
        small = large.join(low, -F.col("u") == F.col("key")).where("v > low").select(
            F.col("v").alias("u"), F.col("low").alias("v"))
        edges = saved(small.union(low.select(-F.col("key"), "low")).distinct(), "links")
