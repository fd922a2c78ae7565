"""Named queries of this package: functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavflow.llm import (contamination, html_text, line_quality, mixing, ngram_join, paragraph_dedup, search, site_quality, toxicity,
                         url_filter, warc, whitening)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the near-duplicate group it belongs to."""
    return ngram_join.near_duplicates(_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return url_filter.judged(_table(spark, sf_dir, "pages"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix to target weights takes."""
    return mixing.mixed_sizes(_table(spark, sf_dir, "documents"))


def line_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return line_quality.judged(_table(spark, sf_dir, "documents")).drop("boilerplate", "document")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from labelled documents that are not held out."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.scored(_table(spark, sf_dir, "documents"), labels)


def quality_by_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality from its text, its source and its language within the source."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return site_quality.judged(_table(spark, sf_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return paragraph_dedup.shared_passages(_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with a few wrong words at most."""
    return contamination.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.main_text(_table(spark, sf_dir, "pages"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that score highest for each benchmark item."""
    return search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's share of the leading principal components, in standard deviations."""
    return whitening.whiten(_table(spark, sf_dir, "embeddings"), shift=100_000)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's record as read back from WARC archives, with repeated payloads stored once."""
    return warc.archived(_table(spark, sf_dir, "pages"))
