"""Mixing the sources of a corpus to target weights, measured in words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavflow.functions.sizing import maybe_broadcast
from eavflow.llm.tables import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2
#: Each source is cut into 2 ** KEY_BITS ranges of its random keys, so that no task sorts a whole source.
KEY_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each row of ``sizes`` (source, source_size).

    Sources in code point order, null last, get the ``weights`` in turn, and divide ``share`` of all
    words by them. No target exceeds ``most`` times its source; what that cuts off goes to the other
    sources by weight, until none is above. If sources are ordered by limit over weight, those at
    their limit come first, so running sums find the level at which the rest divide what remains.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
            .withColumn("ratio", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("final", F.min(F.when(
                F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("weight") * F.col("final"), F.col("limit"))).alias("target")))


def _key() -> Column:
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))


def _words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, key: Column | None = None, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most: float = MOST_EPOCHS) -> DataFrame:
    """``docs`` (doc_id, source, text and any others) with ``size`` (words; null text: 0), ``source_size``,
    ``target`` and ``taken``: how many of its words the mix takes, repeats counted.

    Documents are taken whole in the order of a random key, a hash of doc_id or else of the text, until the next one would
    pass the source's target; of that one the mix takes the words that are missing. A target above the
    source's size takes all its documents once and starts again. The same rows give the same mix.
    Rows with the same key and size share one place; a null source is a source of its own.
    """
    clash = {"size", "source_size", "target", "taken"} & {c.lower() for c in docs.columns}
    docs = docs.drop(*clash)
    key = _key() if key is None else key
    return _taken(docs.withColumn("_key", key), _words(), weights, share, most)


def _taken(docs: DataFrame, words: Column, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``docs`` with ``size`` (``words``), ``source_size``, ``target`` and ``taken``. The sums of the key ranges say in which range a source's budget
    ends; only the rows of that range are put in order, all others are taken whole or not at all where they are."""
    docs = docs.withColumn("_range", F.shiftrightunsigned("_key", 64 - KEY_BITS))
    ranges = saved(docs.groupBy("source", "_range").agg(F.sum(words).alias("_words")), "ranges")
    aims = targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most)
    budget, size = F.round("target").cast("long"), F.col("source_size")
    aims = aims.withColumn("_epochs", F.when(size > 0, F.floor(budget / size)).otherwise(0)).withColumn("_rest", budget - F.col("_epochs") * size)
    so_far = F.sum("_words").over(Window.partitionBy("source").orderBy("_range"))
    aims = saved(ranges.withColumn("_so_far", so_far)
                 .join(aims.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
                 .groupBy("_of", "source_size", "target", "_epochs", "_rest")
                 .agg(F.min(F.when(F.col("_so_far") > F.col("_rest"), F.struct("_range", (F.col("_so_far") - F.col("_words")).alias("before")))).alias("_end")),
                 "targets")
    rows = docs.join(maybe_broadcast(aims), F.col("source").eqNullSafe(F.col("_of")))
    ends_here = F.coalesce(F.col("_range") == F.col("_end._range"), F.lit(False))
    in_order = Window.partitionBy("source").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("_rest") - F.col("_end.before") - (F.sum("size").over(in_order) - F.col("size"))
    before = F.when(F.col("_range") < F.col("_end._range"), F.col("size")).otherwise(0)
    once_more = (rows.where(~ends_here).withColumn("size", words).withColumn("_more", before)
                 .unionByName(rows.where(ends_here).withColumn("size", words).withColumn("_more", F.greatest(F.lit(0), F.least("size", left)))))
    return (once_more.withColumn("taken", (F.col("_epochs") * F.col("size") + F.col("_more")).cast("long"))
            .drop("_key", "_range", "_of", "_epochs", "_rest", "_end", "_more"))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` without their texts: doc_id, source, size, source_size, target, taken."""
    sizes = saved(docs.select("doc_id", "source", _words().alias("size"), _key().alias("_key")), "sizes")
    return _taken(sizes, F.col("size"), WEIGHTS, SHARE, MOST_EPOCHS)
