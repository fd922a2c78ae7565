"""Quality of documents by empirical Bayes: what a text looks like, and what its site and path are like.

Boosted trees give each document a chance to be good. A site's quality is the share of good documents that
the chances of its documents speak for (their mean lies nearer to that of all, as no text says everything),
shrunk towards the mean of all; a path's is that of its documents, shrunk towards its site's. The fewer
documents a site or path has, the more it takes from the level above. How much is estimated from the data:
where sites differ little beyond the scatter of their documents, the level above weighs more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.llm.line_quality import repeated_words
from eavflow.llm.tables import saved
from eavflow.llm.toxicity import learned_rows
from eavflow.llm.trees import fitted, scores
from eavflow.llm.words import blocks

#: The level above weighs as much as so many documents at least and at most.
PRIOR_BOUNDS = 1.0, 1e6
KEPT_FROM = 0.5
FEATURES = ("log_words", "word_length", "repeated", "capitals", "symbols", "marks", "digits", "line_words")

_BYTES = np.arange(256)
_UPPER, _ASCII = (_BYTES >= 65) & (_BYTES <= 90), ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_SYMBOL, _MARK = np.isin(_BYTES, list(b"#*$%&|<>@^_~=+{}[]\\")), np.isin(_BYTES, list(b"!?.,;:"))
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)


def _features(keep: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            n, size = np.diff(texts.first), np.maximum(np.diff(texts.offsets), 1)
            some = np.maximum(n, 1)
            share = lambda kind: texts.count(kind[texts.data]) / size
            values = (np.log1p(n), (size - texts.count(texts.data <= 32)) / some, repeated_words(texts) / some,
                      texts.count(_UPPER[texts.data]) / np.maximum(texts.count(_ASCII[texts.data]), 1),
                      share(_SYMBOL), share(_MARK), share(_DIGIT), n / (texts.count(texts.data == 10) + 1))
            yield pa.record_batch({c: rows.column(c) for c in keep} | {
                f: pa.array(v, pa.float64()) for f, v in zip(FEATURES, values)})
    return run


def _measured(rows: DataFrame) -> DataFrame:
    keep = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in keep] + [f"{f} double" for f in FEATURES])
    return rows.mapInArrow(_features([f.name for f in keep]), schema)


def _chance(p: Column, least: float = 0.0) -> Column:
    return F.greatest(F.lit(least), F.least(F.lit(1 - least), p))


def _log_odds(p: Column) -> Column:
    p = _chance(p, 1e-4)
    return F.log(p / (1 - p))


def prior_documents(groups: DataFrame) -> float:
    """How many documents the mean of all weighs as much as, in the mean of a group: the documents' variance within
    groups over that of the groups' true means (method of moments).

    ``groups`` has n, total and squares of each group's values, and ``center``, the mean of the level above.
    """
    n, mean = F.col("n"), F.col("total") / F.col("n")
    within, between, rows, count, square_n = groups.agg(
        F.sum(F.col("squares") - n * mean * mean), F.sum(n * (mean - F.col("center")) ** 2), F.sum("n"), F.count("*"), F.sum(n.cast("double") * n)).first()
    low, high = PRIOR_BOUNDS
    if not count or count < 2 or rows <= count:
        return high
    scatter = max(within, 0.0) / (rows - count)
    true = (between / (count - 1) - scatter) * (count - 1) / (rows - square_n / rows)
    return min(max(scatter / true, low), high) if true > 0 else high


def judged(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang") -> DataFrame:
    """doc_id, site, path, ``text_quality``, ``site_quality``, ``path_quality``, ``quality`` and ``kept`` for every row.

    ``labels`` has doc_id and label (1 for good). ``quality`` adds to the log odds of the text those of its path
    over those of all documents; the document itself does not count in its site and path. A null site or path
    is one of its own, a null text is empty. Without labels of both kinds every text counts as 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.col(site).cast("string").alias("site"), F.col(path).cast("string").alias("path"))
    examples = saved(_measured(learned_rows(docs, labels)), "examples")
    rows = saved(scores(fitted(examples, FEATURES, calibrate=True), _measured(docs))
                 .select("doc_id", "site", "path", F.col("score").alias("text_quality")), "scores")
    center, square = rows.agg(F.coalesce(F.avg("text_quality"), F.lit(0.5)), F.coalesce(F.avg(F.col("text_quality") ** 2), F.lit(0.25))).first()
    # Mean chances of good and of bad documents, as calibrated chances imply them.
    good, bad = (square / center, (center - square) / (1 - center)) if 0 < center < 1 and square - center ** 2 > 1e-9 else (1.0, 0.0)
    own, mean = (F.col("text_quality") - bad) / (good - bad), F.lit(float(center))
    paths = saved(rows.groupBy("site", "path").agg(F.sum(own).alias("path_sum"), F.count("*").alias("path_n"), F.sum(own * own).alias("squares")), "paths")
    sites = paths.groupBy(F.col("site").alias("_site")).agg(
        F.sum("path_sum").alias("site_sum"), F.sum("path_n").alias("site_n"), F.sum("squares").alias("site_squares"))
    levels = (paths.join(sites, F.col("site").eqNullSafe(F.col("_site")))
              .select("_site", F.col("path").alias("_path"), "path_sum", "path_n", "squares", "site_sum", "site_n"))
    of_all = prior_documents(sites.select(F.col("site_n").alias("n"), F.col("site_sum").alias("total"), F.col("site_squares").alias("squares"), mean.alias("center")))
    of_site = prior_documents(levels.select(F.col("path_n").alias("n"), F.col("path_sum").alias("total"), "squares", (F.col("site_sum") / F.col("site_n")).alias("center")))
    return (rows.join(levels.drop("squares"), F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path")))
            .withColumn("site_quality", (of_all * mean + F.col("site_sum") - own) / (of_all + F.col("site_n") - 1))
            .withColumn("path_quality", (of_site * F.col("site_quality") + F.col("path_sum") - own) / (of_site + F.col("path_n") - 1))
            .withColumn("quality", 1 / (1 + F.exp(-(_log_odds(F.col("text_quality")) + _log_odds(F.col("path_quality")) - _log_odds(mean)))))
            .select("doc_id", "site", "path", "text_quality", _chance(F.col("site_quality")).alias("site_quality"),
                    _chance(F.col("path_quality")).alias("path_quality"), "quality",
                    (F.col("quality") >= KEPT_FROM).alias("kept")))
