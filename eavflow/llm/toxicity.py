"""Toxicity scores: boosted trees over dense features of a text, with isotonic calibration.

The lexicon is learned from labelled texts. Its entries are the first 4 and the first 5 bytes of words,
so that it holds inflected forms; digits and signs that stand for letters count as those letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.llm import words
from eavflow.llm.tables import document_key, saved
from eavflow.llm.trees import fitted, scores
from eavflow.llm.words import Texts, blocks

#: Labelled texts that the lexicon and the trees learn from: those with the smallest hashes of doc_id.
MOST_LEARNED = 20_000
MOST_ENTRIES = 10_000
#: Least log-likelihood gain of an entry over chance, and least share of toxic texts among those that hold it.
LEAST_GAIN = 8.0
LEAST_SHARE = 0.7
TOXIC_FROM = 0.7
#: Lexicon words within so many words of a second-person word count as addressed to someone.
NEAR = 5
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros").split()
FEATURES = ("log_words", "hits", "hit_density", "addressed", "capitals", "exclamations", "punctuation", "obfuscated")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_ASCII = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122))
_LETTER = _ASCII | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = np.isin(_BYTES, list(b"!?"))
_SIGN = ~_LETTER & ~_DIGIT & (_BYTES > 32)
_FOLDED = words._LOWER.copy()
for _sign, _stands_for in {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}.items():
    _FOLDED[ord(_sign)] = _FOLDED[ord(_stands_for)]


def _stems(texts: Texts) -> Iterator[np.ndarray]:
    """For each length, a hash of each word's start of that length; shorter words have a hash of the whole word."""
    for n in (4, 5):
        yield texts.hashes(texts.start, np.minimum(texts.start + n, texts.end), _FOLDED)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of a block each stem stands."""
    for rows, texts in blocks(batches):
        toxic = rows.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        owner, long = texts.text_of_word, texts.end - texts.start >= 4
        stems = np.concatenate([s[long] for s in _stems(texts)])
        owner = np.tile(owner[long], 2)
        order = np.lexsort((owner, stems))
        stems, owner = stems[order], owner[order]
        first = (np.diff(stems, prepend=~stems[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
        stems, owner = stems[first], owner[first]
        found, at = np.unique(stems, return_index=True)
        if len(found):
            held = np.add.reduceat(toxic[owner], at)
            yield pa.record_batch({"stem": found.view(np.int64), "toxic": held, "other": np.diff(at, append=len(stems)) - held})


def lexicon(labelled: DataFrame) -> np.ndarray:
    """The stems that mark toxic texts among ``labelled`` (text, label), at most MOST_ENTRIES, as sorted hashes."""
    n = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    if not n.get(0) or not n.get(1):
        return np.zeros(0, np.uint64)
    share = n[1] / (n[0] + n[1])
    a, b = F.col("a"), F.col("b")
    gain = a * F.log(a / (a + b) / share) + F.when(b > 0, b * F.log(b / (a + b) / (1 - share))).otherwise(0)
    found = (labelled.select("text", "label").mapInArrow(_counted, "stem long, toxic long, other long")
             .groupBy("stem").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
             .where((a > 0) & (a >= LEAST_SHARE * (a + b))).withColumn("gain", gain).where(F.col("gain") >= LEAST_GAIN)
             .orderBy(F.desc("gain"), "stem").limit(MOST_ENTRIES).select("stem").collect())
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def _near(flags: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a flag stands within NEAR words, in the same text."""
    out = flags.copy()
    for k in range(1, min(NEAR, len(flags) - 1) + 1):
        same = owner[k:] == owner[:-k]
        out[k:] |= flags[:-k] & same
        out[:-k] |= flags[k:] & same
    return out


def _features(entries: np.ndarray, keep: list[str]):
    addressed = Texts(pa.array(SECOND_PERSON)).words(lower=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            n, owner = np.diff(texts.first), texts.text_of_word
            hit = np.zeros(len(owner), bool)
            for stems in _stems(texts) if len(entries) else ():
                hit |= entries[np.minimum(np.searchsorted(entries, stems), len(entries) - 1)] == stems
            hit &= texts.end - texts.start >= 4
            per_text = lambda flags: np.bincount(owner[flags], minlength=len(texts))
            letters = _LETTER[texts.data]
            odd = np.zeros(len(letters), bool)  # a digit or sign between two letters
            odd[1:-1] = ~letters[1:-1] & (texts.data[1:-1] > 32) & letters[:-2] & letters[2:]
            size, some = np.maximum(np.diff(texts.offsets), 1), np.maximum(n, 1)
            values = (np.log1p(n), per_text(hit), per_text(hit) / some,
                      per_text(hit & _near(np.isin(texts.words(lower=True), addressed), owner)),
                      texts.count(_UPPER[texts.data]) / np.maximum(texts.count(_ASCII[texts.data]), 1),
                      texts.count(_MARK[texts.data]) / size, texts.count(_SIGN[texts.data]) / size, texts.count(odd) / some)
            yield pa.record_batch({c: rows.column(c) for c in keep} | {
                f: pa.array(v, pa.float64()) for f, v in zip(FEATURES, values)})
    return run


def _measured(rows: DataFrame, entries: np.ndarray) -> DataFrame:
    keep = [f for f in rows.schema.fields if f.name != "text"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in keep] + [f"{f} double" for f in FEATURES])
    return rows.mapInArrow(_features(entries, [f.name for f in keep]), schema)


def learned_rows(docs: DataFrame, labels: DataFrame, most: int = MOST_LEARNED) -> DataFrame:
    """text, label and fold (0 to 3) of at most ``most`` labelled documents. ``labels`` has doc_id and label;
    rows with a null are left out, and a doc_id with several rows takes the largest label."""
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select(F.col("doc_id").alias("_id"), "label", F.pmod(F.xxhash64("doc_id"), F.lit(4)).cast("int").alias("fold")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "label", "fold")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to test scores on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _predicted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The columns of ``docs`` other than text, with ``score`` and ``predicted``."""
    rows = saved(learned_rows(docs, labels.where(~held_out(F.col("doc_id")))), "labelled")
    entries = lexicon(rows.where("fold != 0"))
    model = fitted(saved(_measured(rows, entries), "examples"), FEATURES, calibrate=True)
    return scores(model, _measured(docs, entries)).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from TOXIC_FROM on) for every row of ``docs`` (doc_id, text).

    Learns from the ``labels`` (doc_id, label: 1 for toxic) of documents that are not held out, and from their
    texts alone. A null text counts as empty. Without labels of both kinds every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _predicted(docs, labels).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are predicted to be toxic."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), document_key().alias("_toxic"))
    toxic = _predicted(rows, labels).where("predicted = 1").select("_toxic").distinct()
    return docs.join(toxic, document_key() == F.col("_toxic"), "left_anti")
