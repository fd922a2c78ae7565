"""Quality rules: base rules on single texts, and lines that too many documents of a host repeat."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import document_key, saved
from eavflow.llm.words import Texts, blocks, mix, whole_windows, windows

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
#: A line is boilerplate on its host if so many different texts there hold it, and this share of them. Few texts have
#: to be a larger share, as on a large host they may be copies of one text.
LINE_LIMITS = ((3, 0.05), (10, 0.01))
#: A line of so many words is boilerplate from so many texts on, however many the host has.
LONG_LINE = 5
LONG_LINE_TEXTS = 1000
#: A document that keeps less than this share of its words without such lines is depleted.
LEAST_KEPT = 0.5

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a code point
_MEASURES = "doc_id long, document string, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte bounds of the lines that hold a word, and the positions of their first words and those after."""
    feeds = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], feeds + 1)
    start = start[start < len(texts.data)]
    end = np.minimum(np.append(start[1:], len(texts.data)), len(texts.data))
    end = end - (texts.data[end - 1] == 10)
    a, b = np.searchsorted(texts.start, start), np.searchsorted(texts.start, end)
    held = b > a
    return np.stack([start[held], end[held]]), a[held], b[held]


def _line_keys(texts: Texts, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each line's lower-cased words, so that case and white space make no difference."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        texts.words(lower=True) * (np.arange(len(texts.start), dtype=np.uint64) * np.uint64(2) + np.uint64(1)))])
    plain = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.words(lower=True))])
    return mix(sums[b] - sums[a] - (plain[b] - plain[a]) * np.uint64(2) * a.astype(np.uint64) + (b - a).astype(np.uint64))


def repeated_words(texts: Texts) -> np.ndarray:
    """How many words of each text stand in a run of WINDOW words that the text holds twice or more."""
    at = whole_windows(texts, WINDOW)
    runs = windows(texts.words(), WINDOW)[at] if len(at) else np.zeros(0, np.uint64)
    owner = texts.text_of_word
    keys = mix(runs + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, group, n = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[n[group] > 1]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    return np.bincount(owner[np.cumsum(cover[:-1]) > 0], minlength=len(texts))


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        bounds, a, b = _lines(texts)
        owner = np.searchsorted(texts.offsets, bounds[0], "right") - 1
        same = mix(texts.hashes(*bounds) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        again = np.ones(len(same), bool)
        again[np.unique(same, return_index=True)[1]] = False
        letters = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
        chars = np.concatenate([[0], np.cumsum(letters[texts.end] - letters[texts.start])])
        keys = _line_keys(texts, a, b)
        at = np.searchsorted(owner, np.arange(len(texts) + 1))
        offsets = pa.array(at, pa.int32())
        count = lambda x: pa.array(x, pa.int64())
        yield pa.record_batch({
            "doc_id": rows.column("doc_id"), "document": rows.column("document"), "host": rows.column("host"), "n_words": count(np.diff(texts.first)),
            "word_chars": count(np.diff(chars[texts.first])), "n_symbols": count(texts.count(_SYMBOL[texts.data])),
            "n_dup_lines": count(np.bincount(owner[again], minlength=len(texts))),
            "n_repeat_words": count(repeated_words(texts)),
            "text_key": count(texts.hashes(texts.offsets[:-1], texts.offsets[1:]).view(np.int64)),
            "lines": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
            "words": pa.ListArray.from_arrays(offsets, pa.array(b - a, pa.int64()))})


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures of every row of ``docs`` (doc_id, text and the column ``host``), ``base_failed``, ``kept``,
    ``boilerplate_words``, and for ``cleaned`` ``boilerplate`` (the keys of the lines to remove) and ``document`` (what to find the row by).

    Lines count by the number of different texts of a host that hold them, so exact copies of one text
    make none of its lines boilerplate. A null text has no words and fails; a null host is a host of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("document"), F.col(host).cast("string").alias("host"),
                       F.col("text").cast("string").alias("text"))
    rows = saved(rows.mapInArrow(_measures, f"{_MEASURES}, text_key long, lines array<long>, words array<long>"), "lines")
    texts = rows.select("host", "text_key", F.array_distinct(F.arrays_zip("lines", "words")).alias("lines")).dropDuplicates(["host", "text_key"])
    hosts = texts.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("texts"))
    n = F.col("n")
    often = reduce(Column.__or__, [(n >= least) & (n >= F.col("texts") * share) for least, share in LINE_LIMITS])
    common = (texts.select("host", F.explode("lines").alias("x")).groupBy("host", F.col("x.lines").alias("_line"))
              .agg(F.count("*").alias("n"), F.max("x.words").alias("words")).where(n >= min(least for least, _ in LINE_LIMITS))
              .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
              .where(often | (F.col("words") >= LONG_LINE) & (n >= LONG_LINE_TEXTS)).select("_host", "_line"))
    found = rows.dropDuplicates(["host", "text_key"]).select("host", "text_key", F.explode(F.arrays_zip("lines", "words")).alias("x"))
    lost = (found.join(common, F.col("host").eqNullSafe(F.col("_host")) & (F.col("x.lines") == F.col("_line")))
            .groupBy(F.col("host").alias("_host"), F.col("text_key").alias("_key"))
            .agg(F.sum("x.words").alias("lost"), F.collect_set("_line").alias("boilerplate")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return (rows.join(lost, F.col("host").eqNullSafe(F.col("_host")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (F.coalesce("lost", F.lit(0)) <= F.col("n_words") * (1 - LEAST_KEPT))).alias("kept"),
                    F.coalesce("lost", F.lit(0)).alias("boilerplate_words"),
                    F.coalesce("boilerplate", F.array().cast("array<long>")).alias("boilerplate"), "document"))


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        bounds, a, b = _lines(texts)
        owner = np.searchsorted(texts.offsets, bounds[0], "right") - 1
        keys = _line_keys(texts, a, b).view(np.int64)
        gone = [set(x or ()) for x in rows.column("boilerplate").to_pylist()]
        out = [bytearray() for _ in gone]
        at = texts.offsets[:-1].copy()
        for i, key, start, end in zip(owner, keys, *bounds):
            if int(key) in gone[i]:
                out[i] += texts.data[at[i]:start].tobytes()
                at[i] = min(end + 1, texts.offsets[i + 1])
        cleaned = [(o + texts.data[p:q].tobytes()).decode() for o, p, q in zip(out, at, texts.offsets[1:])]
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": pa.array(cleaned, pa.string())})


def cleaned(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """doc_id and ``text`` without boilerplate lines, for the documents that ``verdicts`` keeps; the rest is gone."""
    kept = verdicts.where("kept").select("document", "boilerplate").dropDuplicates(["document"])
    rows = docs.select("doc_id", "text", document_key().alias("_document")).join(kept, F.col("_document") == F.col("document"))
    return rows.select("doc_id", "text", "boilerplate").mapInArrow(_without_lines, "doc_id long, text string")
