"""Benchmark items in documents, with up to a given number of wrong words: pigeonhole matching.

An item with an error budget of k words is cut into k + 1 pieces. Where the item stands in a text with at
most k errors, at least one piece stands there unchanged. Each such hit is checked with Myers' bit-parallel
edit distance, on words. Words are lower-cased and lose marks at their ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import document_key
from eavflow.llm.words import _LOWER, Texts, blocks, windows

#: Errors allowed, as a share of an item's words.
ERRORS = 0.15
#: Shorter items are left out: texts hold such phrases by chance.
LEAST_WORDS = 8
#: Items that one pass over the documents looks for, and bytes of their texts. Larger benchmarks take several passes.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 20_000, 32 << 20

_BYTES = np.arange(256)
_MARK = (_BYTES > 32) & (_BYTES < 128) & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))


def _plain_words(texts: Texts) -> np.ndarray:
    """A hash of each word without up to three marks at either end."""
    start, end = texts.start.copy(), texts.end.copy()
    for _ in range(3):
        start += _MARK[texts.data[start]] & (start < end - 1)
        end -= _MARK[texts.data[end - 1]] & (start < end - 1)
    return texts.hashes(start, end, _LOWER)


def closest(item: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """The least edit distance between ``item`` and any stretch of ``text``, and where the first such stretch ends."""
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    ones, last = (1 << len(item)) - 1, len(item) - 1
    more, less, score = ones, 0, len(item)  # where the column of distances rises and falls
    best = score, 0
    for j, word in enumerate(text):
        same = masks.get(word, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (ones & ~(across | more)), more & across
        score += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 & ones, down << 1 & ones
        more, less = down | (ones & ~(same | less | up)), up & (same | less)
        best = min(best, (score, j + 1))
    return best


def _search(items: list[tuple[int, list[int]]], errors: float):
    """Rows of the documents of a block that hold an item."""
    budgets = [int(errors * len(item)) for _, item in items]
    pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for i, ((_, item), k) in enumerate(zip(items, budgets)):
        cuts = [len(item) * x // (k + 1) for x in range(k + 2)]
        for a, b in zip(cuts, cuts[1:]):
            pieces[b - a][int(windows(np.array(item[a:b], np.uint64), b - a)[0])].append((i, a))
    pieces = {size: dict(found) for size, found in pieces.items()}
    filters = {}
    for size, found in pieces.items():
        filters[size] = np.zeros(1 << 22, bool)
        filters[size][np.fromiter(found, np.uint64) >> np.uint64(42)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            words, owner = _plain_words(texts), texts.text_of_word
            hits: set[tuple[int, int, int]] = set()
            for size, found in pieces.items():
                keys = windows(words, size)
                for p in np.flatnonzero(filters[size][keys >> np.uint64(42)]):
                    hits.update((int(owner[p]), i, int(p) - at) for i, at in found.get(int(keys[p]), ()))
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for text, i, at in hits:
                (_, item), k, first = items[i], budgets[i], int(texts.first[text])
                a, b = max(first, at - k), min(int(texts.first[text + 1]), at + len(item) + k)
                distance, end = closest(item, words[a:b].tolist()) if b > a else (len(item), 0)
                if distance <= k:
                    best[text, i] = min(best.get((text, i), (k + 1, 0)), (distance, a + end - first))
            if best:
                found_in, of = zip(*best)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(found_in)), "item_id": pa.array([items[i][0] for i in of], pa.int64()),
                    "distance": pa.array([x[0] for x in best.values()], pa.int32()),
                    "item_words": pa.array([len(items[i][1]) for i in of], pa.int32()),
                    "end_word": pa.array([x[1] for x in best.values()], pa.int64())})
    return run


def _held(docs: DataFrame, benchmark: DataFrame, errors: float, least_words: int) -> DataFrame:
    """What ``contaminated`` returns, for a doc_id of any type."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    n_items, size = benchmark.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n_items // ITEMS_AT_ONCE), -(-size // BYTES_AT_ONCE))
    found = []
    for n in range(passes):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).toArrow()
        texts = Texts(rows.column("text").combine_chunks()) if rows.num_rows else Texts(pa.array([], pa.string()))
        words = _plain_words(texts).tolist()
        items = [(i, words[a:b]) for i, a, b in zip(rows.column("item_id").to_pylist(), texts.first, texts.first[1:]) if b - a >= max(1, least_words)]
        found.append(docs.mapInArrow(_search(items, errors), f"doc_id {kind}, item_id long, distance int, item_words int, end_word long"))
    return reduce(DataFrame.unionAll, found)


def contaminated(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, item_id, distance, item_words and end_word (the words of the text up to the end of the match) for
    every item of ``benchmark`` (item_id, text) that a text of ``docs`` (doc_id, text) holds.

    The best match of an item in a text counts. Items of fewer than ``least_words`` words, or null, match nothing;
    repeated items and documents give a row each.
    """
    return _held(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), benchmark, errors, least_words)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, errors: float = ERRORS, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark`` of ``least_words`` words or more."""
    rows = docs.select(document_key().alias("doc_id"), F.col("text").cast("string").alias("text"))
    gone = _held(rows, benchmark, errors, least_words).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(gone, document_key() == F.col("_held"), "left_anti")
