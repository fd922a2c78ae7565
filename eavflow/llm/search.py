"""Ranked search for many queries at once over sketches of all documents.

1. Every document is folded into a sketch: its terms are hashed to cells, and a cell keeps the largest
   count among its terms. A term's impact grows with its count, so cells also hold the largest impacts.
2. Looking up a query's terms in a sketch gives an upper bound of the document's score. The documents
   with the highest bounds are scored exactly first; the last of them sets the score to beat.
3. Each task scores documents exactly in the order of falling bounds, until no bound reaches the score to
   beat or that of the task's own best documents. What is left unscored can't be among the best.

A document's score for a query sums, over the query's terms, a weight (rarer terms weigh more) times a
count that levels off, later in longer documents. All of it is integer arithmetic but the weight's logarithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavflow.llm.tables import saved
from eavflow.llm.words import Texts, blocks

BEST = 20
#: Queries of one pass over the documents, and bytes of their texts. More take several passes.
QUERIES_AT_ONCE, BYTES_AT_ONCE = 10_000, 32 << 20
#: Cells for each distinct term of a document, and the bounds of their number (powers of 2).
CELLS, LEAST_BITS, MOST_BITS = 8, 6, 18
_MANY = 255  # a cell's largest value stands for any count from there on
_ROWS = 512

_BYTES = np.arange(256)
_BETWEEN = (_BYTES < 128) & ~((_BYTES >= 48) & (_BYTES <= 57)) & ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122))


@dataclass
class Queries:
    """The terms of a block of queries: ``vocabulary`` holds their sorted hashes, ``terms`` each query's places in it."""
    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    weights: np.ndarray | None = None   # of each term of the vocabulary
    mean: tuple[int, int] = (0, 1)      # documents with terms, and terms in all of them

    def scores(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A row for each query and a column for each document, from the counts of the vocabulary's terms in it.

        The results are whole numbers below 2**53, so sums of doubles are exact.
        """
        documents, total = self.mean
        damping = 12 * (75 + 25 * lengths * documents // total)
        some = np.flatnonzero(counts)
        n = counts.ravel()[some].astype(np.int64)
        impact = np.zeros(counts.shape)
        impact.ravel()[some] = 1_000_000_000 * n // (1000 * n + damping[some % counts.shape[1]])
        impact *= self.weights[:, None]
        return np.array([impact[t].sum(axis=0) for t in self.terms])


def _read_queries(rows: pa.Table) -> Queries:
    texts = Texts(rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string()), _BETWEEN)
    vocabulary, at = np.unique(texts.words(lower=True), return_inverse=True)
    return Queries(rows.column("item_id").to_pylist(), vocabulary, [at[a:b] for a, b in zip(texts.first, texts.first[1:])])


def _places(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` are in the vocabulary, and where."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == terms)
    return known, at[known]


def _sketched(vocabulary: np.ndarray):
    """Each document with its number of terms and its sketch; beside the first of a block, how many documents of the block hold a query's terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches, between=_BETWEEN):
            terms, sketches, holders = texts.words(lower=True), [], np.zeros(len(vocabulary), np.int64)
            for a, b in zip(texts.first, texts.first[1:]):
                distinct, n = np.unique(terms[a:b], return_counts=True)
                bits = min(max(LEAST_BITS, (CELLS * len(distinct)).bit_length()), MOST_BITS)
                cells = np.zeros(1 << bits, np.uint8)
                np.maximum.at(cells, (distinct >> np.uint64(64 - bits)).astype(np.int64), np.minimum(n, _MANY).astype(np.uint8))
                sketches.append(cells.tobytes() if b > a else None)
                holders[_places(vocabulary, distinct)[1]] += 1
            held = np.flatnonzero(holders)
            none = [None] * (len(texts) - 1)
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "text": rows.column("text"), "n": pa.array(np.diff(texts.first), pa.int64()),
                "sketch": pa.array(sketches, pa.binary()), "terms": pa.array([held, *none], pa.list_(pa.int32())),
                "holders": pa.array([holders[held], *none], pa.list_(pa.int64()))})
    return run


def _bounds(queries: Queries, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of some rows at a time, and upper bounds of their scores."""
    sketches = batch.column("sketch")
    lengths, sizes = batch.column("n").to_numpy(), pc.binary_length(sketches).to_numpy()
    for size in np.unique(sizes):
        same = np.flatnonzero(sizes == size)
        cells = (queries.vocabulary >> np.uint64(65 - int(size).bit_length())).astype(np.int64)
        for k in range(0, len(same), _ROWS):
            rows = same[k:k + _ROWS]
            table = np.frombuffer(b"".join(sketches.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), size)
            counts = table[:, cells].T.astype(np.int64)
            counts[counts == _MANY] = 1_000_000_000  # its impact is that of any larger count, or more
            yield rows, queries.scores(counts, lengths[rows])


def _highest_bounds(queries: Queries, most: int):
    """The task's ``most`` documents with the highest bounds for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, best = np.zeros((len(queries.ids), 0), np.int64), np.zeros((len(queries.ids), 0))
        for batch in batches:
            key = batch.column("key").to_numpy()
            for rows, bounds in _bounds(queries, batch):
                best = np.concatenate([best, bounds], axis=1)
                keys = np.concatenate([keys, np.broadcast_to(key[rows], bounds.shape)], axis=1)
                top = np.argsort(-best, axis=1, kind="stable")[:, :most]
                best, keys = np.take_along_axis(best, top, 1), np.take_along_axis(keys, top, 1)
        query, place = np.nonzero(best)
        yield pa.record_batch({"query": pa.array(query, pa.int32()), "key": pa.array(keys[query, place]), "bound": pa.array(best[query, place])})
    return run


def _exact(queries: Queries, rows: pa.RecordBatch) -> np.ndarray:
    texts = Texts(rows.column("text"), _BETWEEN)
    known, at = _places(queries.vocabulary, texts.words(lower=True))
    counts = np.zeros((len(queries.vocabulary), len(texts)), np.int64)
    np.add.at(counts, (at, texts.text_of_word[known]), 1)
    return queries.scores(counts, rows.column("n").to_numpy())


def _scored(queries: Queries, to_beat: np.ndarray, most: int):
    """The task's ``most`` best documents for each query, of those that reach the score to beat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.ids]
        least = np.maximum(to_beat, 1)
        for batch in batches:
            for rows, bounds in _bounds(queries, batch):
                reach = (bounds - least[:, None]).max(axis=0)
                order = np.argsort(-reach, kind="stable")
                for k in range(0, len(order), 32):
                    some = order[k:k + 32]
                    some = some[(bounds[:, some] >= least[:, None]).any(axis=0)]
                    if not len(some):
                        continue
                    picked = batch.take(pa.array(rows[some]))
                    scores = _exact(queries, picked)
                    ids = picked.column("doc_id").to_pylist()
                    for q in np.flatnonzero((scores >= least[:, None]).any(axis=1)):
                        found = [(-int(scores[q, i]), ids[i] is None, ids[i]) for i in np.flatnonzero(scores[q] >= least[q])]
                        best[q] = sorted(best[q] + found, key=lambda x: (x[0], x[1], x[2] or 0))[:most]
                        if len(best[q]) == most:
                            least[q] = max(least[q], -best[q][-1][0])
        flat = [(q, *x) for q, found in enumerate(best) for x in found]
        yield pa.record_batch({"query": pa.array([x[0] for x in flat], pa.int32()), "doc_id": pa.array([x[3] for x in flat], pa.int64()),
                               "score": pa.array([-x[1] for x in flat], pa.int64())})
    return run


def _ranked(docs: DataFrame, rows: pa.Table, most: int) -> DataFrame:
    queries = _read_queries(rows)
    index = saved(docs.mapInArrow(_sketched(queries.vocabulary), "doc_id long, text string, n long, sketch binary, terms array<int>, holders array<long>")
                  .withColumn("key", F.xxhash64("doc_id", "text")), "sketches")
    documents, total = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = (index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "holders")).alias("x"))
               .groupBy("x.terms").agg(F.sum("x.holders").alias("df")).toArrow())
    df = np.zeros(len(queries.vocabulary), np.int64)
    df[holders.column("terms").to_numpy()] = holders.column("df").to_numpy()
    queries.mean = documents, total or 1
    queries.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], float)
    index = index.where("n > 0")
    bounded = index.select("key", "n", "sketch").mapInArrow(_highest_bounds(queries, most), "query int, key long, bound double")
    order = Window.partitionBy("query")
    first = (bounded.withColumn("at", F.row_number().over(order.orderBy(F.desc("bound"), "key"))).where(F.col("at") <= most)
             .select("key").distinct())  # at most ``most`` for each query
    columns = "doc_id", "text", "n", "sketch"
    result = "query int, doc_id long, score long"
    start = (index.join(F.broadcast(first), "key", "left_semi").select(*columns)
             .mapInArrow(_scored(queries, np.zeros(len(queries.ids)), most), result))
    best_first = order.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    known = start.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == most).select("query", "score").toArrow()
    to_beat = np.zeros(len(queries.ids))
    to_beat[known.column("query").to_numpy()] = known.column("score").to_numpy()
    found = index.select(*columns).mapInArrow(_scored(queries, to_beat, most), result)
    ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score: the ``most`` documents of ``docs`` (doc_id, text) that score highest for each row of ``items`` (item_id, text).

    Terms are runs of letters and digits, A-Z in lower case. Only scores above 0 count, so an item may have
    fewer documents. Equal scores rank by doc_id, rows without one last. Texts without terms, or null, are neither found nor
    find anything. Repeated documents rank one by one; a repeated item has its ranks once for each row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    n, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // QUERIES_AT_ONCE), -(-size // BYTES_AT_ONCE))
    out = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        found = _ranked(docs, rows, most) if rows.num_rows else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        out = found if out is None else out.unionAll(found)
    return out
