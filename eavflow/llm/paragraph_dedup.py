"""Passages that several documents share: paragraph MinHash banding, exact Jaccard, connected components.

Shared passages need not begin or end at line breaks, so texts are cut into paragraphs where the words
themselves say so: before each word whose hash is the least among its neighbours. A passage is then cut at
the same words wherever it stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavflow.llm.components import components
from eavflow.llm.tables import parts_for, saved
from eavflow.llm.words import Texts, blocks, mix, windows

#: A cut has no lower hash within so many words: paragraphs then have 13 words on average, 7 at least.
REACH = 6
SHINGLE = 5
SIMILARITY = 0.75
#: Share of the paragraph pairs at SIMILARITY that collide in a band at least. Each band is one MinHash.
RECALL = 0.9
BANDS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY))
#: Repeated paragraphs in a row are a passage if they have so many words.
PASSAGE_WORDS = 20
PART_BYTES = 12 << 20
_SEEDS = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))


def _paragraphs(texts: Texts) -> np.ndarray:
    """Positions of the words that begin a paragraph."""
    words, owner = texts.words(lower=True), texts.text_of_word
    first = np.ones(len(words), bool)
    for k in range(1, min(REACH, len(words) - 1) + 1):
        same = owner[k:] == owner[:-k]
        first[k:] &= (words[k:] < words[:-k]) | ~same
        first[:-k] &= (words[:-k] <= words[k:]) | ~same
    first[texts.first[:-1][np.diff(texts.first) > 0]] = True
    return np.flatnonzero(first)


def _shingles(texts: Texts, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each paragraph's distinct runs of SHINGLE words, as sorted 32-bit hashes, and how many it has. A shorter
    paragraph counts as one run."""
    words = texts.words(lower=True)
    length = np.diff(start, append=len(words))
    runs = np.zeros(len(words), np.uint64)
    runs[:max(0, len(words) - SHINGLE + 1)] = windows(words, SHINGLE)
    place = np.arange(len(words)) - np.repeat(start, length)
    keep = place + SHINGLE <= np.repeat(length, length)
    for i in np.flatnonzero(length < SHINGLE):
        runs[start[i]], keep[start[i]] = windows(words[start[i]:start[i] + length[i]], length[i])[0], True
    of = np.repeat(np.arange(len(start), dtype=np.uint64), length)[keep]
    both = np.unique(of << np.uint64(32) | runs[keep] >> np.uint64(32))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.uint32), np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(start))


def _minima(shingles: np.ndarray, at: np.ndarray, band: int) -> np.ndarray:
    return np.minimum.reduceat(mix(shingles.astype(np.uint64) ^ _SEEDS[band]), at)


def _contents(shingles: np.ndarray, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A positive id for each set of shingles."""
    return ((mix(np.add.reduceat(mix(shingles.astype(np.uint64)), at) + n.astype(np.uint64)) >> np.uint64(2)) + np.uint64(1)).astype(np.int64)


#: What a document is known by: whether it lacks a doc_id, its doc_id, and a hash of its text.
_DOCUMENT = ["unnamed", "doc_id", "text_key"]


def _document() -> list[Column]:
    return [F.col("doc_id").isNull(), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), F.xxhash64(F.col("text").cast("string"))]


def _posted(parts: int):
    """Sends each different paragraph of a block to a part for each band, by its MinHash. The copies within a block
    are known to be repeated; they go to any of the last parts, so that a paragraph of very many documents fills none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            if not len(texts.start):
                continue
            start = _paragraphs(texts)
            owner = texts.text_of_word[start]
            shingles, n = _shingles(texts, start)
            at = np.cumsum(n) - n
            ids, unnamed, keys = [rows.column(c).cast(pa.int64()).to_numpy() for c in ("doc_id", "unnamed", "text_key")]
            heads = np.stack([ids[owner], unnamed[owner] << 62 | (start - texts.first[owner]) << 24 | np.minimum(np.diff(start, append=len(texts.start)), (1 << 24) - 1), keys[owner]], axis=1)
            _, first, same, copies = np.unique(_contents(shingles, at, n), return_index=True, return_inverse=True, return_counts=True)
            known = np.flatnonzero(copies[same] > 1)
            spread = mix(heads.astype(np.uint64).sum(axis=1))
            for band in range(BANDS + 1):
                key, chosen = (_minima(shingles, at, band), first) if band < BANDS else (spread, known)
                if not len(chosen):
                    continue
                part = (mix(key) % np.uint64(parts)).astype(np.int32) + band * parts
                order = chosen[np.argsort(part[chosen], kind="stable")]
                cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
                groups = np.split(order, cuts[1:])
                lengths = [n[g] for g in groups]
                take = [shingles[np.repeat(at[g] - (np.cumsum(m) - m), m) + np.arange(m.sum())] for g, m in zip(groups, lengths)]
                yield pa.record_batch({
                    "part": pa.array(part[order][cuts], pa.int32()), "heads": pa.array([heads[g].tobytes() for g in groups], pa.binary()),
                    "lengths": pa.array([m.astype(np.int32).tobytes() for m in lengths], pa.binary()),
                    "shingles": pa.array([x.tobytes() for x in take], pa.binary())})
    return run


def _candidates(key: np.ndarray, n: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of sets with equal keys such that any two similar ones share a group: the sorted groups, the set of each
    entry, and how many shingles of each set other sets of its key hold.

    Sets are similar only if they share one of their first few shingles, in an order that begins with the rarest.
    """
    owner = np.repeat(np.arange(len(n)), n)
    _, gram, holders = np.unique(mix(key[owner]) + shingles, return_inverse=True, return_counts=True)
    holders = holders[gram]
    order = np.lexsort((gram, holders, owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    order = order[(place <= n[owner] - np.ceil(SIMILARITY * n[owner])) & (holders[order] > 1)]
    order = order[np.argsort(gram[order], kind="stable")]
    return gram[order], owner[order], np.bincount(owner[holders > 1], minlength=len(n))


def _links(key: np.ndarray, n: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets with equal keys. They connect all sets that any such pairs connect.

    In each turn one set leads in each group and is compared with those that nothing has reached yet. A set that is
    reached leads in a later turn, and only when all of those have led does a new one start.
    """
    group, row, shared = _candidates(key, n, shingles)
    at = np.cumsum(n) - n
    runs = lambda rows: (np.repeat(np.arange(len(rows), dtype=np.uint64), n[rows]) << np.uint64(32)) | shingles[
        np.repeat(at[rows] - (np.cumsum(n[rows]) - n[rows]), n[rows]) + np.arange(n[rows].sum())]
    enough = lambda overlap, a, b: overlap >= SIMILARITY * (n[a] + n[b] - overlap)
    reached_group, reached = group[:0], row[:0]
    pairs = [(row[:0], row[:0])]
    while len(group):
        start = np.flatnonzero(np.diff(group, prepend=-1))
        size = np.diff(start, append=len(group))
        place = np.minimum(np.searchsorted(group[start], reached_group), len(start) - 1)
        alive = group[start][place] == reached_group
        reached_group, reached, place = reached_group[alive], reached[alive], place[alive]
        lead, new = row[start], np.ones(len(start), bool)
        lead[place], new[place] = reached, False
        waits = reached != lead[place]
        others = np.ones(len(group), bool)
        others[start[new]] = False
        lead, group, row = np.repeat(lead, size)[others], group[others], row[others]
        similar = enough(np.minimum(shared[row], shared[lead]), row, lead)
        a, b = row[similar], lead[similar]
        common = np.intersect1d(runs(a), runs(b), assume_unique=True)
        similar[similar] = enough(np.bincount((common >> np.uint64(32)).astype(np.int64), minlength=len(a)), a, b)
        pairs.append((row[similar], lead[similar]))
        reached_group, reached = np.append(reached_group[waits], group[similar]), np.append(reached[waits], row[similar])
        group, row = group[~similar], row[~similar]
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _matched(parts: int):
    """The paragraphs of a part that have an equal or, among those with the same MinHash, a similar one. ``like`` is
    the content of one that is similar."""
    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)
        band = table.column("part")[0].as_py() // parts
        heads, n, shingles = read("heads", np.int64).reshape(-1, 3), read("lengths", np.int32).astype(np.int64), read("shingles", np.uint32)
        at = np.cumsum(n) - n
        content = _contents(shingles, at, n)
        rows, like = np.arange(len(n)), content
        if band < BANDS:
            _, first, same, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            key = _minima(shingles, at, band)
            _, group, size = np.unique(key[first], return_inverse=True, return_counts=True)
            several = first[size[group] > 1]
            of_several = np.repeat(at[several] - (np.cumsum(n[several]) - n[several]), n[several]) + np.arange(n[several].sum())
            a, b = _links(key[several], n[several], shingles[of_several])
            a, b, equal = several[a], several[b], np.flatnonzero(copies[same] > 1)
            rows, like = np.concatenate([equal, a, b]), np.concatenate([content[equal], content[b], content[b]])
        return pa.table({
            "unnamed": heads[rows, 1] >> 62 > 0, "doc_id": heads[rows, 0], "text_key": heads[rows, 2], "at": heads[rows, 1] >> 24 & (1 << 38) - 1, "words": heads[rows, 1] & (1 << 24) - 1, "content": content[rows],
            "like": like})
    return run


def _passages(docs: DataFrame) -> DataFrame:
    """What ``shared_passages`` returns, with the columns of _DOCUMENT for doc_id."""
    docs = docs.select(*[c.alias(name) for c, name in zip(_document(), _DOCUMENT)], F.col("text").cast("string").alias("text"))
    parts = parts_for(docs, "text", PART_BYTES)
    found = saved(docs.mapInArrow(_posted(parts), "part int, heads binary, lengths binary, shingles binary")
                  .groupBy("part").applyInArrow(_matched(parts), "unnamed boolean, doc_id long, text_key long, at long, words long, content long, like long"), "paragraphs")
    groups = components(found.select("content", "like").where("content != like"), "content", "like")
    copies = saved(found.groupBy(*_DOCUMENT, "at", "content").agg(F.max("words").alias("words"))
                   .join(groups, F.col("content") == F.col("node"), "left")
                   .select(*_DOCUMENT, "at", "words", F.coalesce("component", "content").alias("group")), "copies")
    firsts = (copies.groupBy("group").agg(F.min(F.struct(*_DOCUMENT, "at")).alias("kept"), F.max(F.struct(*_DOCUMENT)).alias("last"))
              .where(F.struct(*[f"kept.{c}" for c in _DOCUMENT]) != F.col("last")).select((-F.col("group")).alias("key"), "kept"))
    gone = copies.join(firsts, -F.col("group") == F.col("key")).where(F.struct(*_DOCUMENT, "at") != F.col("kept"))
    in_order = Window.partitionBy(*_DOCUMENT).orderBy("at")
    begins = F.coalesce(F.lag(F.col("at") + F.col("words")).over(in_order) != F.col("at"), F.lit(True))
    return (gone.withColumn("begins", begins.cast("int")).withColumn("passage", F.sum("begins").over(in_order))
            .groupBy(*_DOCUMENT, "passage").agg(F.min("at").alias("start_word"), F.sum("words").alias("n_words"),
                                                F.min(F.when(~F.col("kept.unnamed"), F.col("kept.doc_id"))).alias("kept_doc_id"))
            .where(F.col("n_words") >= PASSAGE_WORDS).drop("passage"))


def shared_passages(docs: DataFrame) -> DataFrame:
    """doc_id, start_word, n_words and kept_doc_id for each passage of ``docs`` (doc_id, text) that another document
    holds as well and that can go.

    Of a paragraph's similar copies the first one, by doc_id and position, stays; kept_doc_id is the smallest doc_id
    where a part of the passage stays. Copies within a single document stay. Positions count words from 0. Texts that
    are null or empty hold no passages. Rows that repeat a doc_id and its text count as one document, different texts
    with one doc_id as several. Documents without a doc_id come after all others.
    """
    return _passages(docs).select(F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"), "start_word", "n_words", "kept_doc_id")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        out = []
        for i, spans in enumerate(rows.column("_spans").to_pylist()):
            at, kept = int(texts.offsets[i]), []
            for s in sorted(spans or [], key=lambda s: s["start_word"]):
                a = int(texts.first[i]) + s["start_word"]
                b = min(a + s["n_words"], int(texts.first[i + 1]))
                if a < b:
                    kept.append(texts.data[at:texts.start[a]].tobytes())
                    at = int(texts.start[b]) if b < texts.first[i + 1] else int(texts.end[b - 1])
            out.append(b"".join([*kept, texts.data[at:texts.offsets[i + 1]].tobytes()]).decode())
        columns = {c: rows.column(c) for c in rows.schema.names if c != "_spans"}
        yield pa.record_batch(columns | {"text": pa.array(out, pa.string())})


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each shared passage left in one document only. Texts without one stay as they are."""
    spans = (_passages(docs).groupBy(*[F.col(c).alias(f"_{c}") for c in _DOCUMENT])
             .agg(F.collect_list(F.struct("start_word", "n_words")).alias("_spans")))
    same = [c == F.col(f"_{name}") for c, name in zip(_document(), _DOCUMENT)]
    rows = docs.join(spans, same, "left").drop(*[f"_{c}" for c in _DOCUMENT])
    return rows.where("_spans is null").drop("_spans").unionByName(rows.where("_spans is not null").mapInArrow(_cut, docs.schema))
