"""Groups of near-duplicate documents: an exact Jaccard join on word n-grams, cut vertically.

All distinct n-grams have one global order, from the rarest to the most frequent, which is cut into
fragments. Documents whose n-grams overlap are found, and their overlap is counted, fragment by
fragment; the sum of a pair's partial overlaps decides.

1. Every document becomes its set of n-grams. Equal sets go on as one.
2. A task for each part of the order counts how many sets hold each n-gram. Only n-grams that two sets
   share can add to an overlap, so all others are dropped there. What is left returns to the block of texts
   it came from. A set goes on only if it shares enough of its n-grams to be similar to anything.
3. Two similar sets share one of the first few of their n-grams in the global order. Each set is
   compared with one leader of those that hold such an n-gram too. Only sets that this leaves in
   different components, and whose overlaps with the leader allow it, are compared with each other. A large group of copies thus
   takes about as many comparisons as it has members, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.llm.components import components
from eavflow.llm.tables import document_key, parts_for, saved
from eavflow.llm.words import Texts, blocks, mix, shingle_sets

WORDS = 5
PERCENT = 75
PART_BYTES = 12 << 20
#: An n-gram that makes up more than one in so many occurrences is counted apart from the others.
FREQUENT = 100_000
#: Fragments in which the overlap of a pair is counted.
FRAGMENTS = 8
_ALWAYS = np.iinfo(np.int32).max


def _sets(texts: Texts, words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram sets of the texts, and an id for each: a hash of the set, 0 for an empty one."""
    sets = list(shingle_sets(texts, words))
    with np.errstate(over="ignore"):
        ids = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] >> np.uint64(2)) + 1 if len(s) else 0
               for s in sets]
    return sets, np.array(ids, np.int64)


def _profiles(words: int):
    """Each document's set size and set id; beside the first of a block, the block's frequent n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in blocks(batches):
            sets, ids = _sets(texts, words)
            once = [sets[i] for i in np.unique(ids, return_index=True)[1]]
            grams, n = np.unique(np.concatenate(once), return_counts=True)
            often = (n > 1) & (n * 2 * FREQUENT >= n.sum())
            lists = [[]] * len(ids)
            counts = list(lists)
            lists[0], counts[0] = grams[often].view(np.int64), n[often]
            yield pa.record_batch({
                "doc_id": rows.column("doc_id"), "key": rows.column("key"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array(ids, pa.int64(), mask=ids == 0),
                "grams": pa.array(lists, pa.list_(pa.int64())), "counts": pa.array(counts, pa.list_(pa.int64()))})
    return run


def _frequent(profiles: DataFrame) -> np.ndarray:
    """The n-grams that make up more than one in FREQUENT occurrences; at most 2 * FREQUENT come back.

    Such an n-gram is as frequent in at least one block, and the blocks that leave it out hold less
    than half of its least share.
    """
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    rows = (profiles.select(F.explode(F.arrays_zip("grams", "counts")).alias("x"))
            .groupBy("x.grams").agg(F.sum("x.counts").alias("n"))
            .where(F.col("n") * 2 * FREQUENT >= F.lit(total)).select("grams").toArrow())
    return np.sort(rows.column(0).to_numpy()).view(np.uint64) if rows.num_rows else np.zeros(0, np.uint64)


def _fragments(words: int, parts: int, frequent: np.ndarray):
    """Cuts every set into its fragments. N-grams are dealt to them by hash; the frequent ones, last in
    the global order, make fragments of their own that hold only some of the sets each."""
    frequent = np.sort(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches):
            sets, ids = _sets(texts, words)
            kept = [i for i in np.unique(ids, return_index=True)[1] if ids[i]]
            if not kept:
                continue
            sizes = np.array([len(sets[i]) for i in kept])
            grams, owner = np.concatenate([sets[i] for i in kept]), np.repeat(np.arange(len(kept)), sizes)
            part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            if len(frequent):
                often = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
                part[often] = parts + ids[kept][owner[often]] % parts
            order = np.argsort(part, kind="stable")
            part, grams, owner = part[order], grams[order], owner[order]
            runs = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
            lengths = np.diff(runs, append=len(part)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(part[runs], prepend=-1))
            heads = np.stack([ids[kept][owner[runs]], sizes[owner[runs]]], axis=1)
            to = [*cuts[1:], len(runs)]
            at = [*runs, len(part)]
            with np.errstate(over="ignore"):
                block = int(mix(mix(ids[kept].view(np.uint64)).sum(keepdims=True))[0] >> np.uint64(1))
            yield pa.record_batch({
                "block": pa.array(np.full(len(cuts), block)), "part": pa.array(part[runs][cuts], pa.int32()),
                "heads": pa.array([heads[a:b].tobytes() for a, b in zip(cuts, to)], pa.binary()),
                "lengths": pa.array([lengths[a:b].tobytes() for a, b in zip(cuts, to)], pa.binary()),
                "grams": pa.array([grams[at[a]:at[b]].tobytes() for a, b in zip(cuts, to)], pa.binary())})
    return run


_PACKED = "block long, part int, heads binary, lengths binary, grams binary"


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(name)), kind)


def _shared(parts: int):
    """One part of all sets: the n-grams that at least two sets hold, with the number of sets. A row for each block
    that asked, so there are never more than came in. Of equal sets in several blocks, one block's stays."""
    def run(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        heads, lengths, grams = _unpacked(table, "heads", np.int64).reshape(-1, 2), _unpacked(table, "lengths", np.int32), _unpacked(table, "grams", np.uint64)
        block = np.repeat(table.column("block").to_numpy(), [len(x.as_py()) // 16 for x in table.column("heads")])
        by_set = np.lexsort((block, heads[:, 0]))  # from here on, heads are in the order of their sets
        of = np.empty(len(heads), np.int64)
        of[by_set] = np.arange(len(heads))
        row, heads, block = np.repeat(of, lengths), heads[by_set], block[by_set]
        order = np.lexsort((row, grams))
        grams, row = grams[order], row[order]
        first = np.ones(len(grams), bool)
        first[1:] = (np.diff(grams) != 0) | (np.diff(heads[row, 0]) != 0)
        grams, row = grams[first], row[first]
        start = np.flatnonzero(np.diff(grams, prepend=~grams[:1]) != 0)
        sets = np.repeat(np.diff(start, append=len(grams)), np.diff(start, append=len(grams)))
        if part >= parts:
            sets = np.full(len(grams), _ALWAYS)
        grams, row, sets = grams[sets > 1], row[sets > 1], sets[sets > 1].astype(np.int32)
        order = np.lexsort((row, block[row]))
        grams, row, sets = grams[order], row[order], sets[order]
        runs = np.flatnonzero(np.diff(row, prepend=-1))
        lengths = np.diff(runs, append=len(row)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(block[row[runs]], prepend=-1))
        to, at = [*cuts[1:], len(runs)], [*runs, len(row)]
        packed = lambda x, a, b: pa.array([x[i:j].tobytes() for i, j in zip(a, b)], pa.binary())
        starts, ends = [at[i] for i in cuts], [at[i] for i in to]
        return pa.table({
            "block": pa.array(block[row[runs[cuts]]], pa.int64()), "part": pa.array(np.full(len(cuts), part), pa.int32()),
            "heads": packed(heads[row[runs]], cuts, to), "lengths": packed(lengths, cuts, to),
            "grams": packed(grams, starts, ends), "sets": packed(sets, starts, ends)})
    return run


def _returned(parts: int, percent: int):
    """The sets of one block that share enough of their n-grams to be similar to anything: ``first``, those by which similar
    sets find each other, from the rarest on, and ``cut``, all shared ones by fragment, however many parts they were counted in."""
    def run(table: pa.Table) -> pa.Table:
        heads, lengths = _unpacked(table, "heads", np.int64).reshape(-1, 2), _unpacked(table, "lengths", np.int32)
        grams, sets = _unpacked(table, "grams", np.int64), _unpacked(table, "sets", np.int32)
        part = np.repeat(table.column("part").to_numpy(), [len(x.as_py()) // 8 for x in table.column("grams")])
        fragment = np.where(part < parts, part.astype(np.int64) * FRAGMENTS // parts, FRAGMENTS)
        head = np.repeat(np.arange(len(heads)), lengths)
        order = np.lexsort((grams, sets, heads[head, 0]))
        ids = heads[head[order], 0]
        start = np.flatnonzero(np.diff(ids, prepend=-1))
        shared, n = np.diff(start, append=len(ids)), heads[head[order[start]], 1]
        enough = shared * 100 >= n * percent
        order = order[np.repeat(enough, shared)]
        ids, shared, n = ids[start[enough]], shared[enough], n[enough]
        few = shared + 1 + -n * percent // 100
        owner = np.repeat(np.arange(len(ids)), shared)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(shared) - shared, shared)
        by_fragment = np.lexsort((fragment[order], owner))
        kind, of = fragment[order][by_fragment], owner[by_fragment]
        runs = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
        offsets = lambda x: pa.array(np.concatenate([[0], np.cumsum(x)]), pa.int32())
        cut = pa.StructArray.from_arrays([
            pa.array(kind[runs], pa.int32()), pa.ListArray.from_arrays(pa.array([*runs, len(of)], pa.int32()), pa.array(grams[order][by_fragment]))],
            ["fragment", "grams"])
        return pa.table({
            "set_id": pa.array(ids, pa.int64()), "n": pa.array(n, pa.int64()), "shared": pa.array(shared, pa.int64()),
            "first": pa.ListArray.from_arrays(offsets(few), pa.array(grams[order][place < few[owner]])),
            "cut": pa.ListArray.from_arrays(offsets(np.bincount(of[runs], minlength=len(ids))), cut)})
    return run


def _similar(overlap: Column, n: Column, m: Column, percent: int) -> Column:
    return overlap * 100 >= (n + m - overlap) * percent


def _overlaps(pairs: DataFrame, fragments: DataFrame, beside: bool = False) -> DataFrame:
    """The pairs ``a``, ``b`` with their sizes ``n``, ``m`` and ``overlap``: partial overlaps by fragment, summed by pair.
    With ``beside``, also the n-grams of ``a`` that ``b`` lacks."""
    side = lambda x, n: fragments.select(F.col("set_id").alias(x), F.col("n").alias(n), "fragment", F.col("grams").alias(f"of_{x}"))
    return (pairs.join(side("a", "n"), "a").join(side("b", "m"), ["b", "fragment"], "left" if beside else "inner")
            .select("a", "b", "n", "m", F.size(F.array_intersect("of_a", "of_b")).alias("overlap"),
                    *([F.array_except("of_a", F.coalesce("of_b", F.array().cast("array<long>"))).alias("beside")] if beside else []))
            .groupBy("a", "b", "n").agg(F.max("m").alias("m"), F.sum(F.greatest("overlap", F.lit(0))).alias("overlap"),
                                        *([F.flatten(F.collect_list("beside")).alias("beside")] if beside else [])))


def _led(first: DataFrame, possible: Column) -> DataFrame:
    """``a``, ``b``: each set and the one among the holders of its first n-grams that sets are likeliest to resemble:
    it has many n-grams that others hold, and few of its own."""
    rank = F.col("n") - 2 * F.col("shared")
    leaders = first.groupBy("gram").agg(F.min(F.struct(
        rank.alias("rank"), F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("shared").alias("most"))).alias("lead"))
    return (first.join(leaders.select("gram", "lead.*"), "gram").where((F.col("set_id") != F.col("b")) & possible)
            .groupBy(F.col("set_id").alias("a")).agg(F.min(F.struct("rank", "b"))["b"].alias("b")))


def _classes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``key`` (as ``document_key`` gives it), ``n_shingles`` and ``class`` of every row; the classes are the
    components that links make, null for texts without words."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("key"), F.col("text").cast("string").alias("text"))
    profiles = saved(docs.mapInArrow(
        _profiles(words), "doc_id long, key string, n_shingles long, set_id long, grams array<long>, counts array<long>"), "profiles")
    parts = parts_for(docs, "text", PART_BYTES)
    sets = saved(
        docs.select("text").mapInArrow(_fragments(words, parts, _frequent(profiles)), _PACKED)
        .groupBy("part").applyInArrow(_shared(parts), f"{_PACKED}, sets binary")
        .groupBy("block").applyInArrow(_returned(parts, percent),
                                       "set_id long, n long, shared long, first array<long>, cut array<struct<fragment:int,grams:array<long>>>"), "shared")
    fragments = saved(sets.select("set_id", "n", F.inline("cut")), "fragments")
    first = saved(sets.select("set_id", "n", "shared", F.explode("first").alias("gram")), "first")

    possible = _similar(F.least("shared", "most"), F.col("n"), F.col("m"), percent)
    compared = saved(_overlaps(_led(first, possible), fragments, beside=True), "compared")
    links = compared.where(_similar(F.col("overlap"), F.col("n"), F.col("m"), percent)).select("a", "b")

    found = components(links)
    placed = saved(first.join(found, F.col("set_id") == F.col("node"), "left")
                   .join(compared.select("a", F.col("b").alias("lead"), "overlap"), F.col("set_id") == F.col("a"), "left")
                   .select(*first.columns, F.coalesce("component", "set_id").alias("component"),
                           F.coalesce("lead", "set_id").alias("lead"), F.coalesce("overlap", "shared").alias("of_lead")), "placed")
    mixed = (placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.mode("component").alias("main")).where("low < high").select("gram", "main"))
    apart = placed.join(mixed, "gram").where("component != main").select(
        "gram", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("shared").alias("most"), F.col("component").alias("other"),
        F.col("lead").alias("same_lead"), F.col("of_lead").alias("of_same"))
    # What two sets share of their leader is at most what the one with less of it has. If that is too little,
    # they are similar only if they share an n-gram that the leader lacks, and such n-grams are rare.
    of_both = F.least("of_lead", "of_same")
    within = F.when(F.col("lead") == F.col("same_lead"), of_both).otherwise(F.least("shared", "most"))
    differ = F.col("component") != F.col("other")
    pair = F.greatest("set_id", "b").alias("a"), F.least("set_id", "b").alias("b")
    rest = placed.join(apart, "gram").where(differ & _similar(within, F.col("n"), F.col("m"), percent)).select(*pair)
    added = saved(compared.select("a", "b", "n", F.col("overlap").alias("of_lead"), F.explode("beside").alias("gram"), F.size("beside").alias("more"))
                  .join(found.withColumnRenamed("component", "group"), F.col("a") == F.col("node"), "left")
                  .select(F.col("a").alias("set_id"), F.col("b").alias("lead"), "n", "of_lead", "more", "gram",
                          F.coalesce("group", "a").alias("component")), "added")
    others = (added.join(found.select("node", F.col("component").alias("main")), F.col("lead") == F.col("node"), "left")
              .where(F.col("component") != F.coalesce("main", "lead"))
              .select("gram", "lead", F.col("set_id").alias("b"), F.col("n").alias("m"), F.col("of_lead").alias("of_same"),
                      F.col("more").alias("more_same"), F.col("component").alias("other")))
    rest = rest.union(added.join(others, ["gram", "lead"]).where(differ & _similar(
        of_both + F.least("more", "more_same"), F.col("n"), F.col("m"), percent)).select(*pair)).distinct()
    late = _overlaps(rest, fragments).where(_similar(F.col("overlap"), F.col("n"), F.col("m"), percent)).select("a", "b")
    found = components(links.union(late))

    return saved(profiles.join(found, profiles.set_id == found.node, "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("component", "set_id").alias("class")), "classes")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Two documents link if their n-gram sets have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the smallest doc_id that links lead to. A text shorter than ``words`` is one
    n-gram. A text without words, or null, links with nothing. Repeated rows are documents of their
    own, equal to each other. A null doc_id is never a component's id unless it stands alone.
    """
    grouped = _classes(docs, words, percent)
    smallest = grouped.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest.withColumnRenamed("class", "of"), F.col("class") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id, or without any if none has one.

    Rows that repeat a doc_id and its text count as one document, different texts with one doc_id as several.
    """
    grouped = _classes(docs, words, percent).where("class is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = grouped.groupBy(F.col("class").alias("of")).agg(F.min(order)["key"].alias("kept"))
    gone = grouped.join(kept, F.col("class") == F.col("of")).where("key != kept").select(F.col("key").alias("_gone")).distinct()
    return (docs.withColumn("_key", document_key()).join(gone, F.col("_key") == F.col("_gone"), "left_anti")
            .dropDuplicates(["_key"]).drop("_key"))
