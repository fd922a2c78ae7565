"""Ranked search, whitening and archives against plain versions, on small tables made up for the tests."""

import base64
import collections
import glob
import gzip
import hashlib
import math
import random
import re

import numpy as np
import pytest

from eavflow.llm import search, warc, whitening
from eavflow.session import new_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def ranked(docs, items, most):
    terms = lambda t: [x.translate(LOWER) for x in TERM.findall(t or "")]
    bags = [(i, collections.Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(bags), sum(sum(b.values()) for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for i, bag in bags:
            damping = 12 * (75 + 25 * sum(bag.values()) * n // total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + damping))
                        for t in terms(text) if bag[t])
            found += [(-score, i is None, i or 0, i)] if score else []
        out += [(item, k + 1, x[3], -x[0]) for k, x in enumerate(sorted(found)[:most])]
    return out


def test_search_equals_scoring_everything(spark):
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(["The", "é1", "x_y", "Ab-c"] + [f"w{r.randrange(300)}"] * 9) for _ in range(n))
    docs = [(i, prose(r.choice([1, 5, 60, 900]))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(40)] + [(3, docs[3][1]), (None, prose(30)), (900, None), (901, ""), (902, "--- !"), (903, "the " * 700)]
    items = [(i, prose(12)) for i in range(20)] + [(20, docs[7][1]), (21, None), (22, "nowhere"), (23, "..."), (24, "the the w1"), (24, "the the w1")]
    table = spark.createDataFrame([(t, i, 1) for i, t in docs], "text string, doc_id long, score long").repartition(5)
    got = search.search(table, spark.createDataFrame(items, "item_id long, text string"), 10)
    key = lambda x: (x[0], x[1], x[2] or -1)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(ranked(docs, items, 10), key=key)


def test_search_in_and_for_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_several_passes_find_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a{i % 7} b{i % 5}") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a{i} b{i} c") for i in range(7)], "item_id long, text string")
    whole = sorted(search.search(docs, items, 4).collect())
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 2)
    assert sorted(search.search(docs, items, 4).collect()) == whole


@pytest.mark.parametrize("size, rank", [(1, 1), (6, 6), (40, 3), (90, 90)])
def test_components_equal_a_full_decomposition(size, rank):
    r = np.random.default_rng(size)
    x = r.standard_normal((500, rank)) @ r.standard_normal((rank, size))
    a = np.cov(x.T, bias=True).reshape(size, size)
    values, vectors = whitening.leading_components(a, 8)
    assert len(values) == min(8, rank)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:len(values)], rtol=1e-10)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * values[0])


def test_components_of_equal_eigenvalues():
    assert np.allclose(whitening.leading_components(np.diag([1., 5, 1, 5, 1, 5, 1, 1]), 5)[0], [5, 5, 5, 1, 1])
    values, vectors = whitening.leading_components(np.eye(30), 8)
    assert np.allclose(values, 1) and np.allclose(vectors.T @ vectors, np.eye(8))


def test_inertia_counts_eigenvalues():
    a = np.random.default_rng(0).standard_normal((25, 25))
    a = a + a.T
    for shift in (-3.0, 0.0, 2.5):
        assert whitening.count_above(*whitening.tridiagonal(a), shift) == (np.linalg.eigvalsh(a) > shift).sum()


def test_whitened_vectors_are_white(spark):
    r = np.random.default_rng(2)
    x = r.integers(-40, 40, (400, 5)) @ r.integers(-40, 40, (5, 12)) / 1024  # on the grid, so rounding adds no directions
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [float("nan")] * 12), (904, [1.0] * 13), (905, [float("inf")] * 12)]
    table = spark.createDataFrame(rows + [rows[0], (None, rows[1][1])] + odd, "vec_id long, embedding array<double>")
    got = whitening.whiten(table.repartition(7), shift=100_000).collect()
    whole = np.floor(np.array([v for _, v in rows] + [rows[0][1], rows[1][1]]) * 1024).astype(int) + 100_000
    deviation = ((whole * len(whole) - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 402 * 5 and {r.n for r in got} == {402}
    assert {(r.vec_id, r.deviation) for r in got} == set(zip([*range(400), 0, None], deviation.tolist()))
    white = np.zeros((400, 5))
    for r in got:
        if r.vec_id is not None:
            white[r.vec_id, r.component - 1] = r.whitened
    white = np.concatenate([white, white[:2]])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-4) and max(r.identity_error for r in got) < 1e-4
    share = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose([next(r.explained for r in got if r.component == k) for k in range(1, 6)], (share / share.sum())[:5])


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(table).count() == 0 and whitening.whiten(table.limit(0)).count() == 0


def test_archived_pages_read_back(spark):
    texts = ["<p>é</p>\r\n\r\n", "", None, "WARC/1.0\r\nContent-Length: 5\r\n\r\n", "x" * 70_000, "<p>é</p>\r\n\r\n", "<p>\0</p>", "x" * 70_000]
    pages = [(i, f"http://a.example/{i} \r\n", t) for i, t in enumerate(texts)] + [(None, None, "no id"), (7, "http://again", texts[7])]
    got = warc.archived(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    last = {}
    for i, _, t in pages:
        last[t or ""] = max(-1 if i is None else i, last.get(t or "", -1))
    want = []
    for i, _, t in pages:
        data, of = (t or "").encode(), last[t or ""]
        revisit = of >= 0 and of != i
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", of if revisit else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_small_payloads_stay_whole_and_no_pages_give_no_records(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    assert {r.page_id: r.refers_to for r in warc.archived(pages, least_bytes=3).collect()} == {1: None, 2: None, 3: 4, 4: None}
    assert warc.archived(pages.limit(0)).count() == 0


def test_foreign_archives_become_one_member_a_record(spark, tmp_path):
    """Archives of any bytes, also a record of over 16 MB, in one gzip stream each."""
    r = random.Random(1)
    payloads = [bytes(r.randrange(256) for _ in range(n)) for n in (0, 1, 5000)] + [b"WARC/1.1\r\n\r\nWARC/1.", b"\0" * (17 << 20), r.randbytes(9000)]
    record = lambda k, p: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (k, len(p), p)
    for name, some in (("a b.warc.gz", payloads), ("c.warc.gz", payloads[::-1]), ("none.warc.gz", [])):
        (tmp_path / name).write_bytes(gzip.compress(b"".join(record(k, p) for k, p in enumerate(some))))
    folder = new_folder(spark, "normalised")
    warc.normalise(spark, str(tmp_path), folder, file_bytes=8000)
    index = warc.read_index(spark, folder)
    rows = index.collect()
    assert len(rows) == 12 and {r.part for r in rows} > {0}
    for archive, some in (("a*", payloads), ("c*", payloads[::-1])):
        files = sorted(glob.glob(f"{folder}/kind=records/*={archive}/*/part-*"), key=lambda f: int(re.search("part=([0-9]+)", f)[1]))
        whole = b"".join(gzip.open(f).read() for f in files)  # plain gzip tools read the files too
        assert whole == b"".join(record(k, p) for k, p in enumerate(some))
    some = index.where("offset > 0 or part > 0 or archive like 'c%'")
    for n, got in ((12, warc.read_records(spark, folder).collect()), (11, warc.read_records(spark, folder, some).collect())):
        assert len(got) == n and {(r.archive, r.part, r.offset) for r in got} <= {(r.archive, r.part, r.offset) for r in rows}
        for r in got:
            assert bytes(r.payload) == (payloads if r.archive.startswith("a") else payloads[::-1])[int(r.record[7:-1])]


def test_a_cut_archive_is_an_error(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\nContent-Length: 90\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalise(spark, str(tmp_path), new_folder(spark, "normalised"))
