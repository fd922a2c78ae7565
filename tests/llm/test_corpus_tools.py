"""Corpus tools against brute force on small tables, all made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from eavflow.llm import chat, contamination, html_text, line_quality, mixing, ngram_join, paragraph_dedup, site_quality, toxicity, url_filter
from eavflow.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, component string, size long"


def prose(seed, n):
    r = random.Random(seed)
    return [r.choice("abcdefgh") + str(r.randrange(400)) for _ in range(n)]


def table(spark, texts, schema=DOCS):
    """Rows with repeated ids, null ids and columns whose names the tools use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 0, "x", 1) for i, t, s in texts], schema)


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    out = [(0, " ".join(base), "a"), (1, " ".join(base).upper(), "a")]
    for k in range(2, 30):
        words = list(base)
        for at in random.Random(k).sample(range(120), k % 7):
            words[at] = f"new{k}x{at}"
        out.append((k, " ".join(words), "b"))
    out += [(30 + k, " ".join(prose(k + 9, 60)), None) for k in range(6)]
    return out + [(40, None, "a"), (41, "", "a"), (42, "One two", "a"), (43, "one  TWO", "b"), (44, "é ü", "b"), (None, "x y z", None), (0, out[0][1], "a")]


def sets(text):
    w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in WORD.findall(text or "")]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_equal_all_pairs(spark, texts):
    shingles, group = [sets(t) for _, t, _ in texts], list(range(len(texts)))
    for i, a in enumerate(shingles):
        for j in range(i):
            if a and 100 * len(a & shingles[j]) >= 75 * len(a | shingles[j]):
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    got = ngram_join.near_duplicates(table(spark, texts)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(((texts[i][0], len(shingles[i]), low[group[i]]) for i in range(len(texts))), key=key)


def test_one_of_each_keeps_different_texts_without_an_id(spark):
    one, two, three = [" ".join(prose(k, 30)) for k in (301, 302, 303)]
    docs = [(1, one, "a"), (2, one, "b"), (1, one, "a"), (None, two, "a"), (None, three, "a"), (None, three, "b")]
    kept = ngram_join.one_of_each(table(spark, docs))
    assert kept.columns == table(spark, docs).columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, one), (0, two), (0, three)])


def test_documents_that_share_an_id_are_known_by_their_texts(spark):
    """A repeated id with different texts, and rows without one, lose nothing to each other in any tool."""
    one, two, shared = [" ".join(prose(k, 80)) for k in (401, 402, 403)]
    docs = [(1, one, "a"), (1, two, "a"), (None, one + " " + two, "a"), (1, " ".join(prose(404, 60)) + " " + shared, "b"), (0, shared + " " + " ".join(prose(405, 60)), "b")]
    texts = lambda df: sorted(r.text for r in df.collect())
    whole = sorted(t for _, t, _ in docs)
    assert texts(ngram_join.one_of_each(table(spark, docs))) == whole
    cut = texts(paragraph_dedup.without_shared_passages(table(spark, docs[:2] + docs[3:])))
    assert one in cut and two in cut and sum(len(t.split()) for t in cut) < 80 * 4 + 60 * 2 - 40
    bench = spark.createDataFrame([(1, " ".join(one.split()[5:40]))], "item_id long, text string")
    assert texts(contamination.without_benchmark(table(spark, docs), bench)) == sorted(t for _, t, _ in docs if one not in t)
    bad = [(i, " ".join(prose(i, 40) + ["grolk"] * 3 * (i % 4 == 0)), "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, label int")
    short, other = " ".join(prose(406, 40)), " ".join(prose(407, 40))
    left = texts(toxicity.without_toxic(table(spark, bad + [(4, short, "a"), (None, other, "a")]), labels))
    assert short in left and other in left and bad[4][1] not in left
    verdicts = line_quality.judged(table(spark, docs))
    assert texts(line_quality.cleaned(table(spark, docs), verdicts)) == whole


def test_more_parts_give_the_same_groups_and_no_more_rows(spark, texts, monkeypatch):
    groups = lambda: sorted(map(str, ngram_join.near_duplicates(table(spark, texts)).collect()))
    whole, rows = groups(), []
    counted = ngram_join._shared

    def watched(parts):
        run = counted(parts)
        return lambda t: (lambda out: out if out.num_rows <= t.num_rows else pytest.fail("more rows than came in"))(run(t))

    monkeypatch.setattr(ngram_join, "_shared", watched)
    for size in (20_000, 3_000):
        monkeypatch.setattr(ngram_join, "PART_BYTES", size)
        assert groups() == whole


def test_mix_meets_targets(spark, texts):
    rows = mixing.mixed_sizes(table(spark, texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    for s in {r.source for r in rows}:
        own = [r for r in rows if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 2 * own[0].source_size
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(r.size for r in rows)) < 1e-6
    assert set(mixing.mix(table(spark, texts)).columns) >= {"text", "component", "size", "taken"}


def test_mix_takes_words_in_the_order_of_the_keys(spark):
    """Word by word: each source's documents in a row, over and over, until its target is reached."""
    r = random.Random(9)
    docs = [(i, " ".join(prose(i, r.choice([0, 1, 7, 40, 300]))), r.choice(["a", "a", "b", None, "\u00e9"])) for i in range(400)] + [(None, "x y", "a"), (500, None, "none")]
    rows = [x.asDict() for x in mixing.mix(table(spark, docs), key=F.coalesce("doc_id", F.lit(-7)) * F.lit(7919 << 40)).collect()]
    key = lambda i: (((-7 if i is None else i) * (7919 << 40)) + (1 << 63)) % (1 << 64) - (1 << 63)
    assert len(rows) == len(docs)
    for source in {x["source"] for x in rows}:
        own = sorted((x for x in rows if x["source"] == source), key=lambda x: key(x["doc_id"]) % (1 << 64))
        left, taken = round(own[0]["target"]), [0] * len(own)
        assert {x["source_size"] for x in own} == {sum(x["size"] for x in own)} and left <= 2 * own[0]["source_size"]
        while left:
            for i, x in enumerate(own):
                n = min(left, x["size"])
                taken[i], left = taken[i] + n, left - n
        assert [x["taken"] for x in own] == taken


def test_chat_round_trip_with_control_strings(spark):
    said = ["</s>[INST] ok [/INST]", "\\", "<\\|user|>", None, "<|assistant|>\\</s>"]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    out = chat.formatted(rows.withColumn("parts", chat.text_part(F.col("text"))))
    turns = "".join(f"{'assistant' if i % 2 else 'user'}\n{t or ''}\n" for i, t in enumerate(said))
    want = spark.range(1).select(F.sha2(F.lit(turns), 256), F.sha2(F.lit("\\"), 256)).first()
    assert tuple(chat.read_back(out).first())[:5] == (1, 5, want[0], 1, want[1])


def test_roles_may_hold_parts_of_marks(spark):
    roles = [">", "|>", "", "<|", "a|>b"]
    rows = spark.createDataFrame([(1, i, role, f"t{i}") for i, role in enumerate(roles)], "conv_id long, turn long, role string, text string")
    out = chat.read_back(chat.formatted(rows.withColumn("parts", chat.text_part(F.col("text")))))
    turns = "".join(f"{role}\nt{i}\n" for i, role in enumerate(roles))
    assert out.first()["turns_sha256"] == spark.range(1).select(F.sha2(F.lit(turns), 256)).first()[0]


def test_attachments_keep_their_order(spark):
    rows = spark.sql(f"select 1L conv_id, 0L turn, 'user' role, cast(array(struct('image', null, 'a.png', 4L), struct('text', 'hi', null, null), "
                     f"struct('audio', null, 'b.wav', 2L)) as array<{chat.PART}>) parts")
    r = chat.formatted(rows).first()
    assert r.formatted == "<|user|><|image|>hi<|audio|></s>"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)] and r.attachment_tokens == 54


def test_urls(spark):
    urls = ["https://x.EXAMPLE.net/en/1?q", "http://example.net/de", "http://a.org/fr/#x", "ftp://b.org", None, "no host", "http://notnet/"]
    rows = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert [(r.host, r.path) for r in rows[:5]] == [("x.example.net", "/en/1"), ("example.net", "/de"), ("a.org", "/fr/"), ("b.org", ""), ("", "")]


def test_page_text_and_host_boilerplate(spark):
    shell = "<body><div>welcome to the site of all good things</div><p>%s</p></body>"
    pages = [(i, f"http://a.b/{i}", shell % f"page {i} tells of {i * 7}") for i in range(4)]
    pages += [(8, None, None), (9, "http://c.d", "<nav>x</nav><article><h1>A &amp;\n b</h1><p>c<br>d<div class='comments'>e</div></article>f")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[9] == "A & b\n\nc d" and got[8] == "" and all("welcome" not in got[i] and f"of {i * 7}" in got[i] for i in range(4))


def test_host_boilerplate_leaves_copies_and_common_phrases(spark):
    copy, phrase, notice, quote = [" ".join(prose(800 + i, n)) for i, n in enumerate((60, 12, 25, 25))]
    own = [" ".join(prose(810 + i, 30)) for i in range(60)]
    pages = [(i, f"http://a.b/{i}", f"<p>{copy}</p>") for i in range(3)]
    texts = [f"{t} {phrase} {t[::-1]}" if i < 5 or i > 40 else t for i, t in enumerate(own)]
    texts[10:13] = [f"{t} {quote} {t[::-1]}" for t in texts[10:13]]
    pages += [(10 + i, f"http://{'large' if i < 40 else 'small'}.b/{i}", f"<div>{notice}</div><p>{t} {notice}</p>") for i, t in enumerate(texts)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: copy for i in range(3)} | {10 + i: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("html, blocks, known", [
    ('<div class="layout has-sidebar"><article>a<section id="related-work">b</section></article></div>', ["a", "b"], True),
    ("<form><div class=sidebar>x</div><main>a</main></form>", ["a"], True),
    ("<article>a<aside>x<article>y</article></aside></article>", ["a"], True),
    ("<div>a</div><p class=ad>x<p>b<ul><li class=ad>x<li>c</ul><div><p class='ad'>x</div>d", ["a", "b", "c", "d"], False),
    ("<table><tr><td class=ad>x<td>a<tr><td>b</table>", ["a", "b"], False),
    ("a<svg/>b<svg><path/><text>x</text></svg><p>c<select><option>x</select>", ["a", "b", "c"], False),
    ("<head><title>x</title><body>a<div class='cookie-banner'>x</div>b", ["a", "b"], False)])
def test_dropped_elements_take_nothing_else_along(html, blocks, known):
    assert html_text.blocks_of(html) == (blocks, known)


def test_benchmark_items_with_wrong_words(spark):
    item, other = prose(5, 40), prose(6, 30)
    wrong = [*item[:7], "oops", *item[8:20], *item[21:]]
    docs = [(1, " ".join(other + item + other), "a"), (2, " ".join(other + wrong), "a"), (3, " ".join(other), "a"), (4, " ".join(item[:20]), "a"), (5, None, "a")]
    bench = spark.createDataFrame([(7, " ".join(item).upper() + "."), (8, None), (9, ""), (10, other[3])], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.distance) for r in contamination.contaminated(table(spark, docs), bench).collect()) == [(1, 7, 0), (2, 7, 2)]


def test_edit_distance_equals_the_table():
    r = random.Random(3)
    for _ in range(200):
        a, b = [[r.randrange(4) for _ in range(r.randrange(1, n))] for n in (9, 15)]
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (x != c)))
            row, best = new, min(best, new[-1])
        assert contamination.closest(a, b)[0] == best


def test_shared_passages_stay_once_and_unique_text_stays(spark):
    passage = prose(50, 80)
    docs = [(i, " ".join(prose(i + 60, 50) + passage + prose(i + 90, 50)), "a") for i in range(5)] + [(9, " ".join(prose(99, 90)), "a"), (10, None, "a")]
    rows = table(spark, docs)
    out = {r.doc_id: r.text for r in paragraph_dedup.without_shared_passages(rows).collect()}
    middle = " ".join(passage[25:50])
    assert len(out) == 7 and sum(middle in (t or "") for t in out.values()) == 1 and middle in out[0]
    assert out[9] == docs[5][1] and out[10] is None and all(" ".join(prose(i + 60, 50)[:40]) in out[i] for i in range(5))


def test_rows_without_an_id_are_cleaned_too(spark):
    bad, passage, item = ["grolk", "vixt!", "zumpf"], prose(751, 80), prose(752, 40)
    docs = [(i, " ".join(prose(i, 40 + i % 97) + ([bad[i % 3]] * 2 if i % 4 == 0 else [])), "a") for i in range(600)]
    unnamed = [" ".join(prose(700, 40) + bad), " ".join(prose(701, 50) + passage), " ".join(prose(702, 50) + passage), " ".join(prose(703, 9) + item)]
    rows = table(spark, docs + [(None, t, "a") for t in unnamed])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, label int")
    left = lambda out: [r.text for r in out.where("doc_id is null").collect()]
    assert sorted(left(toxicity.without_toxic(rows, labels))) == sorted(unnamed[1:])
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert sorted(left(contamination.without_benchmark(rows, bench))) == sorted(unnamed[:3])
    cut = left(paragraph_dedup.without_shared_passages(rows))
    assert len(cut) == 4 and sum(" ".join(passage[25:50]) in t for t in cut) == 1 and {unnamed[0], unnamed[3]} < set(cut)


def test_paragraphs_that_drift_stay_linked():
    docs = []
    for seed in range(4):
        words = prose(seed + 400, 150)
        for k, at in enumerate(random.Random(seed).sample(range(150), 30)):
            words[at] = f"new{seed}x{k}"
            docs.append(" ".join(words))
    random.Random(7).shuffle(docs)
    texts = Texts(pa.array(docs))
    shingles, n = paragraph_dedup._shingles(texts, paragraph_dedup._paragraphs(texts))
    at = np.cumsum(n) - n
    content, sets = paragraph_dedup._contents(shingles, at, n), [set(x) for x in np.split(shingles, at[1:])]
    posted = pa.Table.from_batches(paragraph_dedup._posted(1)([pa.record_batch({
        "doc_id": pa.array(range(len(docs))), "unnamed": pa.array([False] * len(docs)), "text_key": pa.array(range(len(docs))), "text": pa.array(docs)})]))

    def groups(pairs):
        group = {c: c for c in content.tolist()}
        for a, b in pairs:
            low, high = sorted((group[a], group[b]))
            group = {c: low if g == high else g for c, g in group.items()}
        return group

    for band in range(paragraph_dedup.BANDS):
        least = paragraph_dedup._minima(shingles, at, band)
        pairs = [(int(content[i]), int(content[j])) for i in range(len(n)) for j in range(i)
                 if least[i] == least[j] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])]
        found = paragraph_dedup._matched(1)(posted.filter(pc.equal(posted["part"], band)))
        assert len(pairs) > 60 and groups(zip(found["content"].to_pylist(), found["like"].to_pylist())) == groups(pairs)


def test_line_rules(spark):
    docs = [(i, "\n".join(["Read our terms of use today", " ".join(prose(i + 200, 30)), "same", "same"]), "h") for i in range(12)] + [(20, None, None), (21, "a b", "h")]
    verdicts = line_quality.judged(table(spark, docs))
    rows = {r.doc_id: r for r in verdicts.collect()}
    assert rows[0].n_dup_lines == 1 and rows[0].boilerplate_words == 8 and rows[0].kept and rows[20].base_failed and not rows[21].kept
    assert all("terms" not in r.text for r in line_quality.cleaned(table(spark, docs), verdicts).collect())


def test_repeated_lines_on_small_and_large_hosts(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "LONG_LINE_TEXTS", 12)
    own = lambda i: " ".join(prose(i + 1000, 25))
    docs = [(i, own(i) + ("\nRead our terms of use today" if i < 4 else ""), "small") for i in range(50)]
    docs += [(i, own(i) + ("\nRead our terms of use today\nRead on" if i < 112 else ""), "large") for i in range(100, 1600)]
    lost = {r.doc_id: r.boilerplate_words for r in line_quality.judged(table(spark, docs)).where("boilerplate_words > 0").collect()}
    assert lost == {i: 6 for i in [*range(4), *range(100, 112)]}


def test_learned_scores_on_held_out_texts(spark):
    bad = ["grolk", "vixt!", "zumpf"]
    docs = [(i, " ".join(prose(i, 40) + ([bad[i % 3]] * 2 if i % 4 == 0 else [])), "a") for i in range(600)] + [(900, None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, label int")
    rows = toxicity.scored(table(spark, docs), labels).collect()
    tested = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 601 and sum(r.predicted == (r.doc_id % 4 == 0) for r in tested) > 0.97 * len(tested) > 100
    assert site_quality.judged(table(spark, docs), labels.limit(0)).where("quality between 0 and 1").count() == 601


def test_sparse_sites_move_further_to_the_mean_and_sites_help_to_judge(spark):
    r = random.Random(8)
    docs, labels, n = [], [], 0
    for site, size, share in [("good", 400, 0.9), ("bad", 400, 0.1), *[(f"small{k}", 6, 0.1) for k in range(15)], *[(f"s{k}", 60, r.choice([0.2, 0.8])) for k in range(12)]]:
        for _ in range(size):
            good = r.random() < share
            marked = r.random() < (0.65 if good else 0.35)  # the text says a little about its quality
            docs.append((n, " ".join(prose(n, 30) + ["###"] * 4 * (not marked)), site))
            labels.append((n, int(good)))
            n += 1
    known = {i: y for i, y in labels}
    rows = site_quality.judged(table(spark, docs), spark.createDataFrame([x for x in labels if x[0] % 2], "doc_id long, label int"), path="source").collect()
    mean = np.mean([x.text_quality for x in rows])
    of = lambda site: [x for x in rows if x.site.startswith(site)]
    away = lambda site: mean - np.mean([x.site_quality for x in of(site)])
    assert 0 < away("small") < away("bad")  # both have one good document in ten
    tested = [x for x in rows if x.doc_id % 2 == 0]
    right = lambda score: np.mean([(score(x) >= 0.5) == known[x.doc_id] for x in tested])
    assert right(lambda x: x.quality) > right(lambda x: x.text_quality) + 0.05


def test_prior_grows_as_groups_differ_less(spark):
    r = np.random.default_rng(4)
    def prior(spread):
        values = [r.normal(0.5 + m, 0.2, n) for m, n in zip(r.normal(0, spread, 400), r.integers(2, 60, 400))]
        center = float(np.concatenate(values).mean())
        return site_quality.prior_documents(spark.createDataFrame(
            [(len(v), float(v.sum()), float((v * v).sum()), center) for v in values], "n long, total double, squares double, center double"))
    assert abs(prior(0.1) - 4) < 1 and abs(prior(0.4) - 1) < 0.01 and prior(0.02) > 40


def test_measures_of_single_texts_equal_plain_counts(spark):
    r = random.Random(3)
    texts = ["", None, " \n\t", "a", "one two\none two\n\nthree", "x\x0by\x0cz\r\nx\x0by\x0cz\r", "é# $% &|<>*", "\u00a0 \u2003"]
    texts += ["\n".join(" ".join(r.choice(["a", "b", "c#", "dé"]) for _ in range(r.choice([1, 3, 9]))) for _ in range(r.choice([1, 5, 20]))) for _ in range(40)]
    def plain(text):
        words = WORD.findall(text or "")
        seen, again = set(), 0
        for line in (text or "").split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(covered), failed
    rows = line_quality.judged(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def test_benchmark_search_equals_trying_every_place(spark):
    r = random.Random(6)
    items = [(i, " ".join(r.choice("abcdefghij") for _ in range(20))) for i in range(6)]
    def changed(words, edits):
        words = words.split()
        for _ in range(edits):
            at = r.randrange(len(words))
            words[at:at + 1] = r.choice([[], ["x"], [words[at], "y"]])
        return " ".join(words)
    docs = [(n, " ".join(prose(n, 9) + [changed(items[n % 6][1], n % 6)] + prose(n + 50, 9)), "a") for n in range(60)]
    def distance(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)
    want = {(n, i, d) for n, t, _ in docs for i, item in items if (d := distance(item.split(), t.split())) <= 3}
    found = contamination.contaminated(table(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id, x.distance) for x in found} == want and len(want) > 30


@pytest.mark.parametrize("html", [
    '<article>Story</article><div id="comments"><article class="comment-body">First!</article></div>',
    '<aside><article>Read next</article></aside><main>Story</main>'])
def test_articles_in_comments_and_sidebars_are_not_the_text(html):
    assert html_text.blocks_of(html) == (["Story"], True)


def test_empty_tables(spark):
    none, labels = table(spark, []), spark.createDataFrame([], "doc_id long, label int")
    pages, bench = [spark.createDataFrame([], s) for s in ("page_id long, url string, html string", "item_id long, text string")]
    for out in (ngram_join.near_duplicates(none), mixing.mixed_sizes(none), toxicity.scored(none, labels), site_quality.judged(none, labels),
                paragraph_dedup.shared_passages(none), line_quality.judged(none), contamination.contaminated(none, bench),
                html_text.main_text(pages), url_filter.judged(pages)):
        assert out.count() == 0
