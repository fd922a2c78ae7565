"""Main text of web pages: the article where the markup names it, else what the host's other pages don't repeat.

Navigation, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles go by their
elements, or by whole names among their classes, ids and roles. On pages without an article or main element the markup says too little.
There the token streams of all such pages of a host make one suffix array, cut to the first tokens of each
suffix and grouped across tasks: equal ones belong to a long string that repeats. What such strings cover is
boilerplate if a good share of the host's different texts hold them; the runs of tokens between them are the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import saved
from eavflow.llm.url_filter import parsed

#: Tokens that a repeated string has at least if it covers whole blocks, and anywhere else.
REPEATED_TOKENS = 8
REPEATED_WITHIN = 20
#: Different texts of a host that hold it at least, and their share of all.
REPEATED_TEXTS = 3
REPEATED_SHARE = 0.1

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|iframe|textarea|title)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>|[^<]+|<""", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_DROPPED = set("nav header footer aside form menu dialog button head noscript template svg select math object".split())
_NAME = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|cookies?|consent|notice|popup|modal|newsletter|subscribe"
         r"|comments?|disqus|nav|navigation|navbar|menu|breadcrumbs?|header|footer|masthead|contentinfo|complementary|related|share"
         r"|social|search)")
#: A whole name, made of such words alone: cookie-banner, but neither has-sidebar nor related-work.
_DROPPED_NAME = re.compile(rf"{_NAME}(?:[_-]+{_NAME})*", re.I)
_MAIN = {"article", "main"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
              "sub sup time tt u var wbr".split())
#: Elements whose end tag may be left out: the start tags that end them, unless one of the last elements stands between.
_LISTS = {"ul", "ol", "menu", "table"}
_ENDED = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})} | {
    x: ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}) for x in ("thead", "tbody", "tfoot")}
_IN_HEAD = set("base link meta noscript script style template title".split())


def blocks_of(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside dropped elements, and whether they come from an article or main element.

    An element that holds the article or main element is not dropped, unless another one stands outside all dropped elements:
    then those within are comments or teasers. Elements end where HTML ends them: with their
    own end tag, that of an element around them, or a start tag that they can't hold.
    """
    pieces: list[tuple[str | None, int, bool]] = []  # text, or None between blocks; the dropped element around it; in an article
    around, spared = [0], [True]  # for each dropped element the next one around it, and whether it holds an article
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    n_open: Counter[str] = Counter()

    def close(names: set[str], until: Callable[[str], bool]) -> None:
        """Ends the innermost open element of these names, and all in it."""
        if not any(n_open[x] for x in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                n_open.subtract(x for x, _, _ in stack[i:])
                del stack[i:]
                return
            if until(stack[i][0]):
                return

    mains: list[int] = []
    for token in _TOKEN.finditer(html):
        closing, name, attributes = token[2], token[3], token[4]
        if name is None:
            if token[0][0] != "<" or token[0] == "<":
                if stack[-1][0] == "head" and token[0].strip():
                    close({"head"}, bool)
                pieces.append((unescape(token[0]), *stack[-1][1:]))
            continue
        name = name.lower()
        inline = name in _INLINE
        if closing:
            close({name}, (lambda x: x not in _INLINE) if inline else (lambda x: x in ("td", "th") and name not in ("table", "tr", "tbody", "thead", "tfoot")))
        else:
            if stack[-1][0] == "head" and name not in _IN_HEAD:
                close({"head"}, bool)
            if not inline:
                close({"p"}, lambda x: x not in _INLINE)
            if name in _ENDED:
                names, until = _ENDED[name]
                close(names, until.__contains__)
        _, dropped, main = stack[-1]
        if not inline:
            pieces.append((None, dropped, main))
        elif name == "br":
            pieces.append((" ", dropped, main))
        if closing or name in _VOID or attributes.endswith("/"):
            continue
        if name in _DROPPED or name not in ("html", "body") and any(
                _DROPPED_NAME.fullmatch(x) for names in _NAMES.findall(attributes) for x in names.strip("\"'").split()):
            around.append(dropped)
            spared.append(False)
            dropped = len(around) - 1
        elif name in _MAIN:
            outer = dropped
            while not main and not spared[outer]:
                spared[outer] = True
                outer = around[outer]
            main = True
            mains.append(dropped)
        stack.append((name, dropped, main))
        n_open[name] += 1

    if 0 in mains:
        spared[1:] = [False] * (len(spared) - 1)
    gone = [False]
    for outer, holds in zip(around[1:], spared[1:]):
        gone.append(gone[outer] or not holds)
    everything: list[str] = []
    articles: list[str] = []
    block: list[str] = []
    within = False
    for text, dropped, main in [*pieces, (None, 0, False)]:
        if gone[dropped]:
            continue
        if text is not None:
            block.append(text)
            within = main
            continue
        line = " ".join("".join(block).split())
        block.clear()
        if line:
            everything.append(line)
            if within:
                articles.append(line)
    return (articles, True) if not all(gone[x] for x in mains) else (everything, False)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        read = [blocks_of(h or "") for h in rows.column("html").to_pylist()]
        yield pa.record_batch({
            "page_id": rows.column("page_id"), "url": rows.column("url"), "host": rows.column("host"),
            "text": pa.array(["\n\n".join(b) if known else None for b, known in read], pa.string()),
            "blocks": pa.array([None if known else b for b, known in read], pa.list_(pa.string()))})


def _unique_runs(pages: DataFrame) -> DataFrame:
    """``key`` and ``text`` of the different texts (key, host, blocks) of each host without what the host repeats."""
    tokens = pages.select("key", "host", F.flatten(F.transform("blocks", lambda b, i: F.transform(
        F.split(b, " "), lambda w: F.struct(i.alias("block"), w.alias("word"))))).alias("tokens"))
    starts = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("tokens") - n + 1)), lambda i: F.struct(
        F.lit(n).alias("n"), i.alias("at"), F.xxhash64(F.slice(F.col("tokens.word"), i, n)).alias("start")))
    suffixes = tokens.select("key", "host", F.explode(F.concat(starts(REPEATED_TOKENS), starts(REPEATED_WITHIN))).alias("s")).select("key", "host", "s.*")
    hosts = pages.groupBy(F.col("host").alias("_host")).agg((F.count("*") * REPEATED_SHARE).alias("share"))
    repeated = (suffixes.select("host", "n", "start", "key").distinct().groupBy("host", "n", "start").count()
                .where(F.col("count") >= REPEATED_TEXTS).join(hosts, F.col("host").eqNullSafe(F.col("_host"))).where("count >= share")
                .select("_host", F.col("n").alias("_n"), F.col("start").alias("_start")))
    covered = (suffixes.join(repeated, F.col("host").eqNullSafe(F.col("_host")) & (F.col("n") == F.col("_n")) & (F.col("start") == F.col("_start")))
               .select("key", "n", F.explode(F.sequence("at", F.col("at") + F.col("n") - 1)).alias("at")).groupBy("key", "at").agg(F.max("n").alias("n")))
    words = tokens.select("key", F.posexplode("tokens").alias("i", "t")).select("key", (F.col("i") + 1).alias("at"), "t.*")
    stays = F.when(F.coalesce("n", F.lit(0)) < REPEATED_WITHIN, F.struct("at", "word"))
    kept = (words.join(covered, ["key", "at"], "left").groupBy("key", "block")
            .agg(F.array_join(F.array_sort(F.collect_list(stays))["word"], " ").alias("line"), F.bool_and(F.col("n").isNotNull()).alias("whole"))
            .where("not whole and line != ''"))
    return kept.groupBy("key").agg(F.array_join(F.array_sort(F.collect_list(F.struct("block", "line")))["line"], "\n\n").alias("text"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one blank, and blocks are joined by two
    line feeds. A null or empty page has an empty text. Pages of a host with equal texts count once when
    repeated strings are looked for.
    """
    host, _ = parsed(F.col("url"))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), host.alias("host"), F.col("html").cast("string").alias("html"))
    read = saved(rows.mapInArrow(_read, "page_id long, url string, host string, text string, blocks array<string>"), "pages")
    read = read.withColumn("key", F.xxhash64("host", "blocks"))
    silent = read.where("text is null and size(blocks) > 0")
    runs = _unique_runs(silent.select("key", "host", "blocks").dropDuplicates(["key"])).withColumnRenamed("text", "runs")
    texts = read.where("text is not null or size(blocks) = 0").select("page_id", "url", "text").union(
        silent.join(runs, "key", "left").select("page_id", "url", "runs"))
    return texts.select("page_id", "url", F.coalesce("text", F.lit("")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
