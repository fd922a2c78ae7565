"""URL filter: rules for hosts and paths, and boosted trees on lexical features for all other URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.llm.tables import saved
from eavflow.llm.trees import fitted, scores

#: (host, path, verdict)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: URLs that the trees learn from: those with the smallest hashes.
MOST_LEARNED = 20_000
#: A URL without a rule is blocked from this score on.
BLOCK_FROM = 0.8
FEATURES = ("url_length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters",
            "share_of_suffix")


def parsed(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty for a URL that is null or has no ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def ruled(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null. A rule fits its host and all
    subdomains, where the path starts with its own."""
    out = F.lit(None)
    for h, p, verdict in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p))
        out = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with FEATURES. ``share_of_suffix`` is the host's share of
    all URLs whose host ends in the same two labels: a suffix by itself speaks neither for nor against a URL."""
    text = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    letters = F.split(F.concat("host", "path"), "")
    frequency = lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.greatest(F.size(letters), F.lit(1))
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s - frequency(c) * F.log2(frequency(c)))
    urls = urls.withColumn("_suffix", F.substring_index("host", ".", -2))
    hosts = urls.groupBy("_suffix", "host").agg(F.count("*").alias("n"))
    of_suffix = hosts.groupBy("_suffix").agg(F.sum("n").alias("total"))
    known = hosts.join(of_suffix, "_suffix").select(F.col("host").alias("_of"), (F.col("n") / F.col("total")).alias("share_of_suffix"))
    return urls.join(known, F.col("host") == F.col("_of")).withColumns({
        "url_length": F.length(text), "host_length": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "labels": F.regexp_count("host", F.lit(r"\.")), "digit_ratio": F.regexp_count(text, F.lit(r"\d")) / length,
        "hyphens": F.regexp_count("host", F.lit("-")), "entropy": entropy,
        "parameters": F.regexp_count(text, F.lit("[?&][^=&#]+="))}).drop("_suffix", "_of")


def judged(pages: DataFrame, labelled: DataFrame | None = None, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, ``rule`` (or null), ``verdict`` (allow or block) and ``score`` for every row of
    ``pages`` (page_id, url).

    The longest rule decides; for other URLs boosted trees do, which block from a score of BLOCK_FROM on. They
    learn from ``labelled`` (url, label: 1 for block); without it, from the URLs that the rules decide, of which
    the MOST_LEARNED with the smallest hashes count. Without examples of both kinds the trees allow.
    """
    host, path = parsed(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns({"host": host, "path": path})
    urls = saved(_lexical(urls).withColumn("_rule", ruled(F.col("host"), F.col("path"), rules)), "urls")
    if labelled is None:
        examples = urls.where("_rule is not null").withColumn("label", (F.col("_rule.verdict") == "block").cast("int"))
    else:
        examples = urls.join(labelled.select(F.col("url").alias("_url"), "label"), F.col("url") == F.col("_url"))
    examples = saved(examples.orderBy(F.xxhash64("url"), "page_id").limit(MOST_LEARNED), "examples")
    verdict = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    return scores(fitted(examples, FEATURES), urls).select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", verdict).alias("verdict"), "score")
