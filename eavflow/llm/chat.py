"""Chat formatting: typed content parts become one training text per conversation, with its loss mask.

Each turn is ``<|role|>`` + content + ``</s>``. A backslash breaks every control string that a text
holds itself and doubles every backslash, so no text can end its turn or start another, and
``unescaped`` gives back the text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings with a meaning in this template or in widespread ones.
CONTROLS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")
END = "</s>"
#: Tokens that one unit of an attachment takes: image patches, seconds of audio, document pages.
TOKENS = {"image": 1, "audio": 25, "document": 600}
PART = "struct<kind: string, text: string, ref: string, units: bigint>"


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROLS:
        text = F.replace(text, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}"))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def text_part(text: Column) -> Column:
    """A message of text alone, as an array of one content part."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("ref"), none.alias("units"))
                   .cast(PART))


def _content(parts: Column) -> Column:
    """Visits the parts in order: a text is escaped, any other kind leaves its placeholder."""
    one = lambda p: F.when(F.coalesce(p["kind"], F.lit("text")) == "text", escaped(F.coalesce(p["text"], F.lit("")))
                           ).otherwise(F.concat(F.lit("<|"), escaped(p["kind"]), F.lit("|>")))
    return F.coalesce(F.array_join(F.transform(parts, one), ""), F.lit(""))


def _attachments(parts: Column) -> Column:
    per_unit = F.create_map(*[F.lit(x) for kv in TOKENS.items() for x in kv])
    others = F.filter(parts, lambda p: p["kind"] != "text")
    return F.coalesce(F.transform(others, lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(F.try_element_at(per_unit, p["kind"]), F.lit(1))).alias("tokens"))),
        F.array().cast("array<struct<kind: string, ref: string, tokens: bigint>>"))


def formatted(messages: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row for each conv_id of ``messages`` (conv_id, turn, role, parts: an array of PART).

    ``formatted`` is the text; ``loss`` lists the spans (start from 1, length, in code points) of the
    content of ``learned`` turns; ``attachments`` lists kind, ref and expanded tokens in the order of
    their placeholders, and ``attachment_tokens`` is their sum. Turns are ordered by turn, null first;
    rows that repeat a turn are ordered by role and content. A null role, text or part list is empty.
    """
    head = F.concat(F.lit("<|"), escaped(F.coalesce("role", F.lit(""))), F.lit("|>"))
    turns = messages.select(
        "conv_id", "turn", "role", head.alias("head"), _content(F.col("parts")).alias("content"),
        _attachments(F.col("parts")).alias("attachments"))
    length = F.length("head") + F.length("content") + len(END)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("at", F.sum(length).over(order) - length)
    rows = F.array_sort(F.collect_list(F.struct(
        "at", F.concat("head", "content", F.lit(END)).alias("piece"), "attachments",
        F.struct((F.col("at") + F.length("head") + 1).cast("int").alias("start"), F.length("content").alias("length")).alias("span"),
        (F.coalesce("role", F.lit("")) == learned).alias("learned"))))
    return placed.groupBy("conv_id").agg(rows.alias("rows")).select(
        "conv_id", F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.transform(F.filter("rows", lambda r: r["learned"]), lambda r: r["span"]).alias("loss"),
        F.flatten("rows.attachments").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda s, a: s + a["tokens"]))


def read_back(texts: DataFrame) -> DataFrame:
    """What ``formatted`` and ``loss`` of the rows of ``texts`` say: number of turns, digests of the turns
    (role, line feed, text, line feed each) and of the learned text, and lengths in code points."""
    pieces = F.filter(F.split("formatted", END, -1), lambda p: p != "")
    marked = lambda p: F.substring(p, F.lit(3), F.length(p))  # a role may begin like the end of its mark
    turn = lambda p: F.concat(unescaped(F.substring_index(marked(p), "|>", 1)), F.lit("\n"),
                              unescaped(F.substring(p, F.instr(marked(p), "|>") + 4, F.length(p))), F.lit("\n"))
    learned = F.array_join(F.transform("loss", lambda s: unescaped(F.substring("formatted", s["start"], s["length"]))), "")
    return texts.select("conv_id", pieces.alias("pieces"), "formatted", learned.alias("learned")).select(
        "conv_id", F.size("pieces").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("pieces", turn), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
