"""Wide-to-long reshaping: render measure cells as text and unpivot them into facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavflow.functions.render import render_cell
from eavflow.spec import WideSource


def any_present(df: DataFrame, measures: list[str]) -> Column:
    """True when at least one measure is not NULL. NaN and the empty string are present
    (unlike ``dropna``, which treats NaN as missing)."""
    if not measures:
        raise ValueError("no measure columns to test")
    return reduce(or_, [F.col(f"`{m}`").isNotNull() for m in measures])


def unpivot_cells(df: DataFrame, source: WideSource, measures: list[str] | None = None) -> DataFrame:
    """(entity, date, name, value): one row per non-NULL measure cell, value rendered as text.

    Cells are cast to text before the unpivot so mixed measure types never widen; the unpivot
    plans as a single Expand inside generated code. Keys pass through unchanged, NULLs included.
    """
    cols = measures if measures is not None else source.load_measures(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    ent, day = source.keys
    rendered = df.select(ent, day, *[render_cell(f"`{c}`", types[c], c).alias(c) for c in cols])
    return (rendered.unpivot([ent, day], cols, "name", "value")
                    .where(F.col("value").isNotNull()))


def to_facts(df: DataFrame, source: WideSource, lookup: dict[str, int],
             measures: list[str] | None = None) -> DataFrame:
    """Long facts (instrument_id, attribute_id, trade_date, value) of the source's load measures.

    ``lookup`` maps a column name to the id facts use for it. A non-NULL cell of an unregistered
    measure fails the job rather than being dropped.
    """
    cols = measures if measures is not None else source.load_measures(df)
    ent, day = source.keys
    cells = unpivot_cells(df, source, cols)
    known = {c: lookup[c] for c in cols if c in lookup}
    if known:
        pairs = [x for c, i in known.items() for x in (F.lit(c), F.lit(i).cast("bigint"))]
        attr = F.element_at(F.create_map(*pairs), F.col("name"))
    else:
        attr = F.lit(None).cast("bigint")
    missing = [c for c in cols if c not in lookup]
    if missing:
        attr = F.when(F.col("name").isin(missing),
                      F.raise_error(F.concat(F.lit(f"measure of {source.name} not in the registry: "),
                                             F.col("name")))).otherwise(attr).cast("bigint")
    return cells.select(F.col(ent).alias("instrument_id"), attr.alias("attribute_id"),
                        F.col(day).alias("trade_date"), "value")


def cell_arrays(df: DataFrame, source: WideSource, lookup: dict[str, int],
                measures: list[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(instrument_id, trade_date, cells): each row's load measures as an array of
    (attribute_id, value) structs, values rendered, NULL cells kept as NULL values. Columns named in ``keep`` stay.

    Rows of sources with different columns share this shape, so several sources can be unioned
    and filtered together before their cells are exploded. A non-NULL cell of an unregistered
    measure fails the job.
    """
    cols = measures if measures is not None else source.load_measures(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    ent, day = source.keys

    def attr(c: str):
        if c in lookup:
            return F.lit(lookup[c]).cast("bigint")
        return F.when(F.col(f"`{c}`").isNotNull(),
                      F.raise_error(F.lit(f"measure of {source.name} not in the registry: {c}"))
                      ).cast("bigint")

    cells = F.array(*[F.struct(attr(c).alias("attribute_id"), render_cell(f"`{c}`", types[c], c).alias("value"))
                      for c in cols])
    return df.select(F.col(ent).alias("instrument_id"), F.col(day).alias("trade_date"), cells.alias("cells"), *keep)


def facts_by_day(df: DataFrame, source: WideSource, lookup: dict[str, int]) -> DataFrame:
    """The facts of ``to_facts``, dealt out by instrument and day.

    The wide rows are shuffled before their cells become facts, which takes a fraction of the bytes. What is then
    grouped by these two columns and others, also together with facts from ``deal_by_day``, needs no further shuffle.
    """
    return explode_cells(cell_arrays(df.repartition(*source.keys), source, lookup))


def deal_by_day(fact: DataFrame) -> DataFrame:
    """``fact`` dealt out by instrument and day, so that groups within a day need no further shuffle."""
    return fact.repartition("instrument_id", "trade_date")


def explode_cells(df: DataFrame) -> DataFrame:
    """Facts (instrument_id, attribute_id, trade_date, value) of ``cell_arrays`` rows, one per
    non-NULL cell."""
    return (df.select("instrument_id", "trade_date", F.inline("cells"))
              .where(F.col("value").isNotNull())
              .select("instrument_id", "attribute_id", "trade_date", "value"))
