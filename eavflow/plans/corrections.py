"""Jobs that correct a target after the fact, and what a reload would lose or has changed.

Like the jobs they build on, each commits once and can run again after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavflow.operators.registry import lookup_dict
from eavflow.operators.reshape import to_facts
from eavflow.plans.jobs import (FACT_COLUMNS, active_set, append_judged, facts_in_period, new_attribute_rows, reload_period,
                                reloaded_facts, resume_loads, stock_rows, sync_attributes, without_fact)
from eavflow.plans.target import FACT, REGISTRY, Migration
from eavflow.sources.lake import month_of
from eavflow.spec import Period, WideSource

CHANGES = "fact_changes"


def facts_lost_by_reload(m: Migration, period: Period) -> DataFrame:
    """The facts that ``reload_period`` would delete without writing any for their instrument, attribute and day,
    such as those of measures the sources no longer have. Changes no table; the registry is synced in the plan only."""
    registry = m.registry.unionByName(new_attribute_rows(m))
    lookup = lookup_dict(registry, *(df for _, df in m.sources()))
    active = active_set(m, period)
    deleted = facts_in_period(m, period).join(active.ids, F.col("instrument_id") == F.col("__active"), "left_semi")
    return without_fact(deleted, reloaded_facts(m, period, lookup))


def merge_renamed_attribute(m: Migration, old: str, new: str) -> int:
    """After a source column was renamed from ``old`` to ``new``: move its facts to the attribute of the new name and take
    the old name out of the registry. Returns facts moved.

    Names match exactly. If one of them is unregistered, nothing changes. Repeated facts and different values for one
    day stay side by side. Only months that hold facts of the old name are rewritten.
    """
    resume_loads(m)
    sync_attributes(m)
    ids = {name: [r["id"] for r in m.registry.where((F.col("name") == name) & F.col("id").isNotNull()).select("id").collect()]
           for name in (old, new)}
    if old == new or not ids[old] or not ids[new]:
        return 0
    moving = F.col("attribute_id").isin(ids[old])
    months = m.fact.where(moving).groupBy(F.trunc("trade_date", "month").alias("month")).count().collect()
    if months:
        attribute = F.when(moving, F.lit(max(ids[new])).cast("bigint")).otherwise(F.col("attribute_id"))
        m.lake.rewrite_months(FACT, {r["month"] and month_of(r["month"]) for r in months},
                              lambda held: held.withColumn("attribute_id", attribute))
    m.lake.replace(REGISTRY, m.registry.where(~F.col("name").eqNullSafe(old)))
    return sum(r["count"] for r in months)


def load_delivery(m: Migration, source: WideSource, delivery: DataFrame) -> int:
    """Load a later delivery of ``source`` that may have new measures. Returns facts appended; a second run appends none.

    New measures are registered first. Days without facts load whole. Days loaded earlier gain the attributes they
    lack, and none of their facts changes.
    """
    resume_loads(m)
    sync_attributes(m, [(source, delivery), *((s, df) for s, df in m.sources() if s.name != source.name)])
    facts = to_facts(stock_rows(m, source, delivery), source, lookup_dict(m.registry, delivery))
    return append_judged(m, lambda held: without_fact(facts, held))


def recover_dropped_prices(m: Migration) -> int:
    """Append the prices that loads leave out of stock_daily, where a stock has no such price for the day from any
    other source. Returns prices recovered; a second run recovers none."""
    resume_loads(m)
    sync_attributes(m)
    source, df = m.source("stock_daily")
    prices = to_facts(stock_rows(m, source, df), source, lookup_dict(m.registry, df), list(source.exclude))
    return append_judged(m, lambda held: without_fact(prices, held))


def undo_load(m: Migration, load_id: str) -> int:
    """Take back what one incremental load wrote, whatever the sources hold by now. Returns facts removed.

    Facts of other loads stay, and so do registered attributes. A load that wrote nothing, or was undone before, changes
    nothing. Files that hold the load's facts alone are just left out. Where a later job has rewritten them together
    with others, a fact goes as often as the load wrote it.
    """
    resume_loads(m)
    tag = f"undo-{load_id}"
    state = m.lake.state(FACT)
    if load_id not in state.tags or tag in state.tags:
        return 0
    written = m.lake.appended(FACT, load_id)
    if {s["path"] for s in written} <= set(state.paths):
        m.lake.remove(FACT, written, tag)
        return state.tags[load_id]["rows"]
    months = {s["month"] for s in written}
    before = m.lake.read(FACT, months).count()
    facts = m.lake.read_segments(FACT, written)
    return before - m.lake.rewrite_months(FACT, months, lambda held: held.exceptAll(facts), tag=tag)


def publish_changes(m: Migration) -> int:
    """Append to the table of changes what has changed in the facts since it was last published. Returns rows appended.

    Each distinct fact that is held a different number of times than before gives a row with both numbers. The table
    remembers the version it has come to, so changes of a job that stopped before publishing them come with the
    next call. Only files that the two versions don't share are read. The first call publishes nothing.
    """
    now = m.lake.state(FACT)
    if not m.lake.exists(CHANGES):
        m.lake.create(CHANGES, "instrument_id bigint, attribute_id bigint, trade_date date, value string, rows_before bigint, rows_after bigint")
    published = max(map(int, m.lake.state(CHANGES).tags), default=now.version)
    changes = changed_facts(*m.lake.changed(FACT, m.lake.state_at(FACT, published), now))
    return m.lake.append(CHANGES, changes, tag=str(now.version))


def changed_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct fact that the two hold a different number of times, with both numbers.

    The facts are shuffled first: to count in parts before would take memory for nearly every fact that a task reads.
    """
    counted = before.select(*FACT_COLUMNS, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*FACT_COLUMNS, F.lit(0).alias("b"), F.lit(1).alias("a"))).repartition(*FACT_COLUMNS)
    changes = counted.groupBy(*FACT_COLUMNS).agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"))
    return changes.where("rows_before != rows_after")


def publish_reload_changes(m: Migration, period: Period) -> int:
    """Reload the period and publish which facts that changed, for copies of the fact table to follow.
    Returns the number of changes; a second run has none."""
    resume_loads(m)
    publish_changes(m)  # what other jobs, or a reload that stopped here, have changed
    reload_period(m, period)
    return publish_changes(m)
