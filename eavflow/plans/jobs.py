"""The migration jobs.

Each job reads the sources lazily, builds one plan per table it changes, and commits each table
with a single append, replace or month rewrite, so a failure leaves every table at a complete
version and re-running the job converges to the state one complete run gives. Jobs that change the
facts first finish the loads that stopped, so these end as if they had never stopped.
Counts are taken from the writes themselves (observed metrics), not from re-running plans.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from eavflow.functions.sizing import fits_broadcast
from eavflow.operators.dimension import DIMENSION_COLUMNS, denormalize_stocks, new_stock_rows
from eavflow.operators.quality import merge_facts, months_to_update, quarantine
from eavflow.operators.registry import describe_columns, lookup_dict, new_attributes
from eavflow.operators.reshape import facts_by_day, to_facts
from eavflow.operators.selection import (active_instruments, exclude_loaded, extract_period,
                                         on_loaded_days, pending_candidates, restrict_to_stocks)
from eavflow.plans.target import DIMENSION, FACT, REGISTRY, Migration
from eavflow.sources.lake import TableChanged, month_of
from eavflow.spec import Period, WideSource

FACT_COLUMNS = ["instrument_id", "attribute_id", "trade_date", "value"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class Counted:
    """Row count of a DataFrame taken while a write runs it."""
    df: DataFrame
    obs: Observation

    def rows(self) -> int:
        try:
            return int(self.obs.get["rows"])
        except Exception:
            # An empty input can be planned away together with its observation; count it then.
            return self.df.count()


def _observed(df: DataFrame, label: str) -> tuple[DataFrame, Counted]:
    obs = Observation(f"{label}_{uuid.uuid4().hex}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), Counted(df, obs)


# -- registry ------------------------------------------------------------------------------------

Sources = list[tuple[WideSource, DataFrame]]


def new_attribute_rows(m: Migration, sources: Sources | None = None) -> DataFrame:
    return new_attributes(m.registry, describe_columns(m.spark, sources or m.sources()))


def _notes_dir(m: Migration) -> str:
    return f"{m.lake.root}/_new_attributes"


def sync_attributes(m: Migration, sources: Sources | None = None) -> int:
    """Register every measure column (prices included) whose name the registry lacks.
    Returns the number of new attributes; a second run adds none.

    The names are noted with the version of the facts, which tells a later backfill the days that were
    loaded without them. The note comes first, so a stop between the two loses none.
    """
    rows = new_attribute_rows(m, sources)
    new = rows.collect()  # as many as the sources have columns
    if not new:
        return 0
    note = {"names": sorted({r["name"] for r in new}), "facts": m.lake.state(FACT).version}
    m.lake.files.create(f"{_notes_dir(m)}/{note['facts']:012d}-{uuid.uuid4().hex[:8]}.json", json.dumps(note))
    return m.lake.append(REGISTRY, m.spark.createDataFrame(new, rows.schema))


# -- dimension -----------------------------------------------------------------------------------

def flattened_stocks(m: Migration) -> DataFrame:
    t = m.tables
    return denormalize_stocks(t.stock, t.instrument, t.financial_element, t.stock_future,
                              t.index_future, t.market_index)


def migrate_dimension(m: Migration) -> int:
    """Append every source stock the dimension lacks; existing rows are never updated."""
    return m.lake.append(DIMENSION, new_stock_rows(flattened_stocks(m), m.dimension))


def refresh_dimension(m: Migration) -> dict[str, int]:
    """Rewrite the dimension so each source stock holds exactly its current flattened rows;
    rows of ids gone from the source (or NULL ids) stay. Returns inserted, replaced, kept."""
    old = m.dimension
    flat, flat_obs = _observed(flattened_stocks(m), "inserted")
    ids = m.tables.stock.select(F.col("id").alias("__sid")).where("__sid IS NOT NULL").distinct()
    kept_df, kept_obs = _observed(old.join(ids, F.col("id") == F.col("__sid"), "left_anti")
                                     .select(*DIMENSION_COLUMNS), "kept")
    before = old.count()
    m.lake.replace(DIMENSION, kept_df.unionByName(flat.select(*DIMENSION_COLUMNS)))
    kept = kept_obs.rows()
    return {"inserted": flat_obs.rows(), "replaced": before - kept, "kept": kept}


# -- facts ---------------------------------------------------------------------------------------

def pending_facts(m: Migration, fact: DataFrame, sources: list[tuple[WideSource, DataFrame]],
                  lookup: dict[str, int]) -> DataFrame:
    """Facts of every pending row of ``sources``, judged against ``fact``.

    Each source's rows meet the loaded days as they are and become facts afterwards, as rendered cells take
    several times the bytes of a row in a shuffle. The loaded days are shuffled once for all sources.
    """
    rows = [(src, restrict_to_stocks(pending_candidates(df, src), m.tables.stock, src.entity_col)) for src, df in sources]
    return _union([to_facts(exclude_loaded(df, fact, src), src, lookup) for src, df in rows])


def append_judged(m: Migration, build: Callable[[DataFrame], DataFrame], tag: str | None = None) -> int:
    """Append ``build(facts)``, rows chosen by what the facts hold. If another job commits facts meanwhile, or has
    done so since a stopped attempt wrote its rows, they are chosen and written anew. Returns rows appended."""
    while True:
        judged = m.lake.state(FACT)
        try:
            return m.lake.append(FACT, build(m.lake.read_state(judged)), tag=tag, judged=judged)
        except TableChanged:
            continue


@dataclass
class LoadResult:
    load_id: str
    new_attributes: int
    facts: int


def _journal_dir(m: Migration) -> str:
    return f"{m.lake.root}/_loads"


def begin_load(m: Migration, sources: list[str]) -> str:
    """Record durably that an incremental load starts. A stopped load is finished by
    ``resume_loads`` from this record."""
    load_id = f"load-{uuid.uuid4().hex[:16]}"
    m.lake.files.create(f"{_journal_dir(m)}/{load_id}.json", json.dumps({"load_id": load_id, "sources": sources}))
    return load_id


def run_load(m: Migration, load_id: str) -> LoadResult:
    """Run (or finish) a recorded load: sync the registry, then append the facts of every row
    pending against the facts as they stand, in one tagged write. Re-running a load that
    already committed appends nothing; one whose write finished but was not committed is
    committed without being recomputed, unless the facts have changed since."""
    rec = json.loads(m.lake.files.read(f"{_journal_dir(m)}/{load_id}.json"))
    added = sync_attributes(m)
    if m.lake.tagged(FACT, load_id):
        facts = 0
    else:
        lookup = lookup_dict(m.registry, *(df for _, df in m.sources()))
        sources = [m.source(n) for n in rec["sources"]]
        facts = append_judged(m, lambda held: pending_facts(m, held, sources, lookup), tag=load_id)
    m.lake.files.create(f"{_journal_dir(m)}/{load_id}.done", json.dumps({"facts": facts}))
    return LoadResult(load_id, added, facts)


def load_incremental(m: Migration, sources: list[str]) -> LoadResult:
    """Sync the registry, then append facts for every pending row of the named sources, judged
    against one snapshot of the facts and written once. A second run appends nothing. Loads that
    stopped are finished first, so none of them can add the same days later."""
    resume_loads(m)
    return run_load(m, begin_load(m, sources))


def unfinished_loads(m: Migration) -> list[str]:
    names = set(m.lake.files.names(_journal_dir(m)))
    return sorted(x[:-5] for x in names if x.endswith(".json") and f"{x[:-5]}.done" not in names)


def resume_loads(m: Migration) -> list[LoadResult]:
    """Finish every recorded load that stopped; the target ends as after uninterrupted runs."""
    return [run_load(m, x) for x in unfinished_loads(m)]


# -- purge and reload ----------------------------------------------------------------------------

@dataclass
class ActiveSet:
    ids: DataFrame          # one column, __active
    broadcast: bool


def active_set(m: Migration, period: Period) -> ActiveSet:
    """Stocks active in the period, computed once. It holds at most one row per stock, so it is
    checkpointed into the shared work folder (cutting the scan lineage, which both purges reuse)
    and broadcast when under the size bound: the purges then never shuffle the fact table, whose
    hot stock would otherwise land on one task."""
    active = (active_instruments(m.sources(), m.tables.stock, period)
              .withColumnRenamed("instrument_id", "__active").checkpoint())
    small = fits_broadcast(active)
    return ActiveSet(F.broadcast(active) if small else active, small)


def surviving_facts(fact: DataFrame, active: ActiveSet, period: Period, scope: str) -> DataFrame:
    """Facts a purge keeps. ``scope='history'`` removes every date of an active stock;
    ``scope='period'`` only its dates inside the period.

    With a broadcast active set both are one pass over the facts with no shuffle. When the set
    is too large to broadcast, the period scope joins only the facts dated in the period, so the
    shuffle carries one period's facts and the rest stream through untouched.
    """
    hit = F.col("instrument_id") == F.col("__active")
    if scope == "history":
        return fact.join(active.ids, hit, "left_anti")
    if scope != "period":
        raise ValueError(f"scope must be 'period' or 'history', not {scope!r}")
    in_period = F.col("trade_date").between(F.lit(period.start), F.lit(period.end))
    if active.broadcast:
        return fact.join(active.ids, hit & in_period, "left_anti")
    outside = fact.where(~in_period | F.col("trade_date").isNull())
    inside = fact.where(in_period).join(active.ids, hit, "left_anti")
    return outside.unionByName(inside)


def reloaded_facts(m: Migration, period: Period, lookup: dict[str, int]) -> DataFrame:
    """Facts of every period row of a stock in both sources, not checked against the target."""
    stock = m.tables.stock
    parts = [to_facts(extract_period(df, stock, period, src).where(F.col(src.date_col).isNotNull()),
                      src, lookup) for src, df in m.sources()]
    return _union(parts)


def period_months(period: Period) -> set[str]:
    """First days of the calendar months the period overlaps, as the lake names them."""
    return {month_of(p.start) for p in period.months()}


def purge_and_reload(m: Migration, period: Period, scope: str, active: ActiveSet,
                     reload: DataFrame | None) -> tuple[int, int]:
    """Replace the facts of the months the purge can touch with their survivors plus ``reload``,
    in one write; other months are not read. Returns (facts purged, facts reloaded)."""
    months = period_months(period) if scope == "period" else None
    before = m.lake.read(FACT, months).count()
    obs = {}

    def build(touched: DataFrame) -> DataFrame:
        survivors, obs["kept"] = _observed(surviving_facts(touched, active, period, scope)
                                           .select(*FACT_COLUMNS), "survivors")
        if reload is None:
            return survivors
        reloaded, obs["reloaded"] = _observed(reload, "reloaded")
        return survivors.unionByName(reloaded)

    m.lake.rewrite_months(FACT, months, build)
    reloaded = obs["reloaded"].rows() if reload is not None else 0
    return before - obs["kept"].rows(), reloaded


def facts_in_period(m: Migration, period: Period) -> DataFrame:
    """The facts dated in the period. Only segments of the period's months are listed and read;
    within them the date bounds reach the Parquet scan."""
    return (m.lake.read(FACT, period_months(period))
            .where(F.col("trade_date").between(F.lit(period.start), F.lit(period.end))))


def purge_facts(m: Migration, period: Period, scope: str = "period") -> int:
    """Remove the facts of stocks active in the period: only those dated in it, or with
    ``scope='history'`` all of them, as the original system did. Returns facts removed."""
    resume_loads(m)
    return purge_and_reload(m, period, scope, active_set(m, period), None)[0]


def reload_period(m: Migration, period: Period, scope: str = "period") -> dict[str, int]:
    """Purge and reload one period. In order: sync the registry; replace the facts with the
    survivors plus the reloaded facts in one write; replace the dimension with the rows of stocks that
    are not active plus the migrated ones, in one write too, so readers never miss the active stocks.
    ``scope='history'`` purges every date of the active stocks, as the original system did; the default
    keeps their dates outside the period, and then only the months of the period are read and rewritten."""
    resume_loads(m)
    added = sync_attributes(m)
    active = active_set(m, period)
    lookup = lookup_dict(m.registry, *(df for _, df in m.sources()))
    purged, reloaded = purge_and_reload(m, period, scope, active, reloaded_facts(m, period, lookup))
    dimension = m.dimension
    others = dimension.join(active.ids, F.col("id") == F.col("__active"), "left_anti").select(*DIMENSION_COLUMNS)
    kept = others.count()
    written = m.lake.replace(DIMENSION, others.unionByName(new_stock_rows(flattened_stocks(m), others).select(*DIMENSION_COLUMNS)))
    return {"attribute_registry": added, "stock_dim_purged": dimension.count() - kept,
            "stock_dim": written - kept, "fact_purged": purged, "fact": reloaded}


def reload_range(m: Migration, rng: Period, scope: str = "period") -> list[dict[str, int]]:
    """Reload a range month by month, each month one period reload, in calendar order."""
    return [reload_period(m, month, scope) for month in rng.months()]


# -- whole runs ----------------------------------------------------------------------------------

def run_migration(m: Migration, period: Period | None = None) -> dict[str, int]:
    """One run. Without a period: sync, migrate the dimension, load what is pending in both
    sources in one write. With a period: sync, reload the period (purge, reload, migrate the
    dimension), then load what is still pending. Returns true row counts per table."""
    if period is None:
        added = sync_attributes(m)
        dim = migrate_dimension(m)
        res = load_incremental(m, ["instrument_daily", "stock_daily"])
        return {"attribute_registry": added + res.new_attributes, "stock_dim": dim, "fact": res.facts}
    rel = reload_period(m, period, "period")
    res = load_incremental(m, ["instrument_daily", "stock_daily"])
    return {"attribute_registry": rel["attribute_registry"] + res.new_attributes,
            "stock_dim": rel["stock_dim"], "stock_dim_purged": rel["stock_dim_purged"],
            "fact": rel["fact"] + res.facts, "fact_purged": rel["fact_purged"]}


# -- maintenance ---------------------------------------------------------------------------------

def compact_facts(m: Migration, period: Period | None = None) -> int:
    """Rewrite the facts of the period's months (all months without one) unchanged, merging the
    many small month segments that frequent appends leave into files of the advisory size."""
    resume_loads(m)
    months = period_months(period) if period is not None else None
    return m.lake.rewrite_months(FACT, months, lambda df: df)


def dedupe_facts(m: Migration) -> int:
    """Rewrite the facts with exact repeats collapsed; a second run changes nothing."""
    resume_loads(m)
    return m.lake.replace(FACT, m.fact.distinct())


def upsert_facts(m: Migration) -> int:
    """Merge instrument_daily stock rows into the facts: keys the source holds get its distinct
    current values, every other fact stays with its repeats. Only months with a difference are
    rewritten, so a second run writes nothing. Returns facts written."""
    resume_loads(m)
    sync_attributes(m)
    src, df = m.source("instrument_daily")
    rows, lookup = stock_rows(m, src, df), lookup_dict(m.registry, *(df for _, df in m.sources()))
    months = [r["month"] for r in months_to_update(facts_by_day(rows, src, lookup), m.fact).collect()]
    if not months:
        return 0
    changed = rows.where(F.trunc(src.date_col, "month").isin(months))
    return m.lake.rewrite_months(FACT, {month_of(d) for d in months},
                                 lambda held: merge_facts(facts_by_day(changed, src, lookup), held))


def without_fact(facts: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of ``facts`` whose instrument, attribute and day have no fact in ``held``, whatever its value."""
    keys = held.select(*[F.col(c).alias(f"__{c}") for c in FACT_COLUMNS[:3]])
    return facts.join(keys, [F.col(c) == F.col(f"__{c}") for c in FACT_COLUMNS[:3]], "left_anti")


def stock_rows(m: Migration, source: WideSource, df: DataFrame) -> DataFrame:
    """Rows of source stocks that have a date."""
    return restrict_to_stocks(df.where(F.col(source.entity_col).isNotNull() & F.col(source.date_col).isNotNull()),
                              m.tables.stock, source.entity_col)


def backfill_new_attributes(m: Migration) -> int:
    """Append the facts of measures that were registered after days had been loaded without them, for those days.
    Returns facts appended.

    It doesn't matter which job registered them, or how long ago. Cells whose instrument, attribute and day have a
    fact by now are left out, so a second run appends nothing.
    """
    resume_loads(m)
    sync_attributes(m)
    lookup = lookup_dict(m.registry, *(df for _, df in m.sources()))
    added = 0
    for name in m.lake.files.names(_notes_dir(m)):
        tag = f"backfill-{name.removesuffix('.json')}"
        if m.lake.tagged(FACT, tag):
            continue
        note = json.loads(m.lake.files.read(f"{_notes_dir(m)}/{name}"))
        loaded = m.lake.read_state(m.lake.state_at(FACT, note["facts"]))
        parts = []
        for src, df in m.sources():
            new = [c for c in src.load_measures(df) if c in note["names"]]
            if new:
                parts.append(to_facts(on_loaded_days(stock_rows(m, src, df), loaded, src), src, lookup, new))
        if parts:
            added += append_judged(m, lambda held: without_fact(_union(parts), held), tag)
    return added


# -- quarantine ----------------------------------------------------------------------------------

QUARANTINE = "quarantine"


def quarantine_rows(m: Migration) -> int:
    """Fill the quarantine table with every source row a load cannot use and its first failing
    reason; a second run replaces what the first one wrote. Loads skip exactly these rows already: the pending test requires a stock
    id, a date and a load measure, which is what the reasons report the lack of."""
    t = m.tables
    rows = _union([quarantine(df, src, t.stock, t.instrument) for src, df in m.sources()])
    if not m.lake.exists(QUARANTINE):
        m.lake.create(QUARANTINE, "source string, instrument_id bigint, trade_date date, reason string")
    return m.lake.replace(QUARANTINE, rows)
