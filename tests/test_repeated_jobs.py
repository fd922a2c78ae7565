"""Jobs that stop, repeat or overlap leave the same tables as one complete run."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from eavflow.operators.registry import lookup_dict
from eavflow.plans import jobs
from eavflow.plans.target import DIMENSION, FACT, open_migration
from eavflow.session import new_folder
from eavflow.streaming.loader import loaded_days, start_stream
from eavflow.spec import Period
from tests.tables import DEC, STOCKS, write_tables

DAY = dt.date(2024, 1, 2)
DAILY = [(s, DAY + dt.timedelta(days=i), DEC("1.00"), DEC("2.00"), "A", i, 1.5) for s in (1, 2) for i in range(3)]


def migration(spark, rows=DAILY, schema=None):
    tables = write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (rows, schema)})
    return open_migration(spark, tables, new_folder(spark, f"test-{uuid.uuid4().hex[:6]}"), tables)


def facts(m):
    return sorted(map(tuple, m.fact.collect()))


@pytest.mark.parametrize("stop", ["before the write", "after the write", "after the commit"])
def test_load_again_after_a_stop_then_resume_gives_the_facts_of_one_load(spark, stop):
    once = migration(spark)
    jobs.load_incremental(once, ["instrument_daily"])
    m = migration(spark)
    load_id = jobs.begin_load(m, ["instrument_daily"])
    if stop != "before the write":
        jobs.sync_attributes(m)
        source = m.source("instrument_daily")
        pending = jobs.pending_facts(m, m.fact, [source], lookup_dict(m.registry, source[1]))
        (m.lake.stage if stop == "after the write" else m.lake.append)(FACT, pending, tag=load_id, judged=m.lake.state(FACT))
    jobs.load_incremental(m, ["instrument_daily"])
    jobs.resume_loads(m)
    assert facts(m) == facts(once) and facts(m)


JOBS = {
    "upsert": jobs.upsert_facts,
    "dedupe": jobs.dedupe_facts,
    "compact": jobs.compact_facts,
    "purge": lambda m: jobs.purge_facts(m, Period("2024-01-03", "2024-01-03")),
    "reload": lambda m: jobs.reload_period(m, Period("2024-01-03", "2024-01-31")),
    "run with a period": lambda m: jobs.run_migration(m, Period("2024-01-01", "2024-01-03")),
    "backfill": jobs.backfill_new_attributes,
    "load both": lambda m: jobs.load_incremental(m, ["instrument_daily", "stock_daily"]),
}


def stopped_load(m):
    """Leave a load as it is when it stops between its write and its commit."""
    load_id = jobs.begin_load(m, ["instrument_daily"])
    jobs.sync_attributes(m)
    source, held = m.source("instrument_daily"), m.lake.state(FACT)
    pending = jobs.pending_facts(m, m.lake.read_state(held), [source], lookup_dict(m.registry, source[1]))
    m.lake.stage(FACT, pending, tag=load_id, judged=held)
    return load_id


@pytest.mark.parametrize("job", JOBS)
def test_another_job_between_a_stop_and_the_resume_doubles_nothing(spark, job):
    once, m = migration(spark), migration(spark)
    jobs.load_incremental(once, ["instrument_daily"])
    stopped_load(m)
    for x in (once, m):
        JOBS[job](x)
    jobs.resume_loads(m)
    assert facts(m) == facts(once) and facts(m)


def test_rows_judged_against_older_facts_are_written_anew(spark):
    m = migration(spark)
    load_id = stopped_load(m)
    m.lake.append(FACT, spark.createDataFrame([(1, 1, DAY, "9")], m.fact.schema))  # a stream loads a day meanwhile
    jobs.run_load(m, load_id)
    assert [f for f in facts(m) if f[0] == 1 and f[2] == DAY] == [(1, 1, DAY, "9")]
    assert {(f[0], f[2]) for f in facts(m)} == {(r[0], r[1]) for r in DAILY}


def test_a_commit_during_a_load_makes_it_judge_again(spark, monkeypatch):
    m = migration(spark)
    write, late = m.lake._write_segment, [(2, 1, DAY, "9")]

    def write_slowly(name, df, label, judged=None):
        out = write(name, df, label, judged)
        if judged and late:
            m.lake.append(FACT, spark.createDataFrame([late.pop()], m.fact.schema))
        return out

    monkeypatch.setattr(m.lake, "_write_segment", write_slowly)
    jobs.load_incremental(m, ["instrument_daily"])
    assert [f for f in facts(m) if f[0] == 2 and f[2] == DAY] == [(2, 1, DAY, "9")]
    assert {(f[0], f[2]) for f in facts(m)} == {(r[0], r[1]) for r in DAILY}


def test_upsert_writes_only_months_with_a_difference(spark):
    later = [(1, dt.date(2024, 3, 5), DEC("3.00"), None, None, None, None)]
    m = migration(spark, DAILY + later)
    jobs.upsert_facts(m)
    jobs.compact_facts(m)
    whole, version = facts(m), m.lake.state(FACT).version
    assert jobs.upsert_facts(m) == 0 and m.lake.state(FACT).version == version
    price = next(f for f in whole if f[2] == DAY and f[3] == "1.00")
    old, other = (*price[:3], "0.50"), (price[0], 99, DAY, "x")  # a value the source has corrected since, and one it never had
    m.lake.append(FACT, spark.createDataFrame([old, price, other, other], m.fact.schema))
    march = {s["path"] for s in m.lake.state(FACT).segments if s["month"] == "2024-03-01"}
    assert jobs.upsert_facts(m) == len(whole) + 1
    assert facts(m) == sorted([*whole, other, other])
    assert march and march <= set(m.lake.state(FACT).paths)


def test_backfill_fills_what_an_earlier_job_registered_and_repeats_nothing(spark):
    tables = write_tables(spark, {
        "stock": (STOCKS, None), "instrument_daily": (DAILY, None), "attribute_registry": ([(1, "open_price", "decimal")], None),
        "fact": ([(1, 1, DAY, "1.00"), (2, 1, DAY, "1.00")], None)})
    m = open_migration(spark, tables, new_folder(spark, "backfill"), tables)
    jobs.load_incremental(m, ["instrument_daily"])  # registers the others and loads the later days with them
    before = facts(m)
    assert jobs.backfill_new_attributes(m) == 8  # four measures on the day of two stocks
    assert jobs.backfill_new_attributes(m) == 0
    added = [f for f in facts(m) if f not in before]
    assert len(added) == 8 and {f[2] for f in added} == {DAY}


def test_append_during_a_rewrite_stays(spark, monkeypatch):
    m = migration(spark)
    jobs.load_incremental(m, ["instrument_daily"])
    before, late = facts(m), (7, 1, DAY, "9")
    write = m.lake._write_segment

    def write_slowly(name, df, label):
        out = write(name, df, label)
        if label == "r":
            m.lake.append(FACT, spark.createDataFrame([late], m.fact.schema))
        return out

    monkeypatch.setattr(m.lake, "_write_segment", write_slowly)
    m.lake.replace(FACT, m.fact)
    assert facts(m) == sorted([*before, late])


def test_timestamps_load_as_dates_and_read_back(spark):
    rows = [(r[0], dt.datetime(r[1].year, r[1].month, r[1].day), *r[2:]) for r in DAILY]
    m = migration(spark, rows, "instrument_id bigint, trade_date timestamp, open_price decimal(18,2), "
                               "close_price decimal(18,2), status string, trade_count int, vwap double")
    jobs.load_incremental(m, ["instrument_daily"])
    assert {r[2] for r in facts(m)} == {r[1] for r in DAILY}


def test_empty_append_commits_nothing_and_quarantine_repeats_nothing(spark):
    m = migration(spark, [*DAILY, (None, DAY, None, None, None, None, None)])
    version = m.lake.state(FACT).version
    assert m.lake.append(FACT, m.fact.limit(0)) == 0 and m.lake.state(FACT).version == version
    assert jobs.quarantine_rows(m) == jobs.quarantine_rows(m) == m.lake.read(jobs.QUARANTINE).count() == 1


def test_lookup_in_a_registry_of_many_names(spark):
    registry = spark.range(100_001).select("id", F.concat(F.lit("m"), "id").alias("name"), F.lit("long").alias("dtype"))
    assert lookup_dict(registry, spark.range(1).select(F.lit(1).alias("m100000"))) == {"m100000": 100_000}


def test_restarted_stream_loads_each_row_once_and_reads_only_its_months(spark, tmp_path):
    m, once = migration(spark), migration(spark)
    jobs.load_incremental(once, ["instrument_daily"])
    source, rows = m.source("instrument_daily")
    old = [(1, 1, dt.date(2020, 5, 4), "1"), (1, 1, DAY, "1")]
    for x in (m, once):
        x.lake.append(FACT, spark.createDataFrame(old, x.fact.schema))
    arriving = str(tmp_path / "arriving")
    for stock in (1, 2):  # the second file arrives while the stream is stopped
        rows.where(F.col("instrument_id") == stock).coalesce(1).write.mode("append").parquet(arriving)
        start_stream(m, source, arriving, rows.schema.simpleString()[7:-1].replace(":", " "), "daily").awaitTermination()
    # Stock 1 was loaded on DAY before the stream started.
    assert facts(m) == sorted([*old, *[f for f in facts(once) if f not in old and (f[0], f[2]) != (1, DAY)]])
    days = loaded_days(m, "loaded_days__daily", rows, source)
    assert [tuple(r) for r in days.collect()] == [(1, DAY)]


def test_reload_commits_the_dimension_once(spark):
    m = migration(spark)
    jobs.migrate_dimension(m)
    before, version = sorted(map(str, m.dimension.collect())), m.lake.state(DIMENSION).version
    result = jobs.reload_period(m, Period("2024-01-01", "2024-01-31"))
    assert m.lake.state(DIMENSION).version == version + 1 and result["stock_dim"] == result["stock_dim_purged"]
    assert sorted(map(str, m.dimension.collect())) == before
