"""Physical plan shapes: no Python in the hot path, pushed filters, broadcast lookups."""

import contextlib
import io
import os

from eavflow.operators.reshape import to_facts
from eavflow.plans import jobs
from eavflow.queries import selection
from eavflow.queries.loading import fresh_migration
from eavflow.spec import INSTRUMENT_DAILY, Period


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_unpivot_is_an_expand_without_python(spark):
    df = spark.read.parquet(f"{folder()}/instrument_daily.parquet")
    p = plan(to_facts(df, INSTRUMENT_DAILY, {"open_price": 2, "close_price": 1, "status": 3,
                                             "trade_count": 4, "vwap": 5}))
    assert "Expand" in p
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_period_filter_reaches_the_scan(spark):
    p = plan(selection.extract_period_instrument_daily(spark, folder()))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters") and "trade_date" in line]
    assert pushed
    assert "GreaterThanOrEqual(trade_date,2023-03-01)" in pushed[0]
    assert "LessThanOrEqual(trade_date,2023-03-31)" in pushed[0]


def test_pending_reads_two_fact_columns_and_broadcasts_stocks(spark):
    p = plan(selection.find_pending_instrument_daily(spark, folder()))
    assert "ReadSchema: struct<instrument_id:bigint,trade_date:date>" in p
    assert "BroadcastHashJoin LeftSemi" in p or "BroadcastExchange" in p


def test_history_purge_does_not_shuffle_the_facts(spark):
    m = fresh_migration(spark, folder(), "plan")
    period = Period("2023-03-01", "2023-03-31")
    active = jobs.active_set(m, period)
    assert active.broadcast
    p = plan(jobs.surviving_facts(m.fact, active, period, "history"))
    assert "BroadcastHashJoin LeftAnti" in p
    assert "Exchange hashpartitioning(instrument_id" not in p


def test_period_purge_without_broadcast_keeps_other_dates(spark):
    m = fresh_migration(spark, folder(), "plan-shuffle")
    period = Period("2023-03-01", "2023-03-31")
    small = jobs.active_set(m, period)
    big = jobs.ActiveSet(small.ids, broadcast=False)
    a = jobs.surviving_facts(m.fact, small, period, "period")
    b = jobs.surviving_facts(m.fact, big, period, "period")
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_other_instruments_go_before_the_pending_shuffle(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            selection.find_pending_instrument_daily(spark, folder()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    p = buf.getvalue()  # from the result down to the scans
    assert p.index("LeftAnti") < p.index("Exchange hashpartitioning(instrument_id") < p.index("BroadcastHashJoin") < p.index("instrument_daily.parquet")
