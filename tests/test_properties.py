"""Laws of the migration over generated wide rows."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eavflow.operators.reshape import to_facts
from eavflow.plans import jobs
from eavflow.plans.target import open_migration
from eavflow.queries import reshape as reshape_q
from eavflow.spec import INSTRUMENT_DAILY, Period
from tests.tables import REGISTRY, STOCKS, write_tables

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

days = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2023, 6, 30))
prices = st.none() | st.decimals(min_value=0, max_value=999, places=2).map(lambda d: Decimal(d).quantize(Decimal("0.01")))
statuses = st.none() | st.sampled_from(["A", " a", "", "O'K", "é", "X" * 300])
counts = st.none() | st.integers(min_value=-5, max_value=10**6)
doubles = st.none() | st.floats(allow_infinity=False, width=64)
rows = st.lists(st.tuples(st.sampled_from([1, 2, 3]), days, prices, prices, statuses, counts, doubles),
                min_size=1, max_size=12)


def _tables(spark, daily, facts=()):
    return write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (daily, None),
                                "attribute_registry": (REGISTRY, None), "fact": (list(facts), None)})


@SETTINGS
@given(rows)
def test_facts_equal_non_null_cells(spark, daily):
    df = spark.createDataFrame(daily, "instrument_id bigint, trade_date date, open_price decimal(18,2), "
                                      "close_price decimal(18,2), status string, trade_count int, vwap double")
    lookup = {"open_price": 2, "close_price": 1, "status": 3, "trade_count": 4, "vwap": 5}
    expected = sum(v is not None for r in daily for v in r[2:])
    assert to_facts(df, INSTRUMENT_DAILY, lookup).count() == expected


@SETTINGS
@given(rows)
def test_second_load_appends_nothing_and_ids_stay(spark, tmp_path_factory, daily):
    tables = _tables(spark, daily)
    m = open_migration(spark, tables, str(tmp_path_factory.mktemp("lake")), tables)
    jobs.load_incremental(m, ["instrument_daily"])
    before = sorted(tuple(r) for r in m.registry.collect())
    assert jobs.load_incremental(m, ["instrument_daily"]).facts == 0
    after = sorted(tuple(r) for r in m.registry.collect())
    assert after == before
    assert set(map(tuple, REGISTRY)) <= set(after)


@SETTINGS
@given(rows)
def test_pivot_of_loaded_rows_gives_their_cells(spark, tmp_path_factory, daily):
    unique = list({(r[0], r[1]): r for r in daily}.values())
    tables = _tables(spark, unique)
    m = open_migration(spark, tables, str(tmp_path_factory.mktemp("lake")), tables)
    jobs.load_incremental(m, ["instrument_daily"])
    out = str(tmp_path_factory.mktemp("after"))
    for name in ("stock", "attribute_registry"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    m.fact.write.parquet(f"{out}/fact.parquet")
    wide = {(r["instrument_id"], r["trade_date"]): r["values"] for r in reshape_q.pivot_facts_to_wide(spark, out).collect()}
    src = spark.createDataFrame(unique, "instrument_id bigint, trade_date date, open_price decimal(18,2), "
                                        "close_price decimal(18,2), status string, trade_count int, vwap double")
    cells = (src.where(F.col("instrument_id").isin(1, 2))
             .unpivot(["instrument_id", "trade_date"], [F.col(c).cast("string").alias(c) for c in
                      ("open_price", "close_price", "status", "trade_count", "vwap")], "name", "value")
             .where("value IS NOT NULL").collect())
    expected = {}
    for c in cells:
        expected.setdefault((c["instrument_id"], c["trade_date"]), {})[c["name"]] = [c["value"]]
    assert wide == expected


@SETTINGS
@given(rows, st.lists(st.tuples(st.sampled_from([1, 2, 9]), st.sampled_from([1, 2, 99]), days,
                                st.sampled_from(["1.00", "x"])), max_size=10))
def test_period_reload_leaves_other_dates_untouched(spark, tmp_path_factory, daily, facts):
    tables = _tables(spark, daily, facts)
    m = open_migration(spark, tables, str(tmp_path_factory.mktemp("lake")), tables)
    period = Period("2023-03-01", "2023-03-31")
    jobs.reload_period(m, period)
    outside = sorted(tuple(r) for r in m.fact.where(~F.col("trade_date").between(period.start, period.end)).collect())
    assert outside == sorted(f for f in facts if not (period.start <= f[2] <= period.end))
