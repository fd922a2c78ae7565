"""Hand-written answers for jobs that correct a target, and laws that they keep."""

import datetime as dt
from collections import Counter

import pytest

from eavflow.plans import corrections, jobs
from eavflow.plans.target import FACT, open_migration
from eavflow.session import new_folder
from eavflow.spec import INSTRUMENT_DAILY, Period
from tests.tables import DEC, REGISTRY, STOCKS, write_tables

D1, D2, D3 = (dt.date(2024, m, 2) for m in (1, 2, 3))
MARCH = Period("2024-03-01", "2024-03-31")


def migration(spark, **tables):
    tables = {"stock": STOCKS, "attribute_registry": REGISTRY} | tables
    folder = write_tables(spark, {k: (v, None) for k, v in tables.items()})
    return open_migration(spark, folder, new_folder(spark, "corrections"), folder)


def daily(stock, day, close=None, status=None):
    return (stock, day, None, close and DEC(close), status, None, None)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_lost_facts_are_those_a_reload_would_not_bring_back(spark):
    facts = [(1, 1, D3, "1.00"), (1, 3, D3, "A"), (1, 3, D3, "A"), (1, 77, D3, "x"), (1, 3, D1, "A"), (2, 3, D3, "B"), (9, 3, D3, "C")]
    m = migration(spark, fact=facts, instrument_daily=[daily(1, D3, "2.00"), daily(9, D3, "2.00")])
    version = m.lake.state(FACT).version
    lost = bag(corrections.facts_lost_by_reload(m, MARCH))
    assert lost == {(1, 3, D3, "A"): 2, (1, 77, D3, "x"): 1} and m.lake.state(FACT).version == version
    before = bag(m.fact)
    jobs.reload_period(m, MARCH)
    keys = {f[:3] for f in bag(m.fact)}
    assert lost == {f: n for f, n in before.items() if f[:3] not in keys}


def test_renamed_attribute_takes_its_facts_along_once(spark):
    registry = [*REGISTRY, (11, "Status", "string"), (12, "Status", "string"), (13, "gone", "string")]
    facts = [(1, 11, D1, "A"), (1, 11, D1, "A"), (1, 12, D1, "B"), (1, 3, D1, "C"), (1, 13, D2, "x"), (1, 99, D2, "y")]
    m = migration(spark, attribute_registry=registry, fact=facts)
    assert corrections.merge_renamed_attribute(m, "Status", "nowhere") == 0
    assert corrections.merge_renamed_attribute(m, "status", "status") == 0
    assert bag(m.fact) == Counter(facts)
    assert corrections.merge_renamed_attribute(m, "Status", "status") == 3
    assert corrections.merge_renamed_attribute(m, "Status", "status") == 0
    assert bag(m.fact) == Counter((i, 3 if a in (11, 12) else a, d, v) for i, a, d, v in facts)
    assert "Status" not in {r["name"] for r in m.registry.collect()} and m.registry.count() == len(registry) - 2


def test_later_delivery_completes_days_and_changes_no_fact(spark):
    m = migration(spark, fact=[(1, 1, D1, "1.00")], instrument_daily=[daily(1, D1, "1.00")])
    delivery = spark.createDataFrame(
        [(5, 1, D1, DEC("9.00"), "A"), (5, 1, D1, DEC("9.00"), "A"), (6, 1, D2, DEC("3.00"), None), (7, 9, D2, DEC("3.00"), None), (8, 1, None, DEC("3.00"), None)],
        "open_interest long, instrument_id long, trade_date date, close_price decimal(18,2), status string")
    assert corrections.load_delivery(m, INSTRUMENT_DAILY, delivery) == 6
    assert corrections.load_delivery(m, INSTRUMENT_DAILY, delivery) == 0
    new = next(r["id"] for r in m.registry.collect() if r["name"] == "open_interest")
    assert bag(m.fact) == {(1, 1, D1, "1.00"): 1, (1, 3, D1, "A"): 2, (1, new, D1, "5"): 2, (1, 1, D2, "3.00"): 1, (1, new, D2, "6"): 1}


def test_dropped_prices_come_back_only_where_there_is_none(spark):
    rows = [(1, D1, DEC("0.00"), DEC("5.00"), 7, None, None, None, None), (1, D2, DEC("4.00"), None, None, None, None, None, None)]
    m = migration(spark, instrument_daily=[daily(1, D1, "6.00")], stock_daily=rows)
    jobs.run_migration(m)
    before = bag(m.fact)
    assert corrections.recover_dropped_prices(m) == 2 and corrections.recover_dropped_prices(m) == 0
    assert bag(m.fact) - before == {(1, 2, D1, "0.00"): 1, (1, 2, D2, "4.00"): 1}


@pytest.mark.parametrize("between", [None, jobs.compact_facts])
def test_undone_load_leaves_the_facts_of_others(spark, between):
    rows = [(2, D2, None, None, 7, None, None, None, None), (1, D1, None, None, 7, None, None, None, None)]
    m = migration(spark, fact=[(2, 1, D1, "1.00")], instrument_daily=[daily(1, D1, "6.00"), daily(1, D1, "6.00")], stock_daily=rows)
    first = jobs.load_incremental(m, ["instrument_daily"])
    jobs.load_incremental(m, ["stock_daily"])
    if between:
        between(m)
    assert corrections.undo_load(m, first.load_id) == 2 and corrections.undo_load(m, first.load_id) == 0
    assert bag(m.fact) == {(2, 1, D1, "1.00"): 1, (2, 6, D2, "7"): 1}
    assert corrections.undo_load(m, jobs.load_incremental(m, ["instrument_daily"]).load_id) == 2  # it loads the same again
    assert corrections.undo_load(m, "load-unknown") == 0


def test_published_changes_turn_the_old_table_into_the_new_one(spark):
    facts = [(1, 1, D3, "1.00"), (1, 1, D3, "1.00"), (1, 3, D3, "A"), (1, 1, D1, "1.00"), (2, 1, D3, "8")]
    m = migration(spark, fact=facts, instrument_daily=[daily(1, D3, "1.00", "B"), daily(1, D3, "1.00")])
    assert corrections.publish_reload_changes(m, MARCH) == 2
    changes = m.lake.read(corrections.CHANGES)
    assert bag(changes) == {(1, 3, D3, "A", 1, 0): 1, (1, 3, D3, "B", 0, 1): 1}
    assert corrections.publish_reload_changes(m, MARCH) == 0
    # A reload that stopped before it could publish, and another job's append.
    jobs.purge_facts(m, MARCH)
    m.lake.append(FACT, spark.createDataFrame([(2, 1, D1, "7")], m.fact.schema))
    assert corrections.publish_changes(m) == 3
    copy = Counter(facts)
    for r in m.lake.read(corrections.CHANGES).collect():
        copy[tuple(r)[:4]] += r.rows_after - r.rows_before
    assert +copy == bag(m.fact)
