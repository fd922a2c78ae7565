"""The same results when no side may be broadcast: sort-merge joins with skew splitting."""

import os

import pytest

from eavflow.functions import sizing
from eavflow.queries import loading, quality, selection
from tests.helpers import assert_same_bag, duck

CASES = [
    (selection, "find_pending_instrument_daily"),
    (selection, "active_instruments"),
    (loading, "purge_facts_history"),
    (loading, "purge_facts_period"),
    (quality, "orphan_facts"),
    (loading, "load_incremental_stock_daily"),
]


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_MAX_ROWS", 0)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
def test_query_without_broadcast(spark, no_broadcast, module, query):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(module, query)(spark, folder)
    assert_same_bag(df, duck(folder), getattr(module, query.upper() + "_SQL"))


def test_pending_plan_shuffles_instead(spark, no_broadcast):
    from tests.test_plans import plan
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    p = plan(selection.find_pending_instrument_daily(spark, folder))
    # Only the hot-key set (at most 1/share keys) may still be broadcast; the stock ids shuffle.
    assert "SortMergeJoin" in p
    assert "SortMergeJoin LeftSemi" in p
