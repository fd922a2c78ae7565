"""How often, and in which form, facts and source rows are shuffled."""

import contextlib
import io
import os

import pytest
from eavflow.operators.registry import lookup_dict
from eavflow.operators.reshape import facts_by_day, to_facts
from eavflow.plans import corrections, jobs
from eavflow.queries.loading import fresh_migration

BY_DAY = "Exchange hashpartitioning(instrument_id"


def plan(df) -> str:
    """From the result down to the scans."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.fixture
def synced(spark):
    m = fresh_migration(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "shuffles")
    jobs.sync_attributes(m)
    source, df = m.source("instrument_daily")
    return m, source, df, lookup_dict(m.registry, df)


def test_rows_become_facts_after_the_pending_shuffle_and_facts_are_not_broadcast(synced):
    m, source, df, lookup = synced
    p = plan(jobs.pending_facts(m, m.fact, [(source, df)], lookup))
    assert p.index("Expand") < p.index("SortMergeJoin") < p.index(BY_DAY)
    assert "LeftAnti" in p[p.index("SortMergeJoin"):].splitlines()[0]


def test_facts_by_day_are_the_facts(synced):
    _, source, df, lookup = synced
    a, b = facts_by_day(df, source, lookup), to_facts(df, source, lookup)
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_changes_are_counted_after_the_shuffle(synced):
    m = synced[0]
    p = plan(corrections.changed_facts(m.fact, m.fact))
    assert p.count(BY_DAY) == 1 and "Aggregate" not in p[p.index(BY_DAY):]
