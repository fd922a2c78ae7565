"""The lake store: atomic versions, idempotent tagged appends, month-scoped rewrites."""

import datetime as dt
import os

import pytest

FACT_DDL = "instrument_id bigint, attribute_id bigint, trade_date date, value string"


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_compaction_keeps_rows_and_merges_segments(spark, tmp_path):
    from eavflow.plans import jobs
    from eavflow.plans.target import open_migration
    from tests.tables import write_tables
    tables = write_tables(spark)
    m = open_migration(spark, tables, str(tmp_path / "lake"), tables)
    for day in (3, 4, 5):
        m.lake.append("fact", facts(spark, [(1, 1, dt.date(2023, 3, day), "v")]))
    assert len(m.lake.state("fact").segments) == 4  # the given (empty) table and three appends
    assert jobs.compact_facts(m) == 3
    assert len(m.lake.state("fact").segments) == 1
    assert m.fact.count() == 3


def test_period_read_lists_only_its_months(spark, tmp_path):
    from eavflow.plans import jobs
    from eavflow.plans.target import open_migration
    from eavflow.spec import Period
    from tests.tables import write_tables
    m = open_migration(spark, write_tables(spark), str(tmp_path / "lake"))
    m.lake.append("fact", facts(spark, [(1, 1, dt.date(2023, 1, 5), "jan"), (1, 1, dt.date(2023, 3, 5), "mar"),
                                        (1, 1, dt.date(2023, 3, 31), "mar2")]))
    df = jobs.facts_in_period(m, Period("2023-03-01", "2023-03-31"))
    assert sorted(r["value"] for r in df.collect()) == ["mar", "mar2"]
    assert df.inputFiles() and all("__month=2023-03-01" in f for f in df.inputFiles())
