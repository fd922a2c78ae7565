"""A day of one stock holding a third of all rows is split between tasks; results stay whole."""

import contextlib
import datetime as dt
import io
import re
from decimal import Decimal

import pytest

from eavflow.functions import sizing
from eavflow.queries import selection
from tests.tables import STOCKS, write_tables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture
def skew_session(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_MAX_ROWS", 0)
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_day_is_split_and_every_row_stays(skew_session):
    spark = skew_session
    hot_day = dt.date(2023, 3, 1)
    # Made-up rows for the test: stock 1 is re-sent 3,000 times on one day; 6,000 other rows
    # spread over stock 2's days.
    hot = [(1, hot_day, Decimal("1.00"), None, "A", i, None) for i in range(3000)]
    spread = [(2, dt.date(2012, 1, 2) + dt.timedelta(days=i % 3000), Decimal("2.00"), None, None, i, None)
              for i in range(6000)]
    facts = [(2, 1, dt.date(2012, 1, 2) + dt.timedelta(days=i), "2.00") for i in range(0, 3000, 2)]
    tables = write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (hot + spread, None),
                                  "fact": (facts, None)})
    df = selection.find_pending_instrument_daily(spark, tables)
    rows = df.collect()
    loaded = {f[2] for f in facts}
    expected = len(hot) + sum(1 for r in spread if r[1] not in loaded)
    assert len(rows) == expected
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    plan = buf.getvalue()
    assert "isFinalPlan=true" in plan
    final = plan[:plan.index("Initial Plan")]
    assert re.search(r"SortMergeJoin\(skew=true\)[^\n]*LeftAnti", final)
    assert final.count("instrument_daily.parquet") == 1 and final.count("fact.parquet") == 1


def test_loaded_days_are_excluded_whole(spark):
    from eavflow.operators.selection import exclude_loaded
    from eavflow.spec import INSTRUMENT_DAILY
    day = dt.date(2023, 3, 1)
    # Made-up rows for the test: one hot loaded day, one hot unloaded day, and cold days.
    rows = ([(1, day, i) for i in range(500)] + [(2, day, i) for i in range(500)]
            + [(3, day + dt.timedelta(days=i), i) for i in range(300)])
    df = spark.createDataFrame(rows, "instrument_id bigint, trade_date date, x int")
    fact = spark.createDataFrame([(1, 1, day, "v"), (3, 1, day, "v"), (3, 1, day + dt.timedelta(days=2), "v")],
                                 "instrument_id bigint, attribute_id bigint, trade_date date, value string")
    left = exclude_loaded(df, fact, INSTRUMENT_DAILY).collect()
    assert len(left) == 500 + 298 and not any(r[0] == 1 for r in left)
