"""Approximate queries against exact brute-force answers."""

import os

import pytest

from eavflow.queries import reports, selection
from tests.helpers import duck

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def path(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_instruments_per_month_within_five_percent(spark, folder):
    got = {r["month"]: r["instruments"]
           for r in reports.approx_distinct_instruments_per_month(spark, path(folder)).collect()}
    exact = dict(duck(path(folder)).sql(
        "SELECT CAST(date_trunc('month', trade_date) AS DATE), COUNT(DISTINCT instrument_id) FROM fact GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_one_percent_of_rank(spark, folder):
    con = duck(path(folder))
    rows = {r["measure"]: r for r in reports.approx_measure_quantiles(spark, path(folder)).collect()}
    for measure in ("open_price", "close_price", "trade_count", "vwap"):
        values = sorted(v for (v,) in con.sql(
            f"SELECT CAST({measure} AS DOUBLE) FROM instrument_daily WHERE instrument_id IN (SELECT id FROM stock) "
            f"AND {measure} IS NOT NULL AND NOT isnan(CAST({measure} AS DOUBLE))").fetchall())
        n = len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            x = rows[measure][col]
            lo = sum(v < x for v in values)
            hi = sum(v <= x for v in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (measure, col, x, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_estimate_within_ten_percent(spark, folder):
    exact = {(r["source"], r["month"]): r["pending_facts"]
             for r in selection.pending_summary(spark, path(folder)).collect()}
    est = {(r["source"], r["month"]): r["estimated_facts"]
           for r in selection.estimate_load_size(spark, path(folder)).collect()}
    for key, n in exact.items():
        if n >= 1000:
            assert abs(est[key] - n) <= 0.1 * n
