"""Comparison helpers: run SQL in DuckDB over the same Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(f"{tables_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_bag(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall())


def assert_same_bag(df, con, sql: str) -> None:
    got, want = spark_bag(df), duck_bag(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")
