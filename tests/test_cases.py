"""Hand-written cases for the decisions the migration makes on small, odd inputs."""

import pytest

from eavflow.operators import registry as reg
from eavflow.operators.reshape import to_facts, unpivot_cells
from eavflow.operators.selection import filter_period
from eavflow.plans import jobs
from eavflow.plans.target import open_migration
from eavflow.queries import loading, selection
from eavflow.spec import INSTRUMENT_DAILY, STOCK_DAILY, Period, WideSource
from tests.tables import DEC, REGISTRY, STOCKS, D, write_tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def migration(spark, tmp_path, tables):
    return open_migration(spark, tables, str(tmp_path / "lake"), tables)


def test_incremental_load_small_case(spark, tmp_path):
    daily = [
        (1, D(2020, 1, 2), DEC("9.50"), DEC("10.00"), "A", None, None),   # day already loaded
        (1, D(2020, 1, 3), DEC("10.00"), None, "O'K", None, None),        # apostrophe kept as text
        (2, D(2020, 1, 2), None, None, None, None, None),                 # no measure
        (2, D(2020, 1, 3), DEC("0.00"), None, "", None, float("nan")),    # zero, empty string, NaN kept
        (3, D(2020, 1, 3), DEC("1.00"), DEC("2.00"), "A", 5, 1.5),        # not a stock
    ]
    tables = write_tables(spark, {
        "stock": (STOCKS, None), "instrument_daily": (daily, None), "attribute_registry": (REGISTRY, None),
        "fact": ([(1, 1, D(2020, 1, 2), "10.00")], None)})
    m = migration(spark, tmp_path, tables)
    res = jobs.load_incremental(m, ["instrument_daily"])
    assert res.facts == 5
    got = rows(m.fact.where("trade_date = DATE'2020-01-03'"))
    assert got == [(1, 2, D(2020, 1, 3), "10.00"), (1, 3, D(2020, 1, 3), "O'K"),
                   (2, 2, D(2020, 1, 3), "0.00"), (2, 3, D(2020, 1, 3), ""), (2, 10, D(2020, 1, 3), "NaN")]
    assert jobs.load_incremental(m, ["instrument_daily"]).facts == 0


def test_empty_registry_ids_start_at_one(spark):
    empty = spark.createDataFrame([], "id bigint, name string, dtype string")
    cols = spark.createDataFrame([("s", "b", "long"), ("s", "a", "string")], "source string, name string, dtype string")
    assert rows(reg.new_attributes(empty, cols)) == [(1, "a", "string"), (2, "b", "long")]
    assert reg.max_id(empty).first()["max_id"] == 0


def test_name_with_two_types_gets_two_rows_and_facts_use_the_higher_id(spark):
    registry = spark.createDataFrame([(5, "x", "decimal")], "id bigint, name string, dtype string")
    cols = spark.createDataFrame([("a", "vwap", "double"), ("b", "vwap", "decimal")],
                                 "source string, name string, dtype string")
    new = reg.new_attributes(registry, cols)
    assert rows(new) == [(6, "vwap", "decimal"), (7, "vwap", "double")]
    assert reg.lookup_dict(registry.unionByName(new), spark.createDataFrame([], "vwap double"))["vwap"] == 7


def test_null_registry_name_makes_nothing_new(spark):
    registry = spark.createDataFrame([(1, None, "string")], "id bigint, name string, dtype string")
    cols = spark.createDataFrame([("a", "vwap", "double")], "source string, name string, dtype string")
    assert reg.new_attributes(registry, cols).count() == 0


def test_names_compare_case_sensitively(spark):
    registry = spark.createDataFrame([(9, "Status", "string")], "id bigint, name string, dtype string")
    cols = spark.createDataFrame([("a", "status", "string")], "source string, name string, dtype string")
    assert rows(reg.new_attributes(registry, cols)) == [(10, "status", "string")]


def test_null_dimension_id_makes_no_stock_new(spark, tmp_path):
    tables = write_tables(spark, {"stock": (STOCKS, None),
                                  "stock_dim": ([(None, None, "T9", None, None, None, None, None, None, None)], None)})
    m = migration(spark, tmp_path, tables)
    assert jobs.migrate_dimension(m) == 0


def test_source_id_column_is_neither_registered_nor_unpivoted(spark):
    df = spark.createDataFrame([(7, 1, D(2020, 1, 1), 3)], "id bigint, instrument_id bigint, trade_date date, m int")
    src = WideSource("w")
    assert src.measures(df) == ["m"]
    assert rows(unpivot_cells(df, src)) == [(1, D(2020, 1, 1), "m", "3")]


def test_unregistered_measure_with_a_value_is_an_error(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), 3)], "instrument_id bigint, trade_date date, m int")
    with pytest.raises(Exception, match="not in the registry"):
        to_facts(df, WideSource("w"), {}).collect()


def test_unregistered_measure_that_is_null_loads_nothing(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), None, 2)], "instrument_id bigint, trade_date date, m int, k int")
    assert rows(to_facts(df, WideSource("w"), {"k": 4})) == [(1, 4, D(2020, 1, 1), "2")]


def test_stock_daily_row_with_only_prices_is_not_pending(spark, tmp_path):
    sd = [(1, D(2021, 1, 4), DEC("1.00"), DEC("2.00"), None, None, None, None, None),
          (1, D(2021, 1, 5), DEC("1.00"), DEC("2.00"), 10, None, None, False, None)]
    tables = write_tables(spark, {"stock": (STOCKS, None), "stock_daily": (sd, None)})
    pending = selection.find_pending_stock_daily(spark, tables)
    assert [r["trade_date"] for r in pending.collect()] == [D(2021, 1, 5)]


def test_duplicate_rows_give_duplicate_facts(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), 3)] * 2, "instrument_id bigint, trade_date date, m int")
    assert to_facts(df, WideSource("w"), {"m": 1}).count() == 2


def test_doubles_render_like_java(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), v) for v in (1e7, 0.001, 1e-4, float("nan"), 123.5, 0.0)],
                               "instrument_id bigint, trade_date date, x double")
    got = sorted(r["value"] for r in unpivot_cells(df, WideSource("w")).collect())
    assert got == sorted(["1.0E7", "0.001", "1.0E-4", "NaN", "123.5", "0.0"])


def test_decimals_keep_their_scale_and_booleans_are_lower_case(spark):
    df = spark.createDataFrame([(1, D(2020, 1, 1), DEC("7.05"), DEC("0.00"), True)],
                               "instrument_id bigint, trade_date date, a decimal(9,2), b decimal(18,4), c boolean")
    assert sorted(r["value"] for r in unpivot_cells(df, WideSource("w")).collect()) == ["0.0000", "7.05", "true"]


def test_period_bounds_are_inclusive_and_ordered(spark):
    df = spark.createDataFrame([(D(2020, 1, 1),), (D(2020, 1, 2),), (D(2020, 1, 3),)], "trade_date date")
    assert filter_period(df, Period("2020-01-02", "2020-01-02")).count() == 1
    assert filter_period(df, Period("2020-01-01", "2020-01-03")).count() == 3
    with pytest.raises(ValueError):
        Period("2020-01-03", "2020-01-01")


def test_source_without_measures_or_prices_is_an_error(spark):
    bare = spark.createDataFrame([(1, D(2020, 1, 1))], "instrument_id bigint, trade_date date")
    with pytest.raises(ValueError, match="no measure"):
        INSTRUMENT_DAILY.load_measures(bare)
    no_price = spark.createDataFrame([(1, D(2020, 1, 1), 3)], "instrument_id bigint, trade_date date, volume int")
    with pytest.raises(ValueError, match="lacks excluded"):
        STOCK_DAILY.load_measures(no_price)


def test_period_purge_empties_a_month_and_keeps_other_dates(spark, tmp_path):
    daily = [(1, D(2023, 3, 10), DEC("1.00"), None, None, None, None)]
    facts = [(1, 1, D(2023, 3, 2), "1.00"), (1, 1, D(2023, 2, 2), "1.00"), (2, 1, D(2023, 3, 2), "5.00")]
    tables = write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (daily, None),
                                  "attribute_registry": (REGISTRY, None), "fact": (facts, None)})
    m = migration(spark, tmp_path, tables)
    counts = jobs.reload_period(m, Period("2023-03-01", "2023-03-31"))
    assert counts["fact_purged"] == 1 and counts["fact"] == 1
    assert rows(m.fact) == [(1, 1, D(2023, 2, 2), "1.00"), (1, 2, D(2023, 3, 10), "1.00"),
                            (2, 1, D(2023, 3, 2), "5.00")]


def test_history_purge_removes_every_date_of_active_stocks(spark, tmp_path):
    daily = [(1, D(2023, 3, 10), None, None, None, None, None)]
    facts = [(1, 1, D(2020, 1, 2), "1.00"), (2, 1, D(2020, 1, 2), "5.00")]
    tables = write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (daily, None),
                                  "attribute_registry": (REGISTRY, None), "fact": (facts, None)})
    m = migration(spark, tmp_path, tables)
    jobs.reload_period(m, Period("2023-03-01", "2023-03-31"), scope="history")
    assert rows(m.fact) == [(2, 1, D(2020, 1, 2), "5.00")]


def test_same_day_in_both_sources_loads_from_both(spark, tmp_path):
    idl = [(1, D(2022, 5, 2), DEC("1.00"), None, None, None, None)]
    sdl = [(1, D(2022, 5, 2), DEC("1.00"), DEC("1.10"), 100, None, None, None, None)]
    tables = write_tables(spark, {"stock": (STOCKS, None), "instrument_daily": (idl, None),
                                  "stock_daily": (sdl, None), "attribute_registry": (REGISTRY, None)})
    m = migration(spark, tmp_path, tables)
    counts = jobs.run_migration(m)
    assert counts["fact"] == 2
    assert jobs.run_migration(m) == {"attribute_registry": 0, "stock_dim": 0, "fact": 0}


def test_run_counts_are_true_counts(spark, tmp_path):
    tables = write_tables(spark, {"stock": (STOCKS, None),
                                  "instrument_daily": ([(2, D(2022, 5, 2), None, None, "A", 3, None)], None)})
    m = migration(spark, tmp_path, tables)
    counts = jobs.run_migration(m)
    assert counts == {"attribute_registry": 10, "stock_dim": 2, "fact": 2}


def test_dimension_keeps_one_row_per_index_code(spark, tmp_path):
    tables = write_tables(spark, {
        "stock": (STOCKS, None), "instrument": ([(1, " br1")], None), "financial_element": ([(1, "D'Or")], None),
        "stock_future": ([(10, 1), (11, 1), (12, 1)], None), "index_future": ([(10, 5), (11, 77)], None),
        "market_index": ([(5, "IBOV")], None)})
    flat = loading.fresh_migration(spark, tables, "dim-case")
    got = jobs.flattened_stocks(flat).where("id = 1").select("id", "isin", "name", "b3_code").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, " br1", "D'Or", None), (1, " br1", "D'Or", "IBOV")], key=str)


def test_fill_rates_of_empty_sources_do_not_fail(spark):
    from eavflow.queries import catalog
    tables = write_tables(spark)
    rows_out = catalog.measure_fill_rates(spark, tables).collect()
    assert rows_out and all(r["row_count"] == 0 and r["fill_rate"] is None for r in rows_out)


def test_period_reload_run_twice_equals_once(spark, tmp_path):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    once = open_migration(spark, folder, str(tmp_path / "once"), folder)
    twice = open_migration(spark, folder, str(tmp_path / "twice"), folder)
    period = Period("2023-03-01", "2023-03-31")
    jobs.reload_period(once, period)
    jobs.reload_period(twice, period)
    jobs.reload_period(twice, period)
    assert sorted(map(tuple, once.fact.collect()), key=str) == sorted(map(tuple, twice.fact.collect()), key=str)
    assert sorted(map(tuple, once.dimension.collect()), key=str) == sorted(map(tuple, twice.dimension.collect()), key=str)


def test_measure_of_a_rejected_type_fails_the_load(spark):
    from eavflow.functions.types import is_loadable
    df = spark.createDataFrame([(1, D(2020, 1, 1), [1, 2])], "instrument_id bigint, trade_date date, tags array<int>")
    assert not is_loadable(df.schema["tags"].dataType)
    with pytest.raises(ValueError, match="cannot hold a fact value"):
        to_facts(df, WideSource("w"), {"tags": 1})
