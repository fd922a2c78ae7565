"""Building blocks for the DuckDB statements kept beside the queries."""

from __future__ import annotations


def java_double_text(x: str) -> str:
    """DuckDB expression rendering double ``x`` as Java prints it: plain for 1e-3 <= |x| < 1e7,
    otherwise mantissa 'E' exponent ('1.0E7'), and 'NaN', 'Infinity', '-Infinity'."""
    a = f"CAST(abs({x}) AS VARCHAR)"
    ip = f"split_part({a}, '.', 1)"
    fp = f"split_part({a}, '.', 2)"
    big_digits = f"rtrim({ip} || {fp}, '0')"
    small_digits = f"rtrim(ltrim({fp}, '0'), '0')"
    lead_zeros = f"(length({fp}) - length(ltrim({fp}, '0')))"

    def mant(d: str) -> str:
        return f"(left({d}, 1) || '.' || CASE WHEN length({d}) > 1 THEN substr({d}, 2) ELSE '0' END)"

    e_mant = f"split_part({a}, 'e', 1)"
    sci = (f"CASE WHEN contains({a}, 'e') THEN {e_mant} || CASE WHEN contains({e_mant}, '.') THEN '' ELSE '.0' END"
           f" || 'E' || CAST(CAST(split_part({a}, 'e', 2) AS INTEGER) AS VARCHAR)"
           f" WHEN {ip} <> '0' THEN {mant(big_digits)} || 'E' || CAST(length({ip}) - 1 AS VARCHAR)"
           f" ELSE {mant(small_digits)} || 'E-' || CAST({lead_zeros} + 1 AS VARCHAR) END")
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN'"
            f" WHEN {x} = CAST('infinity' AS DOUBLE) THEN 'Infinity'"
            f" WHEN {x} = CAST('-infinity' AS DOUBLE) THEN '-Infinity'"
            f" WHEN {x} = 0 THEN CASE WHEN CAST({x} AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END"
            f" WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN CAST({x} AS VARCHAR)"
            f" ELSE CASE WHEN {x} < 0 THEN '-' ELSE '' END || ({sci}) END")


# Measure columns of the two wide sources and how their cells are rendered in SQL.
INSTRUMENT_DAILY_CELLS = {
    "open_price": "CAST(open_price AS VARCHAR)",
    "close_price": "CAST(close_price AS VARCHAR)",
    "status": "status",
    "trade_count": "CAST(trade_count AS VARCHAR)",
    "vwap": java_double_text("vwap"),
}
STOCK_DAILY_CELLS = {
    "volume": "CAST(volume AS VARCHAR)",
    "dividend_yield": "CAST(dividend_yield AS VARCHAR)",
    "turnover": java_double_text("turnover"),
    "ex_dividend": "CAST(ex_dividend AS VARCHAR)",
    "vwap": "CAST(vwap AS VARCHAR)",
}


def cells(table: str, rendering: dict[str, str], where: str = "TRUE", extra: str = "") -> str:
    """UNION ALL of (instrument_id, trade_date, name, value) over ``rendering``'s columns."""
    return "\nUNION ALL ".join(
        f"SELECT instrument_id, trade_date, '{n}' AS name, {r} AS value{extra} FROM {table} WHERE {where}"
        for n, r in rendering.items())


# Registry after a sync: the given rows plus the new (name, dtype) pairs numbered after the max.
DTYPE_FAMILY = ("CASE WHEN data_type LIKE 'DECIMAL%' THEN 'decimal' WHEN data_type = 'BIGINT' THEN 'long'"
                " WHEN data_type = 'INTEGER' THEN 'integer' WHEN data_type = 'DOUBLE' THEN 'double'"
                " WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BOOLEAN' THEN 'boolean'"
                " WHEN data_type = 'DATE' THEN 'date' ELSE lower(data_type) END")

SOURCE_COLUMNS_CTE = (
    "source_columns AS (SELECT DISTINCT table_name AS source, column_name AS name, "
    f"{DTYPE_FAMILY} AS dtype FROM information_schema.columns "
    "WHERE table_name IN ('instrument_daily', 'stock_daily') "
    "AND column_name NOT IN ('instrument_id', 'trade_date', 'id'))")

NEW_ATTRIBUTES_CTE = (
    "new_attributes AS (SELECT CAST((SELECT COALESCE(MAX(id), 0) FROM attribute_registry) "
    "+ ROW_NUMBER() OVER (ORDER BY name, dtype) AS BIGINT) AS id, name, dtype "
    "FROM (SELECT DISTINCT name, dtype FROM source_columns "
    "WHERE name NOT IN (SELECT name FROM attribute_registry)) c)")

REGISTRY_CTE = ("registry AS (SELECT id, name, dtype FROM attribute_registry "
                "UNION ALL SELECT id, name, dtype FROM new_attributes)")

LOOKUP_CTE = ("lookup AS (SELECT name, MAX(id) AS attribute_id FROM registry "
              "WHERE name IS NOT NULL GROUP BY name)")

SYNCED_REGISTRY = f"{SOURCE_COLUMNS_CTE},\n{NEW_ATTRIBUTES_CTE},\n{REGISTRY_CTE},\n{LOOKUP_CTE}"

PENDING_INSTRUMENT_DAILY = (
    "SELECT d.* FROM instrument_daily d WHERE d.instrument_id IN (SELECT id FROM stock) "
    "AND d.trade_date IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.instrument_id = d.instrument_id AND f.trade_date = d.trade_date) "
    "AND (d.open_price IS NOT NULL OR d.close_price IS NOT NULL OR d.status IS NOT NULL "
    "OR d.trade_count IS NOT NULL OR d.vwap IS NOT NULL)")

PENDING_STOCK_DAILY = (
    "SELECT d.* FROM stock_daily d WHERE d.instrument_id IN (SELECT id FROM stock) "
    "AND d.trade_date IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.instrument_id = d.instrument_id AND f.trade_date = d.trade_date) "
    "AND (d.volume IS NOT NULL OR d.dividend_yield IS NOT NULL OR d.turnover IS NOT NULL "
    "OR d.ex_dividend IS NOT NULL OR d.vwap IS NOT NULL)")


def facts_of(rows_sql: str, rendering: dict[str, str]) -> str:
    """Facts (instrument_id, attribute_id, trade_date, value) of the rows of ``rows_sql``."""
    return (f"SELECT c.instrument_id, l.attribute_id, c.trade_date, c.value FROM ("
            f"{cells(f'({rows_sql}) r', rendering)}) c JOIN lookup l ON l.name = c.name "
            f"WHERE c.value IS NOT NULL")
