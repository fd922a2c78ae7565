"""Declared schemas of the market tables, as DDL strings."""

from __future__ import annotations

_DDL = {
    # source master and lookups
    "stock": "id bigint, ticker string, bloomberg_code string, kind string, sector string, "
             "subsector string, segment string",
    "instrument": "id bigint, isin string",
    "financial_element": "id bigint, name string",
    "stock_future": "id bigint, stock_id bigint",
    "future_contract": "id bigint",
    "index_future": "id bigint, index_id bigint",
    "market_index": "id bigint, b3_code string",
    # source wide daily tables
    "instrument_daily": "instrument_id bigint, trade_date date, open_price decimal(18,2), "
                        "close_price decimal(18,2), status string, trade_count int, vwap double",
    "stock_daily": "instrument_id bigint, trade_date date, open_price decimal(18,2), "
                   "close_price decimal(18,2), volume bigint, dividend_yield decimal(9,2), "
                   "turnover double, ex_dividend boolean, vwap decimal(18,4)",
    # target
    "attribute_registry": "id bigint, name string, dtype string",
    "stock_dim": "id bigint, isin string, ticker string, name string, b3_code string, "
                 "bloomberg_code string, kind string, sector string, subsector string, segment string",
    "fact": "instrument_id bigint, attribute_id bigint, trade_date date, value string",
}

DECLARED: dict[str, str] = dict(_DDL)

SOURCE_TABLES = ("stock", "instrument", "financial_element", "stock_future", "future_contract",
                 "index_future", "market_index", "stock_daily", "instrument_daily")
TARGET_TABLES = ("attribute_registry", "stock_dim", "fact")

REGISTRY_SCHEMA = DECLARED["attribute_registry"]
DIMENSION_SCHEMA = DECLARED["stock_dim"]
FACT_SCHEMA = DECLARED["fact"]


def ddl_fields(ddl: str) -> list[str]:
    """Split a flat DDL string into 'name type' items, respecting parentheses."""
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        out.append("".join(cur).strip())
    return out
