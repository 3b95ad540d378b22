"""Shared SQL fragments for the DuckDB reference queries."""

FIELDS_AFTER_TURNOVER = (
    "chg, high_price, low_price, close_price, trade_status, limit_price, limit_flag"
)
FIELDS = f"amt, {FIELDS_AFTER_TURNOVER}"

FINITE_NUMBERS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in ("amt", "chg", "high_price", "low_price", "close_price", "limit_price")
)

CENTS = "round_even((amt / 1e8 + 1e-8) * 100, 0)"
ORDINARY_NAME = "sec_name <> '' AND NOT contains(sec_name, 'ST')"

COUNTS = """
    count(*) FILTER (chg > 0) AS up, count(*) FILTER (chg < 0) AS down, count(*) FILTER (chg = 0) AS flat"""
COUNTS_OR_NULL = """
    nullif(count(*) FILTER (chg > 0), 0) AS up,
    nullif(count(*) FILTER (chg < 0), 0) AS down,
    nullif(count(*) FILTER (chg = 0), 0) AS flat"""
AMOUNT = f"coalesce(sum({CENTS}), 0) / 100 AS amount"

CURRENT_BARS = f"""
deliveries AS (SELECT * REPLACE ({FINITE_NUMBERS}) FROM quotes),
bars AS (
    SELECT *, coalesce(trade_status = '交易', false) AS trading,
           coalesce(limit_flag = 1, false) AS sealed,
           coalesce(high_price = limit_price AND close_price < limit_price, false) AS broken
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, quote_id DESC) = 1
)"""

HISTORY = f"""{CURRENT_BARS},
named AS (SELECT DISTINCT symbol, sector, sec_name FROM industry_members WHERE {ORDINARY_NAME}),
listed AS (SELECT DISTINCT symbol, sector FROM industry_members),
history AS (SELECT * FROM bars WHERE symbol IN (SELECT symbol FROM named))"""

IN_STUDY_WINDOW = "trade_date > DATE '2020-10-19' AND trade_date <= DATE '2020-11-17'"

WORKING_SET = f"""{HISTORY},
working AS (SELECT * FROM history WHERE {IN_STUDY_WINDOW})"""


def valid_date(expr: str) -> str:
    """Return SQL that parses the SQL expression ``expr`` as a date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND NOT starts_with({expr}, '0000')
                    THEN try_strptime(replace({expr}, '-', ''), '%Y%m%d')::DATE END"""
