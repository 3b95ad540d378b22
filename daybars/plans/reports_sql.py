"""The date window reports in DuckDB SQL."""

from daybars.plans.common_sql import (
    AMOUNT,
    CENTS,
    COUNTS,
    COUNTS_OR_NULL,
    FIELDS_AFTER_TURNOVER,
    WORKING_SET,
)
from daybars.plans.reports import INDUSTRIES

_VALUE_COLUMNS = f"{CENTS} / 100 AS amount, {FIELDS_AFTER_TURNOVER}"
_IN_INDEX = "symbol IN (SELECT symbol FROM index_members)"
_SECTOR_BARS = "working JOIN listed USING (symbol) WHERE trading"

CLEAN_QUOTES = (
    f"WITH {WORKING_SET} SELECT symbol, trade_date, {_VALUE_COLUMNS} FROM working"
)

SORT_QUOTES = f"{CLEAN_QUOTES} ORDER BY symbol, trade_date"

PREVIEW_QUOTES = f"{SORT_QUOTES} LIMIT 5"

BAR_SEQUENCE = f"""
WITH {WORKING_SET}
SELECT symbol, trade_date, row_number() OVER (ORDER BY symbol, trade_date) - 1 AS row_no,
       row_number() OVER (PARTITION BY symbol ORDER BY trade_date)::INT AS bar_seq, limit_flag
FROM working ORDER BY symbol, trade_date"""

MARKET_BREADTH = f"""
WITH {WORKING_SET}
SELECT trade_date, {COUNTS_OR_NULL}, {AMOUNT} FROM working WHERE trading GROUP BY trade_date"""

INDEX_BREADTH = f"""
WITH {WORKING_SET}
SELECT trade_date, '大盘' AS sector, {COUNTS_OR_NULL}, {AMOUNT}
FROM working WHERE trading AND {_IN_INDEX} GROUP BY trade_date"""

SECTOR_BREADTH = f"""
WITH {WORKING_SET}
SELECT sector, trade_date, {COUNTS}, {AMOUNT} FROM {_SECTOR_BARS} GROUP BY sector, trade_date"""

SECTOR_SLICE = (
    f"SELECT * EXCLUDE (sector) FROM ({SECTOR_BREADTH}) WHERE sector = 'machinery'"
)

SECTOR_TOTALS = f"WITH {WORKING_SET} SELECT sector, {COUNTS}, {AMOUNT} FROM {_SECTOR_BARS} GROUP BY sector"

SECTOR_TURNOVER_SHARE = f"""
SELECT sector, amount, amount / nullif(sum(amount) OVER (), 0) AS turnover_share FROM ({SECTOR_TOTALS})"""

CLASSIFY_MOVES = f"""
WITH {WORKING_SET}
SELECT symbol, trade_date, {_VALUE_COLUMNS},
       CASE sign(chg) WHEN 1 THEN '上涨' WHEN -1 THEN '下跌' ELSE '平' END AS direction
FROM working WHERE trading AND chg IS NOT NULL"""

QUOTE_SNAPSHOT = """
SELECT DISTINCT symbol, trade_date, CASE WHEN isfinite(chg) THEN chg END AS chg, volume, trade_status
FROM feed_bars
WHERE trade_date = DATE '2020-11-17' AND symbol IN (SELECT symbol FROM universe_members)"""

SNAPSHOT_BREADTH = f"""
SELECT {COUNTS}, coalesce(sum(volume), 0)::BIGINT AS volume
FROM ({QUOTE_SNAPSHOT}) WHERE trade_status = '交易'"""

_LIMIT_UPS_CTE = f"""{WORKING_SET},
runs AS (
    SELECT *, count(*) FILTER (NOT sealed) OVER (PARTITION BY symbol ORDER BY trade_date) AS run FROM working
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS total,
           count(*) OVER (PARTITION BY symbol, run) AS run_length
    FROM runs WHERE sealed
)"""

LIMIT_UP_STOCKS = f"""
WITH {_LIMIT_UPS_CTE}
SELECT symbol, trade_date, sector, sec_name, {_VALUE_COLUMNS} FROM measured JOIN named USING (symbol)"""

FIRST_LIMIT_UPS = f"{LIMIT_UP_STOCKS} WHERE total = 1"

REPEAT_LIMIT_UPS = f"{LIMIT_UP_STOCKS} WHERE total > 1"

CONSECUTIVE_LIMIT_UPS = f"{LIMIT_UP_STOCKS} WHERE run_length > 1"

BROKEN_LIMIT_UPS = f"{CLEAN_QUOTES} WHERE broken"

LIMIT_UPS_PER_SYMBOL = (
    f"WITH {_LIMIT_UPS_CTE} SELECT DISTINCT symbol, total AS limit_ups FROM measured"
)

SECTOR_LIMIT_UP_COUNTS = f"""
WITH {_LIMIT_UPS_CTE}
SELECT sector, count(*) AS limit_ups, count(*) FILTER (total = 1) AS first_limit_ups,
       count(*) FILTER (run_length > 1) AS streak_days
FROM measured JOIN named USING (symbol) GROUP BY sector"""

DISTINCT_SECTORS = f"""
SELECT DISTINCT sector, sector IN (SELECT sector FROM ({SECTOR_TOTALS})) AS in_report FROM industry_members"""

TRADING_DATES = f"SELECT trade_date, strftime(trade_date, '%Y-%m-%d') AS date_label FROM ({INDEX_BREADTH})"

_SERIES_POINTS_CTE = f"""
daily AS (
    SELECT 'sector' AS scope_kind, * FROM ({SECTOR_BREADTH})
    UNION ALL BY NAME SELECT 'market' AS scope_kind, * FROM ({MARKET_BREADTH})
    UNION ALL BY NAME SELECT 'index' AS scope_kind, * EXCLUDE (sector) FROM ({INDEX_BREADTH})
),
points AS (
    SELECT scope_kind, sector, trade_date, unnest(['up', 'down', 'flat', 'amount']) AS measure,
           unnest([up::DOUBLE, down::DOUBLE, flat::DOUBLE, amount]) AS point
    FROM daily
)"""

_INDUSTRY_COLUMNS = ", ".join(
    f"max(point) FILTER (sector = '{name}') AS {name}" for name in INDUSTRIES
)

SECTOR_PIVOT = f"""
WITH {_SERIES_POINTS_CTE}
SELECT trade_date, measure, {_INDUSTRY_COLUMNS}
FROM points WHERE scope_kind = 'sector' GROUP BY trade_date, measure"""

BREADTH_SERIES = f"""
WITH {_SERIES_POINTS_CTE}
SELECT scope_kind, sector, measure, list(trade_date::VARCHAR ORDER BY trade_date) AS date_labels,
       list(point ORDER BY trade_date) AS points
FROM points GROUP BY scope_kind, sector, measure"""

SERIES_MARKERS = f"""
WITH {_SERIES_POINTS_CTE}
SELECT scope_kind, sector, measure, avg(point) AS mean_value,
       max(point) AS max_value,
       first(trade_date ORDER BY point DESC, trade_date) FILTER (point IS NOT NULL) AS max_date,
       min(point) AS min_value,
       first(trade_date ORDER BY point, trade_date) FILTER (point IS NOT NULL) AS min_date
FROM points GROUP BY scope_kind, sector, measure"""
