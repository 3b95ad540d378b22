"""The expected contents of the live tables after all input is processed, in DuckDB SQL."""

from daybars.plans.common_sql import AMOUNT, COUNTS, CURRENT_BARS, FIELDS, HISTORY
from daybars.plans.limit_history_sql import STREAK_MEMBERS

COUNTED_CURRENT_BARS = f"""
WITH {CURRENT_BARS}
SELECT symbol, trade_date, {FIELDS}, quote_id, landed_at, deliveries
FROM bars JOIN (SELECT symbol, trade_date, count(*) AS deliveries FROM quotes GROUP BY symbol, trade_date)
    USING (symbol, trade_date)"""

SECTOR_BREADTH_HISTORY = f"""
WITH {HISTORY}
SELECT sector, trade_date, {COUNTS}, {AMOUNT}
FROM history JOIN listed USING (symbol) WHERE trading GROUP BY sector, trade_date"""

LIMIT_UP_ALERTS = f"""
WITH {HISTORY},
seen AS (
    SELECT symbol, trade_date, min(landed_at) AS first_seen_at, max(landed_at) AS last_seen_at,
           count(*) AS sightings
    FROM quotes WHERE limit_flag = 1 GROUP BY symbol, trade_date
)
SELECT seen.*, sealed AS held FROM seen JOIN history USING (symbol, trade_date)"""

OPEN_STREAKS = f"""
WITH {STREAK_MEMBERS}
SELECT symbol, max(trade_date) AS last_date, arg_max(coalesce(height, 0), trade_date) AS open_run,
       coalesce(max(height), 0) AS longest_run, count(height)::INT AS limit_ups
FROM history LEFT JOIN members USING (symbol, trade_date) GROUP BY symbol"""

HOURLY_LANDINGS = """
SELECT to_timestamp(floor(epoch(landed_at) / 3600) * 3600) AS hour_start, count(*) AS deliveries,
       count(DISTINCT symbol) AS symbols, count(*) FILTER (delay > 0) AS late,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(landed_at))::DATE - trade_date AS delay FROM quotes) GROUP BY 1"""
