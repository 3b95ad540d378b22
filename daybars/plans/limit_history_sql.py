"""DuckDB SQL equivalents of the full-history limit-up analyses."""

from daybars.plans.common_sql import HISTORY

STREAK_MEMBERS = f"""{HISTORY},
marked AS (
    SELECT *, count(*) FILTER (NOT sealed) OVER bars_so_far AS run,
           lead(sealed) OVER bars_so_far AS next_sealed,
           lead(trading) OVER bars_so_far AS next_trading,
           lead(broken) OVER bars_so_far AS next_broken
    FROM history WINDOW bars_so_far AS (PARTITION BY symbol ORDER BY trade_date)
),
members AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, run ORDER BY trade_date)::INT AS height
    FROM marked WHERE sealed
)"""

LIMIT_UP_STREAKS = f"""
WITH {STREAK_MEMBERS}
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INT AS bars,
       coalesce(sum(amt), 0) AS amt,
       arg_max(CASE WHEN next_trading IS NULL THEN 'open' WHEN NOT next_trading THEN 'suspended'
                    WHEN next_broken THEN 'broken' ELSE 'traded' END, trade_date) AS ended_by
FROM members GROUP BY symbol, run HAVING count(*) > 1"""

STREAK_LADDER = f"""
WITH {STREAK_MEMBERS}
SELECT trade_date, height, count(*) AS symbols, count(next_sealed) AS followed,
       count(*) FILTER (next_sealed) AS promoted, promoted / nullif(followed, 0) AS promotion_rate
FROM members GROUP BY trade_date, height"""

DAILY_LIMIT_SENTIMENT = f"""
WITH {HISTORY}
SELECT *, sealed / (sealed + broken) AS seal_rate FROM (
    SELECT sector, trade_date, count(*) FILTER (sealed) AS sealed, count(*) FILTER (broken) AS broken
    FROM history JOIN named USING (symbol) GROUP BY sector, trade_date
) WHERE sealed + broken > 0"""

_WINDOWED_CTES = f"""{HISTORY},
windowed AS (
    SELECT end_date, symbol, sealed,
           count(*) FILTER (NOT sealed) OVER (PARTITION BY end_date, symbol ORDER BY trade_date) AS run
    FROM history JOIN (SELECT DISTINCT trade_date AS end_date FROM quotes)
      ON trade_date > end_date - 30 AND trade_date <= end_date
)"""

ROLLING_LIMIT_UP_COUNTS = f"""
WITH {_WINDOWED_CTES},
measured AS (
    SELECT *, count(*) OVER (PARTITION BY end_date, symbol) AS total,
           count(*) OVER (PARTITION BY end_date, symbol, run) AS run_length
    FROM windowed WHERE sealed
)
SELECT end_date, sector, count(*) AS limit_ups, count(*) FILTER (total = 1) AS first_limit_ups,
       count(*) FILTER (run_length > 1) AS streak_days
FROM measured JOIN named USING (symbol) GROUP BY end_date, sector"""

EXACT_DISTINCT_LIMIT_UP_SYMBOLS = f"""
WITH {_WINDOWED_CTES}
SELECT end_date, sector, count(*) AS limit_ups, count(DISTINCT symbol) AS symbols
FROM windowed JOIN named USING (symbol) WHERE sealed GROUP BY end_date, sector"""

LIMIT_UP_FOLLOW_THROUGH = f"""
WITH {HISTORY},
closes AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM history WHERE trading AND close_price > 0
),
events AS (
    SELECT *, if(sealed, 'limit_up', 'broken') AS kind, unnest([1, 3, 5]) AS horizon
    FROM closes WHERE sealed OR broken
),
ratios AS (
    SELECT e.symbol, kind, horizon, c.close_price / e.close_price AS ratio
    FROM events e JOIN closes c ON c.symbol = e.symbol AND c.n = e.n + horizon
)
SELECT sector, kind, horizon, count(*) AS cases, count(*) FILTER (ratio > 1) AS rises,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM ratios JOIN named USING (symbol) GROUP BY sector, kind, horizon"""

CO_LIMIT_UP_PAIRS = f"""
WITH {HISTORY},
days AS (
    SELECT symbol, sector, trade_date, count(*) OVER (PARTITION BY symbol, sector) AS total
    FROM history JOIN named USING (symbol) WHERE sealed
)
SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*)::INT AS shared_days,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM days a JOIN days b USING (sector, trade_date) WHERE a.symbol < b.symbol
GROUP BY sector, a.symbol, b.symbol, a.total, b.total
HAVING count(*) >= 5 AND 10 * count(*) >= 7 * (a.total + b.total - count(*))"""

LIMIT_UP_THEME_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({CO_LIMIT_UP_PAIRS}),
edges (symbol, neighbour) AS (
    SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs
),
reach (symbol, reached) AS (
    SELECT symbol, symbol FROM edges
    UNION SELECT reach.symbol, neighbour FROM reach JOIN edges ON edges.symbol = reached
)
SELECT * FROM (SELECT symbol, min(reached) AS theme, count(*) AS theme_size FROM reach GROUP BY symbol)
JOIN (SELECT symbol, count(*) AS links FROM edges GROUP BY symbol) USING (symbol)"""
