"""DuckDB reference queries for the full-history analyses."""

from daybars.plans.common_sql import (
    AMOUNT,
    COUNTS,
    CURRENT_BARS,
    HISTORY,
    ORDINARY_NAME,
)

_SECTOR_BARS = "history JOIN listed USING (symbol) WHERE trading"
_WEEK_START = "date_trunc('week', trade_date)::DATE AS week_start"
_MONTH_START = "date_trunc('month', trade_date)::DATE"

_DAILY_NET = f"""{HISTORY},
daily AS (
    SELECT sector, trade_date, coalesce(sum(sign(chg)), 0)::BIGINT AS net
    FROM {_SECTOR_BARS} GROUP BY sector, trade_date
)"""

_RETURNS = f"""{HISTORY},
moves AS (
    SELECT symbol, trade_date, chg / (close_price - chg) AS r
    FROM history WHERE trading AND close_price - chg > 0
)"""

POINT_IN_TIME_SECTOR_BREADTH = f"""
WITH {CURRENT_BARS},
in_force AS (
    SELECT sector_id, trade_date, max(snapshot_date) AS snapshot_date
    FROM (SELECT DISTINCT sector_id, snapshot_date FROM constituents)
    JOIN (SELECT DISTINCT trade_date FROM bars) ON snapshot_date <= trade_date
    GROUP BY sector_id, trade_date
)
SELECT sector, trade_date, {COUNTS}, {AMOUNT}
FROM in_force JOIN sector_catalogue USING (sector_id)
JOIN (SELECT DISTINCT * FROM constituents) USING (sector_id, snapshot_date)
JOIN bars USING (symbol, trade_date)
WHERE scheme = 'industry' AND trading AND {ORDINARY_NAME} GROUP BY sector, trade_date"""

_TOTALS = f"count(DISTINCT symbol) AS symbols, {COUNTS}, {AMOUNT}"

BREADTH_ROLLUP = f"""
WITH {HISTORY}
SELECT 'sector_month' AS grain, sector, {_MONTH_START} AS month_start, {_TOTALS} FROM {_SECTOR_BARS} GROUP BY 2, 3
UNION ALL SELECT 'sector', sector, NULL, {_TOTALS} FROM {_SECTOR_BARS} GROUP BY 2
UNION ALL SELECT 'month', NULL, {_MONTH_START}, {_TOTALS} FROM history WHERE trading GROUP BY 3
UNION ALL SELECT 'total', NULL, NULL, {_TOTALS} FROM history WHERE trading HAVING count(*) > 0"""

ADVANCE_DECLINE_LINE = f"""
WITH {_DAILY_NET}
SELECT *, sum(net) OVER (PARTITION BY sector ORDER BY trade_date)::BIGINT AS running_net FROM daily"""

BREADTH_OSCILLATOR = f"""
WITH RECURSIVE {_DAILY_NET},
steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY trade_date) AS n FROM daily),
smoothed AS (
    SELECT *, net::DOUBLE AS fast, net::DOUBLE AS slow FROM steps WHERE n = 1
    UNION ALL
    SELECT s.*, fast + 0.1 * (s.net - fast), slow + 0.05 * (s.net - slow)
    FROM smoothed p JOIN steps s ON s.sector = p.sector AND s.n = p.n + 1
)
SELECT sector, trade_date, net, fast, slow, fast - slow AS oscillator FROM smoothed"""

SECTOR_ROTATION = f"""
WITH {HISTORY},
weekly AS (SELECT sector, {_WEEK_START}, {AMOUNT} FROM {_SECTOR_BARS} GROUP BY 1, 2),
ranked AS (
    SELECT *, amount / nullif(round(sum(amount) OVER (PARTITION BY week_start), 2), 0) AS turnover_share,
           rank() OVER (PARTITION BY week_start ORDER BY amount DESC)::INT AS turnover_rank
    FROM weekly
)
SELECT this.*, prior.turnover_share AS previous_share, prior.turnover_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS prior ON prior.sector = this.sector AND prior.week_start = this.week_start - 7"""

SECTOR_TURNOVER_LEADERS = f"""
WITH {HISTORY}
SELECT sector, trade_date,
       row_number() OVER (PARTITION BY sector, trade_date ORDER BY amt DESC, symbol)::INT AS place,
       symbol, amt, amt / sum(amt) OVER (PARTITION BY sector, trade_date) AS turnover_share
FROM {_SECTOR_BARS} AND amt > 0 QUALIFY place <= 10"""

SORTED_MONTHLY_TURNOVER = f"""
WITH {HISTORY}
SELECT sector, {_MONTH_START} AS month_start, list(amt ORDER BY amt) AS amts
FROM {_SECTOR_BARS} AND amt IS NOT NULL GROUP BY 1, 2"""

WEEKLY_BARS = f"""
WITH {CURRENT_BARS}
SELECT symbol, {_WEEK_START}, count(*) AS bars, count(*) FILTER (sealed) AS limit_ups,
       max(high_price) AS high_price, min(low_price) AS low_price,
       last(close_price ORDER BY trade_date) FILTER (close_price IS NOT NULL) AS close_price, sum(amt) AS amt
FROM bars WHERE trading GROUP BY 1, 2"""

MOVING_AVERAGE_BREADTH = f"""
WITH {HISTORY},
framed AS (
    SELECT trade_date, round(close_price * 100) AS cents, list(round(close_price * 100)) OVER (
               PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS earlier
    FROM history WHERE trading AND close_price > 0
)
SELECT trade_date, count(*) AS eligible,
       count(*) FILTER (20 * cents > list_sum(earlier) + cents) AS above_average,
       count(*) FILTER (cents > list_max(earlier)) AS new_highs,
       count(*) FILTER (cents < list_min(earlier)) AS new_lows
FROM framed WHERE len(earlier) = 19 GROUP BY trade_date"""

TURNOVER_SURGES = f"""
WITH {HISTORY}
SELECT symbol, trade_date, amt, median(amt) OVER earlier AS usual_amt, amt / usual_amt AS surge,
       sealed AS limit_up
FROM history WHERE trading AND amt > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND amt >= 3 * usual_amt"""

SYMBOL_STRENGTH_INDEX = f"""
WITH RECURSIVE {HISTORY},
steps AS MATERIALIZED (
    SELECT symbol, trade_date, greatest(chg, 0) AS gain, greatest(-chg, 0) AS loss,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM history WHERE trading AND chg IS NOT NULL
),
smoothed AS (
    SELECT symbol, max(n) AS n, max(trade_date) AS trade_date, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM steps WHERE n <= 14 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT s.symbol, s.n, s.trade_date, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed p JOIN steps s ON s.symbol = p.symbol AND s.n = p.n + 1
)
SELECT * EXCLUDE (n), 100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS strength FROM smoothed"""

_CORRELATION = "if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation"

SECTOR_RETURN_CORRELATION = f"""
WITH {_RETURNS},
daily AS (SELECT sector, trade_date, avg(r) AS r FROM moves JOIN listed USING (symbol) GROUP BY 1, 2)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS shared_days, {_CORRELATION}
FROM daily a JOIN daily b USING (trade_date) WHERE a.sector < b.sector GROUP BY 1, 2"""

SYMBOL_BETA = f"""
WITH {_RETURNS},
b AS (SELECT trade_date, avg(r) AS r FROM moves SEMI JOIN index_members USING (symbol) GROUP BY trade_date)
SELECT symbol, count(*) AS observations, if(min(b.r) < max(b.r), regr_slope(a.r, b.r), NULL) AS beta,
       {_CORRELATION}
FROM moves a JOIN b USING (trade_date) GROUP BY symbol HAVING count(*) >= 20"""

ALL_SIMILAR_SYMBOLS = f"""
WITH {_RETURNS},
vectors AS (
    SELECT symbol, trade_date, r / nullif(sqrt(sum(r * r) OVER (PARTITION BY symbol)), 0) AS weight
    FROM moves QUALIFY count(*) OVER (PARTITION BY symbol) >= 20
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.weight * b.weight) AS similarity
FROM vectors a JOIN vectors b USING (trade_date) WHERE a.symbol < b.symbol
GROUP BY 1, 2 HAVING similarity >= 0.9"""
