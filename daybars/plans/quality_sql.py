"""DuckDB SQL equivalents of the data quality reports."""

from daybars.plans.common_sql import (
    AMOUNT,
    CENTS,
    COUNTS,
    CURRENT_BARS,
    FIELDS,
    FINITE_NUMBERS,
    HISTORY,
    IN_STUDY_WINDOW,
)
from daybars.schemas import BAR_FIELDS

_NORMALISED_STATUS = "nullif(trade_status, '') AS trade_status"
_CHANGED_FIELDS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in BAR_FIELDS
)

AUDIT_QUOTES = f"""
WITH {CURRENT_BARS}
SELECT * FROM (
    SELECT symbol, trade_date, unnest([
        if(trading AND amt + chg + close_price IS NULL, 'missing_value', NULL),
        if(amt < 0, 'negative_amt', NULL),
        if(low_price > close_price OR close_price > high_price OR low_price > high_price,
           'price_order', NULL),
        if(high_price > limit_price, 'above_limit', NULL),
        if((limit_flag = 1) <> (close_price = limit_price), 'flag_mismatch', NULL)
    ]) AS defect, quote_id
    FROM bars
) WHERE defect IS NOT NULL"""

QUOTE_REVISIONS = f"""
WITH numbered AS (
    SELECT * REPLACE ({FINITE_NUMBERS}, {_NORMALISED_STATUS}),
           row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at, quote_id) AS delivery_no
    FROM quotes
)
SELECT b.quote_id, b.symbol, b.trade_date, b.landed_at, a.quote_id AS previous_quote_id,
       concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM numbered a JOIN numbered b
  ON a.symbol = b.symbol AND a.trade_date = b.trade_date AND a.delivery_no + 1 = b.delivery_no
WHERE changed_fields <> ''"""

COVERAGE_GAPS = """
WITH held AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_held
    FROM (SELECT DISTINCT symbol, trade_date FROM quotes)
)
SELECT symbol, min(market_day) AS gap_start, max(market_day) AS gap_end, count(*)::INT AS missing_days
FROM held JOIN (SELECT DISTINCT trade_date AS market_day FROM quotes)
  ON market_day > trade_date AND market_day < next_held
GROUP BY symbol, trade_date"""

RECONCILE_WITH_FEED = f"""
WITH {CURRENT_BARS},
a AS (
    SELECT * REPLACE ({_NORMALISED_STATUS}) FROM (SELECT symbol, trade_date, {FIELDS} FROM bars)
    WHERE trade_date >= (SELECT min(trade_date) FROM feed_bars)
      AND trade_date <= (SELECT max(trade_date) FROM feed_bars)
),
b AS (SELECT DISTINCT * REPLACE ({FINITE_NUMBERS}, {_NORMALISED_STATUS}) FROM feed_bars)
SELECT symbol, trade_date, 'differs' AS finding, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields
FROM a JOIN b USING (symbol, trade_date) WHERE changed_fields <> ''
UNION ALL SELECT symbol, trade_date, 'not_in_feed', NULL FROM a ANTI JOIN b USING (symbol, trade_date)
UNION ALL SELECT symbol, trade_date, 'not_stored', NULL FROM b ANTI JOIN a USING (symbol, trade_date)"""

WORKING_SET_EXCLUSIONS = f"""
WITH {HISTORY}
SELECT symbol,
       CASE WHEN symbol NOT IN (SELECT symbol FROM industry_members) THEN 'no_industry'
            WHEN symbol IN (SELECT symbol FROM industry_members WHERE contains(sec_name, 'ST')) THEN 'st'
            ELSE 'no_name' END AS reason,
       count(*) AS bars, count(*) FILTER (sealed) AS limit_ups, coalesce(sum(amt), 0) AS amt
FROM bars ANTI JOIN named USING (symbol) WHERE {IN_STUDY_WINDOW} GROUP BY symbol"""

SUSPENSION_SPELLS = f"""
WITH {CURRENT_BARS},
ahead AS (
    SELECT *, min(trade_date) FILTER (trading) OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS comeback
    FROM bars
),
spells AS (
    SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INT AS bars,
           comeback AS resumed_on
    FROM ahead WHERE NOT trading GROUP BY symbol, comeback
)
SELECT spells.*, b.sealed AS resumed_limit_up
FROM spells LEFT JOIN bars b ON b.symbol = spells.symbol AND b.trade_date = resumed_on"""

_SCOPES = """
scopes (report, sector, symbol) AS (
    SELECT 'market_breadth', NULL, symbol FROM named
    UNION SELECT 'index_breadth', '大盘', symbol FROM index_members
    UNION SELECT 'sector_breadth', sector, symbol FROM listed
)"""
_LANDED_BY_CUT_OFF = "epoch_us(landed_at) <= epoch_us(TIMESTAMP '2020-11-17 16:00:00')"


def _breadth_measures_sql(landed_at_filter: str) -> str:
    return f"""
WITH quotes AS (FROM all_quotes WHERE trade_date <= DATE '2020-11-17' AND {landed_at_filter}), {HISTORY}, {_SCOPES}
SELECT report, sector, trade_date, unnest(['up', 'down', 'flat', 'amount']) AS measure,
       unnest([up, down, flat, amount]) AS figure
FROM (
    SELECT report, sector, trade_date, {COUNTS}, {AMOUNT} FROM history JOIN scopes USING (symbol)
    WHERE trading GROUP BY ALL
)"""


REPORT_RESTATEMENTS = f"""
WITH all_quotes AS (FROM quotes)
SELECT report, sector, trade_date, measure, sum(published) AS published_value, sum(latest) AS current_value,
       round(sum(latest) - sum(published), 2) AS difference
FROM (
    SELECT *, figure AS published, 0 AS latest
    FROM ({_breadth_measures_sql(_LANDED_BY_CUT_OFF)})
    UNION ALL SELECT *, 0, figure FROM ({_breadth_measures_sql("true")})
)
GROUP BY ALL HAVING difference <> 0"""

RESTATEMENT_CAUSES = f"""
WITH restated AS ({REPORT_RESTATEMENTS}), {HISTORY}, {_SCOPES},
parts AS (
    SELECT symbol, trade_date, quote_id, landed_at, trade_status, unnest(['up', 'down', 'flat', 'amount']) AS measure,
           unnest([(chg > 0)::INT * 100, (chg < 0)::INT * 100, (chg = 0)::INT * 100, {CENTS}]) AS cents
    FROM deliveries SEMI JOIN named USING (symbol)
),
steps AS (
    SELECT *, lag(quote_id) OVER in_order AS previous_quote_id, part - lag(part, 1, 0) OVER in_order AS step
    FROM (SELECT *, coalesce(if(trade_status = '交易', cents, 0), 0) AS part FROM parts)
    WINDOW in_order AS (PARTITION BY symbol, trade_date, measure ORDER BY landed_at, quote_id)
)
SELECT report, scopes.sector, trade_date, measure, quote_id, symbol, landed_at, previous_quote_id,
       step / 100 AS contribution, difference
FROM steps JOIN scopes USING (symbol) JOIN restated USING (report, trade_date, measure)
WHERE scopes.sector IS NOT DISTINCT FROM restated.sector AND step <> 0 AND NOT {_LANDED_BY_CUT_OFF}"""
