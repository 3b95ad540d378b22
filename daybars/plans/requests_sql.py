"""The analysis request jobs in DuckDB SQL."""

from daybars.plans.common_sql import (
    AMOUNT,
    COUNTS,
    COUNTS_OR_NULL,
    FINITE_NUMBERS,
    HISTORY,
    valid_date,
)

_REQUESTS_CTE = f"""
requests AS (
    SELECT request_id, symbol_list,
           if(coalesce(end_text, '') = '', make_timestamp(epoch_us(requested_at))::DATE,
              {valid_date("end_text")}) AS end_date,
           if(coalesce(start_text, '') = '', end_date - 30, {valid_date("start_text")}) AS start_date
    FROM analysis_requests
),
entries AS (
    SELECT DISTINCT request_id, unnest(string_split(symbol_list, ',')) AS symbol
    FROM requests WHERE symbol_list <> ''
)"""

REQUEST_WINDOWS = f"""
WITH {_REQUESTS_CTE},
tidied AS (
    SELECT request_id, string_agg(symbol, ',' ORDER BY symbol) AS joined
    FROM entries WHERE symbol <> '' GROUP BY request_id
)
SELECT request_id, start_date, end_date, coalesce(start_date < end_date, false) AS usable,
       strftime(start_date, '%Y%m%d') || '-' || strftime(end_date, '%Y%m%d') AS title,
       if(symbol_list IS NULL, NULL, coalesce(joined, '')) AS symbols
FROM requests LEFT JOIN tidied USING (request_id)"""

WATCHLIST_BREADTH = f"""
WITH {HISTORY}, {_REQUESTS_CTE},
market AS (SELECT trade_date, {COUNTS_OR_NULL}, {AMOUNT} FROM history WHERE trading GROUP BY trade_date)
SELECT request_id, trade_date, {COUNTS_OR_NULL}, {AMOUNT}
FROM requests JOIN entries USING (request_id) JOIN history USING (symbol)
WHERE trading AND trade_date > start_date AND trade_date <= end_date GROUP BY request_id, trade_date
UNION ALL
SELECT request_id, market.* FROM requests JOIN market ON trade_date > start_date AND trade_date <= end_date
WHERE symbol_list IS NULL"""

WATCHLIST_SNAPSHOTS = f"""
WITH {_REQUESTS_CTE},
dated AS (SELECT request_id, end_date AS trade_date, symbol_list FROM requests WHERE end_date IS NOT NULL),
traded AS (SELECT DISTINCT * REPLACE ({FINITE_NUMBERS}) FROM feed_bars WHERE trade_status = '交易'),
chosen AS (
    SELECT request_id, chg, volume
    FROM dated JOIN entries USING (request_id) JOIN traded USING (symbol, trade_date)
    UNION ALL
    SELECT request_id, chg, volume FROM dated JOIN traded USING (trade_date)
    WHERE coalesce(symbol_list, '') = '' AND symbol IN (SELECT symbol FROM universe_members)
)
SELECT request_id, trade_date, {COUNTS}, coalesce(sum(volume), 0)::BIGINT AS volume
FROM dated LEFT JOIN chosen USING (request_id) GROUP BY request_id, trade_date"""
