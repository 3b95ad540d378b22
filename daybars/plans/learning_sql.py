"""DuckDB SQL for the rows each model scores and the output columns that do not depend on training."""

from daybars.plans.common_sql import CURRENT_BARS, HISTORY

NEXT_OUTCOMES = f"""
WITH {HISTORY}
SELECT symbol, trade_date, lead(sealed) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_limit_up
FROM history QUALIFY trade_date > DATE '2020-10-19'"""

TURNOVER_STEPS = f"""
WITH {HISTORY}
SELECT symbol, trade_date, amt, lag(amt) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_amt
FROM history WHERE trading AND amt > 0 QUALIFY trade_date > DATE '2020-10-19' AND previous_amt IS NOT NULL"""

BEHAVIOR = f"""
WITH {HISTORY}
SELECT symbol, avg(sealed::INT) AS limit_rate, avg(if(chg > 0, 1, 0)) AS up_rate, avg(ln(amt)) AS log_amt
FROM history WHERE trading AND amt > 0 GROUP BY symbol HAVING count(*) >= 20"""

LISTED_SECTORS = f"""
WITH {HISTORY}
SELECT symbol, if(count(sector) = 1, min(sector), NULL) AS listed_sector
FROM (SELECT symbol FROM bars WHERE trading AND close_price - chg > 0 GROUP BY symbol HAVING count(*) >= 20)
LEFT JOIN listed USING (symbol) GROUP BY symbol"""

ALL_BARS = f"WITH {CURRENT_BARS} SELECT symbol, trade_date FROM bars"
