"""DuckDB reference queries for the database loads."""

from daybars.plans.common_sql import FIELDS
from daybars.plans.ingest_sql import parsed_files_ctes

_LOADED_CTES = f"""{parsed_files_ctes("symbol_files")},
wanted AS (SELECT DISTINCT symbol, symbol || '.csv' AS file_name FROM universe_members),
loaded AS (
    SELECT wanted.symbol, trade_date, {FIELDS} FROM wanted JOIN lines USING (file_name)
    WHERE has_date AND has_fields AND fits AND trade_date IS NOT NULL
)"""

SYMBOL_FILE_BARS = f"WITH {_LOADED_CTES} SELECT * FROM loaded"

LOAD_UNIVERSE_IN_GROUPS = f"""
WITH {_LOADED_CTES}
SELECT symbol, ((row_number() OVER (ORDER BY symbol) - 1) // 600)::INT AS group_no,
       CASE any_value(has_date AND has_fields) WHEN true THEN 'loaded' WHEN false THEN 'rejected'
            ELSE 'missing' END AS outcome,
       count(trade_date) AS row_count, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM wanted LEFT JOIN files USING (file_name) LEFT JOIN loaded USING (symbol) GROUP BY symbol"""
