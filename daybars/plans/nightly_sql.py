"""DuckDB SQL equivalents of the end-to-end pipelines."""

from daybars.plans import reports_sql
from daybars.plans.common_sql import AMOUNT, COUNTS, IN_STUDY_WINDOW, ORDINARY_NAME
from daybars.plans.ingest_sql import DOWNLOAD_AND_MERGE, INCREMENTAL_REFRESH
from daybars.plans.lists_sql import MEMBERS_AS_OF

STANDARD_REPORTS = {
    "market_breadth": reports_sql.MARKET_BREADTH,
    "index_breadth": reports_sql.INDEX_BREADTH,
    "sector_breadth": reports_sql.SECTOR_BREADTH,
    "sector_totals": reports_sql.SECTOR_TOTALS,
    "limit_up_stocks": reports_sql.LIMIT_UP_STOCKS,
    "first_limit_ups": reports_sql.FIRST_LIMIT_UPS,
    "consecutive_limit_ups": reports_sql.CONSECUTIVE_LIMIT_UPS,
}

_REPORTS_UNION = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, * FROM ({sql})"
    for name, sql in STANDARD_REPORTS.items()
)

EXPORT_REPORTS = f"SELECT report, trade_date, sector, symbol, up, down, flat, amount FROM ({_REPORTS_UNION})"

_IN_BOTH_DOWNLOADS = (
    "trade_date > DATE '2020-10-19' AND trade_date <= DATE '2020-11-30'"
)

INCREMENTAL_REPORTS = f"""
WITH quotes AS MATERIALIZED (SELECT *, 0 AS quote_id, 0 AS landed_at FROM ({INCREMENTAL_REFRESH}))
{EXPORT_REPORTS.replace(IN_STUDY_WINDOW, _IN_BOTH_DOWNLOADS)}"""

REFRESH_AND_REPORT = f"""
WITH built AS ({MEMBERS_AS_OF}),
universe_members AS (SELECT * FROM built WHERE scheme = 'universe'),
industry AS (SELECT * FROM built WHERE scheme = 'industry')
SELECT sector, trade_date, {COUNTS}, {AMOUNT}, count(*) FILTER (limit_flag = 1) AS limit_ups
FROM ({DOWNLOAD_AND_MERGE}) JOIN (SELECT DISTINCT symbol, sector FROM industry) USING (symbol)
WHERE {IN_STUDY_WINDOW} AND trade_status = '交易'
  AND symbol IN (SELECT symbol FROM industry WHERE {ORDINARY_NAME})
GROUP BY sector, trade_date"""

_SUMMARIES = {
    "sector_turnover_share": reports_sql.SECTOR_TURNOVER_SHARE,
    "sector_limit_up_counts": reports_sql.SECTOR_LIMIT_UP_COUNTS,
    **{name: sql for name, sql in STANDARD_REPORTS.items() if "limit_up" not in name},
    "sector_pivot": f"""
        WITH cells AS ({reports_sql.SECTOR_BREADTH})
        FROM (SELECT DISTINCT trade_date FROM cells) CROSS JOIN (SELECT DISTINCT sector FROM cells)
        LEFT JOIN cells USING (trade_date, sector)""",
}
_BAR_LISTS = {
    "classify_moves": reports_sql.CLASSIFY_MOVES,
    "broken_limit_ups": reports_sql.BROKEN_LIMIT_UPS,
    **{name: sql for name, sql in STANDARD_REPORTS.items() if "limit_up" in name},
}
_MEASURE_COLUMNS = "COLUMNS(lambda name: name NOT IN ('trade_date', 'sector'))"
_UNPIVOTED_REPORTS = " UNION ALL BY NAME ".join(
    [
        f"SELECT '{name}' AS report, * FROM ({sql}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURE_COLUMNS}))"
        for name, sql in _SUMMARIES.items()
    ]
    + [
        f"SELECT '{name}' AS report, *, 'amount' AS measure, amount AS value FROM ({sql})"
        for name, sql in _BAR_LISTS.items()
    ]
)

ANALYZE_DOWNLOAD = f"""
WITH built AS ({MEMBERS_AS_OF}),
universe_members AS (FROM built WHERE scheme = 'universe'),
industry_members AS (FROM built WHERE scheme = 'industry'),
index_members AS (FROM built WHERE scheme = 'index'),
quotes AS MATERIALIZED (SELECT *, 0 AS quote_id, 0 AS landed_at FROM ({DOWNLOAD_AND_MERGE}))
SELECT report, trade_date, sector, symbol, measure, value::DOUBLE AS value FROM ({_UNPIVOTED_REPORTS})"""
