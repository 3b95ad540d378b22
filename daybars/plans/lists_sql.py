"""DuckDB SQL equivalents of the membership queries."""

from daybars.plans.common_sql import ORDINARY_NAME

MEMBERS_AS_OF = """
SELECT scheme, sector, snapshot_date, symbol, sec_name
FROM constituents JOIN sector_catalogue USING (sector_id)
WHERE snapshot_date <= DATE '2020-11-17'
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY sector_id)"""

NON_ST_MEMBERS = f"SELECT DISTINCT symbol, sector, sec_name FROM industry_members WHERE {ORDINARY_NAME}"

MEMBERSHIP_HISTORY = """
WITH snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY sector_id ORDER BY snapshot_date) AS snapshot_no
    FROM (SELECT DISTINCT sector_id, snapshot_date FROM constituents)
),
listings AS (
    SELECT *, snapshot_no - row_number() OVER (
               PARTITION BY sector_id, symbol, sec_name ORDER BY snapshot_date) AS stretch
    FROM (SELECT DISTINCT * FROM constituents) JOIN snapshots USING (sector_id, snapshot_date)
),
periods AS (
    SELECT sector_id, symbol, sec_name, min(snapshot_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM listings GROUP BY sector_id, symbol, sec_name, stretch
)
SELECT scheme, sector, symbol, sec_name, valid_from, snapshot_date AS valid_to
FROM periods JOIN sector_catalogue USING (sector_id) LEFT JOIN snapshots USING (sector_id, snapshot_no)"""
