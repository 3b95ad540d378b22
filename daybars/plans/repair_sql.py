"""The repair jobs in DuckDB SQL."""

from daybars.plans.common_sql import (
    AMOUNT,
    COUNTS,
    COUNTS_OR_NULL,
    CURRENT_BARS,
    FIELDS,
    FINITE_NUMBERS,
    HISTORY,
)
from daybars.plans.ingest_sql import SHARD_MANIFEST, VALIDATE_SHARDS
from daybars.plans.limit_history_sql import LIMIT_UP_STREAKS
from daybars.plans.quality_sql import COVERAGE_GAPS, RECONCILE_WITH_FEED

REFETCH_PLAN = f"""
WITH needs (symbol, first_day, last_day, bad, missing, differing) AS (
    SELECT symbol, shard_start, shard_end, 1, 0, 0 FROM ({SHARD_MANIFEST}) JOIN ({VALIDATE_SHARDS}) USING (file_name)
    WHERE verdict <> 'ok' OR bad_width + bad_date + no_symbol > 0
    UNION ALL SELECT symbol, gap_start, gap_end, 0, missing_days, 0 FROM ({COVERAGE_GAPS})
    UNION ALL SELECT symbol, trade_date, trade_date, 0, 0, 1 FROM ({RECONCILE_WITH_FEED})
),
sound_days AS (
    FROM (SELECT DISTINCT symbol FROM needs) listed, (SELECT DISTINCT trade_date FROM quotes)
    WHERE NOT EXISTS (FROM needs WHERE symbol = listed.symbol AND trade_date BETWEEN first_day AND last_day)
)
SELECT symbol, min(first_day) AS fetch_start, max(last_day) AS fetch_end, sum(bad)::BIGINT AS bad_shards,
       sum(missing)::BIGINT AS missing_days, sum(differing)::BIGINT AS disagreements
FROM (
    SELECT *, (SELECT count(*) FROM sound_days WHERE symbol = needs.symbol AND trade_date < first_day) AS stretch
    FROM needs
)
GROUP BY symbol, stretch"""

_BAR_STRUCT = f"""struct_pack({FIELDS.replace("trade_status", "trade_status := nullif(trade_status, '')")})"""

REPAIR_HISTORY = f"""
WITH plan AS ({REFETCH_PLAN}), {CURRENT_BARS},
versions AS (
    SELECT *, EXISTS (FROM plan WHERE symbol = known.symbol AND trade_date BETWEEN fetch_start AND fetch_end) AS planned
    FROM (
        FROM (SELECT symbol, trade_date, {_BAR_STRUCT} AS held FROM bars)
        FULL JOIN (
            SELECT DISTINCT symbol, trade_date, {_BAR_STRUCT} AS fed FROM (SELECT * REPLACE ({FINITE_NUMBERS}) FROM feed_bars)
        ) USING (symbol, trade_date)
    ) known
)
SELECT symbol, trade_date, unnest(if(planned AND fed IS NOT NULL, fed, held)),
       CASE WHEN NOT planned THEN 'untouched' WHEN fed IS NULL THEN 'unconfirmed' WHEN held IS NULL THEN 'inserted'
            WHEN fed IS DISTINCT FROM held THEN 'corrected' ELSE 'confirmed' END AS outcome
FROM versions WHERE planned OR held IS NOT NULL"""

_HISTORY_REPORTS = f"""
WITH {HISTORY}, traded AS (FROM history WHERE trading)
SELECT 'limit_up_streaks' AS report, * RENAME (first_date AS trade_date) FROM ({LIMIT_UP_STREAKS})
UNION ALL BY NAME SELECT 'market_breadth' AS report, trade_date, {COUNTS_OR_NULL}, {AMOUNT} FROM traded GROUP BY ALL
UNION ALL BY NAME SELECT 'index_breadth' AS report, '大盘' AS sector, trade_date, {COUNTS_OR_NULL}, {AMOUNT}
    FROM traded SEMI JOIN index_members USING (symbol) GROUP BY ALL
UNION ALL BY NAME SELECT 'sector_breadth' AS report, sector, trade_date, {COUNTS}, {AMOUNT}
    FROM traded JOIN listed USING (symbol) GROUP BY ALL"""

_COMPARED_COLUMNS = (
    "up",
    "down",
    "flat",
    "amount",
    "last_date",
    "bars",
    "amt",
    "ended_by",
)

REPAIRED_HISTORY_REPORTS = f"""
WITH mended AS MATERIALIZED (SELECT *, 0 AS quote_id, 0 AS landed_at FROM ({REPAIR_HISTORY}))
SELECT coalesce(a.report, b.report) AS report, coalesce(a.sector, b.sector) AS sector,
       coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.trade_date, b.trade_date) AS trade_date,
       CASE WHEN a.report IS NULL THEN 'created' WHEN b.report IS NULL THEN 'ended' ELSE 'changed' END AS change,
       {", ".join(f"a.{name} AS old_{name}, b.{name} AS new_{name}" for name in _COMPARED_COLUMNS)}
FROM ({_HISTORY_REPORTS}) a FULL JOIN (WITH quotes AS (FROM mended) FROM ({_HISTORY_REPORTS})) b
  ON a.report = b.report AND a.trade_date = b.trade_date
 AND a.sector IS NOT DISTINCT FROM b.sector AND a.symbol IS NOT DISTINCT FROM b.symbol
WHERE {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in _COMPARED_COLUMNS if name != "amt")}
   OR (a.amt <> b.amt AND abs(a.amt - b.amt) > 1e-9 * least(abs(a.amt), abs(b.amt)))"""
