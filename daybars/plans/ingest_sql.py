"""DuckDB SQL equivalents of the shard ingestion jobs."""

from daybars.plans.common_sql import CURRENT_BARS, FIELDS, FINITE_NUMBERS, valid_date
from daybars.schemas import BAR_FIELDS
from daybars.sources.formats import (
    FIELD_HEADERS,
    MERGED_SYMBOL_HEADER,
    SHARD_SYMBOL_HEADER,
)


def _cell(field: str) -> str:
    return f"cells[list_position(header, '{FIELD_HEADERS[field]}')]"


def _parse_double(field: str) -> str:
    cell_expr = _cell(field)
    return f"""CASE WHEN regexp_full_match({cell_expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({cell_expr} AS DOUBLE)) THEN try_cast({cell_expr} AS DOUBLE) END"""


def _parse_integer(field: str, data_type: str) -> str:
    return f"CASE WHEN {_parse_double(field)} % 1 = 0 THEN try_cast({_cell(field)} AS {data_type}) END"


def parsed_files_ctes(table: str) -> str:
    """Build the ``files`` and ``lines`` CTEs that parse a table of CSV files."""
    return f"""
texts AS (
    SELECT *, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS pieces,
           string_split(regexp_replace(pieces[1], '^' || chr(65279), ''), ',') AS header
    FROM {table}
),
files AS (
    SELECT *, header[1] = '' AS has_date,
           list_has_all(header, {[FIELD_HEADERS[field] for field in BAR_FIELDS]}) AS has_fields,
           least(list_position(header, '{SHARD_SYMBOL_HEADER}'),
                 list_position(header, '{MERGED_SYMBOL_HEADER}')) AS symbol_at
    FROM texts
),
split AS (
    SELECT *, string_split(line, ',') AS cells
    FROM (SELECT * EXCLUDE (csv_text, pieces), unnest(pieces) AS line,
                 generate_subscripts(pieces, 1)::INT AS line_no FROM files)
    WHERE line_no > 1 AND line <> ''
),
lines AS (
    SELECT file_name, landed_at, line_no, has_date, has_fields, len(cells) = len(header) AS fits,
           {valid_date("cells[1]")} AS trade_date, nullif(cells[symbol_at], '') AS symbol,
           {_parse_double("amt")} AS amt, {_parse_double("chg")} AS chg,
           {_parse_double("high_price")} AS high_price, {_parse_double("low_price")} AS low_price,
           {_parse_double("close_price")} AS close_price, nullif({_cell("trade_status")}, '') AS trade_status,
           {_parse_double("limit_price")} AS limit_price,
           {_parse_integer("limit_flag", "INT")} AS limit_flag, {_parse_integer("volume", "BIGINT")} AS volume
    FROM split
)"""


SHARD_MANIFEST = f"""
SELECT file_name, parts[1] AS symbol, least(one, other) AS shard_start, greatest(one, other) AS shard_end
FROM (
    SELECT *, {valid_date("parts[2]")} AS one, {valid_date("parts[3]")} AS other
    FROM (SELECT file_name, string_split(left(file_name, -4), '_') AS parts FROM shard_files)
)
WHERE ends_with(file_name, '.csv') AND len(parts) = 3 AND parts[1] <> ''
  AND one IS NOT NULL AND other IS NOT NULL"""

SHARD_COVERAGE = f"""
WITH days AS (
    SELECT symbol, file_name, shard_start + unnest(range(shard_end - shard_start + 1))::INT AS covered
    FROM ({SHARD_MANIFEST})
),
stretches AS (
    SELECT *, covered - dense_rank() OVER (PARTITION BY symbol ORDER BY covered)::INT AS stretch FROM days
)
SELECT symbol, min(covered) AS covered_from, max(covered) AS covered_to, count(DISTINCT file_name) AS shards,
       count(*) - count(DISTINCT covered) AS repeated_days
FROM stretches GROUP BY symbol, stretch"""

MISSING_SYMBOLS = (
    f"SELECT symbol FROM universe_members EXCEPT SELECT symbol FROM ({SHARD_MANIFEST})"
)

BACKFILL_PLAN = f"""
SELECT symbol, listed IS NOT NULL AS in_universe, stored_end,
       least(stored_end, DATE '2020-10-19') AS fetch_start,
       greatest(stored_end, DATE '2020-11-17') AS fetch_end
FROM (SELECT DISTINCT symbol, true AS listed FROM universe_members)
FULL JOIN (SELECT symbol, max(shard_end) AS stored_end FROM ({SHARD_MANIFEST}) GROUP BY symbol)
    USING (symbol)"""

QUOTE_HISTORY = f"""
SELECT DISTINCT symbol, fetch_start AS shard_start, fetch_end AS shard_end, trade_date, {FIELDS}
FROM ({BACKFILL_PLAN}) JOIN (SELECT * REPLACE ({FINITE_NUMBERS}) FROM feed_bars) USING (symbol)
WHERE in_universe AND trade_date BETWEEN fetch_start AND fetch_end"""

WRITE_SHARDS = f"""
SELECT * REPLACE (nullif(trade_status, '') AS trade_status)
FROM ({QUOTE_HISTORY}) ANTI JOIN ({SHARD_MANIFEST}) USING (symbol, shard_start, shard_end)"""

_IS_VALID_LINE = "has_date AND fits AND trade_date IS NOT NULL AND symbol IS NOT NULL"

STACK_SHARDS = f"""
WITH {parsed_files_ctes("shard_files")}
SELECT file_name, line_no, symbol, trade_date, {FIELDS}, volume
FROM lines WHERE {_IS_VALID_LINE} AND ends_with(file_name, '.csv')"""

VALIDATE_SHARDS = f"""
WITH {parsed_files_ctes("shard_files")},
verdicts AS (
    SELECT file_name,
           CASE WHEN file_name NOT IN (SELECT file_name FROM ({SHARD_MANIFEST})) THEN 'bad_name'
                WHEN csv_text = '' THEN 'empty'
                WHEN has_date AND has_fields AND symbol_at IS NOT NULL THEN 'ok'
                ELSE 'bad_header' END AS verdict
    FROM files
)
SELECT file_name, verdict,
       if(verdict = 'ok', count(*) FILTER ({_IS_VALID_LINE}), NULL) AS good_lines,
       if(verdict = 'ok', count(*) FILTER (NOT fits), NULL) AS bad_width,
       if(verdict = 'ok', count(*) FILTER (fits AND trade_date IS NULL), NULL) AS bad_date,
       if(verdict = 'ok', count(trade_date) FILTER (fits AND symbol IS NULL), NULL) AS no_symbol
FROM verdicts LEFT JOIN lines USING (file_name) GROUP BY file_name, verdict"""

_SHARD_LINES = f"""{parsed_files_ctes("shard_files")},
shard_lines AS (
    SELECT * FROM lines JOIN (SELECT file_name, shard_end FROM ({SHARD_MANIFEST})) USING (file_name)
    WHERE has_fields AND {_IS_VALID_LINE}
)"""

_QUALIFY_LATEST = """
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY shard_end DESC, file_name DESC, line_no DESC) = 1"""

MERGE_SHARDS = f"WITH {_SHARD_LINES} SELECT symbol, trade_date, {FIELDS}, file_name FROM shard_lines {_QUALIFY_LATEST}"

_FILE_NAME = "symbol || strftime(shard_start, '_%Y%m%d') || strftime(shard_end, '_%Y%m%d.csv') AS file_name"

DOWNLOAD_AND_MERGE = f"""
WITH {_SHARD_LINES},
landed AS (SELECT *, {_FILE_NAME} FROM ({WRITE_SHARDS}))
SELECT symbol, trade_date, {FIELDS} FROM (FROM shard_lines UNION ALL BY NAME FROM landed) {_QUALIFY_LATEST}"""


def _shards_after_run(run_no: int, start: str, end: str) -> str:
    return f"""
shards{run_no} AS (
    FROM shards{run_no - 1}
    UNION ALL SELECT *, {run_no} FROM (
        SELECT symbol, least(max(held.shard_end), DATE '{start}') AS shard_start,
               greatest(max(held.shard_end), DATE '{end}') AS shard_end
        FROM universe_members LEFT JOIN shards{run_no - 1} held USING (symbol) GROUP BY symbol
    ) ANTI JOIN shards{run_no - 1} USING (symbol, shard_start, shard_end)
)"""


INCREMENTAL_REFRESH = f"""
WITH {_SHARD_LINES},
shards0 AS (SELECT symbol, shard_start, shard_end, 0 AS run_no FROM ({SHARD_MANIFEST})),
{_shards_after_run(1, "2020-10-19", "2020-11-17")}, {_shards_after_run(2, "2020-10-31", "2020-11-30")},
landed AS (
    SELECT * REPLACE ({FINITE_NUMBERS}, nullif(trade_status, '') AS trade_status), {_FILE_NAME}
    FROM shards2 JOIN feed_bars USING (symbol) WHERE run_no > 0 AND trade_date BETWEEN shard_start AND shard_end
)
SELECT symbol, trade_date, {FIELDS}, shard_end, coalesce(run_no, 0) AS run_no
FROM (FROM shard_lines UNION ALL BY NAME FROM landed) {_QUALIFY_LATEST}"""

UPSERT_QUOTES = f"""
WITH {CURRENT_BARS}, {_SHARD_LINES},
versions AS (
    SELECT symbol, trade_date, {FIELDS}, landed_at, false AS incoming FROM bars
    UNION ALL (SELECT symbol, trade_date, {FIELDS}, landed_at, true FROM shard_lines {_QUALIFY_LATEST})
)
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept'
            WHEN count(*) OVER (PARTITION BY symbol, trade_date) = 1 THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM versions
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY landed_at DESC, incoming) = 1"""
