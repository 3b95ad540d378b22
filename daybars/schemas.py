"""Input table schemas and column lists shared across jobs."""

from collections.abc import Iterable

BAR_KEY = ("symbol", "trade_date")
BAR_FIELDS = (
    "amt",
    "chg",
    "high_price",
    "low_price",
    "close_price",
    "trade_status",
    "limit_price",
    "limit_flag",
)

# Sort key for deduplicating deliveries of the same bar; the highest is the current version.
DELIVERY_ORDER = ("landed_at", "quote_id")

SHARD_RANGE = ("symbol", "shard_start", "shard_end")

# Sort key for deduplicating shard lines for the same bar; the highest is the current version.
SHARD_ORDER = ("shard_end", "file_name", "line_no")

COLUMN_TYPES = {
    "symbol": "string",
    "trade_date": "date",
    "amt": "double",
    "chg": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "trade_status": "string",
    "limit_price": "double",
    "limit_flag": "int",
    "volume": "bigint",
    "quote_id": "bigint",
    "landed_at": "timestamp",
    "file_name": "string",
    "csv_text": "string",
    "line_no": "int",
    "shard_start": "date",
    "shard_end": "date",
    "run_no": "int",
    "scheme": "string",
    "sector": "string",
    "sector_id": "string",
    "sec_name": "string",
    "snapshot_date": "date",
    "request_id": "bigint",
    "requested_at": "timestamp",
    "start_text": "string",
    "end_text": "string",
    "symbol_list": "string",
}

FILE_COLUMNS = ("file_name", "landed_at", "csv_text")
MEMBER_COLUMNS = ("symbol", "sec_name", "sector")

TABLE_COLUMNS = {
    "quotes": ("quote_id", *BAR_KEY, *BAR_FIELDS, "landed_at"),
    "feed_bars": (*BAR_KEY, *BAR_FIELDS, "volume"),
    "shard_files": FILE_COLUMNS,
    "symbol_files": FILE_COLUMNS,
    "constituents": ("sector_id", "snapshot_date", "symbol", "sec_name"),
    "sector_catalogue": ("sector_id", "scheme", "sector"),
    "industry_members": MEMBER_COLUMNS,
    "index_members": MEMBER_COLUMNS,
    "universe_members": MEMBER_COLUMNS,
    "analysis_requests": (
        "request_id",
        "requested_at",
        "start_text",
        "end_text",
        "symbol_list",
    ),
}


def build_schema_ddl(columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
