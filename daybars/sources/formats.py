"""Headers, file naming and escaping for the CSV files exchanged with the market-data feed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    substr,
    try_url_decode,
    url_encode,
    when,
)

from daybars.functions.dates import compact_date, parse_date
from daybars.functions.values import null_if_empty, parse_double, parse_integer
from daybars.schemas import COLUMN_TYPES

# Maps column names to bar file headers. The symbol header differs between shards and merged files.
FIELD_HEADERS = {
    "amt": "AMT",
    "chg": "CHG",
    "high_price": "HIGH3",
    "low_price": "LOW3",
    "close_price": "CLOSE3",
    "trade_status": "TRADE_STATUS",
    "limit_price": "MAXUP",
    "limit_flag": "MAXUPORDOWN",
    "volume": "VOLUME",
}
SHARD_SYMBOL_HEADER = "WINDCODE"
MERGED_SYMBOL_HEADER = "WIND_CODE"
MERGED_DATE_HEADER = "DATE_TIME"

# Maps column names to membership list headers.
MEMBER_HEADERS = {"symbol": "wind_code", "sec_name": "sec_name", "sector": "wind_type1"}

CSV_SUFFIX = ".csv"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Bar files are unquoted. If a shard contains strings that would not round-trip, its strings are escaped
# and the shard is flagged with this extra header field.
ESCAPED_HEADER = "PERCENT_ESCAPED"
ESCAPE_PREFIX = "~"
CELL_BREAK_PATTERN = r"[,\r\n]"

# Symbols that are safe to use verbatim in a shard name, and the file system limit on name length.
FILENAME_SAFE_SYMBOL_PATTERN = r"\A[^_/\x00]+\z"
MAX_NAME_BYTES = 255
# Symbols that Spark does not escape in partition directory names.
PLAIN_SYMBOL_PATTERN = r"\A[A-Za-z0-9.-]{1,63}\z"
SUBFOLDER_DIGITS = 2
SHARD_NAME_PATTERN = r"\A([^_]+)_([^_]+)_([^_]+)\.csv\z"


def parse_cell(text: Column, column_name: str) -> Column:
    """Parse a CSV field as the column's declared type, returning null if it is empty or invalid."""
    match COLUMN_TYPES[column_name]:
        case "string":
            return null_if_empty(text)
        case "date":
            return parse_date(text)
        case "double":
            return parse_double(text)
        case integer_type:
            return parse_integer(text, integer_type)


def build_shard_name(symbol: Column, start: Column, end: Column) -> Column:
    """Build a shard file name of the form ``symbol_yyyyMMdd_yyyyMMdd.csv``."""
    return concat(
        concat_ws("_", symbol, compact_date(start), compact_date(end)), lit(CSV_SUFFIX)
    )


def build_shard_path(symbol: Column, start: Column, end: Column) -> Column:
    """Build a shard's path within a store: ``<prefix of the symbol's SHA-256>/<shard name>``.

    Symbols that are unsafe or too long for a file name are replaced by the full digest and stored under ``hashed``.
    """
    name = build_shard_name(symbol, start, end)
    digest = sha2(symbol, 256)
    is_valid_name = symbol.rlike(FILENAME_SAFE_SYMBOL_PATTERN) & (
        octet_length(name) <= MAX_NAME_BYTES
    )
    stored_name = when(is_valid_name, name).otherwise(
        build_shard_name(digest, start, end)
    )
    return concat_ws(
        "/",
        when(~is_valid_name, "hashed"),
        digest.substr(1, SUBFOLDER_DIGITS),
        stored_name,
    )


def build_shard_partition_columns(
    symbol: Column, start: Column, end: Column
) -> dict[str, Column]:
    """Build partition columns that mirror ``build_shard_path``, hashing symbols unsafe for directory names."""
    digest = sha2(symbol, 256)
    safe_symbol = when(symbol.rlike(PLAIN_SYMBOL_PATTERN), symbol).otherwise(digest)
    return {
        "digest": digest.substr(1, SUBFOLDER_DIGITS),
        "shard": build_shard_name(safe_symbol, start, end),
    }


def parse_shard_name(file_name: Column) -> tuple[Column, Column, Column]:
    """Parse a shard name into its symbol, start date and end date. Dates that cannot be parsed are null."""
    symbol, start, end = (
        regexp_extract(file_name, SHARD_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    return symbol, parse_date(start), parse_date(end)


def escape(text: Column) -> Column:
    """URL-encode and prefix a string so that any value, even an empty one, is safe in an unquoted CSV field."""
    return concat(lit(ESCAPE_PREFIX), url_encode(text))


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Strings that lack the prefix or fail to decode are returned unchanged."""
    return coalesce(
        when(text.startswith(ESCAPE_PREFIX), try_url_decode(substr(text, lit(2)))), text
    )
