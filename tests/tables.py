"""Helpers for building small input tables. All symbols, names and prices in the tests are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from daybars.schemas import COLUMN_TYPES, TABLE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

TRADING, SUSPENDED = "交易", "停牌"
SHARD_HEADER = ",WINDCODE,AMT,CHG,HIGH3,LOW3,CLOSE3,TRADE_STATUS,MAXUP,MAXUPORDOWN"

_quote_ids = count()


def october(day: int) -> date:
    """Return the given day of October 2020. Out-of-range days roll over: 32 is 1 November and 0 is 30 September."""
    return date(2020, 9, 30) + timedelta(day)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2020-12-01 00:00 UTC."""
    return datetime(2020, 12, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_quote(symbol: str, day: int, **fields: object) -> dict:
    """Build a quote row for a normal trading bar on the given October day. `quote_id` increases with each call."""
    return {
        "quote_id": next(_quote_ids),
        "symbol": symbol,
        "trade_date": october(day),
        "amt": 1e8,
        "chg": 0.1,
        "high_price": 10.5,
        "low_price": 9.5,
        "close_price": 10.0,
        "trade_status": TRADING,
        "limit_price": 11.0,
        "limit_flag": 0,
        "volume": 100,
        "landed_at": timestamp_at(0),
        **fields,
    }


def member(symbol: str, sector: str = "metals", name: str | None = "Plain") -> dict:
    return {"symbol": symbol, "sector": sector, "sec_name": name}


def make_shard_line(symbol: str, day: int, close: float = 10.0) -> str:
    return f"{october(day)},{symbol},100.0,0.1,10.5,9.5,{close},{TRADING},11.0,0"


def shard(
    name: str, *lines: str, header: str = SHARD_HEADER, landed: float = 0
) -> dict:
    return {
        "file_name": name,
        "landed_at": timestamp_at(landed),
        "csv_text": "\n".join([header, *lines, ""]),
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, ARROW_TYPES[COLUMN_TYPES[column]]) for column in TABLE_COLUMNS[name]]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table under `folder` and return the folder path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def write_files(folder: Path, file_rows: Iterable[dict]) -> str:
    """Write each row's `csv_text` to its `file_name` under `folder` and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for row in file_rows:
        (folder / row["file_name"]).parent.mkdir(exist_ok=True)
        (folder / row["file_name"]).write_bytes(row["csv_text"].encode())
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for asserting that nothing was written."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
