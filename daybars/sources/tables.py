"""Readers for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from daybars.schemas import TABLE_COLUMNS, build_schema_ddl
from daybars.sources.filesystem import Location


class NotificationSource(NamedTuple):
    """A stream of notifications (``notices``) and a ``fetch`` function that loads the data for each micro-batch."""

    notices: DataFrame
    fetch: Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = f"{data_dir}/{table_name}.parquet"
    try:
        return spark.read.schema(build_schema_ddl(TABLE_COLUMNS[table_name])).parquet(
            path
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise missing_input_error(path) from None


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that processes each Parquet file once."""
    location = Location(spark, data_dir) / f"{table_name}.parquet"
    if not location.exists():
        raise missing_input_error(location.path)
    reader = create_file_stream_reader(
        spark, build_schema_ddl(TABLE_COLUMNS[table_name]), files_per_batch
    )
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(
        location.path
        if location.is_folder()
        else f"{data_dir}/{{{table_name}}}.parquet"
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that also picks up files older than Spark's default ``maxFileAge``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def missing_input_error(path: str) -> FileNotFoundError:
    """Build the error for a missing input path."""
    return FileNotFoundError(
        f"{path} does not exist; download or import the data first"
    )
