"""List, read and write many small files on any storage that Spark supports.

Tasks open files directly through PyArrow. File systems that only have a Hadoop client, such as those
provided by a vendor JAR, fall back to Spark's built-in reader and writer.
"""

import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    replace,
    timestamp_micros,
    url_decode,
    when,
)

from daybars.sources.filesystem import FileEntry, Location
from daybars.sources.scratch import new_scratch_path

ENTRY_SCHEMA = "file_name string, micros long, size long"
LISTING_PAGE_SIZE = 20_000


def list_files(folder: Location) -> DataFrame:
    """Return a materialized directory listing with ``file_name``, ``landed_at`` and ``size`` columns.

    Listing is sequential, and no process holds more than one page. Mounted directories are listed in a
    single task. Other storage uses the Hadoop client because, unlike PyArrow's, it paginates lazily.
    """
    spark = folder.spark
    uri = folder.arrow_uri()
    page_size = LISTING_PAGE_SIZE

    def paginate(entries: Iterator[FileEntry]) -> Iterator[pa.RecordBatch]:
        while page := [*islice(entries, page_size)]:
            yield pa.record_batch(
                [*map(list, zip(*page, strict=True))], ["file_name", "micros", "size"]
            )

    def list_local_files() -> Iterator[FileEntry]:
        with os.scandir(arrow_fs.FileSystem.from_uri(uri)[1]) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                # A concurrent writer may rename its temporary file during the listing.
                with suppress(FileNotFoundError):
                    yield entry.name, entry.stat().st_mtime_ns // 1000, entry.stat().st_size

    if uri.startswith("file:"):
        parts = [
            spark.range(1, numPartitions=1).mapInArrow(
                lambda _: paginate(list_local_files()), ENTRY_SCHEMA
            )
        ]
    else:
        parts = (
            spark.createDataFrame(pa.table(page), ENTRY_SCHEMA).coalesce(1)
            for page in paginate(folder.files())
        )
    listing_dir = new_scratch_path(spark, "file-names")
    listing_dir.make_folder()
    listing_dir.remove_at_exit()
    for part_df in parts:
        part_df.write.parquet(listing_dir.path, mode="append")
    entries_df = spark.read.schema(ENTRY_SCHEMA).parquet(listing_dir.path)
    return entries_df.select(
        "file_name", timestamp_micros("micros").alias("landed_at"), "size"
    )


def read_file_text(
    folder: Location, path: Column, may_be_absent: bool = False
) -> Column:
    """Read the file at each relative path as text. Null paths yield null, as do missing files if ``may_be_absent``."""
    uri = folder.arrow_uri()

    def read_batch(paths: pa.Array) -> pa.Array:
        if paths.null_count == len(paths):
            return pa.nulls(len(paths), pa.binary())
        fs, root = arrow_fs.FileSystem.from_uri(uri)

        def read_file(name: str | None) -> bytes | None:
            if name is None or (
                may_be_absent and not fs.get_file_info(f"{root}/{name}").is_file
            ):
                return None
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return arrow_udf(read_batch, "binary")(path).cast("string")


def with_scanned_text(listing_df: DataFrame, folder: Location) -> DataFrame:
    """Add ``csv_text`` to the output of ``list_files`` by scanning the whole directory with Spark's reader.

    Spark skips hidden files (names starting with ``_`` or ``.``), so listing a non-empty one fails the job.
    """
    files_df = folder.spark.read.format("binaryFile").load(folder.path)
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    contents_df = files_df.select(
        file_name.alias("file_name"), col("content").cast("string")
    )
    hidden_file_error = raise_error(
        concat(lit(f"Spark cannot read this file in {folder.path}: "), "file_name")
    )
    csv_text = coalesce(
        "content", when(col("size") == 0, "").otherwise(hidden_file_error)
    )
    return (
        listing_df.join(contents_df, "file_name", "left")
        .withColumn("csv_text", csv_text)
        .drop("content")
    )


def write_files(files_df: DataFrame, folder: Location) -> DataFrame:
    """Return the rows without ``csv_text``, writing it to ``path`` as a side effect of evaluation.

    Each file is written under a temporary name and renamed once complete. Existing files are not overwritten.
    """
    uri = folder.arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, csv_text in zip(
                batch["path"].to_pylist(), batch["csv_text"], strict=True
            ):
                target_path = f"{root}/{path}"
                if fs.get_file_info(target_path).type == arrow_fs.FileType.NotFound:
                    parent_dir = target_path.rpartition("/")[0]
                    fs.create_dir(parent_dir)
                    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(csv_text.as_buffer())
                    fs.move(temp_path, target_path)
            yield batch.drop_columns("csv_text")

    return files_df.mapInArrow(write_partition, files_df.drop("csv_text").schema)


def write_partitioned_files(
    files_df: DataFrame, folder: Location, **partition_columns: Column
) -> None:
    """Write ``csv_text`` partitioned by ``partition_columns``. Spark's writer chooses the file names."""
    # Strip the trailing newline because the text writer adds its own.
    text = regexp_replace("csv_text", r"\n\z", "")
    output_df = files_df.select(
        text, *(column.alias(name) for name, column in partition_columns.items())
    )
    output_df.write.partitionBy(*partition_columns).text(folder.path)
