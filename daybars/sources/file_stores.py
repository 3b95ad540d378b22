"""Storage backends for bar files: an external flat directory and the shard store for downloads.

Both expose files as rows with ``file_name``, ``landed_at`` and ``csv_text``, in batch or streaming
mode. Contents are read on the executors, and a file is opened only if its ``csv_text`` is used.
"""

import uuid
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    octet_length,
    struct,
)

from daybars.functions.values import optimizer_barrier
from daybars.operators.skew import repartition_by_keys
from daybars.schemas import FILE_COLUMNS, SHARD_RANGE, build_schema_ddl
from daybars.sources import file_access, formats
from daybars.sources.bar_files import with_shard_range
from daybars.sources.filesystem import Location
from daybars.sources.scratch import temporary_tables
from daybars.sources.tables import (
    NotificationSource,
    create_file_stream_reader,
    missing_input_error,
)
from daybars.sources.versioned import KeyedTable

LISTING_SCHEMA = f"{build_schema_ddl(('file_name', 'landed_at'))}, size long"
SHARD_COLUMNS = (*SHARD_RANGE, "file_name", "csv_text", "landed_at", "run_no")
MANIFEST_SCHEMA = f"{build_schema_ddl(SHARD_COLUMNS)}, path string, commit_no int"

# Matches in-progress writes and Hadoop checksum and marker files. Everything else is treated as a data file.
SIDE_FILE_PATTERN = r"\A(\..*\.(part|crc)|_SUCCESS|.*\._COPYING_)\z"
# Matches a bare file name, which prevents path traversal.
FILE_NAME_PATTERN = r"\A[^/\x00]+\z"

FILES_PER_TASK = 1_000
# Created before the first shard is written, so a stream that starts early can tell a store from a flat directory.
STARTED_COMMITS_FOLDER = "manifest/_begun"


@dataclass(frozen=True)
class FileFolder:
    """A flat directory of CSV files, including the empty and hidden files that Spark's file source skips."""

    location: Location

    def names(self) -> DataFrame:
        """Return file metadata without ``csv_text``."""
        return self._listing().drop("size")

    def files(self) -> DataFrame:
        """Return the files currently in the directory."""
        return self._with_text(self._listing())

    def named(self, requested_df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` exists, with ``csv_text``. Avoids listing if PyArrow can open them."""
        self._require_folder()
        if not self.location.opens_in_arrow():
            return file_access.with_scanned_text(
                requested_df.join(self._listing(), "file_name"), self.location
            )
        file_name = col("file_name")
        is_valid = file_name.rlike(FILE_NAME_PATTERN) & (
            octet_length(file_name) <= formats.MAX_NAME_BYTES
        )
        csv_text = file_access.read_file_text(
            self.location, file_name, may_be_absent=True
        )
        files_df = repartition_by_keys(
            requested_df.filter(is_valid), "file_name"
        ).select("*", optimizer_barrier(csv_text=csv_text))
        return files_df.filter(col("csv_text").isNotNull())

    def stream(
        self, log_dir: Location, files_per_batch: int | None = None
    ) -> NotificationSource:
        """Stream each existing file once. Call ``note_arrivals`` to feed new files to a running stream."""
        self.note_arrivals(log_dir, files_per_batch)
        log_df = create_file_stream_reader(
            self.location.spark, LISTING_SCHEMA, files_per_batch and 1
        ).parquet(log_dir.path)
        return NotificationSource(log_df, self._with_text)

    def note_arrivals(
        self, log_dir: Location, files_per_batch: int | None = None
    ) -> None:
        """Record newly discovered files in the Parquet table at ``log_dir``. Writers must rename files into place."""
        log_dir.make_folder()
        logged_df = self.location.spark.read.schema(LISTING_SCHEMA).parquet(
            log_dir.path
        )
        new_df = self._listing().join(logged_df, "file_name", "left_anti")
        new_df.write.option("maxRecordsPerFile", files_per_batch or 0).parquet(
            log_dir.path, mode="append"
        )

    def _listing(self) -> DataFrame:
        self._require_folder()
        return file_access.list_files(self.location).filter(
            ~col("file_name").rlike(SIDE_FILE_PATTERN)
        )

    def _with_text(self, listing_df: DataFrame) -> DataFrame:
        if not self.location.opens_in_arrow():
            return file_access.with_scanned_text(listing_df, self.location).select(
                *FILE_COLUMNS
            )
        csv_text = file_access.read_file_text(self.location, col("file_name"))
        return (
            _repartition_files(listing_df)
            .withColumn("csv_text", csv_text)
            .select(*FILE_COLUMNS)
        )

    def _require_folder(self) -> None:
        if not self.location.exists():
            raise missing_input_error(self.location.path)


@dataclass(frozen=True)
class ShardStore:
    """A store of downloaded shards, tracked in a manifest to avoid directory listings.

    Shards are written to ``formats.build_shard_path``, which distributes them across subdirectories. With
    ``packed``, new shards are stored inline in the manifest, for storage where small files are expensive.
    A shard becomes visible once it is committed to the manifest and is immutable from then on.
    """

    location: Location
    packed: bool = False

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self._manifest().exists()

    def was_begun(self) -> bool:
        """Return whether the store is initialized, even if its first download has not finished."""
        return (self.location / STARTED_COMMITS_FOLDER).exists() or self.exists()

    def names(self) -> DataFrame:
        """Return shard metadata without ``csv_text``."""
        return self._manifest().read().select(*SHARD_COLUMNS).drop("csv_text")

    def ranges(self) -> DataFrame:
        """Return the symbol and date range of every shard."""
        return self.names().filter(col("shard_end").isNotNull()).select(*SHARD_RANGE)

    def lacking(self, ranges_df: DataFrame) -> DataFrame:
        """Return the rows whose symbol and date range match no stored shard."""
        return (
            ranges_df.join(self.ranges(), [*SHARD_RANGE], "left_anti")
            if self.exists()
            else ranges_df
        )

    def files(self, ranges_df: DataFrame | None = None) -> DataFrame:
        """Return shards with their symbol, date range and run number, optionally filtered to ``ranges_df``."""
        entries_df = self._manifest().read()
        selected_df = (
            entries_df
            if ranges_df is None
            else entries_df.join(ranges_df, [*SHARD_RANGE], "left_semi")
        )
        return self._with_text(_repartition_files(selected_df))

    def stream(self, commits_per_batch: int | None = None) -> NotificationSource:
        """Stream each shard once, as it is committed, by following the manifest's commit markers."""
        return NotificationSource(
            self._manifest().commits(commits_per_batch), self._files_of
        )

    def add(self, shards_df: DataFrame, run_no: int = 1) -> None:
        """Add shards produced by ``render_shards``, skipping ranges that are already stored.

        A retried task or restarted job reuses completed files and only registers them in the manifest.
        If PyArrow does not support the storage, Spark writes each shard to a directory named after it.
        Tasks cannot reopen those files, so their contents are also stored in the manifest.
        """
        (self.location / STARTED_COMMITS_FOLDER).make_folder()
        new_df = self.lacking(shards_df).withColumns(
            {"landed_at": current_timestamp(), "run_no": lit(run_no)}
        )
        range_columns = [*map(col, SHARD_RANGE)]
        if self.packed:
            self._commit(new_df)
        elif self.location.opens_in_arrow():
            self._commit(
                file_access.write_files(
                    new_df.withColumn("path", formats.build_shard_path(*range_columns)),
                    self.location,
                )
            )
        else:
            with temporary_tables(self.location.spark, "new-shards") as write_table:
                new_df, run_dir = (
                    write_table(new_df),
                    self.location / f"run-{run_no}-{uuid.uuid4().hex[:12]}",
                )
                file_access.write_partitioned_files(
                    new_df,
                    run_dir,
                    **formats.build_shard_partition_columns(*range_columns),
                )
                self._commit(new_df)

    def adopt(self, files_df: DataFrame) -> None:
        """Import external files with new names, valid or not, storing them inline in the manifest as run 0."""
        new_df = (
            with_shard_range(files_df)
            .withColumn("run_no", lit(0))
            .select(*SHARD_COLUMNS)
        )
        if self.exists():
            # Also join on shard_end: a downloaded shard has a range even if its name would not parse on import.
            join_key = struct("file_name", "shard_end")
            new_df = new_df.join(
                self.names().select(join_key.alias("known")),
                join_key == col("known"),
                "left_anti",
            )
        if not (self.exists() and new_df.isEmpty()):
            self._commit(new_df)

    def _commit(self, entries_df: DataFrame) -> None:
        manifest = self._manifest()
        defaults = {
            name: lit(None).cast("string")
            for name in ("csv_text", "path")
            if name not in entries_df.columns
        }
        manifest.upsert(
            entries_df.withColumns(defaults | {"commit_no": lit(manifest.latest() + 1)})
        )

    def _files_of(self, commits_df: DataFrame) -> DataFrame:
        """Return shards from the given commits and any directly preceding commits whose markers were retired."""
        manifest = self._manifest()
        batch_commits = {commit_no for (commit_no,) in commits_df.collect()}
        commit_ranges = {
            last: range(previous + 1, last + 1)
            for previous, last in pairwise([0, *manifest.numbers()])
        }
        commit_nos = sorted(
            commit_no
            for last in batch_commits
            for commit_no in commit_ranges.get(last, [last])
        )
        entries_df = manifest.written_since(min(commit_nos, default=0)).filter(
            col("commit_no").isin(commit_nos)
        )
        return self._with_text(_repartition_files(entries_df))

    def _with_text(self, entries_df: DataFrame) -> DataFrame:
        csv_text = coalesce(
            "csv_text", file_access.read_file_text(self.location, col("path"))
        )
        return entries_df.withColumn("csv_text", csv_text).select(*SHARD_COLUMNS)

    def _manifest(self) -> KeyedTable:
        return KeyedTable(self.location / "manifest", MANIFEST_SCHEMA, sort_by="symbol")


def open_file_store(location: Location) -> FileFolder | ShardStore:
    """Open ``location`` as a shard store if it was initialized as one, otherwise as a flat directory."""
    store = ShardStore(location)
    return store if store.was_begun() else FileFolder(location)


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by file count, with at least one partition per core, since row size does not reflect read cost."""
    min_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(max(files_df.count() // FILES_PER_TASK, min_partitions))
