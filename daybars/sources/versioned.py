"""Versioned storage with atomic commits, so an interrupted job cannot corrupt results.

Each write goes to a new directory and is committed by creating a marker file next to it. Readers see
either the old or the new version, never a partial write. No data is overwritten or renamed, so this
also holds on object stores. Only one job at a time may write to a location.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from daybars.functions.dates import month_start
from daybars.sources.filesystem import Location
from daybars.sources.tables import create_file_stream_reader

MARKER_SUFFIX = ".done"
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class VersionStore:
    """A directory of versions, numbered from 1."""

    location: Location

    def latest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        marker = self.location.last_match(f"*-*{MARKER_SUFFIX}")
        return int(marker.partition("-")[0]) if marker else 0

    def numbers(self) -> list[int]:
        """Return the version numbers that have a commit marker, in order."""
        return [
            int(marker.partition("-")[0])
            for marker in self.location.matches(f"*-*{MARKER_SUFFIX}")
        ]

    def commits(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream that emits the ``number`` of each version as it is committed."""
        reader = create_file_stream_reader(
            self.location.spark, "value string", max_files_per_trigger
        )
        markers = reader.text((self.location / f"*-*{MARKER_SUFFIX}").path)
        return markers.select(
            substring_index("value", "-", 1).cast("int").alias("number")
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() > 0

    def folder(self, version: int | None = None) -> Location:
        """Return the directory of a committed version, defaulting to the latest."""
        prefix = "*" if version is None else f"{version:010d}"
        marker = self.location.last_match(f"{prefix}-*{MARKER_SUFFIX}")
        if marker is None:
            raise FileNotFoundError(
                f"{self.location.path} holds no finished version {version or 'at all'}"
            )
        return self.location / marker.removesuffix(MARKER_SUFFIX)

    @contextmanager
    def new_version(self) -> Iterator[Location]:
        """Yield the directory for the next version, and commit it if the block exits without error."""
        name = f"{self.latest() + 1:010d}-{uuid.uuid4().hex[:12]}"
        yield self.location / name
        (self.location / f"{name}{MARKER_SUFFIX}").touch()


@dataclass(frozen=True)
class SnapshotTable(VersionStore):
    """A Parquet table that is fully replaced on each write."""

    schema: str
    partition_by: tuple[str, ...] = ()

    def replace(self, df: DataFrame) -> None:
        with self.new_version() as version_dir:
            df.write.partitionBy(*self.partition_by).parquet(version_dir.path)

    def read(self) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(self.folder().path)


@dataclass(frozen=True)
class KeyedTable(VersionStore):
    """A merge-on-read Parquet table with one row per key. Upsert cost scales with the change, not the table.

    ``combine`` reduces rows to one per key. It must preserve the schema and be commutative and
    associative; the default suits an append-only log with unique keys. Each upsert writes only its
    own combined rows, and ``read`` merges the versions. Every 8th version compacts the previous 7,
    every 64th the previous 63, and so on, so the number of directories to read grows logarithmically
    with the number of upserts.

    Files are sorted by ``sort_by``, which enables data skipping for filters on that column. With
    ``by_month``, that column must be a date and each version is partitioned by month.
    """

    schema: str
    combine: Callable[[DataFrame], DataFrame] = lambda df: df
    sort_by: str = "trade_date"
    by_month: bool = False

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit ``changes`` as ``version``, defaulting to the next. Replaying the latest version is a no-op."""
        latest = self.latest()
        if version == latest:
            return
        if version not in (None, latest + 1):
            raise ValueError(
                f"{self.location.path} is at version {latest} and cannot take version {version}"
            )
        active_versions = get_active_versions(latest + 1)
        if versions_to_compact := [
            v for v in get_active_versions(latest) if v not in active_versions
        ]:
            changes = changes.unionByName(self._scan(versions_to_compact))
        partition_cols = (
            {"month": month_start(col(self.sort_by))} if self.by_month else {}
        )
        df = (
            self.combine(changes)
            .withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, self.sort_by)
        )
        with self.new_version() as version_dir:
            df.write.partitionBy(*partition_cols).parquet(version_dir.path)

    def read(
        self,
        version: int | None = None,
        keys: DataFrame | None = None,
        months_of: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest. Version 0 is empty.

        ``keys`` contains a subset of the key columns. Unmatched rows are filtered out before merging.
        For a ``by_month`` table, ``months_of`` prunes the scan to the partitions containing those dates.
        """
        versions = get_active_versions(self.latest() if version is None else version)
        stored_df = self._scan(versions, months_of)
        df = (
            stored_df if keys is None else stored_df.join(keys.distinct(), keys.columns)
        )
        return (self.combine(df) if len(versions) > 1 else df).select(stored_df.columns)

    def written_by(self, version: int) -> DataFrame:
        """Read a single version: its upserted rows, merged with any versions it compacted."""
        return self._scan([version])

    def written_since(self, version: int) -> DataFrame:
        """Read the active versions from ``version`` onward without merging. They cover every upsert since."""
        return self._scan(
            [v for v in get_active_versions(self.latest()) if v >= version]
        )

    def _scan(
        self, versions: list[int], months_of: Iterable[date] | None = None
    ) -> DataFrame:
        spark = self.location.spark
        paths = [self.folder(version).path for version in versions]
        if not (self.by_month and paths):
            return spark.read.schema(self.schema).parquet(*paths)
        df = reduce(
            DataFrame.union,
            map(spark.read.schema(f"{self.schema}, month date").parquet, paths),
        )
        if months_of is not None:
            df = df.filter(
                col("month").isin(sorted({day.replace(day=1) for day in months_of}))
            )
        return df.drop("month")


def get_active_versions(version: int) -> list[int]:
    """Return the versions needed to read a keyed table as of ``version``.

    Retain the active versions of the last two commits, because a restarted stream may read the previous
    one. All others can be deleted.
    """
    active_versions, span = [], 1
    while version > 0:
        while version % (span * COMPACTION_FAN_IN) == 0:
            span *= COMPACTION_FAN_IN
        active_versions.append(version)
        version -= span
    return active_versions
