"""The versioned quote table used by reports: one bar per symbol and day, partitioned by month.

Each version stores only the partitions it changed and reuses the rest from earlier versions:

    <version>/bars/month=<day>/   the full partition for each month written in this version
    <version>/ledger/             one row per ingested file and one per rejected line
    <version>/contents.json       manifest of each month's version and the active ledgers

A single commit marker publishes all three atomically, so the ledger and the bars are always consistent.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from daybars.functions.dates import iso_date, month_start
from daybars.operators.working_set import filter_to_window, latest_per_key
from daybars.period import DateWindow
from daybars.plans.together import run_together
from daybars.schemas import BAR_FIELDS, BAR_KEY, SHARD_ORDER, build_schema_ddl
from daybars.sources.bar_files import VALIDATION_RESULT_SCHEMA, BarFiles
from daybars.sources.scratch import temporary_tables
from daybars.sources.versioned import VersionStore

STORED_COLUMNS = (*BAR_KEY, *BAR_FIELDS, *SHARD_ORDER, "run_no")
LEDGER_SCHEMA = f"{VALIDATION_RESULT_SCHEMA}, landed_at timestamp"
MANIFEST_FILE = "contents.json"

# Once this many ledgers accumulate, the next merge compacts them into its own.
MAX_LEDGERS = 16


@dataclass(frozen=True)
class TableManifest:
    """The active version of each month, keyed by its start date, and the versions with active ledgers."""

    months: dict[str, str] = field(default_factory=dict)
    ledgers: Sequence[str] = ()


@dataclass(frozen=True)
class QuoteTable(VersionStore):
    """A table of bars, deduplicated by keeping the greatest ``shard_end``, then ``file_name``, then ``line_no``.

    These three columns are stored with each bar, so shards can be ingested in any order across any number of runs.
    Files are identified by ``file_name`` and ``landed_at``.
    """

    def read(self, window: DateWindow | None = None) -> DataFrame:
        """Read ``STORED_COLUMNS`` for all bars, or for those in ``window``, scanning only overlapping partitions."""
        manifest = self._read_contents()
        if window is None:
            return self.read_months(manifest, manifest.months)
        return filter_to_window(
            self.read_months(manifest, get_overlapping_months(window, manifest.months)),
            window,
        )

    def read_months(self, manifest: TableManifest, months: Iterable[str]) -> DataFrame:
        """Read full monthly partitions, identified by start date, from the snapshot described by ``manifest``."""
        folders = (f"{manifest.months[month]}/bars/month={month}" for month in months)
        return self._scan(build_schema_ddl(STORED_COLUMNS), folders)

    def rejects(self) -> DataFrame:
        """Return every file and line rejected during merges, with the rejection reason."""
        return BarFiles(self._ledger(self._read_contents())).rejects().distinct()

    def contents(self) -> TableManifest:
        """Return the current manifest. Readers and later runs need only the versions it references."""
        return self._read_contents() if self.exists() else TableManifest()

    def merge_new(self, *file_sets: DataFrame) -> None:
        """Merge files not yet in the ledger, reading only those files and rewriting only the affected months."""
        manifest = self.contents()
        if manifest.ledgers:
            unprocessed = (
                _find_unprocessed_files(df, self._taken_files(manifest))
                for df in file_sets
            )
            file_sets = [df for df in unprocessed if df is not None]
        if file_sets:
            self._take_in(file_sets, manifest)

    def merge_all(self, *file_sets: DataFrame) -> None:
        """Sync the table to exactly these files, preserving repaired bars.

        Equivalent to ``merge_new`` unless an ingested file has changed or been removed. That requires a
        full rebuild, because the rows it superseded were not retained.
        """
        manifest = self.contents()
        input_ids_df = reduce(
            DataFrame.union, (df.select(_file_id()) for df in file_sets)
        )
        if (
            not manifest.ledgers
            or self._taken_files(manifest)
            .join(input_ids_df, "file_id", "left_anti")
            .isEmpty()
        ):
            self.merge_new(*file_sets)
        else:
            self._take_in(
                file_sets, TableManifest(), self.read().filter(_is_repaired())
            )

    def repair(self, bars: DataFrame, as_of: date | None) -> None:
        """Upsert ``bars`` by key, rewriting only the affected months.

        Repaired bars have a null ``file_name`` and are treated as fetched through ``as_of``. A shard
        supersedes them only if it ends after both that date and the end of the shard they replaced.
        """
        manifest = self.contents()
        repaired_df = bars.select(
            *BAR_KEY, *BAR_FIELDS, greatest("trade_date", lit(as_of)).alias("shard_end")
        )
        existing_df = self._months_of(repaired_df, manifest).withColumn(
            "is_new", lit(False)
        )
        combined_df = existing_df.unionByName(
            repaired_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        self._publish(
            latest_per_key(
                combined_df, BAR_KEY, ["is_new"], shard_end=F.max("shard_end")
            ),
            manifest,
        )

    def _take_in(
        self,
        file_sets: Iterable[DataFrame],
        manifest: TableManifest,
        *extra_bars: DataFrame,
    ) -> None:
        files_with_run_no = (
            df if "run_no" in df.columns else df.withColumn("run_no", lit(0))
            for df in file_sets
        )
        with temporary_tables(self.location.spark, "merge") as write_table:
            parsed = BarFiles.shards(*files_with_run_no).parse_once(
                write_table, *STORED_COLUMNS, "landed_at"
            )
            new_df, ledger_df = parsed.bars(*SHARD_ORDER, "run_no"), parsed.findings(
                "landed_at"
            )
            if len(manifest.ledgers) >= MAX_LEDGERS:
                ledger_df, manifest = ledger_df.union(self._ledger(manifest)), replace(
                    manifest, ledgers=()
                )
            combined_df = reduce(
                DataFrame.unionByName,
                [self._months_of(new_df, manifest), *extra_bars],
                new_df,
            )
            order_by = "shard_end", "is_repaired", "file_name", "line_no"
            latest_df = latest_per_key(
                combined_df.withColumn("is_repaired", _is_repaired()), BAR_KEY, order_by
            )
            self._publish(latest_df, manifest, ledger_df)

    def _publish(
        self,
        bars: DataFrame,
        base_manifest: TableManifest,
        ledger_df: DataFrame | None = None,
    ) -> None:
        """Commit full monthly partitions of ``bars`` as a new version, inheriting the rest from ``base_manifest``."""
        output_df = bars.select(
            *STORED_COLUMNS, month_start(col("trade_date")).alias("month")
        )
        # Sorting splits a large month or day across tasks and prevents each task from writing to every month.
        writer = output_df.orderBy("month", "trade_date", "symbol").write.partitionBy(
            "month"
        )
        with self.new_version() as version_dir:
            run_together(
                version_dir.spark,
                lambda: writer.parquet((version_dir / "bars").path),
                lambda: ledger_df is None
                or ledger_df.write.parquet((version_dir / "ledger").path),
            )
            written_months = {
                name.removeprefix("month="): version_dir.name
                for name in (version_dir / "bars").matches("month=*")
            }
            ledgers = (
                base_manifest.ledgers
                if ledger_df is None
                else [*base_manifest.ledgers, version_dir.name]
            )
            manifest = asdict(
                TableManifest(base_manifest.months | written_months, ledgers)
            )
            (version_dir / MANIFEST_FILE).write_bytes(
                json.dumps(manifest, indent=1, sort_keys=True).encode()
            )

    def _read_contents(self) -> TableManifest:
        return TableManifest(**json.loads((self.folder() / MANIFEST_FILE).read_bytes()))

    def _months_of(self, bars: DataFrame, manifest: TableManifest) -> DataFrame:
        """Read the stored partitions affected by ``bars``. Collects at most one row per calendar month."""
        months_df = bars.select(iso_date(month_start(col("trade_date")))).distinct()
        affected_months = (
            {month for (month,) in months_df.collect()} if manifest.months else set()
        )
        return self.read_months(manifest, affected_months & manifest.months.keys())

    def _ledger(self, manifest: TableManifest) -> DataFrame:
        return self._scan(
            LEDGER_SCHEMA, (f"{version}/ledger" for version in manifest.ledgers)
        )

    def _taken_files(self, manifest: TableManifest) -> DataFrame:
        return BarFiles(self._ledger(manifest)).first_rows().select(_file_id())

    def _scan(self, schema: str, folders: Iterable[str]) -> DataFrame:
        return self.location.spark.read.schema(schema).parquet(
            *((self.location / name).path for name in folders)
        )


def get_overlapping_months(window: DateWindow, months: Iterable[str]) -> list[str]:
    """Return the months, given as ISO start dates, that overlap ``window``."""
    start = window.start.replace(day=1).isoformat()
    end = window.end.isoformat()
    return [month for month in months if start <= month <= end]


def _find_unprocessed_files(
    files_df: DataFrame, processed_df: DataFrame
) -> DataFrame | None:
    """Return the files that have not been ingested, or None if there are none.

    File IDs are compared first. Filtering on the earliest new ``landed_at`` then lets the scan skip older contents.
    """
    new_df = files_df.join(processed_df, _file_id() == col("file_id"), "left_anti")
    landed_at = col("landed_at")
    count, earliest = new_df.agg(F.count("*"), unix_micros(F.min(landed_at))).first()
    return (
        new_df.filter(
            landed_at.isNull() | (landed_at >= timestamp_micros(lit(earliest)))
        )
        if count
        else None
    )


def _file_id() -> Column:
    return struct("file_name", "landed_at").alias("file_id")


def _is_repaired() -> Column:
    return col("file_name").isNull()
