"""The directory where jobs store their output and from which a restarted job resumes."""

from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from daybars.period import DateWindow
from daybars.schemas import BAR_FIELDS, BAR_KEY, SHARD_RANGE, build_schema_ddl
from daybars.sources.bar_files import VALIDATION_RESULT_SCHEMA, REJECT_SCHEMA
from daybars.sources.file_stores import ShardStore
from daybars.sources.filesystem import Location
from daybars.sources.monthly_view import MonthlyView
from daybars.sources.quote_table import QuoteTable
from daybars.sources.scratch import new_scratch_path
from daybars.sources.versioned import KeyedTable, SnapshotTable, VersionStore

MERGED_COLUMNS = (*BAR_KEY, *BAR_FIELDS, "file_name")
LIST_COLUMNS = ("sector", "snapshot_date", "symbol", "sec_name")


@dataclass(frozen=True)
class Workspace:
    """The workspace layout. With ``packed``, new shards are stored in Parquet instead of as individual files."""

    root: Location
    packed: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, path: str | None = None, packed: bool = False
    ) -> Self:
        """Open the workspace at ``path``, or a new one in the session's shared scratch directory."""
        return cls(
            (
                new_scratch_path(spark, "workspace")
                if path is None
                else Location(spark, path)
            ),
            packed,
        )

    @property
    def shards(self) -> ShardStore:
        """The store of downloaded shards."""
        return ShardStore(self.root / "shards", self.packed)

    @property
    def quotes(self) -> QuoteTable:
        """The quote table, maintained by merge and repair jobs and read by reports."""
        return QuoteTable(self.root / "quotes")

    @property
    def daily_breadth(self) -> MonthlyView:
        """Daily breadth for the market, the indices and each industry, derived from the quote table."""
        schema = "scope_kind string, sector string, trade_date date, up bigint, down bigint, flat bigint, amount double"
        return MonthlyView(self.root / "summaries" / "daily_breadth", schema)

    @property
    def limit_up_outline(self) -> MonthlyView:
        """The quote table's limit-up bars, plus the bars that separate their streaks."""
        return MonthlyView(
            self.root / "summaries" / "limit_up_outline",
            build_schema_ddl((*BAR_KEY, *BAR_FIELDS)),
        )

    def download_plan(self, window: DateWindow) -> KeyedTable:
        """Return a window's download plan: each symbol's date range and whether a shard was ``needed``."""
        schema = f"{build_schema_ddl(SHARD_RANGE)}, needed boolean"
        return KeyedTable(
            self.root / "plans" / _format_window(window), schema, sort_by="symbol"
        )

    def begin_run(self, window: DateWindow) -> int:
        """Return the 1-based run number of a window's download, allocating the next number on first use."""
        runs_dir = self.root / "runs"
        label = _format_window(window)
        if not runs_dir.matches(f"*-{label}.run"):
            (runs_dir / f"{len(runs_dir.matches('*.run')) + 1:06d}-{label}.run").touch()
        return int(runs_dir.last_match(f"*-{label}.run").partition("-")[0])

    def load_groups(self, load_id: str) -> SnapshotTable:
        """Return the table of symbol-to-group assignments for a database load."""
        return SnapshotTable(
            self.root / "loads" / load_id / "groups", "symbol string, group_no int"
        )

    def load_findings(self, load_id: str) -> SnapshotTable:
        """Return a database load's validation results for each symbol's file, excluding valid lines."""
        schema = f"{VALIDATION_RESULT_SCHEMA}, symbol string, group_no int"
        return SnapshotTable(self.root / "loads" / load_id / "findings", schema)

    def quarantine(self, job: str) -> SnapshotTable:
        """Return the table of files and lines rejected by a job's latest run."""
        return SnapshotTable(self.root / "quarantine" / job, REJECT_SCHEMA)

    def member_list(self, scheme: str, edition: str = "current") -> SnapshotTable:
        """Return the membership list table for a scheme and edition."""
        return SnapshotTable(
            self.root / "lists" / edition / quote(scheme, safe=""),
            build_schema_ddl(LIST_COLUMNS),
        )

    def list_for(self, scheme: str, window: DateWindow | None) -> SnapshotTable:
        """Return the membership list for ``window``, falling back to the current list, then the latest window's."""
        editions = [
            window and window.end.isoformat(),
            "current",
            (self.root / "lists").last_match("[0-9]*"),
        ]
        candidates = (
            self.member_list(scheme, edition) for edition in editions if edition
        )
        return next(filter(SnapshotTable.exists, candidates), self.member_list(scheme))

    def reports(self, job: str, window: DateWindow) -> VersionStore:
        """Return the store of a job's CSV reports for one window."""
        return VersionStore(self.root / "reports" / job / _format_window(window))

    def read_quotes(self, window: DateWindow | None = None) -> DataFrame:
        """Read the quote table's bars with their source shard names, optionally filtered to ``window``."""
        return self.quotes.read(window).select(*MERGED_COLUMNS)


def _format_window(window: DateWindow) -> str:
    return f"{window.start:%Y%m%d}-{window.end:%Y%m%d}"
