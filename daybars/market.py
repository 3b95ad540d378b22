"""Entry point for analyses: access to a folder of input tables and the bars derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds

from daybars.operators import working_set
from daybars.operators.skew import repartition_by_keys
from daybars.period import DateWindow
from daybars.schemas import BAR_FIELDS, BAR_KEY, MEMBER_COLUMNS, TABLE_COLUMNS
from daybars.sources.file_stores import FileFolder, ShardStore, open_file_store
from daybars.sources.filesystem import Location
from daybars.sources.tables import read_table
from daybars.sources.workspace import Workspace

# Optional session config naming a ``plans.bucketing`` table to read instead of deriving bars from quotes.
BARS_TABLE_SETTING = "spark.daybars.barsTable"
# Table property that records the source folder of the bucketed table.
SOURCE_PROPERTY = "daybars.source"


@dataclass(frozen=True)
class Market:
    """The input tables in ``data_dir``, with quotes optionally filtered to ``window``.

    ``data_dir`` may also be a workspace, in which case its merged quotes and stored membership lists are used.
    """

    spark: SparkSession
    data_dir: str
    window: DateWindow | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table without applying the date window."""
        return self._table(name, window=None)

    def has(self, name: str) -> bool:
        """Return whether the named table is available through ``table``."""
        try:
            self.table(name)
        except FileNotFoundError:
            return False
        return True

    def files(self, table: str, folder: str | None = None) -> DataFrame:
        """Return one row per CSV file, read from ``folder`` if given and from ``table`` otherwise."""
        return self.table(table) if folder is None else self._folder(folder).files()

    def file_names(self, table: str, folder: str | None = None) -> DataFrame:
        """Return the rows of ``files`` without the file contents."""
        return (
            self.table(table).drop("csv_text")
            if folder is None
            else self._folder(folder).names()
        )

    def named_files(
        self, requested_files: DataFrame, table: str, folder: str | None = None
    ) -> DataFrame:
        """Inner-join ``requested_files`` to the file contents on ``file_name``, partitioned across all cores."""
        if folder is None:
            return repartition_by_keys(
                self.files(table).join(requested_files, "file_name"), "file_name"
            )
        return FileFolder(Location(self.spark, folder)).named(requested_files)

    @property
    def industry(self) -> DataFrame:
        """The stored industry membership list."""
        return self.table("industry_members")

    @property
    def index(self) -> DataFrame:
        """The stored constituents of the main indices."""
        return self.table("index_members")

    @property
    def universe(self) -> DataFrame:
        """The stored list of all stocks."""
        return self.table("universe_members")

    @property
    def quotes(self) -> DataFrame:
        """All delivered versions of each bar in the date window."""
        return self._in_window(self._table("quotes", self.window))

    def bars(
        self, fields: Sequence[str] = BAR_FIELDS, only_when: Column | None = None
    ) -> DataFrame:
        """Return the current bars for all symbols. See ``working_set.current_bars``."""
        if bars_table := self.spark.conf.get(BARS_TABLE_SETTING, None):
            return self._in_window(self._bucketed_bars(bars_table)).select(
                *BAR_KEY, *fields
            )
        if self._has_stored_bars():
            return self.quotes.select(*BAR_KEY, *fields)
        return working_set.current_bars(self.quotes, fields, only_when)

    def working_set(
        self, fields: Sequence[str] = BAR_FIELDS, only_when: Column | None = None
    ) -> DataFrame:
        """Return the current bars used in reports, excluding special treatment (ST) stocks."""
        return working_set.exclude_special_treatment(
            self.bars(fields, only_when), self.industry
        )

    def sector_bars(self, fields: Sequence[str] = BAR_FIELDS) -> DataFrame:
        """Return the working set with a ``sector`` column, one row per bar and industry of its symbol."""
        return working_set.join_sectors(self.bars(fields), self.industry)

    def _table(self, name: str, window: DateWindow | None) -> DataFrame:
        try:
            return read_table(self.spark, self.data_dir, name)
        except FileNotFoundError:
            workspace, (scheme, _, suffix) = Workspace.open(
                self.spark, self.data_dir
            ), name.rpartition("_")
            if name == "quotes" and workspace.quotes.exists():
                # Merged bars are already deduplicated, so placeholders suffice for these two versioning columns.
                placeholder_columns = {
                    "quote_id": lit(0).cast("bigint"),
                    "landed_at": timestamp_seconds(lit(0)),
                }
                return (
                    workspace.read_quotes(window)
                    .withColumns(placeholder_columns)
                    .select(*TABLE_COLUMNS[name])
                )
            if (
                suffix == "members"
                and (members_table := workspace.list_for(scheme, self.window)).exists()
            ):
                return members_table.read().select(*MEMBER_COLUMNS)
            raise

    def _folder(self, path: str) -> FileFolder | ShardStore:
        return open_file_store(Location(self.spark, path))

    def _has_stored_bars(self) -> bool:
        """Return whether quotes come from a workspace, where they are already cleaned and deduplicated."""
        has_table = Location(self.spark, f"{self.data_dir}/quotes.parquet").exists()
        return (
            not has_table and Workspace.open(self.spark, self.data_dir).quotes.exists()
        )

    def _bucketed_bars(self, table: str) -> DataFrame:
        properties = dict(
            self.spark.sql(
                "SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table}
            ).collect()
        )
        if (source := properties.get(SOURCE_PROPERTY)) != Location(
            self.spark, self.data_dir
        ).uri():
            raise ValueError(
                f"{table} in {BARS_TABLE_SETTING} holds the bars of {source}, not of {self.data_dir}"
            )
        return self.spark.table(table)

    def _in_window(self, df: DataFrame) -> DataFrame:
        return working_set.filter_to_window(df, self.window) if self.window else df
