"""Quote tables maintained from a stream of deliveries or shard files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from daybars.functions.bars import clean_field
from daybars.operators.shards import latest_lines
from daybars.operators.skew import ensure_min_partitions
from daybars.operators.working_set import latest_per_key
from daybars.plans.together import run_together
from daybars.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    DELIVERY_ORDER,
    FILE_COLUMNS,
    SHARD_ORDER,
    build_schema_ddl,
)
from daybars.sources.bar_files import REJECT_SCHEMA, BarFiles
from daybars.sources.filesystem import Location
from daybars.sources.quote_table import QuoteTable
from daybars.sources.scratch import temporary_tables
from daybars.sources.versioned import KeyedTable
from daybars.streaming.live_table import LiveTable, collect_batch_dates


class CurrentBars(LiveTable):
    """Tracks the latest version of each bar and its ``deliveries`` count."""

    def __init__(
        self, location: Location, fields: tuple[str, ...] = BAR_FIELDS
    ) -> None:
        super().__init__(location)
        self.reads = (*BAR_KEY, *fields, "quote_id", "landed_at")
        self._bars = KeyedTable(
            location / "bars",
            f"{build_schema_ddl(self.reads)}, deliveries bigint",
            lambda df: latest_per_key(
                df, BAR_KEY, DELIVERY_ORDER, deliveries=F.sum("deliveries")
            ),
            by_month=True,
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        cleaned_df = batch_df.select(
            *map(clean_field, self.reads), lit(1).cast("bigint").alias("deliveries")
        )
        self._bars.upsert(cleaned_df, batch_no)

    def read(self) -> DataFrame:
        return self._bars.read()

    def before_and_after(self, batch_no: int) -> tuple[DataFrame, DataFrame]:
        """Return the previous (if any) and current versions of the bars that a batch may have changed."""
        written_df = self._bars.written_by(batch_no).drop("deliveries")
        if batch_no == 1:
            return written_df.limit(0), written_df
        dates = collect_batch_dates(written_df)
        previous_df = self._bars.read(
            batch_no - 1, written_df.select(*BAR_KEY), months_of=dates
        )
        before_df = previous_df.filter(col("trade_date").isin(dates)).drop("deliveries")
        return before_df, latest_per_key(
            before_df.unionByName(written_df), BAR_KEY, DELIVERY_ORDER
        )

    def months_touched_by(self, batch_no: int) -> DataFrame:
        """Return all bars for the symbols and months that a batch may have changed."""
        written_df = self._bars.written_by(batch_no)
        return (
            self._bars.read(
                batch_no, written_df.select("symbol"), collect_batch_dates(written_df)
            )
            if batch_no > 1
            else written_df
        )


class MergedShards(LiveTable):
    """Deduplicates all ingested shards to one bar per symbol and date, by shard name rather than arrival order."""

    reads = ("file_name", "csv_text")

    def __init__(self, location: Location) -> None:
        super().__init__(location)
        self._bars = KeyedTable(
            location / "bars",
            build_schema_ddl((*BAR_KEY, *BAR_FIELDS, *SHARD_ORDER)),
            latest_lines,
        )
        self._rejects = KeyedTable(
            location / "quarantine", REJECT_SCHEMA, sort_by="file_name"
        )

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        with temporary_tables(batch_df.sparkSession, "shard-batch") as store:
            files = BarFiles.shards(ensure_min_partitions(batch_df)).parse_once(
                store, *BAR_KEY, *BAR_FIELDS, *SHARD_ORDER
            )
            run_together(
                batch_df.sparkSession,
                lambda: self._rejects.upsert(files.rejects(), batch_no),
                lambda: self._bars.upsert(files.bars(*SHARD_ORDER), batch_no),
            )

    def read(self) -> DataFrame:
        return self._bars.read().drop("shard_end", "line_no")

    def rejects(self) -> DataFrame:
        """Return all quarantined files and lines with their rejection reasons."""
        return self._rejects.read()


class QuoteRefresh(LiveTable):
    """Merges new shards into the quote table used by reports. ``location`` stores only the streaming checkpoint.

    The table's own ledger tracks which shards it has ingested. Replays are therefore idempotent, and it is
    safe to run merges and repairs between runs of the stream.
    """

    reads = FILE_COLUMNS

    def __init__(self, location: Location, quotes: QuoteTable) -> None:
        super().__init__(location)
        self._quotes = quotes

    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        self._quotes.merge_new(batch_df)

    def read(self) -> DataFrame:
        return self._quotes.read()
