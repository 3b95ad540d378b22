"""Base classes and helpers for writing a stream to versioned tables."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from daybars.operators.working_set import latest_per_key
from daybars.sources.filesystem import Location
from daybars.sources.tables import NotificationSource
from daybars.sources.versioned import KeyedTable


class LiveTable(ABC):
    """An incrementally updated table, stored in ``location`` together with its streaming checkpoint."""

    # Input columns required by ``update``. Streams that read a table are pruned to these columns.
    reads: tuple[str, ...]

    def __init__(self, location: Location) -> None:
        self.location = location

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process micro-batch ``batch_no`` (1-based). The last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(
        self, source: DataFrame | NotificationSource, interval: str | None = None
    ) -> StreamingQuery:
        """Stream ``source``, triggering every ``interval`` (e.g. "1 minute"), or with ``availableNow`` if unset."""
        checkpoint_dir = self.location / "progress"
        if self.location.last_match("*") and not checkpoint_dir.exists():
            raise ValueError(
                f"{self.location.path} holds data but no progress; start in an empty folder"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        stream, fetch = (
            source
            if isinstance(source, NotificationSource)
            else (source.select(*self.reads), lambda df: df)
        )
        return (
            stream.writeStream.foreachBatch(
                lambda batch_df, batch_id: self.update(fetch(batch_df), batch_id + 1)
            )
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame | NotificationSource) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(source).awaitTermination()
        return self.read()


class ResultTable:
    """A table into which each batch upserts its recomputed rows, keeping the latest row per key."""

    def __init__(self, location: Location, schema: str, keys: tuple[str, ...]) -> None:
        self._table = KeyedTable(
            location,
            f"{schema}, batch_no int",
            lambda df: latest_per_key(df, keys, ["batch_no"]),
            keys[0],
        )

    def replace_rows(self, df: DataFrame, batch_no: int) -> None:
        self._table.upsert(df.withColumn("batch_no", lit(batch_no)), batch_no)

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_no")

    def touched_by(self, batch_no: int, key_col: str) -> DataFrame:
        """Return all rows whose ``key_col`` value matches a row that the batch may have replaced."""
        keys = (
            self._table.written_by(batch_no).select(key_col) if batch_no > 1 else None
        )
        return self._table.read(batch_no, keys).drop("batch_no")


def collect_batch_dates(
    batch_df: DataFrame, date_col: str = "trade_date"
) -> list[date]:
    """Collect a batch's distinct dates, since data skipping requires literals. The calendar bounds their count."""
    return [day for (day,) in batch_df.select(date_col).distinct().collect()]


def filter_to_batch_dates(
    df: DataFrame, batch_df: DataFrame, date_col: str = "trade_date"
) -> DataFrame:
    """Filter ``df`` to the dates present in the batch."""
    return df.filter(col(date_col).isin(collect_batch_dates(batch_df, date_col)))
