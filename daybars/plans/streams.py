"""Streaming jobs that process all available input into a live table and return its contents.

Rerunning a job on the same ``workspace`` reads only the input files that landed since the last run.
``files_per_batch`` limits the number of files per micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from daybars.market import Market
from daybars.sources.file_stores import ShardStore, open_file_store
from daybars.sources.filesystem import Location
from daybars.sources.tables import stream_table
from daybars.sources.workspace import Workspace
from daybars.streaming.breadth import SectorBreadth
from daybars.streaming.landings import LandingMonitor
from daybars.streaming.limit_ups import LimitUpAlerts, OpenStreaks
from daybars.streaming.quotes import CurrentBars, MergedShards


def stream_shard_ingest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Incrementally merge shards from the ``shard_files`` table or ``folder`` into the quote table.

    ``folder`` is a flat directory or a workspace's ``shards``. For the latter, ``files_per_batch`` counts downloads.
    """
    if folder is None:
        files = stream_table(spark, data_dir, "shard_files", files_per_batch)
    elif isinstance(source := open_file_store(Location(spark, folder)), ShardStore):
        files = source.stream(files_per_batch)
    else:
        files = source.stream(
            _get_stream_location(spark, workspace, "shard_arrivals"), files_per_batch
        )
    return MergedShards(
        _get_stream_location(spark, workspace, "merged_shards")
    ).catch_up(files)


def stream_current_bars(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current version of each bar across duplicate, provisional and corrected deliveries."""
    table = CurrentBars(_get_stream_location(spark, workspace, "current_bars"))
    return table.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_sector_breadth(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily industry breadth. A corrected bar can reclassify its stock as up, down or flat."""
    table = SectorBreadth(
        _get_stream_location(spark, workspace, "sector_breadth"),
        Market(spark, data_dir).industry,
    )
    return table.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_limit_up_alerts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one alert per symbol and day seen at the upper limit, flagging whether the limit-up held."""
    table = LimitUpAlerts(
        _get_stream_location(spark, workspace, "limit_up_alerts"),
        Market(spark, data_dir).industry,
    )
    return table.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_open_streaks(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each symbol's open and longest limit-up streaks. Late-arriving bars can split or merge streaks."""
    table = OpenStreaks(
        _get_stream_location(spark, workspace, "open_streaks"),
        Market(spark, data_dir).industry,
    )
    return table.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def stream_landing_monitor(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track hourly ingestion metrics: delivery count, distinct symbols and arrival delay."""
    table = LandingMonitor(_get_stream_location(spark, workspace, "landing_monitor"))
    return table.catch_up(stream_table(spark, data_dir, "quotes", files_per_batch))


def _get_stream_location(
    spark: SparkSession, workspace: str | None, name: str
) -> Location:
    return Workspace.open(spark, workspace).root / "live" / name
