"""Sector membership derived from the feed's constituent snapshots."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, max_by, when

from daybars.operators.skew import broadcast_if_small
from daybars.operators.working_set import has_ordinary_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_member_lists(member_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Union membership lists, tagging each with its ``scheme``."""
    return union_all(
        members.select(lit(scheme).alias("scheme"), "*")
        for scheme, members in member_lists.items()
    )


def members_as_of(
    constituents: DataFrame, catalogue: DataFrame, as_of: date
) -> DataFrame:
    """Return each catalogued sector's latest snapshot on or before ``as_of``, with its catalogue labels."""
    snapshots = constituents.filter(col("snapshot_date") <= as_of)
    latest_dates = snapshots.groupBy("sector_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    labelled = broadcast_if_small(
        latest_dates.join(catalogue, "sector_id"), no_longer_than=catalogue
    )
    members = snapshots.join(labelled, ["sector_id", "snapshot_date"])
    return members.select("scheme", "sector", "snapshot_date", "symbol", "sec_name")


def membership_history(constituents: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build validity periods (SCD Type 2) for each sector, symbol and security name.

    ``valid_to`` is exclusive: the date of the sector's first snapshot without that symbol and name, or
    null if still current. A snapshot missing for the entire sector does not close a period.
    """
    next_snapshot = lead("snapshot_date").over(
        Window.partitionBy("sector_id").orderBy("snapshot_date")
    )
    snapshots = (
        constituents.select("sector_id", "snapshot_date")
        .distinct()
        .withColumn("next_date", next_snapshot)
        .join(catalogue, "sector_id")
    )
    listings = constituents.distinct().join(
        broadcast_if_small(snapshots, snapshots), ["sector_id", "snapshot_date"]
    )

    member_window = Window.partitionBy("scheme", "sector", "symbol").orderBy(
        "snapshot_date"
    )
    same_name = lag("sec_name").over(member_window).eqNullSafe(col("sec_name"))
    same_period = (
        lag("next_date").over(member_window).eqNullSafe(col("snapshot_date"))
        & same_name
    )
    periods = listings.withColumn(
        "opens", when(~same_period, col("snapshot_date"))
    ).withColumn("valid_from", F.max("opens").over(member_window))
    return periods.groupBy("scheme", "sector", "symbol", "sec_name", "valid_from").agg(
        max_by("next_date", "snapshot_date").alias("valid_to")
    )


def join_sectors_as_of(
    bars: DataFrame, constituents: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Join each bar to every industry that listed its symbol under a non-ST name as of the trade date.

    Joining on validity periods rather than snapshots limits fan-out to one candidate per membership change.
    """
    history = membership_history(
        constituents, catalogue.filter(col("scheme") == "industry")
    )
    periods = history.filter(has_ordinary_name()).select(
        "symbol", "sector", "valid_from", "valid_to"
    )
    day = col("trade_date")
    valid_to = col("valid_to")
    is_valid = (day >= col("valid_from")) & (valid_to.isNull() | (day < valid_to))
    return bars.join(periods, "symbol").filter(is_valid).drop("valid_from", "valid_to")
