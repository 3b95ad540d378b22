"""Plan downloads from shard file names and merge shard contents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, least, lit, when

from daybars.operators.calendar import filter_to_date_range
from daybars.operators.sieve import bloom_filter_by_ranges
from daybars.operators.skew import repartition_by_keys
from daybars.operators.working_set import deduplicate_feed_bars, latest_per_key
from daybars.period import DateWindow
from daybars.schemas import BAR_FIELDS, BAR_KEY, SHARD_ORDER, SHARD_RANGE
from daybars.sources.bar_files import with_shard_range


def build_shard_manifest(files: DataFrame) -> DataFrame:
    """Parse the symbol and date range from each valid shard file name, without reading file contents."""
    return (
        with_shard_range(files)
        .filter(col("shard_end").isNotNull())
        .select("file_name", *SHARD_RANGE)
    )


def find_missing_symbols(manifest: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the listed symbols that have no shard."""
    return (
        universe.select("symbol")
        .distinct()
        .join(manifest.select("symbol").distinct(), "symbol", "left_anti")
    )


def build_backfill_plan(
    manifest: DataFrame, universe: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the date range to fetch for each listed or stored symbol.

    The range covers the whole window, extended to the end of the symbol's stored data to avoid a gap.
    """
    listed = universe.select("symbol", lit(True).alias("listed"))
    all_symbols = listed.unionByName(
        manifest.select("symbol", "shard_end"), allowMissingColumns=True
    )
    stored_end = F.max("shard_end")
    return all_symbols.groupBy("symbol").agg(
        (count("listed") > 0).alias("in_universe"),
        stored_end.alias("stored_end"),
        least(stored_end, lit(window.start)).alias("fetch_start"),
        greatest(stored_end, lit(window.end)).alias("fetch_end"),
    )


def listed_ranges(plan: DataFrame) -> DataFrame:
    """Return the shard range for each listed symbol in a backfill plan."""
    return (
        plan.filter("in_universe")
        .select("symbol", "fetch_start", "fetch_end")
        .toDF(*SHARD_RANGE)
    )


def download_plan(
    manifest: DataFrame, universe: DataFrame, window: DateWindow
) -> DataFrame:
    """Return each listed symbol's planned range, flagged ``needed`` unless an existing shard matches it exactly."""
    stored = manifest.select(*SHARD_RANGE).distinct().withColumn("needed", lit(False))
    return (
        listed_ranges(build_backfill_plan(manifest, universe, window))
        .join(stored, [*SHARD_RANGE], "left")
        .fillna(True)
    )


def quote_history(ranges: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the feed bars within each symbol's date range, inclusive.

    A range with no bars yields one row with a null date. The feed is pre-filtered to minimise the shuffle.
    """
    min_start = ranges.agg(F.min("shard_start")).scalar()
    bars = deduplicate_feed_bars(
        bloom_filter_by_ranges(feed.filter(col("trade_date") >= min_start), ranges)
    )
    bars = repartition_by_keys(bars, "symbol").withColumnRenamed(
        "symbol", "feed_symbol"
    )
    in_range = col("trade_date").between(col("shard_start"), col("shard_end"))
    fetched = repartition_by_keys(ranges, "symbol").join(
        bars, (col("symbol") == col("feed_symbol")) & in_range, "left"
    )
    return fetched.select(*SHARD_RANGE, "trade_date", *BAR_FIELDS)


def latest_lines(shard_bars: DataFrame) -> DataFrame:
    """Deduplicate bars, preferring the latest shard end date, then the greatest file name, then the last line."""
    return latest_per_key(shard_bars, BAR_KEY, SHARD_ORDER)


def get_bars_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming bars to upsert: ``inserted`` if new, ``replaced`` if they landed after the stored bar."""
    existing = filter_to_date_range(stored, incoming).select(
        *BAR_KEY, col("landed_at").alias("stored_at")
    )
    stored_at = col("stored_at")
    outcome = when(stored_at.isNull(), "inserted").when(
        col("landed_at") > stored_at, "replaced"
    )
    compared = incoming.join(existing, [*BAR_KEY], "left").withColumn(
        "outcome", outcome
    )
    return compared.filter(col("outcome").isNotNull()).drop("stored_at")


def shard_coverage(manifest: DataFrame) -> DataFrame:
    """Return each symbol's contiguous downloaded date ranges, with the number of days requested redundantly."""
    # Pre-aggregate by start date so each window partition has at most one row per calendar day.
    by_start = manifest.groupBy("symbol", "shard_start").agg(
        F.max("shard_end").alias("shard_end"),
        count("*").alias("shards"),
        F.sum(datediff("shard_end", "shard_start") + 1).alias("days"),
    )
    window = Window.partitionBy("symbol").orderBy("shard_start")
    prev_max_end = F.max("shard_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_range_start = prev_max_end.isNull() | (datediff("shard_start", prev_max_end) > 1)
    labelled = by_start.withColumn(
        "opens", when(is_range_start, col("shard_start"))
    ).withColumn("covered_from", F.max("opens").over(window))
    return labelled.groupBy("symbol", "covered_from").agg(
        F.max("shard_end").alias("covered_to"),
        F.sum("shards").alias("shards"),
        (F.sum("days") - datediff(F.max("shard_end"), "covered_from") - 1).alias(
            "repeated_days"
        ),
    )
