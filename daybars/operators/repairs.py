"""Plan refetches and repair the stored history with the refetched bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from daybars.operators.calendar import with_previous_market_day
from daybars.operators.membership import union_all
from daybars.operators.quality import comparable_bar
from daybars.operators.shards import quote_history
from daybars.schemas import BAR_KEY, SHARD_RANGE

FETCH_RANGE_COLUMNS = ("symbol", "fetch_start", "fetch_end")
REASONS = ("bad_shards", "missing_days", "disagreements")


def build_refetch_plan(
    bad_shards: DataFrame, gaps: DataFrame, mismatches: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return the date ranges to refetch per symbol, with counts of bad shards, missing days and mismatches.

    Ranges are merged if they overlap or if no market day lies between them.
    """
    one = lit(1)
    ranges = union_all(
        [
            bad_shards.select(*SHARD_RANGE, one).toDF(
                *FETCH_RANGE_COLUMNS, "bad_shards"
            ),
            gaps.select("symbol", "gap_start", "gap_end", "missing_days").toDF(
                *FETCH_RANGE_COLUMNS, "missing_days"
            ),
            mismatches.select(*BAR_KEY, "trade_date", one).toDF(
                *FETCH_RANGE_COLUMNS, "disagreements"
            ),
        ]
    )
    aggregates = [
        F.max("fetch_end").alias("fetch_end"),
        *(F.sum(name).alias(name) for name in REASONS),
    ]
    # Pre-aggregate by start date so each window partition has at most one row per calendar day.
    by_start = with_previous_market_day(
        ranges.groupBy("symbol", "fetch_start").agg(*aggregates), "fetch_start", quotes
    )

    window = Window.partitionBy("symbol").orderBy("fetch_start")
    prev_max_end = F.max("fetch_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    range_start = when(
        prev_max_end.isNull() | (col("market_day_before") > prev_max_end),
        col("fetch_start"),
    )
    labelled = by_start.withColumn("opens", range_start).withColumn(
        "fetch_start", F.max("opens").over(window)
    )
    return (
        labelled.groupBy("symbol", "fetch_start").agg(*aggregates).fillna(0, [*REASONS])
    )


def repair(stored: DataFrame, plan: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed bars within the planned ranges into the stored bars. No bar is deleted.

    ``outcome`` records the result for each bar, and ``replaced`` holds a corrected bar's previous values.
    """
    ranges = plan.select(*FETCH_RANGE_COLUMNS)
    fetched = quote_history(ranges.toDF(*SHARD_RANGE), feed).filter(
        col("trade_date").isNotNull()
    )
    versions = stored.select(*BAR_KEY, comparable_bar().alias("old")).join(
        fetched.select(*BAR_KEY, comparable_bar().alias("new")), [*BAR_KEY], "full"
    )
    old = col("old")
    new = col("new")
    trade_date = col("trade_date")
    in_range = (col("symbol") == col("planned")) & trade_date.between(
        col("fetch_start"), col("fetch_end")
    )
    outcome = (
        when(col("planned").isNull(), "untouched")
        .when(new.isNull(), "unconfirmed")
        .when(old.isNull(), "inserted")
        .when(old == new, "confirmed")
        .otherwise("corrected")
    )
    joined = versions.join(
        ranges.withColumnRenamed("symbol", "planned"), in_range, "left"
    )
    merged = joined.withColumns(
        {
            "bar": coalesce(new, old),
            "outcome": outcome,
            "replaced": when(old != new, old),
        }
    )
    return merged.select(*BAR_KEY, "bar.*", "outcome", "replaced")
