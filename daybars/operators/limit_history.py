"""Limit-up statistics by industry over the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from daybars.conventions import DEFAULT_WINDOW_DAYS
from daybars.functions.bars import (
    has_close,
    is_broken_limit_up,
    is_limit_up,
    symbol_history_window,
)
from daybars.operators.calendar import explode_trailing_windows
from daybars.operators.limits import count_limit_ups
from daybars.operators.ordering import exact_medians
from daybars.operators.working_set import join_non_st_sectors
from daybars.schemas import BAR_KEY

# A sketch of 2^14 buckets takes at most 16 KB and has a standard error of 0.8 percent.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "sector string, trade_date date, limit_ups bigint, sketch binary"


def daily_limit_sentiment(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Count stocks per industry and day that closed at the upper limit or touched it and closed lower."""
    events = join_non_st_sectors(
        bars.filter(is_limit_up() | is_broken_limit_up()), industry
    )
    counts = events.groupBy("sector", "trade_date").agg(
        count_if(is_limit_up()).alias("sealed"),
        count_if(is_broken_limit_up()).alias("broken"),
    )
    return counts.withColumn(
        "seal_rate", col("sealed") / (col("sealed") + col("broken"))
    )


def rolling_limit_up_counts(
    bars: DataFrame,
    industry: DataFrame,
    quotes: DataFrame,
    days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Compute the three limit-up counts per industry for the window ending on each market day in ``quotes``.

    A limit-up's classification depends only on whether the window also contains the symbol's
    previous or next limit-up, so these are looked up once rather than per window.
    """
    window = symbol_history_window()
    limit_ups = bars.withColumn("bar_seq", row_number().over(window)).filter(
        is_limit_up()
    )
    neighbours = limit_ups.select(
        *BAR_KEY,
        lag("trade_date").over(window).alias("before"),
        lead("trade_date").over(window).alias("after"),
        (lag("bar_seq").over(window) == col("bar_seq") - 1).alias("touches_before"),
        (lead("bar_seq").over(window) == col("bar_seq") + 1).alias("touches_after"),
    )
    prev_in_window = coalesce(col("before") > date_sub("end_date", days), lit(False))
    next_in_window = coalesce(col("after") <= col("end_date"), lit(False))
    flagged = explode_trailing_windows(
        join_non_st_sectors(neighbours, industry), quotes, days
    ).withColumns(
        {
            "is_only": ~prev_in_window & ~next_in_window,
            "in_streak": (prev_in_window & col("touches_before"))
            | (next_in_window & col("touches_after")),
        }
    )
    return count_limit_ups(flagged, "end_date", "sector")


def daily_limit_up_summaries(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return the limit-up count and a HyperLogLog sketch of the symbols per industry and day."""
    limit_ups = join_non_st_sectors(bars.filter(is_limit_up()), industry)
    # Hash the symbol first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), SKETCH_BITS)
    return limit_ups.groupBy("sector", "trade_date").agg(
        count("*").alias("limit_ups"), sketch.alias("sketch")
    )


def trailing_limit_up_symbols(
    summaries: DataFrame, quotes: DataFrame, days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Roll daily summaries up to a limit-up count and approximate distinct symbol count per window."""
    by_window = explode_trailing_windows(summaries, quotes, days).groupBy(
        "end_date", "sector"
    )
    return by_window.agg(
        F.sum("limit_ups").alias("limit_ups"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("symbols"),
    )


def limit_up_follow_through(
    bars: DataFrame, industry: DataFrame, horizons: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Summarize forward price ratios per industry, ``horizons`` trading bars after a sealed or broken limit-up."""
    kind = when(is_limit_up(), "limit_up").when(is_broken_limit_up(), "broken")
    forward_ratios = [
        struct(
            lit(horizon).alias("horizon"),
            (
                lead("close_price", horizon).over(symbol_history_window())
                / col("close_price")
            ).alias("ratio"),
        )
        for horizon in horizons
    ]
    closes = bars.filter(has_close()).select(
        *BAR_KEY, "close_price", kind.alias("kind")
    )
    events = closes.withColumn("later", array(*forward_ratios)).filter(
        col("kind").isNotNull()
    )
    outcomes = join_non_st_sectors(events, industry).select(
        *BAR_KEY, "sector", "kind", inline("later")
    )
    return exact_medians(
        outcomes.filter(col("ratio").isNotNull()),
        keys=["sector", "kind", "horizon"],
        value="ratio",
        tie_breakers=BAR_KEY,
        cases=count("*"),
        rises=count_if(col("ratio") > 1),
        mean_ratio=avg("ratio"),
    ).withColumnRenamed("median", "median_ratio")
