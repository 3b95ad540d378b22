"""Rank bars by anomaly score to detect feed errors that fixed rules miss.

Each bar is described by a few signals that are independent of the stock's size and price. The model is
one histogram per signal and peer group, and bars in low-frequency bins score higher (Goldstein and
Dengel, "Histogram-based Outlier Score", 2012). It is unsupervised. Trading bars are grouped by industry.
Halted bars are rare and similar to each other, so they form a single peer group.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asinh,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    map_values,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    width_bucket,
)

from daybars.functions.bars import is_limit_up, is_trading
from daybars.functions.values import optimizer_barrier
from daybars.operators.ordering import with_row_number
from daybars.operators.skew import broadcast_if_small
from daybars.schemas import BAR_KEY
from daybars.sources.scratch import materialize

# Width of the central bin for each signal. Bins further out widen by successive factors of e.
BIN_WIDTHS = {
    "price_spike": 0.05,
    "turnover_spike": 1.0,
    "day_range": 0.02,
    "close_outside_range": 0.001,
    "limit_width": 0.02,
    "gap_to_limit": 1e-9,
    "flag_against_close": 0.1,
}

# Number of bins on each side of the central bin, which bounds the model size.
MAX_BIN_INDEX = 30

# Anomaly threshold: the score of a bar with a single signal 1,000 times rarer than the most common value.
MIN_SCORE = log(1000)


def score_bar_anomalies(
    bars: DataFrame, industry: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return bars whose ``score`` is at least ``min_score``, with a 1-based ``review_rank``.

    ``main_signal`` is the signal that contributes most to the score. Set ``min_score`` to 0 to rank all bars.
    """
    symbol_sectors = industry.groupBy("symbol").agg(F.min("sector").alias("peers"))
    peer_group = when(
        col("trading"), concat_ws(":", lit("trading"), "peers")
    ).otherwise("halted")
    binned_df = materialize(
        _bin_signals(bars)
        .join(symbol_sectors, "symbol", "left")
        .withColumn("peers", peer_group),
        "bar-signals",
    )
    histograms = materialize(_fit_histograms(binned_df), "bar-histograms")

    signal_scores = {
        name: coalesce(get(f"{name}_rarity", name), lit(0.0)) for name in BIN_WIDTHS
    }
    score = sqrt(sum(col(name) * col(name) for name in signal_scores))
    main_signal = greatest(
        *(
            struct(col(name).alias("rarity"), lit(name).alias("name"))
            for name in signal_scores
        )
    )
    scored_df = binned_df.join(
        broadcast_if_small(histograms, histograms), "peers"
    ).select(*BAR_KEY, optimizer_barrier(**signal_scores))
    anomalies = scored_df.filter(score >= min_score).select(
        *BAR_KEY, score.alias("score"), main_signal["name"].alias("main_signal")
    )
    ranked_df = with_row_number(anomalies.orderBy(desc("score"), *BAR_KEY))
    return ranked_df.withColumn("review_rank", col("row_no") + 1).drop("row_no")


def _bin_signals(bars: DataFrame) -> DataFrame:
    high, low, close, limit = map(
        col, ("high_price", "low_price", "close_price", "limit_price")
    )
    signals = {
        "price_spike": _spike_magnitude(close),
        "turnover_spike": _spike_magnitude(col("amt")),
        "day_range": _relative_difference(high, low),
        "close_outside_range": _relative_difference(
            close, least(greatest(close, low), high)
        ),
        "limit_width": _relative_difference(limit, close - col("chg")),
        "gap_to_limit": _relative_difference(limit, high),
        "flag_against_close": is_limit_up().cast("int") - (close == limit).cast("int"),
    }

    def assign_bin(name: str) -> Column:
        scaled_value = asinh(col(name) / BIN_WIDTHS[name])
        return width_bucket(
            scaled_value,
            lit(0.5 - MAX_BIN_INDEX),
            lit(MAX_BIN_INDEX - 0.5),
            2 * MAX_BIN_INDEX - 1,
        )

    bins = (assign_bin(name).cast("int").alias(name) for name in signals)
    return (
        bars.withColumn("trading", is_trading())
        .withColumns(signals)
        .select(*BAR_KEY, "trading", *bins)
    )


def _relative_difference(value: Column, other: Column) -> Column:
    return try_divide(value - other, greatest(F.abs(value), F.abs(other)))


def _spike_magnitude(value: Column) -> Column:
    """Return the signed log-scale distance outside the range of the adjacent bars with the same trading status."""
    scaled_value = asinh(value)
    status_window = Window.partitionBy("symbol", "trading").orderBy("trade_date")
    prev_value = lag(scaled_value).over(status_window)
    next_value = lead(scaled_value).over(status_window)
    return scaled_value - least(
        greatest(scaled_value, least(prev_value, next_value)),
        greatest(prev_value, next_value),
    )


def _fit_histograms(binned_df: DataFrame) -> DataFrame:
    """Return one row per peer group, with an array of log(max bin count / bin count) for each signal."""
    unpivoted_df = binned_df.unpivot("peers", [*BIN_WIDTHS], "signal", "bin").filter(
        col("bin").isNotNull()
    )
    bin_counts = unpivoted_df.groupBy("peers", "signal", "bin").count()

    def score_bins(name: str) -> Column:
        count_by_bin = map_from_entries(
            collect_list(when(col("signal") == name, struct("bin", "count")))
        )
        max_count = array_max(map_values(count_by_bin))
        bins = sequence(lit(0), lit(2 * MAX_BIN_INDEX))
        return transform(
            bins, lambda index: F.log(max_count / count_by_bin[index])
        ).alias(f"{name}_rarity")

    return bin_counts.groupBy("peers").agg(*map(score_bins, BIN_WIDTHS))
