"""Per-symbol technical indicators. Spans are measured in bars, so missing dates do not shorten them."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from daybars.functions.bars import has_close, has_turnover, is_limit_up, is_trading
from daybars.functions.dates import week_start
from daybars.functions.series import collect_time_series, scan_array
from daybars.functions.values import optimizer_barrier
from daybars.schemas import BAR_KEY


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample trading bars to one per symbol and Monday-to-Sunday week."""
    day = col("trade_date")
    close = col("close_price")
    by_week = bars.filter(is_trading()).groupBy(
        "symbol", week_start(day).alias("week_start")
    )
    return by_week.agg(
        count("*").alias("bars"),
        count_if(is_limit_up()).alias("limit_ups"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by(close, when(close.isNotNull(), day)).alias("close_price"),
        F.sum("amt").alias("amt"),
    )


def moving_average_breadth(bars: DataFrame, span: int = 20) -> DataFrame:
    """Count stocks per day that closed above their ``span``-bar moving average or at a new ``span``-bar high or low."""
    # Use whole cents so that sums and comparisons are exact.
    cents = col("cents")
    closes = bars.filter(has_close()).select(
        *BAR_KEY, F.round(col("close_price") * 100).alias("cents")
    )
    trailing_sum = reduce(add, (get("earlier", index) for index in range(span - 1)))
    return (
        _with_trailing_values(closes, "cents", span - 1)
        .groupBy("trade_date")
        .agg(
            count("*").alias("eligible"),
            count_if(cents * (span - 1) > trailing_sum).alias("above_average"),
            count_if(cents > array_max("earlier")).alias("new_highs"),
            count_if(cents < array_min("earlier")).alias("new_lows"),
        )
    )


def turnover_surges(bars: DataFrame, span: int = 20, factor: float = 3.0) -> DataFrame:
    """Return bars whose turnover is at least ``factor`` times the median of the preceding ``span`` bars."""
    traded = bars.filter(has_turnover()).select(
        *BAR_KEY, "amt", is_limit_up().alias("limit_up")
    )
    amt, sorted_amts = col("amt"), col("ranked")
    # The minimum is a lower bound on the median, so pre-filtering on it avoids the sort for most bars.
    candidates = _with_trailing_values(traded, "amt", span).filter(
        amt >= factor * array_min("earlier")
    )
    return (
        candidates.select("*", optimizer_barrier(ranked=sort_array("earlier")))
        .withColumn(
            "usual_amt", (sorted_amts[(span - 1) // 2] + sorted_amts[span // 2]) / 2
        )
        .filter(amt >= factor * col("usual_amt"))
        .select(
            *BAR_KEY,
            amt,
            "usual_amt",
            (amt / col("usual_amt")).alias("surge"),
            "limit_up"
        )
    )


def symbol_strength_index(bars: DataFrame, span: int = 14) -> DataFrame:
    """Compute Wilder's RSI, starting at each symbol's ``span``-th trading bar with a non-null change."""
    change = col("chg")
    moves = collect_time_series(
        when(change > 0, change).otherwise(0.0).alias("gain"),
        when(change < 0, -change).otherwise(0.0).alias("loss"),
    )
    series = (
        bars.filter(is_trading() & change.isNotNull())
        .groupBy("symbol")
        .agg(moves.alias("moves"))
    )
    length = size("moves")

    def wilder_average(values: Column) -> Column:
        initial_avg = (
            aggregate(F.slice(values, 1, span), lit(0.0), lambda acc, x: acc + x) / span
        )
        remaining = F.slice(values, span + 1, length)
        return scan_array(
            remaining, initial_avg, lambda avg, x: ((span - 1) * avg + x) / span
        )

    smoothed = arrays_zip(
        F.slice("moves.trade_date", span, length).alias("trade_date"),
        wilder_average(col("moves.gain")).alias("avg_gain"),
        wilder_average(col("moves.loss")).alias("avg_loss"),
    )
    gain, loss = col("avg_gain"), col("avg_loss")
    averages = series.filter(length >= span).select("symbol", inline(smoothed))
    return averages.withColumn("strength", try_divide(100 * gain, gain + loss))


def _with_trailing_values(bars: DataFrame, value_col: str, lookback: int) -> DataFrame:
    """Add the previous ``lookback`` values of ``value_col`` as the array ``earlier``, dropping bars with fewer.

    Slicing the symbol's series is cheaper than a sliding window frame, which is re-aggregated for every row.
    """
    non_key_cols = [name for name in bars.columns if name not in BAR_KEY]
    series = bars.groupBy("symbol").agg(
        collect_time_series(*non_key_cols).alias("series")
    )
    after_warmup = posexplode(F.slice("series", lookback + 1, size("series"))).alias(
        "skipped", "bar"
    )
    exploded = series.withColumn("values", col("series")[value_col]).select(
        "symbol", "values", after_warmup
    )
    return exploded.select(
        "symbol",
        "bar.*",
        F.slice("values", col("skipped") + 1, lookback).alias("earlier"),
    )
