"""Limit-up reports: bars that closed at the daily upper price limit, or touched it and closed lower.

Limit-ups are identified by the flag alone, regardless of trade status. Counts and streaks are computed
per symbol before joining industries, so a stock in two industries is not mistaken for a repeat.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, lag, lead

from daybars.functions.bars import (
    is_broken_limit_up,
    is_limit_up,
    symbol_history_window,
)
from daybars.functions.dates import month_start
from daybars.operators.working_set import (
    join_non_st_sectors,
    non_st_members,
    scale_turnover,
)
from daybars.schemas import BAR_FIELDS, BAR_KEY


def limit_up_stocks(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return every limit-up with the stock's name, once per industry that lists it under a non-ST name."""
    return _listing(bars.filter(is_limit_up()), industry)


def first_limit_ups(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return the limit-ups of stocks with exactly one in ``bars``."""
    return _listing(
        _with_symbol_total(bars.filter(is_limit_up())).filter(col("total") == 1),
        industry,
    )


def repeat_limit_ups(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return the limit-ups of stocks with more than one in ``bars``, consecutive or not."""
    return _listing(
        _with_symbol_total(bars.filter(is_limit_up())).filter(col("total") > 1),
        industry,
    )


def consecutive_limit_ups(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return limit-ups in a streak. Any non-limit-up bar breaks a streak, but a missing date does not."""
    return _listing(flag_limit_up_streaks(bars).filter("in_streak"), industry)


def broken_limit_ups(bars: DataFrame) -> DataFrame:
    """Return bars that touched the upper limit and closed below it."""
    return scale_turnover(bars.filter(is_broken_limit_up()))


def limit_ups_per_symbol(bars: DataFrame) -> DataFrame:
    """Count limit-ups per symbol, omitting symbols with none."""
    return (
        bars.filter(is_limit_up()).groupBy("symbol").agg(count("*").alias("limit_ups"))
    )


def sector_limit_up_counts(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Count limit-ups per industry: the total, those from stocks with exactly one, and those in streaks."""
    flagged = _with_symbol_total(flag_limit_up_streaks(bars)).withColumn(
        "is_only", col("total") == 1
    )
    return count_limit_ups(join_non_st_sectors(flagged, industry), "sector")


def flag_limit_up_streaks(bars: DataFrame) -> DataFrame:
    """Return limit-up bars with ``in_streak``, which is true if the previous or next bar is also a limit-up."""
    prev_is_limit_up = lag(is_limit_up(), 1, False).over(symbol_history_window())
    next_is_limit_up = lead(is_limit_up(), 1, False).over(symbol_history_window())
    return bars.withColumn("in_streak", prev_is_limit_up | next_is_limit_up).filter(
        is_limit_up()
    )


def limit_up_outline(bars: DataFrame) -> DataFrame:
    """Reduce ``bars`` to a small subset that yields the same limit-ups and streaks in any window.

    Keeps each limit-up, the bar after it, and each symbol's first bar of the month, which may also
    follow a limit-up. Each month can therefore be computed independently.
    """
    month_window = Window.partitionBy("symbol", month_start(col("trade_date"))).orderBy(
        "trade_date"
    )
    is_needed = is_limit_up() | lag(is_limit_up(), 1, True).over(month_window)
    return (
        bars.withColumn("is_needed", is_needed)
        .filter("is_needed")
        .select(*BAR_KEY, *BAR_FIELDS)
    )


def count_limit_ups(limit_ups: DataFrame, *keys: str) -> DataFrame:
    """Count limit-ups per key: the total, those flagged ``is_only``, and those flagged ``in_streak``."""
    return limit_ups.groupBy(*keys).agg(
        count("*").alias("limit_ups"),
        count_if("is_only").alias("first_limit_ups"),
        count_if("in_streak").alias("streak_days"),
    )


def _with_symbol_total(limit_ups: DataFrame) -> DataFrame:
    return limit_ups.withColumn("total", count("*").over(Window.partitionBy("symbol")))


def _listing(limit_ups: DataFrame, industry: DataFrame) -> DataFrame:
    enriched = limit_ups.join(non_st_members(industry), "symbol")
    return scale_turnover(enriched.select(*BAR_KEY, "sector", "sec_name", *BAR_FIELDS))
