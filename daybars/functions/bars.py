"""Predicates and metrics over the standard daily bar columns."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from daybars import conventions
from daybars.functions.values import null_if_non_finite
from daybars.schemas import COLUMN_TYPES


def symbol_history_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date.

    Use it on current bars only. They have one row per symbol and day, so partition size is bounded
    by the number of days, regardless of how often a symbol's data is redelivered.
    """
    return Window.partitionBy("symbol").orderBy("trade_date")


def clean_field(name: str) -> Column:
    """Replace non-finite values in a bar column with null, preserving the column name."""
    return (
        null_if_non_finite(col(name)).alias(name)
        if COLUMN_TYPES[name] == "double"
        else col(name)
    )


def is_trading() -> Column:
    """Return whether the share traded. Never null."""
    return col("trade_status").eqNullSafe(conventions.TRADING_STATUS)


def is_limit_up() -> Column:
    """Return whether the bar closed at the upper price limit, based only on ``limit_flag``. Never null."""
    return col("limit_flag").eqNullSafe(conventions.LIMIT_UP_FLAG)


def is_broken_limit_up() -> Column:
    """Return whether the high exactly equals the supplied upper limit and the close is below it. Never null."""
    limit_price = col("limit_price")
    return coalesce(
        (col("high_price") == limit_price) & (col("close_price") < limit_price),
        lit(False),
    )


def has_turnover() -> Column:
    """Return whether the share traded with positive turnover."""
    return is_trading() & (col("amt") > 0)


def has_close() -> Column:
    """Return whether the share traded and has a positive close price."""
    return is_trading() & (col("close_price") > 0)


def direction() -> Column:
    """Return the up, down or flat label, or null if the price change is null."""
    change = col("chg")
    return (
        when(change > 0, conventions.UP_LABEL)
        .when(change < 0, conventions.DOWN_LABEL)
        .when(change == 0, conventions.FLAT_LABEL)
    )


def daily_return() -> Column:
    """Divide the price change by the implied previous close. Null if suspended or that close is not positive."""
    previous_close = col("close_price") - col("chg")
    return when(is_trading() & (previous_close > 0), try_divide("chg", previous_close))


def amount() -> Column:
    """Return a bar's turnover in units of 100 million, rounded to two decimal places."""
    return _amount_hundredths() / 100


def total_amount() -> Column:
    """Sum the bars' rounded amounts, returning 0 if there are none.

    Summing in whole hundredths is exact, so the total does not depend on how rows are partitioned.
    """
    return coalesce(F.sum(_amount_hundredths()), lit(0.0)) / 100


def _amount_hundredths() -> Column:
    # rint rounds the binary value. round and bround convert to a decimal string first and differ near ties.
    return rint(
        (col("amt") / conventions.TURNOVER_UNIT + conventions.TURNOVER_EPSILON) * 100
    )
