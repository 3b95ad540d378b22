"""Sector correlations and stock betas computed from daily returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from daybars.functions.bars import daily_return
from daybars.operators.working_set import join_sectors, filter_to_symbols
from daybars.schemas import BAR_KEY

FIELDS = ("chg", "close_price", "trade_status")

# Minimum number of bars required to report statistics on a symbol's history.
MIN_OBSERVATIONS = 20


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for each bar, dropping rows where it is null."""
    returns = bars.select(*BAR_KEY, daily_return().alias("daily_return"))
    return returns.filter(col("daily_return").isNotNull())


def sector_return_correlation(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of mean daily returns for each pair of sectors.

    Bars are pre-aggregated by sector and day, so the self-join does not grow with the number of symbols.
    """
    sector_returns = (
        join_sectors(daily_returns(bars), industry)
        .groupBy("trade_date", "sector")
        .avg("daily_return")
    )
    left = sector_returns.toDF("trade_date", "sector_a", "a")
    right = sector_returns.toDF("trade_date", "sector_b", "b")
    pairs = left.join(right, "trade_date").filter(col("sector_a") < col("sector_b"))
    return pairs.groupBy("sector_a", "sector_b").agg(
        count("*").alias("shared_days"), _correlation("a", "b").alias("correlation")
    )


def symbol_beta(bars: DataFrame, index: DataFrame) -> DataFrame:
    """Compute each symbol's beta (OLS slope) and correlation against the index constituents' mean return."""
    returns = daily_returns(bars)
    index_returns = (
        filter_to_symbols(returns, index)
        .groupBy("trade_date")
        .agg(avg("daily_return").alias("index"))
    )
    beta = when(
        _is_non_constant("index"),
        try_divide(covar_pop("daily_return", "index"), var_pop("index")),
    )
    # The index returns have one row per day, so they are small enough to broadcast.
    symbol_stats = (
        returns.join(broadcast(index_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            beta.alias("beta"),
            _correlation("daily_return", "index").alias("correlation"),
        )
    )
    return symbol_stats.filter(col("observations") >= MIN_OBSERVATIONS)


def _is_non_constant(col_name: str) -> Column:
    """Check whether a column varies. Variance is unreliable for this because of floating-point error."""
    return F.min(col_name) < F.max(col_name)


def _correlation(x_col: str, y_col: str) -> Column:
    denominator = stddev_pop(x_col) * stddev_pop(y_col)
    return when(
        _is_non_constant(x_col) & _is_non_constant(y_col),
        try_divide(covar_pop(x_col, y_col), denominator),
    )
