"""Breadth, turnover and returns over the full history, per industry and per stock.

Only trading bars are included. Unless a query states otherwise, special-treatment (ST) stocks are
excluded, and a stock in two industries counts in both.
"""

from pyspark.sql import DataFrame, SparkSession

from daybars.market import Market
from daybars.operators import (
    breadth,
    indicators,
    lookalikes,
    membership,
    returns,
    trends,
)


def point_in_time_sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily industry breadth using the membership and ST status known as of each date."""
    market = Market(spark, data_dir)
    constituents = market.table("constituents")
    catalogue = market.table("sector_catalogue")
    sector_bars = membership.join_sectors_as_of(
        market.bars(breadth.FIELDS), constituents, catalogue
    )
    return breadth.sector_breadth(sector_bars)


def breadth_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly breadth and turnover by industry, with industry, month and grand totals."""
    market = Market(spark, data_dir)
    return trends.breadth_rollup(market.bars(breadth.FIELDS), market.industry)


def advance_decline_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's running total of net advances (advancers minus decliners)."""
    return trends.advance_decline_line(
        Market(spark, data_dir).sector_bars(["chg", "trade_status"])
    )


def breadth_oscillator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's breadth momentum as the fast EMA minus the slow EMA of net advances."""
    return trends.breadth_oscillator(
        Market(spark, data_dir).sector_bars(["chg", "trade_status"])
    )


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's weekly turnover share and rank, with the previous week's values."""
    return trends.sector_rotation(
        Market(spark, data_dir).sector_bars(["amt", "trade_status"])
    )


def sector_turnover_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by turnover per industry and day."""
    return trends.sector_turnover_leaders(
        Market(spark, data_dir).sector_bars(["amt", "trade_status"])
    )


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily turnover per industry and month, for use as liquidity thresholds."""
    return trends.approx_turnover_quantiles(
        Market(spark, data_dir).sector_bars(["amt", "trade_status"])
    )


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every symbol's daily bars to weekly bars."""
    fields = [
        "amt",
        "high_price",
        "low_price",
        "close_price",
        "trade_status",
        "limit_flag",
    ]
    return indicators.weekly_bars(Market(spark, data_dir).bars(fields))


def moving_average_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stocks per day that closed above their 20-bar moving average, or at a new 20-bar high or low."""
    bars = Market(spark, data_dir).working_set(["close_price", "trade_status"])
    return indicators.moving_average_breadth(bars)


def turnover_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a stock's turnover was at least three times its trailing median."""
    bars = Market(spark, data_dir).working_set(["amt", "trade_status", "limit_flag"])
    return indicators.turnover_surges(bars)


def symbol_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's 14-bar relative strength index (RSI) per trading day."""
    return indicators.symbol_strength_index(
        Market(spark, data_dir).working_set(["chg", "trade_status"])
    )


def sector_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of industries."""
    market = Market(spark, data_dir)
    return returns.sector_return_correlation(
        market.bars(returns.FIELDS), market.industry
    )


def symbol_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta against the main indices."""
    market = Market(spark, data_dir)
    return returns.symbol_beta(market.working_set(returns.FIELDS), market.index)


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock pairs whose daily returns have a cosine similarity of at least 0.9. May miss a few pairs."""
    return lookalikes.find_similar_symbols(
        Market(spark, data_dir).working_set(returns.FIELDS)
    )
