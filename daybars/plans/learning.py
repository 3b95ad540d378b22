"""Machine learning jobs that train models on the stored quote history and apply them to it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybars.market import Market
from daybars.models import anomalies, behavior, next_limit_up, sectors, turnover
from daybars.operators import returns
from daybars.period import STUDY_WINDOW


def next_limit_up_model(
    spark: SparkSession, data_dir: str, train_until: date = STUDY_WINDOW.start
) -> DataFrame:
    """Predict the probability that the next bar is a limit-up, for each bar after the training period."""
    bars = Market(spark, data_dir).working_set(next_limit_up.FIELDS)
    return next_limit_up.predict_next_limit_up(bars, train_until)


def turnover_forecast(
    spark: SparkSession, data_dir: str, train_until: date = STUDY_WINDOW.start
) -> DataFrame:
    """Forecast turnover from preceding bars for each traded bar after the training period."""
    return turnover.forecast_turnover(
        Market(spark, data_dir).working_set(turnover.FIELDS), train_until
    )


def symbol_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by limit-up rate, up-day rate and turnover."""
    return behavior.cluster_by_behavior(
        Market(spark, data_dir).working_set(behavior.FIELDS)
    )


def infer_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's sector from its returns, to fill missing memberships and flag possibly stale ones."""
    market = Market(spark, data_dir)
    return sectors.infer_sectors(market.bars(returns.FIELDS), market.industry)


def unusual_bar_scores(
    spark: SparkSession, data_dir: str, min_score: float = anomalies.MIN_SCORE
) -> DataFrame:
    """Score trading and suspended bars against their normal peers and rank the anomalies for review."""
    market = Market(spark, data_dir)
    return anomalies.score_bar_anomalies(market.bars(), market.industry, min_score)
