"""Full-history limit-up analyses: streaks, sentiment, follow-through and co-occurrence.

Special treatment (ST) stocks are excluded because their narrower price limits are far easier to reach.
"""

from pyspark.sql import DataFrame, SparkSession

from daybars.functions.bars import is_broken_limit_up, is_limit_up
from daybars.market import Market
from daybars.operators import limit_history, runs, themes
from daybars.sources.versioned import SnapshotTable
from daybars.sources.workspace import Workspace

LIMIT_FIELDS = ("high_price", "close_price", "limit_price", "limit_flag")


def limit_up_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per limit-up streak with its dates, length, turnover and end reason."""
    return runs.limit_up_streaks(
        Market(spark, data_dir).working_set(("amt", "trade_status", *LIMIT_FIELDS))
    )


def streak_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols at each streak length per day, and how many extend their streak on the next bar."""
    return runs.streak_ladder(Market(spark, data_dir).working_set(["limit_flag"]))


def daily_limit_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sealed and broken limit-ups per sector and day."""
    market = Market(spark, data_dir)
    bars = market.bars(LIMIT_FIELDS, only_when=is_limit_up() | is_broken_limit_up())
    return limit_history.daily_limit_sentiment(bars, market.industry)


def rolling_limit_up_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sector limit-up counts over a trailing 30-day window for each trading day."""
    market = Market(spark, data_dir)
    return limit_history.rolling_limit_up_counts(
        market.bars(["limit_flag"]), market.industry, market.quotes
    )


def approx_distinct_limit_up_symbols(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate distinct limit-up symbols per sector over trailing 30-day windows from stored daily sketches."""
    market = Market(spark, data_dir)
    location = Workspace.open(spark, workspace).root / "limit_up_summaries"
    summary_table = SnapshotTable(location, limit_history.SUMMARY_SCHEMA)
    summary_table.replace(
        limit_history.daily_limit_up_summaries(
            market.bars(["limit_flag"]), market.industry
        )
    )
    return limit_history.trailing_limit_up_symbols(summary_table.read(), market.quotes)


def limit_up_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price performance one, three and five trading bars after a sealed or broken limit-up."""
    market = Market(spark, data_dir)
    return limit_history.limit_up_follow_through(
        market.bars(("trade_status", *LIMIT_FIELDS)), market.industry
    )


def co_limit_up_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of symbols in the same sector that frequently close limit-up on the same days."""
    market = Market(spark, data_dir)
    return themes.co_limit_up_pairs(market.bars(["limit_flag"]), market.industry)


def limit_up_theme_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into themes, the connected components of the limit-up co-occurrence graph."""
    market = Market(spark, data_dir)
    return themes.limit_up_theme_groups(market.bars(["limit_flag"]), market.industry)
