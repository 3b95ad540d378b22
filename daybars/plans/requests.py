"""Jobs that process all user analysis requests in a single batch."""

from pyspark.sql import DataFrame, SparkSession

from daybars.market import Market
from daybars.operators import breadth, watchlists


def request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's arguments: parse dates, apply defaults and normalize the symbol list."""
    return watchlists.resolve_request_windows(
        Market(spark, data_dir).table("analysis_requests")
    )


def watchlist_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily breadth and turnover for each request's symbols and date window."""
    market = Market(spark, data_dir)
    return watchlists.watchlist_breadth(
        market.table("analysis_requests"), market.working_set(breadth.FIELDS)
    )


def watchlist_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breadth and share volume from the feed for each request's symbols on its end date."""
    market = Market(spark, data_dir)
    requests = market.table("analysis_requests")
    feed = market.table("feed_bars")
    return watchlists.watchlist_snapshots(requests, feed, market.universe)
