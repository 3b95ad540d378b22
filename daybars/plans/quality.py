"""Data quality reports on the stored history. All except the restatement reports include special treatment stocks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from daybars.market import Market
from daybars.operators import quality, report_changes, runs
from daybars.period import STUDY_WINDOW, DateWindow
from daybars.schemas import BAR_FIELDS, BAR_KEY

# Publication time of the reports for the study window.
STUDY_CUT_OFF = datetime(2020, 11, 17, 16, tzinfo=UTC)


def audit_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current bars with missing or inconsistent values, along with the source ``quote_id``."""
    bars = Market(spark, data_dir).bars((*BAR_FIELDS, "quote_id"))
    return quality.audit_bars(bars).select(*BAR_KEY, "defect", "quote_id")


def quote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log for overlapping downloads: each quote that revised a bar and the fields it changed."""
    return quality.quote_revisions(Market(spark, data_dir).quotes)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days missing from each symbol's history. These gaps can create false limit-up streaks."""
    return quality.find_coverage_gaps(Market(spark, data_dir).quotes)


def reconcile_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that differ between the stored history and the feed and need repair."""
    market = Market(spark, data_dir)
    return quality.reconcile_with_feed(market.quotes, market.table("feed_bars"))


def working_set_exclusions(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return quoted symbols excluded from the reports, with the exclusion reason and their turnover."""
    market = Market(spark, data_dir, window)
    return quality.working_set_exclusions(
        market.bars(["amt", "limit_flag"]), market.industry
    )


def suspension_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's suspension periods and whether it resumed trading with a limit-up."""
    return runs.suspension_periods(
        Market(spark, data_dir).bars(["trade_status", "limit_flag"])
    )


def report_restatements(
    spark: SparkSession, data_dir: str, cut_off: datetime = STUDY_CUT_OFF
) -> DataFrame:
    """Return the changes to market, index and sector breadth caused by quotes arriving after ``cut_off``."""
    market = Market(spark, data_dir)
    return quality.find_restatements(
        market.quotes, market.industry, market.index, cut_off
    )


def restatement_causes(
    spark: SparkSession, data_dir: str, cut_off: datetime = STUDY_CUT_OFF
) -> DataFrame:
    """Attribute each restated breadth value to quotes arriving after ``cut_off``, with each quote's contribution."""
    market = Market(spark, data_dir)
    return report_changes.restatement_causes(
        market.quotes, market.industry, market.index, cut_off
    )
