"""Breadth and limit-up reports for a date window, and the datasets for their charts.

Except for the two feed snapshots, all reports use the working set: the current version of each bar
in the window (start exclusive, end inclusive), excluding stocks under special treatment.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybars.functions.bars import is_broken_limit_up, is_limit_up
from daybars.market import Market
from daybars.operators import breadth, charts, limits, ordering, working_set
from daybars.period import STUDY_WINDOW, DateWindow
from daybars.schemas import BAR_KEY

# Default industries for the sector pivot.
INDUSTRIES = (
    "banking",
    "fuels",
    "leisure",
    "machinery",
    "medicine",
    "metals",
    "property",
    "software",
    "staples",
    "telecom",
    "utilities",
)


def clean_quotes(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the working set, with turnover in units of 100 million."""
    return working_set.scale_turnover(Market(spark, data_dir, window).working_set())


def sort_quotes(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the working set sorted by symbol and date."""
    return ordering.sort_bars(clean_quotes(spark, data_dir, window))


def preview_quotes(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the first five rows of the working set."""
    return ordering.preview(clean_quotes(spark, data_dir, window))


def bar_sequence(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the sorted working set with global and per-symbol row numbers."""
    bars = Market(spark, data_dir, window).working_set(["limit_flag"])
    return ordering.with_bar_sequence(bars).select(
        *BAR_KEY, "row_no", "bar_seq", "limit_flag"
    )


def market_breadth(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Return daily up, down and flat stock counts and turnover, optionally filtered to ``symbols``."""
    return breadth.market_breadth(
        Market(spark, data_dir, window).working_set(breadth.FIELDS), symbols
    )


def index_breadth(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return daily breadth and turnover for the main indices' constituents as a single series."""
    market = Market(spark, data_dir, window)
    return breadth.index_breadth(market.working_set(breadth.FIELDS), market.index)


def sector_breadth(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return daily breadth and turnover per industry."""
    return breadth.sector_breadth(
        Market(spark, data_dir, window).sector_bars(breadth.FIELDS)
    )


def sector_slice(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    sector: str = "machinery",
) -> DataFrame:
    """Return daily breadth and turnover for a single industry."""
    return breadth.single_sector_breadth(
        Market(spark, data_dir, window).sector_bars(breadth.FIELDS), sector
    )


def sector_totals(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return each industry's up, down and flat bar counts and total turnover over the window."""
    return breadth.sector_totals(
        Market(spark, data_dir, window).sector_bars(breadth.FIELDS)
    )


def sector_turnover_share(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return each industry's turnover over the window and its share of the total."""
    return breadth.sector_turnover_share(
        Market(spark, data_dir, window).sector_bars(breadth.FIELDS)
    )


def classify_moves(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Label each trading bar as up, down or flat."""
    return breadth.classify_moves(Market(spark, data_dir, window).working_set())


def quote_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = STUDY_WINDOW.end,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Return the feed's price change, volume and status on ``day`` for ``symbols`` (default: the universe)."""
    market = Market(spark, data_dir)
    return breadth.quote_snapshot(
        market.table("feed_bars"), day, market.universe, symbols
    )


def snapshot_breadth(
    spark: SparkSession,
    data_dir: str,
    day: date = STUDY_WINDOW.end,
    symbols: DataFrame | None = None,
) -> DataFrame:
    """Return one day's breadth and share volume from the feed, including special treatment stocks."""
    return breadth.aggregate_volume_breadth(
        quote_snapshot(spark, data_dir, day, symbols)
    )


def limit_up_stocks(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the bars that closed at the upper price limit, with the stock's name and industry."""
    market = Market(spark, data_dir, window)
    return limits.limit_up_stocks(market.bars(only_when=is_limit_up()), market.industry)


def first_limit_ups(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the stocks that closed at the upper limit exactly once in the window."""
    market = Market(spark, data_dir, window)
    return limits.first_limit_ups(market.bars(only_when=is_limit_up()), market.industry)


def repeat_limit_ups(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the limit-ups of stocks that had more than one in the window."""
    market = Market(spark, data_dir, window)
    return limits.repeat_limit_ups(
        market.bars(only_when=is_limit_up()), market.industry
    )


def consecutive_limit_ups(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the limit-ups that belong to a streak of two or more consecutive bars."""
    market = Market(spark, data_dir, window)
    return limits.consecutive_limit_ups(
        market.bars(only_when=is_limit_up()), market.industry
    )


def broken_limit_ups(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the bars that touched the upper limit but closed below it."""
    market = Market(spark, data_dir, window)
    return limits.broken_limit_ups(market.working_set(only_when=is_broken_limit_up()))


def limit_ups_per_symbol(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Count limit-up days per symbol."""
    return limits.limit_ups_per_symbol(
        Market(spark, data_dir, window).working_set(["limit_flag"])
    )


def sector_limit_up_counts(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Count total limit-ups, first limit-ups and streak days per industry."""
    market = Market(spark, data_dir, window)
    return limits.sector_limit_up_counts(market.bars(["limit_flag"]), market.industry)


def distinct_sectors(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the distinct industry labels and whether each appears in the breadth report."""
    market = Market(spark, data_dir, window)
    return charts.distinct_sectors(
        market.sector_bars(["trade_status"]), market.industry
    )


def trading_dates(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the dates of the index breadth series with their chart axis labels."""
    market = Market(spark, data_dir, window)
    index_bars = working_set.filter_to_symbols(
        market.working_set(["trade_status"]), market.index
    )
    return charts.trading_dates(index_bars)


def sector_pivot(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = STUDY_WINDOW,
    sectors: Sequence[str] = INDUSTRIES,
) -> DataFrame:
    """Pivot daily turnover and up, down and flat counts into one column per industry.

    If ``sectors`` is empty, every industry in the membership list is included, sorted by label.
    """
    sectors = sectors or charts.collect_sector_labels(
        Market(spark, data_dir, window).industry
    )
    return charts.sector_pivot(sector_breadth(spark, data_dir, window), sectors)


def breadth_series(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return chart-ready series of each breadth measure for the market, the indices and each industry."""
    return charts.breadth_series(_scope_points(Market(spark, data_dir, window)))


def series_markers(
    spark: SparkSession, data_dir: str, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Return the mean, maximum and minimum of each breadth series."""
    return charts.series_markers(_scope_points(Market(spark, data_dir, window)))


def _scope_points(market: Market) -> DataFrame:
    return charts.scope_points(
        breadth.scope_breadth(
            market.bars(breadth.FIELDS), market.industry, market.index
        )
    )
