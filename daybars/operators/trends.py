"""Industry trends over the full history. ``sector_bars`` are bars with a ``sector`` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    inline,
    lag,
    lit,
    percentile_approx,
    rint,
    row_number,
    size,
    try_divide,
    when,
)

from daybars.functions.bars import has_turnover, is_trading, total_amount
from daybars.functions.dates import month_start, week_start
from daybars.functions.series import collect_time_series, scan_array
from daybars.operators.breadth import MEASURES, aggregate_breadth, measure_sum_aggs
from daybars.operators.working_set import eligible_symbols

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def advance_decline_line(sector_bars: DataFrame) -> DataFrame:
    """Compute net advances (advancers minus decliners) and their running total per industry and day."""
    cumulative_window = Window.partitionBy("sector").orderBy("trade_date")
    return _daily_net_advances(sector_bars).withColumn(
        "running_net", F.sum("net").over(cumulative_window)
    )


def breadth_oscillator(
    sector_bars: DataFrame, fast_alpha: float = 0.1, slow_alpha: float = 0.05
) -> DataFrame:
    """Compute the fast and slow EMAs of net advances, and their difference, per industry and day."""
    net_advances = col("days.net").cast("array<double>")

    def compute_ema(alpha: float) -> Column:
        tail = F.slice(net_advances, 2, size(net_advances))
        return scan_array(
            tail, net_advances[0], lambda ema, net: ema + alpha * (net - ema)
        )

    series = (
        _daily_net_advances(sector_bars)
        .groupBy("sector")
        .agg(collect_time_series("net").alias("days"))
    )
    zipped = arrays_zip(
        col("days"),
        compute_ema(fast_alpha).alias("fast"),
        compute_ema(slow_alpha).alias("slow"),
    )
    return series.select("sector", inline(zipped)).select(
        "sector",
        "days.*",
        "fast",
        "slow",
        (col("fast") - col("slow")).alias("oscillator"),
    )


def breadth_rollup(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Aggregate breadth by industry and month, with subtotals and a grand total that each count a bar once."""
    monthly = aggregate_breadth(
        bars, "symbol", month_start(col("trade_date")).alias("month_start")
    )
    # Also emit each row once under a null grouping key, which represents all industries or all months.
    expanded = (
        monthly.join(eligible_symbols(industry), "symbol")
        .withColumn("sector", explode(array_append("sectors", lit(None))))
        .withColumn("month_start", explode(array("month_start", lit(None))))
    )
    has_sector = col("sector").isNotNull()
    has_month = col("month_start").isNotNull()
    grain = (
        when(has_sector & has_month, "sector_month")
        .when(has_sector, "sector")
        .when(has_month, "month")
        .otherwise("total")
    )
    totals = expanded.groupBy("sector", "month_start").agg(
        count_distinct("symbol").alias("symbols"), *measure_sum_aggs()
    )
    return totals.select(
        grain.alias("grain"), "sector", "month_start", "symbols", *MEASURES
    )


def sector_rotation(sector_bars: DataFrame) -> DataFrame:
    """Compute each industry's weekly turnover share and rank, with the values from exactly one week earlier."""
    trading_bars = sector_bars.filter(is_trading()).withColumn(
        "week_start", week_start(col("trade_date"))
    )
    weekly = trading_bars.groupBy("sector", "week_start").agg(
        total_amount().alias("amount")
    )
    week_window = Window.partitionBy("week_start")
    week_total = F.sum(rint(col("amount") * 100)).over(week_window) / 100
    ranked = weekly.select(
        "sector",
        "week_start",
        "amount",
        try_divide("amount", week_total).alias("turnover_share"),
        F.rank().over(week_window.orderBy(desc("amount"))).alias("turnover_rank"),
    )
    sector_window = Window.partitionBy("sector").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(sector_window) == date_sub(
        "week_start", 7
    )
    return ranked.withColumns(
        {
            "previous_share": when(
                is_consecutive_week, lag("turnover_share").over(sector_window)
            ),
            "previous_rank": when(
                is_consecutive_week, lag("turnover_rank").over(sector_window)
            ),
        }
    )


def sector_turnover_leaders(sector_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top stocks by turnover per industry and day, with their share of the industry's total.

    Spark pushes the rank limit below the shuffle, so each task shuffles at most ``top_n`` rows
    per industry and day.
    """
    keys = ["sector", "trade_date"]
    turnover_bars = sector_bars.filter(has_turnover())
    rank = row_number().over(Window.partitionBy(keys).orderBy(desc("amt"), "symbol"))
    leaders = turnover_bars.select(*keys, rank.alias("place"), "symbol", "amt").filter(
        col("place") <= top_n
    )
    totals = turnover_bars.groupBy(keys).agg(F.sum("amt").alias("total"))
    turnover_share = col("amt") / col("total")
    return (
        leaders.join(totals, keys)
        .withColumn("turnover_share", turnover_share)
        .drop("total")
    )


def approx_turnover_quantiles(sector_bars: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of daily turnover per industry and month using mergeable sketches."""
    trading_bars = sector_bars.filter(is_trading() & col("amt").isNotNull())
    quantiles = percentile_approx("amt", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return trading_bars.groupBy(
        "sector", month_start(col("trade_date")).alias("month_start")
    ).agg(
        count("*").alias("bars"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _daily_net_advances(sector_bars: DataFrame) -> DataFrame:
    net_advances = count_if(col("chg") > 0) - count_if(col("chg") < 0)
    return (
        sector_bars.filter(is_trading())
        .groupBy("sector", "trade_date")
        .agg(net_advances.alias("net"))
    )
