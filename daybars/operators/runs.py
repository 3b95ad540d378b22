"""Detect runs of consecutive bars per symbol (gaps and islands): limit-up streaks and suspensions.

Only a stored bar that fails the run's condition ends a run. Missing dates do not.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    try_divide,
    when,
)

from daybars.functions.bars import (
    is_broken_limit_up,
    is_limit_up,
    is_trading,
    symbol_history_window,
)
from daybars.functions.dates import month_start


def with_run_positions(
    bars: DataFrame, condition: Column, window: WindowSpec | None = None
) -> DataFrame:
    """Add run IDs and positions for runs of consecutive bars that satisfy ``condition``.

    ``height`` is the bar's 1-based position in its run, or 0 outside a run. ``run`` identifies the run within
    its partition of ``window``, which defaults to the symbol's full history.
    """
    window = window or symbol_history_window()
    numbered = bars.withColumn("bar_seq", row_number().over(window))
    last_break = F.max(when(condition, 0).otherwise(col("bar_seq"))).over(window)
    return numbered.withColumn("run", last_break).withColumn(
        "height", col("bar_seq") - col("run")
    )


def get_run_members(bars: DataFrame, condition: Column, lead_expr: Column) -> DataFrame:
    """Return the bars in runs, with ``following`` set to ``lead_expr`` on the symbol's next bar, if any."""
    with_following = bars.withColumn(
        "following", lead(lead_expr).over(symbol_history_window())
    )
    return with_run_positions(with_following, condition).filter(col("height") > 0)


def summarise_monthly_runs(bars: DataFrame) -> DataFrame:
    """Return bar and limit-up counts and the leading, trailing and longest limit-up runs per symbol and month."""
    with_month = bars.withColumn("month", month_start(col("trade_date")))
    ranked = with_run_positions(
        with_month,
        is_limit_up(),
        Window.partitionBy("symbol", "month").orderBy("trade_date"),
    )
    return ranked.groupBy("symbol", "month").agg(
        F.max("trade_date").alias("last_date"),
        F.max("bar_seq").alias("bars"),
        count_if(col("run") == 0).cast("int").alias("leading"),
        max_by("height", "trade_date").alias("trailing"),
        F.max("height").alias("longest"),
        count_if(is_limit_up()).cast("int").alias("limit_ups"),
    )


def summarise_symbol_streaks(monthly_runs: DataFrame) -> DataFrame:
    """Roll up ``summarise_monthly_runs`` to each symbol's last date, open and longest streaks, and limit-up count."""
    window = Window.partitionBy("symbol").orderBy("month")
    cumulative_bars = F.sum("bars").over(window)
    last_break = when(
        col("trailing") < col("bars"), cumulative_bars - col("trailing")
    ).otherwise(0)
    with_offsets = monthly_runs.withColumns(
        {"bars_before": cumulative_bars - col("bars"), "last_break": last_break}
    )
    prev_break = F.max("last_break").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_carryover = with_offsets.withColumn(
        "carried_in", col("bars_before") - coalesce(prev_break, lit(0))
    )
    return with_carryover.groupBy("symbol").agg(
        F.max("last_date").alias("last_date"),
        (F.sum("bars") - F.max("last_break")).cast("int").alias("open_run"),
        F.max(greatest("longest", col("carried_in") + col("leading")))
        .cast("int")
        .alias("longest_run"),
        F.sum("limit_ups").cast("int").alias("limit_ups"),
    )


def limit_up_streaks(bars: DataFrame) -> DataFrame:
    """Return one row per run of two or more limit-ups, with its dates, length, turnover and end reason."""
    end_reason = (
        when(~is_trading(), "suspended")
        .when(is_broken_limit_up(), "broken")
        .otherwise("traded")
    )
    streaks = _summarise_runs(
        get_run_members(bars, is_limit_up(), end_reason),
        coalesce(F.sum("amt"), lit(0.0)).alias("amt"),
        coalesce(max_by("following", "trade_date"), lit("open")).alias("ended_by"),
    )
    return streaks.filter(col("bars") >= 2)


def streak_ladder(bars: DataFrame) -> DataFrame:
    """Count symbols by day and streak length, and how many extended their streak on the next bar."""
    grouped = get_run_members(bars, is_limit_up(), is_limit_up()).groupBy(
        "trade_date", "height"
    )
    return grouped.agg(
        count("*").alias("symbols"),
        count("following").alias("followed"),
        count_if("following").alias("promoted"),
    ).withColumn("promotion_rate", try_divide("promoted", "followed"))


def suspension_periods(bars: DataFrame) -> DataFrame:
    """Return each run of non-trading bars, its resumption date and whether trading resumed with a limit-up."""
    resumption = struct(
        col("trade_date").alias("resumed_on"), is_limit_up().alias("resumed_limit_up")
    )
    suspensions = _summarise_runs(
        get_run_members(bars, ~is_trading(), resumption),
        max_by("following", "trade_date").alias("comeback"),
    )
    return suspensions.select("symbol", "first_date", "last_date", "bars", "comeback.*")


def _summarise_runs(run_members: DataFrame, *aggregates: Column) -> DataFrame:
    runs = run_members.groupBy("symbol", "run").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("height").alias("bars"),
        *aggregates,
    )
    return runs.drop("run")
