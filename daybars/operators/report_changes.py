"""Find the report rows changed by bar corrections and attribute the changes to deliveries."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    least,
    lit,
    rint,
    struct,
    when,
)

from daybars.functions.bars import amount, clean_field, is_trading
from daybars.operators import breadth, runs
from daybars.operators.membership import union_all
from daybars.operators.quality import DELIVERIES_PER_TASK
from daybars.operators.sieve import bloom_filter_by_ranges
from daybars.operators.skew import detect_changes, skew_aware_lookup_join, salted_join
from daybars.operators.working_set import (
    latest_per_key,
    filter_to_symbols,
    exclude_special_treatment,
)
from daybars.schemas import BAR_KEY, DELIVERY_ORDER
from daybars.sources.scratch import materialize

REPORT_KEY = ("report", "sector", "symbol", "trade_date")
COMPARED_COLUMN_TYPES = {
    **dict.fromkeys(breadth.COUNTS, "bigint"),
    "amount": "double",
    "last_date": "date",
    "bars": "int",
    "amt": "double",
    "ended_by": "string",
}
CHANGE_SCHEMA = (
    "report string, sector string, symbol string, trade_date date, change string, "
    + ", ".join(
        f"old_{name} {data_type}, new_{name} {data_type}"
        for name, data_type in COMPARED_COLUMN_TYPES.items()
    )
)

# Relative tolerance: streak turnover is a sum of doubles, so its last digits depend on summation order.
TURNOVER_TOLERANCE = 1e-9


def diff_reports(
    old_bars: DataFrame,
    new_bars: DataFrame,
    symbols: DataFrame,
    industry: DataFrame,
    index: DataFrame,
) -> DataFrame:
    """Return the limit-up streaks and daily breadth rows that differ between two versions of a history.

    The versions must differ only for ``symbols``, as streaks are computed only for those. Rows are keyed by
    ``REPORT_KEY``, with a streak's first date as its ``trade_date``. ``change`` is ``created``, ``ended`` or
    ``changed``, and each column in ``COMPARED_COLUMN_TYPES`` is returned with ``old_`` and ``new_`` prefixes.
    """

    def build_reports(bars: DataFrame, version: str) -> DataFrame:
        daily = breadth.with_report_labels(breadth.scope_breadth(bars, industry, index))
        is_sector = col("scope_kind") == "sector"
        daily = daily.withColumns(
            {
                name: when(is_sector | (col(name) > 0), col(name))
                for name in breadth.COUNTS
            }
        )
        streaks = runs.limit_up_streaks(
            exclude_special_treatment(filter_to_symbols(bars, symbols), industry)
        )
        streaks = streaks.withColumns(
            {"report": lit("limit_up_streaks"), "trade_date": col("first_date")}
        )
        return union_all([daily, streaks]).select(
            *REPORT_KEY, struct(*COMPARED_COLUMN_TYPES).alias(version)
        )

    unioned = union_all(
        [build_reports(old_bars, "old"), build_reports(new_bars, "new")]
    )
    paired = unioned.groupBy(*REPORT_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old, new = col("old"), col("new")
    scaled_diff = F.abs(old["amt"] - new["amt"]) / TURNOVER_TOLERANCE
    same_turnover = old["amt"].eqNullSafe(new["amt"]) | (
        scaled_diff <= least(F.abs(old["amt"]), F.abs(new["amt"]))
    )
    change = (
        when(old.isNull(), "created")
        .when(new.isNull(), "ended")
        .when(
            (old.dropFields("amt") != new.dropFields("amt")) | ~same_turnover, "changed"
        )
    )
    value_cols = (
        col(version)[name].alias(f"{version}_{name}")
        for name in COMPARED_COLUMN_TYPES
        for version in ("old", "new")
    )
    return paired.select(*REPORT_KEY, change.alias("change"), *value_cols).filter(
        col("change").isNotNull()
    )


def restatement_causes(
    quotes: DataFrame,
    industry: DataFrame,
    index: DataFrame,
    cut_off: datetime,
    deliveries_per_task: int = DELIVERIES_PER_TASK,
) -> DataFrame:
    """Return the deliveries after ``cut_off`` that changed each metric in ``quality.find_restatements``.

    A delivery's ``contribution`` is its change to the metric relative to the same bar's previous delivery.
    A metric's ``difference`` is the sum of its contributions, so bars without a late delivery can be skipped.
    """
    deliveries = materialize(
        _get_late_and_published_deliveries(quotes, cut_off), "late-deliveries"
    )
    revisions = detect_changes(
        deliveries, BAR_KEY, DELIVERY_ORDER, "adds", deliveries_per_task
    )
    delta_cols = (
        (col("adds")[name] - col("previous.adds")[name]).alias(name)
        for name in breadth.MEASURES
    )
    id_cols = [*BAR_KEY, *DELIVERY_ORDER, "previous_quote_id"]
    deltas = revisions.withColumn("previous_quote_id", col("previous.quote_id")).select(
        *id_cols, *delta_cols
    )
    deltas = materialize(
        deltas.unpivot(id_cols, None, "measure", "hundredths").filter(
            "hundredths != 0"
        ),
        "late-moves",
    )

    scopes = breadth.with_report_labels(breadth.symbol_scopes(industry, index))
    metric_key = struct("report", "sector", "trade_date", "measure")
    causes = salted_join(
        deltas, scopes, ["symbol"], "quote_id", deliveries_per_task
    ).withColumn("figure", metric_key)
    totals = causes.groupBy("figure").agg(
        F.sum("hundredths").alias("total"), count("*").alias("causes")
    )
    return skew_aware_lookup_join(
        causes,
        materialize(totals.filter("total != 0"), "restated-figures"),
        "figure",
        "causes",
    ).select(
        "figure.*",
        "quote_id",
        "symbol",
        "landed_at",
        "previous_quote_id",
        (col("hundredths") / 100).alias("contribution"),
        (col("total") / 100).alias("difference"),
    )


def _get_late_and_published_deliveries(
    quotes: DataFrame, cut_off: datetime
) -> DataFrame:
    """Return late deliveries plus a baseline per affected bar: its published delivery or an all-zero placeholder.

    ``adds`` holds the delivery's value for each measure, in hundredths.
    """
    change = col("chg")
    measures = {
        "up": change > 0,
        "down": change < 0,
        "flat": change == 0,
        "amount": amount(),
    }

    def pack_measures(is_counted: Column) -> Column:
        values = {
            name: when(is_counted, rint(expr.cast("double") * 100))
            for name, expr in measures.items()
        }
        return struct(
            *(coalesce(value, lit(0.0)).alias(name) for name, value in values.items())
        ).alias("adds")

    reported = quotes.filter(col("trade_date") <= cut_off.astimezone(UTC).date())
    cleaned = reported.select(
        *BAR_KEY, *DELIVERY_ORDER, *map(clean_field, breadth.FIELDS)
    )
    deliveries = cleaned.select(*BAR_KEY, *DELIVERY_ORDER, pack_measures(is_trading()))
    is_late = col("landed_at") > cut_off
    late = deliveries.filter(is_late)
    on_time = bloom_filter_by_ranges(
        deliveries.filter(~is_late), late, "trade_date", "trade_date"
    )
    defaults = cleaned.filter(is_late).select(
        *BAR_KEY, pack_measures(lit(False)), lit(True).alias("has_late")
    )
    published = latest_per_key(
        union_all([on_time, defaults]),
        BAR_KEY,
        DELIVERY_ORDER,
        has_late=bool_or("has_late"),
    )
    return late.unionByName(published.filter("has_late").drop("has_late"))
