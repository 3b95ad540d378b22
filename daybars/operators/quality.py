"""Data quality checks for invalid, revised, missing and silently excluded bars in the stored history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lead,
    lit,
    rint,
    struct,
    when,
)

from daybars.conventions import SPECIAL_TREATMENT_MARKER
from daybars.functions.bars import (
    clean_field,
    is_limit_up,
    is_trading,
    symbol_history_window,
)
from daybars.functions.values import null_if_empty
from daybars.operators import breadth
from daybars.operators.calendar import numbered_market_days, filter_to_date_range
from daybars.operators.skew import detect_changes
from daybars.operators.working_set import current_bars, has_ordinary_name
from daybars.schemas import BAR_FIELDS, BAR_KEY, DELIVERY_ORDER

# Skew threshold: a bar with more deliveries than this is compared across multiple tasks.
DELIVERIES_PER_TASK = 20_000


def audit_bars(bars: DataFrame) -> DataFrame:
    """Check for missing or inconsistent values, returning one row per bar and ``defect``."""
    amt = col("amt")
    chg = col("chg")
    flag = col("limit_flag")
    high, low, close, limit = map(
        col, ("high_price", "low_price", "close_price", "limit_price")
    )
    defect_rules = {
        "missing_value": is_trading() & (amt.isNull() | chg.isNull() | close.isNull()),
        "negative_amt": amt < 0,
        "price_order": (low > close) | (close > high) | (low > high),
        "above_limit": high > limit,
        "flag_mismatch": flag.isNotNull() & (is_limit_up() != (close == limit)),
    }
    defect = explode(
        array(*(when(condition, name) for name, condition in defect_rules.items()))
    )
    return bars.withColumn("defect", defect).filter(col("defect").isNotNull())


def quote_revisions(
    quotes: DataFrame, deliveries_per_task: int = DELIVERIES_PER_TASK
) -> DataFrame:
    """Return each delivery that differs from the same bar's previous delivery, with the changed fields."""
    deliveries = quotes.select(*BAR_KEY, *DELIVERY_ORDER, comparable_bar().alias("bar"))
    return detect_changes(
        deliveries, BAR_KEY, DELIVERY_ORDER, "bar", deliveries_per_task
    ).select(
        "quote_id",
        *BAR_KEY,
        "landed_at",
        col("previous.quote_id").alias("previous_quote_id"),
        _changed_fields(col("previous.bar"), col("bar")).alias("changed_fields"),
    )


def reconcile_with_feed(quotes: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the mismatches between the stored history and the feed, within the feed's date range."""
    stored_bars = current_bars(filter_to_date_range(quotes, feed)).select(
        *BAR_KEY, comparable_bar().alias("stored")
    )
    feed_bars = feed.select(*BAR_KEY, comparable_bar().alias("fed")).dropDuplicates(
        [*BAR_KEY]
    )
    finding = (
        when(col("stored").isNull(), "not_stored")
        .when(col("fed").isNull(), "not_in_feed")
        .otherwise("differs")
    )
    changed_fields = when(
        finding == "differs", _changed_fields(col("stored"), col("fed"))
    )
    return (
        stored_bars.join(feed_bars, [*BAR_KEY], "full")
        .filter(~col("stored").eqNullSafe(col("fed")))
        .select(
            *BAR_KEY, finding.alias("finding"), changed_fields.alias("changed_fields")
        )
    )


def find_coverage_gaps(quotes: DataFrame) -> DataFrame:
    """Return the ranges of market days missing between each symbol's first and last stored dates."""
    stored_days = (
        quotes.select(*BAR_KEY)
        .distinct()
        .join(numbered_market_days(quotes), "trade_date")
    )
    return stored_days.select(
        "symbol",
        col("next_day").alias("gap_start"),
        lead("previous_day").over(symbol_history_window()).alias("gap_end"),
        (lead("day_no").over(symbol_history_window()) - col("day_no") - 1).alias(
            "missing_days"
        ),
    ).filter(col("missing_days") > 0)


def working_set_exclusions(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return each symbol excluded by the special-treatment filter, with the reason and its bar totals."""
    name_flags = industry.groupBy("symbol").agg(
        bool_or(has_ordinary_name()).alias("admitted"),
        bool_or(col("sec_name").contains(SPECIAL_TREATMENT_MARKER)).alias("marked"),
    )
    totals = bars.groupBy("symbol").agg(
        count("*").alias("bars"),
        count_if(is_limit_up()).alias("limit_ups"),
        coalesce(F.sum("amt"), lit(0.0)).alias("amt"),
    )
    is_included = col("admitted")
    reason = (
        when(is_included.isNull(), "no_industry")
        .when(col("marked"), "st")
        .otherwise("no_name")
    )
    excluded = totals.join(name_flags, "symbol", "left").filter(
        ~is_included.eqNullSafe(True)
    )
    return excluded.select("symbol", reason.alias("reason"), "bars", "limit_ups", "amt")


def find_restatements(
    quotes: DataFrame, industry: DataFrame, index: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return published and current values of daily breadth metrics up to ``cutoff`` changed by late deliveries.

    A single aggregation selects both versions of each bar, so the quotes are scanned and shuffled once.
    """
    delivery = struct(*DELIVERY_ORDER, *map(clean_field, breadth.FIELDS))
    bar_versions = (
        quotes.filter(col("trade_date") <= cutoff.astimezone(UTC).date())
        .groupBy(*BAR_KEY)
        .agg(
            F.max(when(col("landed_at") <= cutoff, delivery)).alias("published"),
            F.max(delivery).alias("now"),
        )
    )
    bars = bar_versions.unpivot([*BAR_KEY], None, "version", "bar").select(
        *BAR_KEY, "version", "bar.*"
    )
    keys = ["scope_kind", "sector", "trade_date"]
    daily_breadth = breadth.scope_breadth(bars, industry, index, "version")
    metrics = daily_breadth.unpivot(
        [*keys, "version"], [*breadth.MEASURES], "measure", "value"
    )

    def sum_hundredths(version: str) -> Column:
        return F.sum(
            when(col("version") == version, rint(col("value") * 100)).otherwise(0)
        ).alias(version)

    compared = metrics.groupBy(*keys, "measure").agg(
        sum_hundredths("published"), sum_hundredths("now")
    )
    return breadth.with_report_labels(compared.filter("published != now")).select(
        "report",
        "sector",
        "trade_date",
        "measure",
        (col("published") / 100).alias("published_value"),
        (col("now") / 100).alias("current_value"),
        ((col("now") - col("published")) / 100).alias("difference"),
    )


def comparable_bar() -> Column:
    """Return the bar fields as a struct, with non-finite numbers and empty strings normalised to null."""
    return struct(*map(clean_field, BAR_FIELDS)).withField(
        "trade_status", null_if_empty(col("trade_status"))
    )


def _changed_fields(before: Column, after: Column) -> Column:
    return concat_ws(
        ",", *(when(~before[name].eqNullSafe(after[name]), name) for name in BAR_FIELDS)
    )
