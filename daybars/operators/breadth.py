"""Market breadth: counts of advancing, declining and unchanged stocks, and their turnover.

Only trading bars are included. A bar with a null change contributes to turnover but not to the counts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    nullifzero,
    rint,
    try_divide,
    when,
)

from daybars.conventions import INDEX_LABEL
from daybars.functions.bars import direction, is_trading, total_amount
from daybars.operators.working_set import (
    eligible_symbols,
    deduplicate_feed_bars,
    filter_to_symbols,
    scale_turnover,
)

FIELDS = ("amt", "chg", "trade_status")
SNAPSHOT_FIELDS = ("chg", "volume", "trade_status")
COUNTS = ("up", "down", "flat")
MEASURES = (*COUNTS, "amount")


def move_count_aggs() -> list[Column]:
    """Return aggregate expressions for the ``up``, ``down`` and ``flat`` counts."""
    change = col("chg")
    return [
        count_if(change > 0).alias("up"),
        count_if(change < 0).alias("down"),
        count_if(change == 0).alias("flat"),
    ]


def measure_sum_aggs() -> list[Column]:
    """Return aggregate expressions that roll breadth up to a coarser grain, keeping ``amount`` exact."""
    amount = F.sum(rint(col("amount") * 100)) / 100
    return [*(F.sum(name).alias(name) for name in COUNTS), amount.alias("amount")]


def aggregate_breadth(
    bars: DataFrame, /, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Compute up/down/flat counts, turnover and any ``extra_aggs`` for each group with a trading bar."""
    measures = {"amount": total_amount(), **extra_aggs}
    grouped = bars.filter(is_trading()).groupBy(*keys)
    return grouped.agg(
        *move_count_aggs(), *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_volume_breadth(bars: DataFrame, *keys: str) -> DataFrame:
    """Compute breadth like ``aggregate_breadth``, with share volume instead of turnover."""
    volume = coalesce(F.sum("volume"), lit(0)).alias("volume")
    return bars.filter(is_trading()).groupBy(*keys).agg(*move_count_aggs(), volume)


def nullify_zero_counts(breadth: DataFrame) -> DataFrame:
    """Replace zero counts with null, matching the market-wide reports."""
    return breadth.withColumns({name: nullifzero(name) for name in COUNTS})


def market_breadth(
    bars: DataFrame, members: DataFrame | None = None, fill_zero: bool = False
) -> DataFrame:
    """Compute daily breadth, optionally restricted to the symbols in ``members``.

    Zero counts are returned as null unless ``fill_zero`` is set.
    """
    daily = aggregate_breadth(
        bars if members is None else filter_to_symbols(bars, members), "trade_date"
    )
    return daily if fill_zero else nullify_zero_counts(daily)


def index_breadth(
    bars: DataFrame, index: DataFrame, label: str = INDEX_LABEL
) -> DataFrame:
    """Compute daily breadth across the constituents of all indices as one labelled series."""
    return market_breadth(bars, index).select(
        "trade_date", lit(label).alias("sector"), *MEASURES
    )


def sector_breadth(sector_bars: DataFrame) -> DataFrame:
    """Compute daily breadth per industry. Zero counts stay 0."""
    return aggregate_breadth(sector_bars, "sector", "trade_date")


def single_sector_breadth(sector_bars: DataFrame, sector: str) -> DataFrame:
    """Compute daily breadth for one industry."""
    return aggregate_breadth(sector_bars.filter(col("sector") == sector), "trade_date")


def sector_totals(sector_bars: DataFrame) -> DataFrame:
    """Aggregate each industry's breadth over all dates. Counts are in stock-days."""
    return aggregate_breadth(sector_bars, "sector")


def symbol_scopes(industry: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per working-set symbol and scope it belongs to.

    ``scope_kind`` is ``market``, ``index`` or ``sector``. Only sector scopes populate ``sector``.
    """
    eligible = eligible_symbols(industry)
    null_sector = lit(None)
    return (
        eligible.select(
            "symbol",
            lit("sector").alias("scope_kind"),
            explode("sectors").alias("sector"),
        )
        .union(eligible.select("symbol", lit("market"), null_sector))
        .union(
            filter_to_symbols(eligible, index).select(
                "symbol", lit("index"), null_sector
            )
        )
    )


def scope_breadth(
    bars: DataFrame, industry: DataFrame, index: DataFrame, *keys: str
) -> DataFrame:
    """Compute daily breadth for all ``symbol_scopes`` and any ``keys`` in one pass. Zero counts stay 0."""
    return aggregate_breadth(
        bars.join(symbol_scopes(industry, index), "symbol"),
        "scope_kind",
        "sector",
        "trade_date",
        *keys,
    )


def with_report_labels(breadth: DataFrame) -> DataFrame:
    """Add a ``report`` name derived from each row's scope and set ``sector`` to the label that report uses."""
    sector = when(col("scope_kind") == "index", INDEX_LABEL).otherwise(col("sector"))
    return breadth.withColumns(
        {"report": concat("scope_kind", lit("_breadth")), "sector": sector}
    )


def sector_turnover_share(sector_bars: DataFrame) -> DataFrame:
    """Return each industry's turnover and its share of the total. The share is null if the total is 0."""
    totals = sector_totals(sector_bars).select("sector", "amount")
    grand_total = totals.agg(F.sum(rint(col("amount") * 100)) / 100).scalar()
    return totals.withColumn("turnover_share", try_divide("amount", grand_total))


def classify_moves(bars: DataFrame) -> DataFrame:
    """Return trading bars with a non-null change, adding their ``direction``."""
    moves = bars.filter(is_trading() & col("chg").isNotNull())
    return scale_turnover(moves).withColumn("direction", direction())


def quote_snapshot(
    feed: DataFrame, day: date, universe: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return one day's change, volume and status for ``members``, using ``universe`` if it is None or empty."""
    symbols = universe if members is None or members.isEmpty() else members
    bars = deduplicate_feed_bars(feed.filter(col("trade_date") == day), SNAPSHOT_FIELDS)
    return filter_to_symbols(bars, symbols)
