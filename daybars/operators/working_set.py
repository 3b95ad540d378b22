"""From raw deliveries to the bars that reports are made of."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, struct, when

from daybars.conventions import SPECIAL_TREATMENT_MARKER
from daybars.functions.bars import amount, clean_field
from daybars.period import DateWindow
from daybars.schemas import BAR_FIELDS, BAR_KEY, DELIVERY_ORDER


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Per key, the whole row that is greatest in ``order``. Columns in ``totals`` are aggregated instead.

    This is an aggregate rather than a window, so each task reduces its own rows before the shuffle
    and a key with very many versions does not pile up anywhere.
    """
    others = [name for name in rows.columns if name not in (*keys, *order, *totals)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *others)).alias("latest"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return latest.select(*keys, "latest.*", *totals)


def current_bars(
    quotes: DataFrame,
    fields: Sequence[str] = BAR_FIELDS,
    only_when: Column | None = None,
) -> DataFrame:
    """One bar per symbol and day: the delivery that landed last, then the one with the highest id.

    Non-finite numbers become null, and older deliveries never fill a null. Only ``fields`` are read
    and shuffled. With ``only_when``, a bar that fails that condition keeps its row but has null
    fields, which spares reports on rare bars from shuffling the values of all the others.
    """
    deliveries = _filter_non_null_keys(quotes).withColumns(
        {name: clean_field(name) for name in fields}
    )
    bar = struct(*fields) if only_when is None else when(only_when, struct(*fields))
    deliveries = deliveries.select(*BAR_KEY, *DELIVERY_ORDER, bar.alias("bar"))
    return latest_per_key(deliveries, BAR_KEY, DELIVERY_ORDER).select(*BAR_KEY, "bar.*")


def deduplicate_feed_bars(
    feed: DataFrame, fields: Sequence[str] = BAR_FIELDS
) -> DataFrame:
    """The feed's bars without the copies that retries leave, and with non-finite numbers as null."""
    return (
        _filter_non_null_keys(feed)
        .select(*BAR_KEY, *map(clean_field, fields))
        .distinct()
    )


def filter_to_window(bars: DataFrame, window: DateWindow) -> DataFrame:
    """Rows dated after the window's start and up to its end."""
    return bars.filter(window.holds(col("trade_date")))


def filter_to_symbols(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Rows whose symbol is listed, once each however often it is listed."""
    return rows.join(members.select("symbol").distinct(), "symbol")


def has_ordinary_name() -> Column:
    """Whether a member has a name, and one without the special-treatment marker."""
    name = col("sec_name")
    return name.isNotNull() & (name != "") & ~name.contains(SPECIAL_TREATMENT_MARKER)


def non_st_members(industry: DataFrame) -> DataFrame:
    """The distinct industry rows with an ordinary name: one per symbol and sector."""
    return (
        industry.filter(has_ordinary_name())
        .select("symbol", "sector", "sec_name")
        .distinct()
    )


def exclude_special_treatment(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Rows of symbols with an ordinary name. Symbols without a name or an industry drop out too."""
    return filter_to_symbols(bars, industry.filter(has_ordinary_name()))


def eligible_symbols(industry: DataFrame) -> DataFrame:
    """The symbols with an ordinary name, each with the ``sectors`` that list it under any name."""
    listings = industry.groupBy("symbol").agg(
        collect_set("sector").alias("sectors"),
        bool_or(has_ordinary_name()).alias("admitted"),
    )
    return listings.filter("admitted").drop("admitted")


def join_sectors(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Rows of symbols with an ordinary name, once for every industry that lists them under any name."""
    return bars.join(
        eligible_symbols(industry).select("symbol", explode("sectors").alias("sector")),
        "symbol",
    )


def join_non_st_sectors(bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Rows once for every industry that lists their symbol under an ordinary name."""
    return bars.join(
        industry.filter(has_ordinary_name()).select("symbol", "sector").distinct(),
        "symbol",
    )


def scale_turnover(bars: DataFrame) -> DataFrame:
    """Put ``amount``, in hundred millions, in the place of ``amt``, in yuan."""
    return bars.withColumn("amt", amount()).withColumnRenamed("amt", "amount")


def _filter_non_null_keys(bars: DataFrame) -> DataFrame:
    """State the filters that joins would infer, although keys are never null.

    All uses of the result then look alike, so a query that needs it twice scans and shuffles once.
    """
    return bars.filter(col("symbol").isNotNull() & col("trade_date").isNotNull())
