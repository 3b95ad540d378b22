"""Batch processing of users' breadth requests, each with its own symbols and date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    date_sub,
    explode,
    lit,
    sequence,
    shiftright,
    sort_array,
    split,
    when,
    year,
)

from daybars.conventions import DEFAULT_WINDOW_DAYS
from daybars.functions.bars import is_trading
from daybars.functions.dates import compact_date, parse_date, utc_date
from daybars.functions.values import optimizer_barrier
from daybars.operators import breadth
from daybars.operators.calendar import filter_to_date_range
from daybars.operators.skew import salted_join
from daybars.operators.working_set import deduplicate_feed_bars, filter_to_symbols
from daybars.schemas import BAR_KEY

# A symbol on more watchlists than this is a hot key, and its join is salted across several tasks.
REQUESTS_PER_TASK = 5_000

# Identical requests are deduplicated within blocks of 2^14 IDs.
ID_BLOCK_BITS = 14


def resolve_request_windows(requests: DataFrame) -> DataFrame:
    """Return each request's dates with defaults applied, a window validity flag, and its normalized symbol list."""
    start = col("start_date")
    end = col("end_date")
    return _with_request_dates(requests).select(
        "request_id",
        start,
        end,
        coalesce(start < end, lit(False)).alias("usable"),
        concat(compact_date(start), lit("-"), compact_date(end)).alias("title"),
        array_join(sort_array(array_remove(_parse_symbol_list(), "")), ",").alias(
            "symbols"
        ),
    )


def watchlist_breadth(
    requests: DataFrame, bars: DataFrame, requests_per_task: int = REQUESTS_PER_TASK
) -> DataFrame:
    """Compute daily breadth per request. A null symbol list selects all symbols; an empty list selects none."""
    start = col("start_date")
    end = col("end_date")
    day = col("trade_date")
    valid_requests = (
        _with_request_dates(requests)
        .filter(start < end)
        .select("request_id", start, end, "symbol_list")
    )
    in_window = (day > start) & (day <= end)
    trading_bars = filter_to_date_range(
        bars, valid_requests, "start_date", "end_date"
    ).filter(is_trading())

    unique_requests = _deduplicate_requests(
        valid_requests.filter(col("symbol_list") != "")
    )
    request_symbols = _explode_symbols(unique_requests.drop("request_ids"))
    request_bars = salted_join(
        request_symbols, trading_bars, ["symbol"], "question", requests_per_task
    )
    watchlist_results = (
        breadth.aggregate_breadth(
            request_bars.filter(in_window), "question", "trade_date"
        )
        .join(unique_requests, "question")
        .select(explode("request_ids").alias("request_id"), day, *breadth.MEASURES)
    )

    # Requests for all symbols share one market series, which has one row per day. Using the year as a
    # join key avoids comparing each request with the entire series.
    market = breadth.aggregate_breadth(trading_bars, "trade_date").select(
        "*", optimizer_barrier(year=year(day))
    )
    market_results = (
        valid_requests.filter(col("symbol_list").isNull())
        .withColumn("year", explode(sequence(year(start), year(end))))
        .join(broadcast(market), "year")
        .filter(in_window)
    )
    return breadth.nullify_zero_counts(
        watchlist_results.unionByName(market_results.select(watchlist_results.columns))
    )


def watchlist_snapshots(
    requests: DataFrame, feed: DataFrame, universe: DataFrame
) -> DataFrame:
    """Compute breadth and share volume on each request's end date. A null or empty list selects the universe."""
    resolved = _with_request_dates(requests).select(
        "request_id", col("end_date").alias("trade_date"), "symbol_list"
    )
    resolved = resolved.filter(col("trade_date").isNotNull())
    bars = deduplicate_feed_bars(
        filter_to_date_range(feed, resolved).filter(is_trading()),
        breadth.SNAPSHOT_FIELDS,
    )
    has_list = coalesce("symbol_list", lit("")) != ""

    request_bars = salted_join(
        _explode_symbols(resolved), bars, BAR_KEY, "request_id", REQUESTS_PER_TASK
    )
    request_breadth = breadth.aggregate_volume_breadth(request_bars, "request_id")
    watchlist_results = resolved.filter(has_list).join(
        request_breadth, "request_id", "left"
    )

    # Requests for the universe share one series, which has one row per day.
    daily_breadth = breadth.aggregate_volume_breadth(
        filter_to_symbols(bars, universe), "trade_date"
    )
    universe_results = resolved.filter(~has_list).join(
        broadcast(daily_breadth), "trade_date", "left"
    )
    return (
        watchlist_results.unionByName(universe_results)
        .drop("symbol_list")
        .fillna(0, [*breadth.COUNTS, "volume"])
    )


def _with_request_dates(requests: DataFrame) -> DataFrame:
    """Add ``end_date`` (defaulting to the request date) and ``start_date``. Invalid date strings become null."""

    def parse_date_or_default(text: Column, default: Column) -> Column:
        return when(text != "", parse_date(text)).otherwise(default)

    end = parse_date_or_default(col("end_text"), utc_date(col("requested_at")))
    start = parse_date_or_default(
        col("start_text"), date_sub("end_date", DEFAULT_WINDOW_DAYS)
    )
    return requests.select("*", optimizer_barrier(end_date=end)).select(
        "*", optimizer_barrier(start_date=start)
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Group identical requests under one ``question`` ID, so that a retry storm is computed once.

    Only IDs in the same block are grouped. IDs are unique, so this bounds the size of ``request_ids``.
    """
    id_block = shiftright("request_id", ID_BLOCK_BITS).alias("block")
    grouped = requests.groupBy("start_date", "end_date", "symbol_list", id_block)
    deduplicated = grouped.agg(collect_list("request_id").alias("request_ids"))
    return deduplicated.withColumn("question", array_min("request_ids")).drop("block")


def _parse_symbol_list() -> Column:
    return array_distinct(split("symbol_list", ","))


def _explode_symbols(requests: DataFrame) -> DataFrame:
    watchlist_requests = requests.filter(col("symbol_list") != "")
    return watchlist_requests.withColumn("symbol", explode(_parse_symbol_list())).drop(
        "symbol_list"
    )
