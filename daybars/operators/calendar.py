"""Trading calendar derived from the quotes.

A table with one row per market day grows by about 250 rows a year regardless of the number of symbols,
so it is always safe to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
)


def market_days(quotes: DataFrame) -> DataFrame:
    """Return the distinct dates in ``quotes`` with a broadcast hint."""
    return broadcast(quotes.select("trade_date").distinct())


def numbered_market_days(quotes: DataFrame) -> DataFrame:
    """Return market days with their index ``day_no``, ``previous_day`` and ``next_day``, marked for broadcast."""
    calendar = (
        quotes.select("trade_date")
        .distinct()
        .agg(sort_array(array_agg("trade_date")).alias("days"))
    )
    numbered = calendar.select("days", posexplode("days").alias("day_no", "trade_date"))
    adjacent_days = {
        "previous_day": get("days", col("day_no") - 1),
        "next_day": get("days", col("day_no") + 1),
    }
    return broadcast(numbered.withColumns(adjacent_days).drop("days"))


def with_previous_market_day(
    df: DataFrame, date_col: str, quotes: DataFrame
) -> DataFrame:
    """Add ``market_day_before``: the last market day before ``date_col``, or null if there is none."""
    day_after = date_add("trade_date", 1)
    following = explode(sequence(day_after, coalesce("next_day", day_after))).alias(
        "following"
    )
    lookup = numbered_market_days(quotes).select(
        col("trade_date").alias("market_day_before"), following
    )
    join_key = least(col(date_col), quotes.agg(F.max(day_after)).scalar())
    return (
        df.withColumn("following", join_key)
        .join(broadcast(lookup), "following", "left")
        .drop("following")
    )


def explode_trailing_windows(df: DataFrame, quotes: DataFrame, days: int) -> DataFrame:
    """Repeat each row for every market day ``end_date`` whose trailing ``days`` calendar days include it."""
    day_offset = explode(sequence(lit(0), lit(days - 1)))
    exploded = df.withColumn("ahead", day_offset).withColumn(
        "end_date", date_add("trade_date", "ahead")
    )
    return exploded.join(
        market_days(quotes).toDF("end_date"), "end_date", "left_semi"
    ).drop("ahead")


def filter_to_date_range(
    df: DataFrame,
    other: DataFrame,
    start_col: str = "trade_date",
    end_col: str = "trade_date",
) -> DataFrame:
    """Keep rows dated from the minimum ``start_col`` to the maximum ``end_col`` of ``other``; none if it is empty.

    The bounds are collected eagerly so that they can be pushed down to the scan of ``df`` as literals.
    """
    return df.filter(
        col("trade_date").between(*other.agg(F.min(start_col), F.max(end_col)).first())
    )
