"""Date expressions that are independent of the session time zone and never raise on malformed strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    date_sub,
    length,
    lit,
    pmod,
    replace,
    timestamp_micros,
    trunc,
    unix_micros,
    weekday,
    when,
)

from daybars.period import DATE_PATTERN

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_date(text: Column) -> Column:
    """Parse a strict yyyyMMdd or yyyy-MM-dd string, returning null if it is invalid."""
    with_dashes = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_text = when(length(text) == 8, with_dashes).otherwise(text)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), iso_text.try_cast("date"))


def iso_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(iso_date(day), lit("-"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def _floor_micros(timestamp: Column, interval_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(interval_micros))
