"""Reshape breadth data into chart axes, series, matrices and markers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    explode,
    lit,
    map_from_arrays,
    min_by,
    nullifzero,
    struct,
    transform,
    when,
)

from daybars.functions.bars import is_trading
from daybars.functions.dates import iso_date
from daybars.functions.series import collect_time_series
from daybars.operators.breadth import COUNTS, MEASURES

SERIES_KEY = ("scope_kind", "sector", "measure")

# Matches Spark's default limit on pivot values.
MAX_COLUMNS = 10_000


def trading_dates(bars: DataFrame) -> DataFrame:
    """Return the distinct dates of trading bars with their axis labels."""
    dates = bars.filter(is_trading()).select("trade_date").distinct()
    return dates.withColumn("date_label", iso_date(col("trade_date")))


def distinct_sectors(sector_bars: DataFrame, industry: DataFrame) -> DataFrame:
    """Return each distinct industry label and whether it appears in the breadth report."""
    listed = industry.select("sector", lit(False).alias("in_report"))
    traded = sector_bars.select("sector", is_trading().alias("in_report"))
    return (
        listed.unionByName(traded)
        .groupBy("sector")
        .agg(bool_or("in_report").alias("in_report"))
    )


def collect_sector_labels(industry: DataFrame) -> list[str]:
    """Collect the distinct industry labels, sorted, for use as pivot columns."""
    labels = sorted(
        row.sector
        for row in industry.select("sector").dropna().distinct().take(MAX_COLUMNS + 1)
    )
    if len(labels) > MAX_COLUMNS:
        raise ValueError(
            f"the list has more than {MAX_COLUMNS} industries; name those that are to be compared"
        )
    return labels


def sector_pivot(sector_breadth: DataFrame, sectors: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and measure and one column per given industry, null where it did not trade."""
    long_df = _unpivot_measures(sector_breadth, "trade_date", "sector")
    columns = [
        F.max(when(col("sector") == name, col("value"))).alias(name) for name in sectors
    ]
    keys = "trade_date", "measure"
    return (
        long_df.groupBy(*keys).agg(*columns)
        if columns
        else long_df.select(*keys).distinct()
    )


def unpivot_sector_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot ``sector_pivot`` output, keeping nulls. Reads columns by position, as labels may be any text."""
    labels = matrix.columns[2:]
    positional_names = [f"column_{index}" for index in range(len(labels))]
    values_by_label = map_from_arrays(lit(labels), array(*positional_names)).cast(
        "map<string, double>"
    )
    renamed = matrix.toDF("trade_date", "measure", *positional_names)
    return renamed.select(
        "trade_date", "measure", explode(values_by_label).alias("sector", "value")
    )


def scope_points(scope_breadth: DataFrame) -> DataFrame:
    """Return the daily ``value`` of each measure for the market, the indices and every industry.

    As in the reports, zero counts stay 0 for industries and become null for the other scopes.
    """
    points = _unpivot_measures(scope_breadth, "scope_kind", "sector", "trade_date")
    zero_as_null = (col("scope_kind") != "sector") & col("measure").isin(*COUNTS)
    return points.withColumn(
        "value", when(zero_as_null, nullifzero("value")).otherwise(col("value"))
    )


def breadth_series(points: DataFrame) -> DataFrame:
    """Collect each ``scope_points`` series into parallel, date-ordered arrays of labels and values."""
    series = points.groupBy(*SERIES_KEY).agg(
        collect_time_series("value").alias("series")
    )
    return series.select(
        *SERIES_KEY,
        transform("series.trade_date", iso_date).alias("date_labels"),
        col("series.value").alias("points"),
    )


def series_markers(points: DataFrame) -> DataFrame:
    """Return the mean, max and min of each series, with the earliest date of each extreme. Nulls are ignored."""
    value, day = col("value"), col("trade_date")
    return points.groupBy(*SERIES_KEY).agg(
        avg(value).alias("mean_value"),
        F.max(value).alias("max_value"),
        min_by(day, when(value.isNotNull(), struct(-value, day))).alias("max_date"),
        F.min(value).alias("min_value"),
        min_by(day, when(value.isNotNull(), struct(value, day))).alias("min_date"),
    )


def _unpivot_measures(breadth: DataFrame, *keys: str) -> DataFrame:
    return breadth.unpivot([*keys], [*MEASURES], "measure", "value")
