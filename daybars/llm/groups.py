"""Group aggregation and top-k selection for skewed data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# An aggregate function that can merge its own partial results (e.g. sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def salt(spark: SparkSession, *columns: Column | str) -> Column:
    """Return a salt that distributes rows across all shuffle partitions by hashing ``columns``."""
    return pmod(
        xxhash64(*columns), lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def aggregate_salted(salted: DataFrame, key: str, **aggs: AggregateSpec) -> DataFrame:
    """Return each group's overall aggregates, with one row per ``salt`` value present in the group.

    Groups are pre-aggregated to one row per salt, so no task has to process all rows of a hot key.
    Small groups are not replicated to salts they do not use.
    """
    partials = salted.groupBy(key, "salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(key)
    return partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row. ``key`` must be non-null, and ``salt_by`` should vary within a group."""
    salted = df.withColumn("salt", salt(df.sparkSession, salt_by))
    return salted.join(aggregate_salted(salted, key, **aggs), [key, "salt"]).drop(
        "salt"
    )


def take_ordered(
    df: DataFrame, limit: int, key: Column, *tie_breakers: str
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``key`` order, nulls last. ``df`` is scanned twice.

    A plain limit makes every task send ``limit`` rows to a single partition. To prune rows first, keys are
    hashed into buckets: if ``limit`` buckets each have a key at or below a bound, rows above it can be dropped.
    """
    minima = df.groupBy(pmod(xxhash64(key), lit(2 * limit))).agg(
        F.min(key).alias("least")
    )
    bounds = sorted(minima.select("least").dropna().toArrow()["least"].to_pylist())
    candidates = df.filter(key <= bounds[limit - 1]) if len(bounds) >= limit else df
    return candidates.orderBy(key.asc_nulls_last(), *tie_breakers).limit(limit)
