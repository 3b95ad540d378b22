"""Joins and window operations that keep tasks balanced under data skew.

Hot key detection affects only how the work is partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from daybars.sources.scratch import materialize

# Maximum number of rows to broadcast explicitly.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, no_longer_than: DataFrame) -> DataFrame:
    """Broadcast a narrow ``df`` if ``no_longer_than``, a cheap-to-count upper bound on its size, is small."""
    return broadcast(df) if no_longer_than.count() <= BROADCAST_ROWS else df


def skew_aware_lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Column, count: str
) -> DataFrame:
    """Inner join to a narrow, materialized ``lookup`` with one row per key and that key's row count in ``count``.

    A small lookup is broadcast in full. Otherwise only hot keys are: those with more than
    ``1 / BROADCAST_ROWS`` of the counted rows, of which there are at most ``BROADCAST_ROWS``. Rows with
    a hot key avoid the shuffle, so no shuffled key exceeds that fraction.
    """
    num_keys, total_rows = lookup.agg(F.count("*"), F.sum(count)).first()
    if num_keys <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), on)
    is_hot_key = col(count) / total_rows * BROADCAST_ROWS > 1
    hot_keys = broadcast(lookup.filter(is_hot_key))
    return df.join(hot_keys, on).union(
        df.join(hot_keys, on, "left_anti").join(lookup.filter(~is_hot_key), on)
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has fewer partitions than cores. Use for expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work that adaptive execution would coalesce into too few tasks."""
    return df.repartition(_get_target_partition_count(df), *keys)


def crowded_keys(df: DataFrame, keys: Sequence[str], rows_per_part: int) -> DataFrame:
    """Return the hot keys, those with more than ``rows_per_part`` rows, and the number of ``parts`` each needs.

    The result is materialized so the planner has accurate size statistics when choosing a join strategy.
    """
    counts = df.groupBy(*keys).count().filter(col("count") > rows_per_part)
    return materialize(
        counts.select(*keys, ceil(col("count") / rows_per_part).alias("parts")),
        "crowded-keys",
    )


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    rows_per_part: int,
) -> DataFrame:
    """Inner join, salting the hot keys of ``skewed_df`` with a hash of ``salt`` to spread them across tasks.

    Adaptive execution detects skew by input bytes, so it misses keys with few input rows but high join
    fan-out. A hot key's rows in ``other_df`` are replicated once per salt bucket.
    """
    hot_keys = crowded_keys(skewed_df, keys, rows_per_part)
    num_buckets = coalesce("parts", lit(1))
    salted = skewed_df.join(hot_keys, [*keys], "left").withColumn(
        "part", pmod(xxhash64(salt), num_buckets)
    )
    replicated = other_df.join(hot_keys, [*keys], "left").withColumn(
        "part", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted.drop("parts")
        .join(replicated.drop("parts"), [*keys, "part"])
        .drop("part")
    )


def detect_changes(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rows_per_part: int,
) -> DataFrame:
    """Return the rows whose non-null ``value`` differs from the previous row with the same key.

    ``order`` must have no ties. The ``previous`` struct holds the previous row's order columns and value.

    A non-skewed key uses a single window partition. Hot keys are range-partitioned by ``order`` and compared
    within each partition. A second pass over each partition's first and last rows handles the boundaries.
    """
    hot_keys = crowded_keys(df, keys, rows_per_part)
    previous = lag(struct(*order, value))
    is_change = col(value) != col("previous")[value]
    key_window = Window.partitionBy(*keys).orderBy(*order)
    non_skewed_df = df.join(hot_keys, [*keys], "left_anti").withColumn(
        "previous", previous.over(key_window)
    )

    partition_window = Window.partitionBy(*keys, "part").orderBy(*order)
    is_boundary = col("previous").isNull() | col("is_last")
    boundary_window = Window.partitionBy(
        *keys, when(~is_boundary, col("part"))
    ).orderBy(*order)
    skewed_df = (
        df.join(hot_keys, [*keys], "left_semi")
        .repartitionByRange(_get_target_partition_count(df), *keys, *order)
        .withColumn("part", spark_partition_id())
        .withColumn("previous", previous.over(partition_window))
        .withColumn("is_last", lead(lit(False), 1, True).over(partition_window))
        .filter(is_boundary | is_change)
        .withColumn("previous", coalesce("previous", previous.over(boundary_window)))
    )
    return non_skewed_df.unionByName(skewed_df.drop("part", "is_last")).filter(
        is_change
    )


def _get_target_partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
