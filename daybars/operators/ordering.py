"""Global ordering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from daybars.functions.bars import symbol_history_window
from daybars.schemas import BAR_KEY
from daybars.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
ROW_BITS = 33


def with_row_number(sorted_df: DataFrame) -> DataFrame:
    """Add a zero-based ``row_no`` to a globally sorted DataFrame.

    Rows are numbered within each partition, then offset by the row counts of the preceding partitions.
    Only one count per partition is collected to the driver. Row order is preserved.
    """
    with_ids = checkpoint(sorted_df.withColumn("row_no", monotonically_increasing_id()))
    partition_id = shiftright("row_no", ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), partition_id)
    return with_ids.withColumn(
        "row_no", offset + col("row_no").bitwiseAND(2**ROW_BITS - 1)
    )


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort bars by symbol, then date."""
    return bars.orderBy(*BAR_KEY)


def preview(bars: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` bars by symbol and date. Each task keeps only its local top N."""
    return sort_bars(bars).limit(num_rows)


def with_bar_sequence(bars: DataFrame) -> DataFrame:
    """Sort bars and add a global ``row_no`` (zero-based) and a per-symbol ``bar_seq`` (one-based)."""
    # Range partitioning by symbol satisfies both the window and the global ordering.
    sequenced = bars.repartitionByRange("symbol").withColumn(
        "bar_seq", row_number().over(symbol_history_window())
    )
    return with_row_number(sequenced.sortWithinPartitions(*BAR_KEY))


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_breakers: Sequence[str],
    **extra_aggs: Column
) -> DataFrame:
    """Compute the exact ``median`` (mean of the middle two) and any ``extra_aggs`` over ``value`` per key.

    The built-in median holds a whole group in one task's memory. This uses a distributed sort instead,
    with ``tie_breakers`` spreading equal values across partitions, and then looks up the middle rows.
    """
    numbered = with_row_number(
        df.orderBy(*keys, value, *tie_breakers).select(*keys, value)
    )
    group_stats = numbered.groupBy(*keys).agg(
        (F.min("row_no") + F.max("row_no")).alias("ends"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    lower = shiftright("ends", 1)
    upper = shiftright(col("ends") + 1, 1)
    middle_positions = group_stats.withColumn("row_no", explode(array(lower, upper)))
    middle_values = middle_positions.join(numbered.select("row_no", value), "row_no")
    return middle_values.groupBy(*keys, *extra_aggs).agg(avg(value).alias("median"))
