"""Distributed counter aggregation for data in which nearly every key is rare.

With one row per key, row overhead would dominate, so counters in the same hash bucket are packed
many to a row. Spark shuffles and sorts the rows by bucket, and tasks sum the counters by their
exact key bytes. Unpacked counters are an Arrow table with these columns:

    key         bytes that end with ``KEY_TERMINATOR`` and contain it nowhere else
    uses        the count
    bucket      a ``bucket_bits``-bit hash of the key
    last_step   a small integer that is constant per key

Each task partitions its counters into a fixed number of bucket ranges, so rows stay full regardless of
the bucket count. Ranges spanning multiple buckets are subdivided by further shuffles, as in a radix sort.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from daybars.llm.tasks import Batches, map_batches
from daybars.llm.words import from_byte_buffer, to_byte_buffer

# ``bucket`` is the start of the row's bucket range, and ``offsets`` holds each counter's bucket relative to it.
PACKED_SCHEMA = (
    "bucket int, keys binary, uses binary, offsets binary, last_steps binary"
)
# This byte never occurs in valid UTF-8.
KEY_TERMINATOR = b"\xff"

RANGE_BITS = 10
COUNTERS_PER_ROW = 256
# A task aggregates its buffered counters whenever this many new bytes have accumulated.
BYTES_IN_MEMORY = 10 * 2**20


def count_partitions(
    rows: DataFrame, count: Callable[[Batches], Iterable[pa.Table]], bucket_bits: int
) -> DataFrame:
    """Apply ``count`` to each partition and return the packed counters, with a single bucket per row."""
    num_salts = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2**RANGE_BITS
        + 1
    )
    for remaining_bits in range(bucket_bits, 0, -RANGE_BITS):
        if remaining_bits < bucket_bits:
            # A retried task may pack its counters differently, so the salt must not depend on row content.
            salted = rows.withColumn("salt", spark_partition_id() % num_salts)
            rows = salted.repartition("bucket", "salt").sortWithinPartitions("bucket")
            count = partial(map, _unpack)
        range_size = 2 ** max(remaining_bits - RANGE_BITS, 0)
        rows = map_batches(
            rows, partial(_count_and_pack, count, range_size), PACKED_SCHEMA
        )
    return rows


def combine_counters(parts: Iterable[pa.Table], range_size: int = 1) -> Batches:
    """Combine counters map-side and pack them. Hot keys stay buffered so that the task emits them only once."""
    buffer, new_bytes = [], 0
    for part in parts:
        buffer.append(part)
        new_bytes += part.nbytes
        if new_bytes >= BYTES_IN_MEMORY:
            sums = _sum_by_key(buffer)
            is_hot = _select_hot_keys(sums, BYTES_IN_MEMORY // 16)
            yield pack(sums.filter(~is_hot), range_size)
            buffer, new_bytes = [sums.filter(is_hot)], 0
    if buffer:
        yield pack(_sum_by_key(buffer), range_size)


def partition_by_bucket(packed: DataFrame) -> DataFrame:
    """Repartition and sort packed rows by bucket for ``reduce_counters``. Each row must hold a single bucket."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def reduce_counters(batches: Batches) -> Iterator[pa.Table]:
    """Sum counters by key within a partition from ``partition_by_bucket``. Only incomplete buckets stay in memory."""
    buffer, new_bytes = [], 0
    for batch in batches:
        buffer.append(_unpack(batch))
        new_bytes += buffer[-1].nbytes
        if new_bytes >= BYTES_IN_MEMORY:
            sums = _sum_by_key(buffer)
            in_current_bucket = sums["bucket"].to_numpy() == batch["bucket"][-1].as_py()
            yield sums.filter(~in_current_bucket)
            buffer = [sums.filter(in_current_bucket)]
            new_bytes = 0
    if buffer:
        yield _sum_by_key(buffer)


def pack(counters: pa.Table, range_size: int = 1) -> pa.RecordBatch:
    """Pack counters into rows of ``PACKED_SCHEMA``."""
    sorted_counters = counters.sort_by("bucket")
    buckets, counts, last_steps = (
        sorted_counters[name].to_numpy() for name in ("bucket", "uses", "last_step")
    )
    offsets = buckets % range_size
    is_row_start = np.diff(buckets - offsets, prepend=-1) != 0
    is_row_start[::COUNTERS_PER_ROW] = True
    row_bounds = np.append(np.flatnonzero(is_row_start), len(buckets))
    key_bytes, key_offsets = to_byte_buffer(sorted_counters["key"].combine_chunks())
    numeric_columns = {"uses": counts, "offsets": offsets, "last_steps": last_steps}
    return pa.record_batch(
        {
            "bucket": (buckets - offsets)[is_row_start],
            "keys": from_byte_buffer(key_bytes, key_offsets[row_bounds]).cast(
                pa.binary()
            ),
        }
        | {
            name: from_byte_buffer(array, row_bounds * array.itemsize).cast(pa.binary())
            for name, array in numeric_columns.items()
        }
    )


def _count_and_pack(
    count: Callable[[Batches], Iterable[pa.Table]], range_size: int, batches: Batches
) -> Batches:
    return combine_counters(count(batches), range_size)


def _select_hot_keys(counters: pa.Table, max_key_bytes: int) -> np.ndarray:
    """Return a mask of the most frequent keys with counts above 1, up to a total key size of ``max_key_bytes``."""
    counts = counters["uses"].to_numpy()
    key_sizes = pc.binary_length(counters["key"]).to_numpy()
    candidate_indices = np.flatnonzero(counts > 1)
    ranked_indices = candidate_indices[
        np.argsort(-counts[candidate_indices], kind="stable")
    ]
    mask = np.zeros(len(counts), bool)
    mask[ranked_indices] = np.cumsum(key_sizes[ranked_indices]) <= max_key_bytes
    return mask


def _unpack(rows: pa.RecordBatch) -> pa.Table:
    key_bytes, (last_steps, row_bounds) = to_byte_buffer(rows["keys"])[
        0
    ], to_byte_buffer(rows["last_steps"])
    offsets = to_byte_buffer(rows["offsets"])[0].view(np.int32)
    return pa.table(
        {
            "key": from_byte_buffer(
                key_bytes,
                np.append(0, np.flatnonzero(key_bytes == KEY_TERMINATOR[0]) + 1),
            ),
            "uses": to_byte_buffer(rows["uses"])[0].view(np.int64),
            "bucket": np.repeat(rows["bucket"].to_numpy(), np.diff(row_bounds))
            + offsets,
            "last_step": last_steps,
        }
    )


def _sum_by_key(parts: list[pa.Table]) -> pa.Table:
    counters = pa.concat_tables(parts)
    keys = counters["key"].combine_chunks().dictionary_encode()
    key_ids, (counts, representative_rows) = keys.indices.to_numpy(), np.zeros(
        (2, len(keys.dictionary)), np.int64
    )
    np.add.at(counts, key_ids, counters["uses"].to_numpy())
    representative_rows[key_ids] = np.arange(len(key_ids))
    key_attributes = {
        name: counters[name].to_numpy()[representative_rows]
        for name in ("bucket", "last_step")
    }
    return pa.table({"key": keys.dictionary, "uses": counts} | key_attributes)
