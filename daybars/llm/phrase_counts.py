"""Find frequent phrases in a corpus using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

Texts are hash-partitioned into shards, which are scanned round-robin. Single words are counted from
the first step. A longer phrase becomes active in the step after both its sub-phrases (without its last
word and without its first) reach the threshold, even if their counts are not yet final. A single scan
therefore counts phrases of several lengths. Each phrase stays active for exactly one cycle through the
shards, and scanning stops when no phrase is active.

Candidates are never enumerated: tasks use a ``Schedule`` of bounded size to determine which phrases in
their input are active. Running counts are stored in a table keyed by phrase.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    split,
    xxhash64,
)

from daybars.llm import counters
from daybars.llm.phrase_schedule import KEY_SEPARATOR, NEVER, Schedule, get_phrase_slots
from daybars.llm.tasks import Batches, map_batches, iter_text_chunks, sanitize_text
from daybars.sources.scratch import (
    Store,
    materialize,
    rolling_table,
    short_lived_shuffles,
    temporary_tables,
)

UNKNOWN_LANGUAGE = "und"
MAX_SCHEDULE_BITS = 26

# A bucket's counters must fit in memory together, so allocate one bucket per this many bytes of text.
TEXT_BYTES_PER_BUCKET = 2**21
# A scan makes many passes over each chunk and is much faster if the chunk fits in the CPU cache.
SCANNED_CHUNK_BYTES = 2**18


def frequent_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shards: int = 3,
    max_schedule_bits: int = MAX_SCHEDULE_BITS,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``uses`` for phrases of up to ``max_words`` seen at least ``min_count`` times.

    Each untruncated ``text`` is lowercased (ASCII only), split into segments at line breaks and ``.,;:!?``,
    and tokenized on spaces and tabs. ``uses`` counts a phrase's occurrences within segments, including
    overlapping ones. The empty phrase holds the total word count for its language.

    A null ``lang`` becomes ``UNKNOWN_LANGUAGE``, and a null text is treated as empty. Duplicate rows are all
    counted, empty input returns no rows, and other columns are not read. ``shards`` and ``max_schedule_bits``
    do not affect the result. The schedule grows with the corpus, up to ``2 ** max_schedule_bits`` bytes.
    """
    if (
        min(min_count, max_words, shards, max_schedule_bits) < 1
        or max_words * shards >= NEVER
    ):
        raise ValueError(
            f"all settings must be positive, and max_words * shards below {NEVER}"
        )
    spark = docs.sparkSession
    with (
        temporary_tables(spark, "phrases") as store,
        rolling_table(spark, "phrase-counters") as checkpoint,
        short_lived_shuffles(spark),
    ):
        sharded_texts, total_bytes = _shard_texts(docs, shards, store)
        bucket_bits = max(
            (total_bytes // TEXT_BYTES_PER_BUCKET).bit_length(), counters.RANGE_BITS
        )
        bits = min(
            (total_bytes // (2 * min_count) + 2**10).bit_length(), max_schedule_bits
        )
        schedule, step, running_counts, final_counts = (
            Schedule.for_words(shards, max_words, bits),
            0,
            [],
            [],
        )
        while step <= schedule.last_step:
            broadcast_schedule = spark.sparkContext.broadcast(schedule)
            shard_counts = _scan(
                sharded_texts.filter(col("shard") == step % shards),
                broadcast_schedule,
                step,
                bucket_bits,
            )
            merged = checkpoint(
                _merge_counters(
                    reduce(DataFrame.union, running_counts, shard_counts),
                    step,
                    min_count,
                )
            )
            broadcast_schedule.destroy()

            running_counts, frequent = [
                merged.select("running.*").dropna(subset="bucket")
            ], store(_select_frequent_phrases(merged))
            final_counts.append(
                frequent.filter(col("last_step") == step).drop("last_step")
            )
            step += 1
            schedule = schedule.extended(
                _collect_slot_mask(frequent, max_words, bits), step
            )
        return materialize(
            reduce(DataFrame.union, final_counts).hint("rebalance"), "frequent-phrases"
        )


def _shard_texts(docs: DataFrame, shards: int, store: Store) -> tuple[DataFrame, int]:
    """Store the texts partitioned by shard so each step reads only one. Return the table and total text bytes."""
    lang = coalesce(make_valid_utf8("lang"), lit(UNKNOWN_LANGUAGE))
    observation = Observation()
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    observed = texts.observe(observation, F.sum(octet_length("text")).alias("bytes"))
    sharded_texts = observed.withColumn("shard", pmod(xxhash64("text"), lit(shards)))
    return (
        store(sharded_texts.sortWithinPartitions("shard", "lang"), "shard"),
        observation.get["bytes"] or 0,
    )


def _scan(
    shard: DataFrame, schedule: Broadcast, step: int, bucket_bits: int
) -> DataFrame:
    def count_active_phrases(batches: Batches) -> Iterator[pa.Table]:
        for lang, texts in _group_by_language(batches):
            yield from schedule.value.active_phrases(lang, texts, step, bucket_bits)

    return counters.count_partitions(
        shard.select("lang", "text"), count_active_phrases, bucket_bits
    )


def _merge_counters(packed: DataFrame, step: int, min_count: int) -> DataFrame:
    """Merge partial counts into rows holding either packed ``running`` counters or a single ``frequent`` phrase."""

    def merge_and_split(batches: Batches) -> Batches:
        for totals in counters.reduce_counters(batches):
            running = counters.pack(
                totals.filter(pc.greater(totals["last_step"], step))
            ).to_struct_array()
            frequent_totals = totals.filter(pc.greater_equal(totals["uses"], min_count))
            keys = pc.binary_slice(
                frequent_totals["key"], 0, -len(counters.KEY_TERMINATOR)
            ).cast(pa.string())
            fields = {
                "key": keys,
                "uses": frequent_totals["uses"],
                "last_step": frequent_totals["last_step"].cast(pa.int32()),
            }
            frequent = pa.StructArray.from_arrays(
                [field.combine_chunks() for field in fields.values()], [*fields]
            )
            yield pa.record_batch(
                {"running": running, "frequent": pa.nulls(len(running), frequent.type)}
            )
            yield pa.record_batch(
                {"running": pa.nulls(len(frequent), running.type), "frequent": frequent}
            )

    schema = f"running struct<{counters.PACKED_SCHEMA}>, frequent struct<key string, uses long, last_step int>"
    return map_batches(counters.partition_by_bucket(packed), merge_and_split, schema)


def _select_frequent_phrases(merged: DataFrame) -> DataFrame:
    key_parts = split("key", KEY_SEPARATOR, 2)
    frequent = merged.select("frequent.*").dropna(subset="key")
    return frequent.select(
        key_parts[1].alias("lang"), key_parts[0].alias("phrase"), "uses", "last_step"
    )


def _collect_slot_mask(frequent: DataFrame, max_words: int, bits: int) -> np.ndarray:
    """Return a boolean mask of the slots that hold an extendable phrase. Collects only one bit per slot."""

    def compute_slot_masks(batches: Batches) -> Batches:
        for chunk in _group_by_language(batches):
            slots = get_phrase_slots(*chunk, max_words, bits)
            yield pa.record_batch({"place": slots >> 6, "mask": 1 << (slots & 63)})

    slot_masks = map_batches(
        frequent.select("lang", col("phrase").alias("text")),
        compute_slot_masks,
        "place long, mask long",
    )
    masks = slot_masks.groupBy("place").agg(bit_or("mask").alias("mask")).toArrow()
    bitmap = np.zeros(2**bits // 64 + 1, "<i8")
    bitmap[masks["place"].to_numpy()] = masks["mask"].to_numpy()
    return np.unpackbits(
        bitmap.view(np.uint8), count=2**bits, bitorder="little"
    ).view(bool)


def _group_by_language(batches: Batches) -> Iterator[tuple[str, pa.Array]]:
    for chunk in iter_text_chunks(batches, SCANNED_CHUNK_BYTES):
        for lang in chunk["lang"].unique():
            yield lang.as_py(), chunk["text"].filter(pc.equal(chunk["lang"], lang))
