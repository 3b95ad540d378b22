"""A Bloom filter of duplicated 64-bit hashes, built using only DataFrame functions.

This is a blocked Bloom filter: a hash sets one bit in each of the four 16-bit lanes of one 64-bit word.
There is one word per row, so the false positive rate is independent of table size. The filter is built in
slices. Each task's contribution to a slice is sparse, so it is shuffled as one record listing its updates.
Merging these records identifies the bits that were set twice, and only words with such bits are kept.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    when,
)

from daybars.sources.scratch import materialize

BITS_PER_HASH = 4
MAX_FILTER_WORDS = 2**22
# Target number of hashes per task per slice, which determines the number of slices.
HASHES_PER_SHARE = 128


@dataclass(frozen=True)
class DuplicateFilter:
    """A Bloom filter of ``size`` logical words, folded into at most ``max_words`` materialized ``words``."""

    words: DataFrame
    size: int
    max_words: int

    @classmethod
    def of(
        cls, df: DataFrame, fingerprint: Column, max_words: int = MAX_FILTER_WORDS
    ) -> Self:
        """Build a filter of the duplicated ``fingerprint`` values in a materialized DataFrame."""
        size = df.count() + 1
        n_slices = size // (HASHES_PER_SHARE * max(df.rdd.getNumPartitions(), 1)) + 1
        packed_update = shiftleft(
            _word_index(fingerprint, size), 4 * BITS_PER_HASH
        ).bitwiseOR(fingerprint.bitwiseAND(16**BITS_PER_HASH - 1))
        updates_df = df.select(
            spark_partition_id(),
            _word_index(fingerprint, size) % n_slices,
            packed_update,
        )
        partial_slices = updates_df.toDF("task", "slice", "setting").groupBy(
            "task", "slice"
        )
        partial_slices = partial_slices.agg(
            sort_array(collect_list("setting")).alias("settings")
        )
        # Keep at most two copies of an update: a third adds nothing, and a common text would skew its slice.
        capped_updates = F.filter(
            "settings",
            lambda update, index: ~update.eqNullSafe(get("settings", index - 2)),
        )
        merged_df = partial_slices.select(
            "slice", capped_updates.alias("settings")
        ).repartition("slice")
        duplicate_bits_df = _bits_set_twice(
            merged_df.select("slice", explode("settings").alias("setting")), size
        )
        folded_df = duplicate_bits_df.groupBy(
            (col("word") % max_words).alias("word")
        ).agg(bit_or("twice").alias("twice"))
        return cls(materialize(folded_df, "bloom-filter"), size, max_words)

    def probe(self, df: DataFrame, fingerprint: Column) -> DataFrame:
        """Add ``maybe_repeated``, which is true for every duplicated fingerprint and a few false positives."""
        fingerprint_col = col("fingerprint")
        join_condition = _word_index(
            fingerprint_col, self.size
        ) % self.max_words == col("word")
        mask = _bit_mask(fingerprint_col)
        joined_df = df.withColumn("fingerprint", fingerprint).join(
            broadcast(self.words), join_condition, "left"
        )
        has_all_bits = col("twice").bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.withColumn("maybe_repeated", has_all_bits).drop(
            "fingerprint", "word", "twice"
        )


def _bits_set_twice(updates_df: DataFrame, size: int) -> DataFrame:
    """Return the bits that were set more than once in each filter word.

    A bit that is in the OR but not in the XOR was set an even number of times. If counting those bits
    twice and the other set bits once does not account for all hashes, some bit was set at least three
    times. That bit cannot be identified, so all set bits of the word are conservatively included.
    """
    mask = _bit_mask(col("setting"))
    set_bits = bit_or(mask)
    even_count_bits = set_bits.bitwiseXOR(bit_xor(mask))
    counts_match = bit_count(set_bits) + bit_count(
        even_count_bits
    ) == BITS_PER_HASH * count("*")
    by_word = updates_df.groupBy(
        "slice", _word_index(col("setting"), size).alias("word")
    )
    return by_word.agg(
        when(counts_match, even_count_bits).otherwise(set_bits).alias("twice")
    ).filter(bit_count("twice") >= BITS_PER_HASH)


def _word_index(fingerprint: Column, size: int) -> Column:
    return shiftrightunsigned(fingerprint, 4 * BITS_PER_HASH) % size


def _bit_mask(fingerprint: Column) -> Column:
    positions = (
        shiftright(fingerprint, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        for lane in range(BITS_PER_HASH)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        ),
    )
