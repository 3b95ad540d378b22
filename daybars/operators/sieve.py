"""Pre-filter bars with a Bloom filter to reduce the data shuffled by a downstream join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# The filter has at most 2 ** WORD_BITS rows. With up to 400,000 symbols, the false positive rate is about 2% or less.
WORD_BITS = 16
BITS_PER_SYMBOL = 4


def bloom_filter_by_ranges(
    bars: DataFrame,
    ranges: DataFrame,
    first: str = "shard_start",
    last: str = "shard_end",
) -> DataFrame:
    """Keep all bars within a ``first`` to ``last`` range for their symbol, plus a few false positives.

    Bars are not shuffled, and the broadcast Bloom filter has a bounded size regardless of the number of ranges.
    Each symbol sets bits in a single 64-bit word, stored with the overall date range of that word's symbols.
    """
    symbol_hash = xxhash64("symbol")
    word_index = symbol_hash.bitwiseAND(2**WORD_BITS - 1)
    offsets = (
        shiftright(symbol_hash, WORD_BITS + 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_SYMBOL)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets),
    )
    words = ranges.groupBy(word_index).agg(bit_or(mask), F.min(first), F.max(last))
    may_match = (
        (word_index == col("sieve_word"))
        & (col("sieve_bits").bitwiseOR(mask) == col("sieve_bits"))
        & col("trade_date").between(col("sieve_first"), col("sieve_last"))
    )
    bloom_filter = broadcast(
        words.toDF("sieve_word", "sieve_bits", "sieve_first", "sieve_last")
    )
    return bars.join(bloom_filter, may_match, "left_semi")
