"""Expressions over date-ordered arrays, for recurrences that window functions cannot express."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    collect_list,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

SCAN_BLOCK_SIZE = 64


def collect_time_series(*columns: Column | str) -> Column:
    """Aggregate a group that has one row per day into an array of structs, in date order.

    The array size is bounded by the number of trading days, about 250 per year.
    """
    return sort_array(collect_list(struct("trade_date", *columns)))


def scan_array(
    values: Column, initial_state: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return ``initial_state`` and each successive ``state = step_fn(state, value)`` as an array of doubles.

    Appending copies the array, so states are accumulated in small blocks and flattened once at the end.
    """

    def append_state(states: Column, value: Column) -> Column:
        return array_append(states, step_fn(element_at(states, -1), value))

    def append_block(blocks: Column, block_start: Column) -> Column:
        last_state = F.slice(element_at(blocks, -1), -1, 1)
        states = aggregate(
            F.slice(values, block_start, SCAN_BLOCK_SIZE), last_state, append_state
        )
        return array_append(blocks, F.slice(states, 2, SCAN_BLOCK_SIZE))

    initial_block = array(initial_state).cast("array<double>")
    block_starts = sequence(lit(1), size(values), lit(SCAN_BLOCK_SIZE))
    blocks = aggregate(
        block_starts, array(initial_block).cast("array<array<double>>"), append_block
    )
    return when(size(values) > 0, flatten(blocks)).otherwise(initial_block)
