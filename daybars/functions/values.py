"""Expressions that parse and clean raw values, returning null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, inline, lit, nanvl, rint, struct, when

# Stricter than a cast, which also accepts surrounding whitespace, hexadecimals, "1d", "inf" and "nan".
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Doubles represent every integer below this limit exactly.
EXACT_DOUBLE_LIMIT = 2.0**53


def null_if_non_finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above all numbers, so it would count as a price gain."""
    # Infinity minus itself is NaN. Unlike a conditional, this form evaluates an expensive input only once.
    return nanvl(value - (value - value), lit(None))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_double(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return null_if_non_finite(when(text.rlike(DECIMAL_PATTERN), text.cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integer such as ``1`` or ``1.0``, returning null if it does not fit ``data_type``."""
    as_double = parse_double(text)
    as_decimal = text.try_cast("decimal(38,18)")
    as_integer = when(
        F.abs(as_double) < EXACT_DOUBLE_LIMIT, as_double.try_cast(data_type)
    ).when(as_decimal == floor(as_decimal), as_decimal.try_cast(data_type))
    return when(as_double == rint(as_double), as_integer)


def optimizer_barrier(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so that the optimizer cannot inline them.

    Catalyst inlines a projected expression into every filter that references it, then pushes the filter down.
    That would recompute expensive expressions and prevent branches of the plan from sharing a scan.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
