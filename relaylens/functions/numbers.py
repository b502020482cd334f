"""Numeric expressions that are exact for 64-bit integers and do not fail on edge-case values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    length,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from relaylens.functions.columns import ColumnOrName, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), as_column(value))


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(when(condition, as_column(value))))


def quotient(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def quotient_up(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer ceiling division. The divisor must be positive."""
    dividend = as_column(dividend)
    truncated = call_function("div", dividend, lit(divisor))
    return truncated + (dividend % divisor > 0).cast("long")


def binary_digits(value: ColumnOrName) -> Column:
    """Return the bit length of a positive integer, or 0 for a non-positive one."""
    value = as_column(value)
    return when(value > 0, length(F.bin(value))).when(value <= 0, 0)


def power_of_two_floor(value: ColumnOrName) -> Column:
    """Round a positive integer down to a power of two; null for non-positive values."""
    power = call_function("shiftleft", lit(1).cast("long"), binary_digits(value) - 1)
    return when(as_column(value) > 0, power)


def descending(value: ColumnOrName) -> Column:
    """Return an ascending sort key that orders integers descending, with nulls first."""
    return bitwise_not(value)


def deterministic_uniform(row_key: ColumnOrName, seed: int, salt: str = "") -> Column:
    """Return a uniform value in [0, 1) determined by the row key, seed and salt.

    ``rand(seed)`` depends on a row's partition and position, so it changes with the file layout and
    on task retries. A hash is stable in both cases. Different salts give independent draws.
    """
    hash_value = xxhash64(lit(salt), lit(seed).cast("long"), row_key)
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
