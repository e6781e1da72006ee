"""Numeric helpers that handle dirty measurements: nulls, NaN, infinities and constant series."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    covar_pop,
    greatest,
    lit,
    pmod,
    shiftrightunsigned,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

# Means of equal values differ by rounding error; a relative stddev below this is treated as zero.
CONSTANT_TOLERANCE = 1e-12
DOUBLE_MANTISSA_BITS = 53


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(column: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column) < math.inf


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(column), as_column(column))


def finite_columns(*names: str) -> list[Column]:
    """Replace NaN and infinities with null in the given columns, preserving their names."""
    return [finite_or_null(name).alias(name) for name in names]


def binary_flag(column: Column | str) -> Column:
    """Return the value as an integer if it is 0 or 1, otherwise null."""
    value = as_column(column)
    return when(value == 0, 0).when(value == 1, 1)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def floor_to_multiple(column: Column | str, step: Column | float) -> Column:
    """Round down to a multiple of ``step``, preserving the type and avoiding division error."""
    value = as_column(column)
    remainder = value % step
    return value - remainder - when(remainder < 0, step).otherwise(0)


def ceil_to_multiple(column: Column | str, step: Column | float) -> Column:
    """Round up to a multiple of ``step``."""
    return -floor_to_multiple(-as_column(column), step)


def floor_divide(column: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, rounding towards negative infinity."""
    value = as_column(column)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate the Pearson correlation over non-null pairs; null if either column is constant."""
    x, y = as_column(x), as_column(y)

    def stddev_or_null(value: Column) -> Column:
        paired = when(x.isNotNull() & y.isNotNull(), value)
        stddev = stddev_pop(paired)
        tolerance = CONSTANT_TOLERANCE * greatest(lit(1.0), F.abs(avg(paired)))
        return when(stddev > tolerance, stddev)

    return finite_or_null(
        try_divide(covar_pop(x, y), stddev_or_null(x) * stddev_or_null(y))
    )


def deterministic_uniform(key: Column | str, seed: int | str) -> Column:
    """Hash ``key`` and ``seed`` to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is stable across task retries, repartitioning and batch replays.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - DOUBLE_MANTISSA_BITS)
    return bits / float(2**DOUBLE_MANTISSA_BITS)
