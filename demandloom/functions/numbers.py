"""Numeric expressions that return null for undefined results instead of NaN, infinity or an error."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)


def flag(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0."""
    return condition.cast("int")


def truncate(value: Column) -> Column:
    """Truncate a number toward zero."""
    return value.cast("long")


def clip_lower(value: Column, lower_bound: int) -> Column:
    """Clip values below ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers or decimals exactly, truncating toward zero."""
    return call_function("div", dividend, divisor)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Unlike a variance check, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def row_mean(*columns: Column) -> Column:
    """Return the mean across columns, ignoring nulls, or null if all are null."""
    total = reduce(add, (coalesce(column, lit(0)) for column in columns))
    return try_divide(
        total, reduce(add, (flag(isnotnull(column)) for column in columns))
    )


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based index of an integer or decimal among ``num_bins`` equal-width bins from ``low`` to ``high``.

    ``high`` belongs to the last bin. If ``low`` equals ``high``, all values fall in bin 0.
    """
    index = least(
        integer_divide((value - low) * num_bins, high - low), lit(num_bins - 1)
    )
    return when(high == low, 0).otherwise(index).cast("int")


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a value to [0, 1], returning 0 if ``low`` equals ``high``."""
    return when(high == low, 0.0).otherwise((value - low) / (high - low))


def inverse_min_max_scale(scaled: Column, low: Column, high: Column) -> Column:
    """Invert :func:`min_max_scale`."""
    return scaled * (high - low) + low
