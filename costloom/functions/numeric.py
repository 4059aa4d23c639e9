"""Arithmetic and aggregates that stay well defined for null, NaN, infinite and constant input."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Means of identical values can differ by floating-point error, depending on summation order.
_ROUNDING_TOLERANCE = 1e-14


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_quantity(value: Column | str) -> Column:
    """Check whether the value is finite and non-negative. Never returns null."""
    value = as_column(value)
    return value.isNotNull() & (value >= 0) & (value < math.inf)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    value = as_column(value)
    return when((value > 0) & (value < math.inf), value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns row-wise, from left to right. Returns null if any input is null."""
    return reduce(operator.add, columns)


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(100.0 * as_column(numerator), as_column(denominator))


def min_max_scale(
    value: Column, low: Column, high: Column, default: float | None
) -> Column:
    """Min-max scale the value to [0, 1], or return ``default`` if the range has zero width."""
    is_constant = high - low <= _ROUNDING_TOLERANCE * F.abs(high)
    return when(is_constant, default).otherwise(try_divide(value - low, high - low))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: sum the values matching ``where``, returning zero if there are none."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def sample_std(value: Column | str) -> Column:
    """Aggregate function: sample standard deviation, exactly zero for two or more identical values."""
    is_constant = (F.min(value) == F.max(value)) & (count(value) > 1)
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def population_std(value: Column | str) -> Column:
    """Aggregate function: population standard deviation, exactly zero for constant input."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(stddev_pop(value))
