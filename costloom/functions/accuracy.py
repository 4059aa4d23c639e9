"""Aggregate forecast accuracy metrics. Error is defined as actual minus predicted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, try_divide, var_pop, when

from costloom.functions.numeric import as_column


def mae(error: Column | str) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column | str) -> Column:
    """Return the root mean squared error."""
    error = as_column(error)
    return sqrt(avg(error * error))


def bias(error: Column | str) -> Column:
    """Return the mean error, rounded so that errors which cancel out give exactly zero."""
    return F.round(avg(error), 9)


def mape(error: Column | str, actual: Column | str) -> Column:
    """Return the mean absolute percentage error over non-zero actuals."""
    return 100 * avg(try_divide(F.abs(error), F.abs(actual)))


def r_squared(error: Column | str, actual: Column | str) -> Column:
    """Return the coefficient of determination, or null if the actuals are constant."""
    error = as_column(error)
    unexplained_fraction = try_divide(avg(error * error), var_pop(actual))
    return when(F.min(actual) < F.max(actual), 1 - unexplained_fraction)


def error_summary(error: Column | str) -> list[Column]:
    """Return the ``sample_count``, ``mae``, ``rmse`` and ``bias`` aggregates."""
    return [
        count(error).alias("sample_count"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        bias(error).alias("bias"),
    ]


def improvement_percent(baseline: Column | str, candidate: Column | str) -> Column:
    """Return the candidate's percentage reduction in error relative to the baseline."""
    baseline = as_column(baseline)
    return try_divide(baseline - as_column(candidate), baseline) * 100
