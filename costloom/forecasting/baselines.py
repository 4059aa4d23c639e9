"""Naive baseline forecasts that every trained model must outperform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, floor, lead

from costloom.forecasting.series import POSITION, get_valid_series_rows
from costloom.forecasting.splits import SPLIT, TEST, VALIDATION, in_split
from costloom.forecasting.validation import HOUR_COUNT
from costloom.functions.accuracy import error_summary, mae, r_squared, rmse
from costloom.schemas import COST, SERIES, TARGET


def persistence_error() -> Column:
    """Return the error of using the current hour's cost as the next-hour forecast."""
    return col(TARGET) - col(COST)


def evaluate_persistence(df: DataFrame) -> DataFrame:
    """Evaluate the persistence baseline on each series' validation and test splits."""
    error = persistence_error()
    return (
        df.filter(in_split(VALIDATION, TEST))
        .groupBy(SERIES, SPLIT)
        .agg(*error_summary(error), r_squared(error, TARGET).alias("r2"))
    )


def evaluate_rolling_mean(
    hourly: DataFrame,
    window_size: int = 6,
    eval_range: tuple[float, float] = (0.70, 0.85),
) -> DataFrame:
    """Compare a rolling mean of the previous ``window_size`` hours with persistence, per series.

    ``eval_range`` gives the start and end of the evaluation period as fractions of the hours that
    have a target. Neither baseline needs the previous hour's features, so the first hour of the
    series is counted too.
    """

    def add_target_and_rolling_mean(df: DataFrame, window: WindowSpec) -> DataFrame:
        rolling_mean = avg(COST).over(window.rowsBetween(-window_size, -1))
        return df.withColumns(
            {TARGET: lead(COST).over(window), "average": rolling_mean}
        )

    start, end = (floor((col(HOUR_COUNT) - 1) * fraction) for fraction in eval_range)
    rolling_error = col(TARGET) - col("average")
    return (
        get_valid_series_rows(
            hourly, add_target_and_rolling_mean, back=window_size, ahead=1
        )
        .filter((col(POSITION) >= start) & (col(POSITION) < end))
        .groupBy(SERIES)
        .agg(
            count("*").alias("sample_count"),
            mae(rolling_error).alias("rolling_mae"),
            rmse(rolling_error).alias("rolling_rmse"),
            mae(persistence_error()).alias("persistence_mae"),
            rmse(persistence_error()).alias("persistence_rmse"),
        )
    )
