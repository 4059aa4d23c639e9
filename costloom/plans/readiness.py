"""Assess each fleet's forecasting readiness and baseline accuracy from raw VM samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from costloom.forecasting.baselines import evaluate_persistence
from costloom.forecasting.splits import TEST, in_split, assign_splits
from costloom.forecasting.validation import has_valid_metrics
from costloom.schemas import SERIES
from costloom.session import checkpointed
from costloom.telemetry import fleets
from costloom.telemetry.samples import FLEET


def assess_fleet_readiness(samples: DataFrame) -> DataFrame:
    """Return the status of each fleet's hourly series and, if valid, its persistence test error."""
    fleet_hourly = fleets.trim_edge_hours(
        fleets.build_hourly_series(fleets.build_five_minute_series(samples))
    )
    hourly = checkpointed(fleet_hourly.withColumnRenamed(FLEET, SERIES))
    coverage = hourly.groupBy(SERIES).agg(
        count("*").alias("hourly_rows"),
        count_if(~has_valid_metrics()).alias("incomplete_hours"),
    )
    baseline_metrics = (
        evaluate_persistence(assign_splits(hourly))
        .filter(in_split(TEST))
        .select(SERIES, "sample_count", "mae", "rmse")
        .toDF(SERIES, "test_samples", "test_mae", "test_rmse")
    )
    status = (
        when(col("incomplete_hours") > 0, "invalid")
        .when(col("test_samples").isNull(), "too_short")
        .otherwise("evaluated")
    )
    return (
        samples.select(col(FLEET).alias(SERIES))
        .distinct()
        .join(coverage, SERIES, "left")
        .fillna(0)
        .join(baseline_metrics, SERIES, "left")
        .select(
            *coverage.columns, status.alias("status"), *baseline_metrics.columns[1:]
        )
        .withColumnRenamed(SERIES, FLEET)
    )
