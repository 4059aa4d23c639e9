"""Predefined reports and feature tables over the hourly series in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.forecasting import (
    baselines,
    exploration,
    features,
    jobs,
    splits,
    validation,
)
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table


def _read_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_metrics")


def refused_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series rejected from training, with their failed checks."""
    return validation.find_rejected_series(
        validation.compute_series_spans(_read_hourly_metrics(spark, data_dir))
    )


def hourly_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row intervals per series. Anything but one hour indicates a gap or a duplicate."""
    return exploration.count_series_intervals(_read_hourly_metrics(spark, data_dir))


def hourly_metric_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles per series and metric."""
    return exploration.compute_metric_statistics(_read_hourly_metrics(spark, data_dir))


def extreme_cost_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five lowest-cost and five highest-cost hours of each series."""
    return exploration.find_extreme_cost_hours(_read_hourly_metrics(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 features and the next-hour target for all valid series."""
    return jobs.build_modelling_table(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "features")
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cost lags of up to 24 hours, trailing rolling statistics and the target."""
    return features.build_history_table(_read_hourly_metrics(spark, data_dir))


def latest_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 22 features used to forecast each series' next hour."""
    return features.build_latest_features(_read_hourly_metrics(spark, data_dir))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each series' 70/15/15 split, and report the three periods."""
    splits_df = jobs.publish_splits(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "splits")
    )
    return splits.summarize_split_periods(splits_df)


def split_distribution_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metric and target distributions across the training, validation and test splits."""
    return splits.compare_splits(
        splits.assign_splits(_read_hourly_metrics(spark, data_dir))
    )


def persistence_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline on each series' held-out hours."""
    return baselines.evaluate_persistence(
        splits.assign_splits(_read_hourly_metrics(spark, data_dir))
    )


def rolling_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a six-hour rolling mean with the persistence baseline, per series."""
    return baselines.evaluate_rolling_mean(_read_hourly_metrics(spark, data_dir))
