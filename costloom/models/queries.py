"""Predefined model evaluation queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.forecasting.features import has_full_history, build_modelling_rows
from costloom.forecasting.splits import assign_splits
from costloom.models import deployed, jobs, linear, replay
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table


def _read_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_metrics")


def linear_forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress next-hour cost on current cost per series and report the holdout errors."""
    return linear.evaluate_linear_models(
        assign_splits(_read_hourly_metrics(spark, data_dir))
    )


def pooled_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the holdout hours of all series with one linear model on the 22 features."""
    return linear.forecast_with_pooled_model(
        assign_splits(_read_hourly_metrics(spark, data_dir))
    )


def deployed_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test errors of each series' champion and 22-feature model."""
    deployments_df = read_table(spark, data_dir, "deployments")
    return deployed.backtest(
        assign_splits(_read_hourly_metrics(spark, data_dir)), deployments_df
    )


def linear_model_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of each deployed 22-feature model."""
    deployments_df = read_table(spark, data_dir, "deployments")
    return deployed.explain_telemetry_models(
        build_modelling_rows(_read_hourly_metrics(spark, data_dir)), deployments_df
    )


def champion_challenger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retraining every 30 hours and report the resulting promotions per series."""
    return replay.replay_promotions(
        build_modelling_rows(_read_hourly_metrics(spark, data_dir))
    )


def boosted_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one boosted tree model, and forecast the holdout hours of all series."""
    return jobs.train_forecaster(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "training")
    )


def tree_forecast_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature attributions for each validation forecast of the boosted tree model."""
    return jobs.explain_forecaster(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "attribution")
    )


def challenger_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each series' best boosted model by validation error and test it against persistence."""
    return jobs.choose_challengers(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "selection")
    )
