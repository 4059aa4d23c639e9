"""Entry points that run each end-to-end workflow once over the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costloom.plans.experiment import (
    get_top_feature_importances,
    run_experiment,
    execute_tracked_runs,
)
from costloom.plans.lifecycle import run_lifecycle
from costloom.plans.readiness import assess_fleet_readiness
from costloom.plans.registration import register_retrained, pivot_challengers
from costloom.registry.jobs import Registry
from costloom.retraining.jobs import run_retraining
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table


def telemetry_to_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's forecasting readiness and baseline test error."""
    return assess_fleet_readiness(read_table(spark, data_dir, "vm_samples"))


def model_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and track three boosted models, and rank them with the baseline by test error."""
    hourly = read_table(spark, data_dir, "hourly_metrics")
    return run_experiment(hourly, make_scratch_path(spark, "experiment"))


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most important features of each tree model in the experiment."""
    hourly = read_table(spark, data_dir, "hourly_metrics")
    return get_top_feature_importances(
        execute_tracked_runs(hourly, make_scratch_path(spark, "experiment"))
    )


def register_retrained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration outcome and version of each retrained linear and tree model."""
    read_input = partial(read_table, spark, data_dir)
    output_dir = make_scratch_path(spark, "registration")
    deployments = read_input("deployments")
    read_hourly = partial(read_input, "hourly_metrics")
    retraining = run_retraining(
        read_input("prediction_log"), deployments, read_hourly, output_dir
    )
    registry = Registry(deployments, f"{output_dir}/registry")
    return pivot_challengers(
        register_retrained(retraining, registry, read_input("model_runs"))
    )


def model_lifecycle_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration of scoring, retraining and promotion, and summarise it per deployed series."""
    return run_lifecycle(spark, data_dir, make_scratch_path(spark, "lifecycle"))
