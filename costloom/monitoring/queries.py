"""Predefined monitoring reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.billing.history import COST_USD, normalize_provider_case, prepare_history
from costloom.monitoring import (
    anomalies,
    decisions,
    drift,
    holdout,
    jobs,
    performance,
    profiles,
)
from costloom.monitoring.binning import BIN
from costloom.monitoring.spikes import classify_spikes
from costloom.schemas import COST, HOURLY_METRICS, SERIES, TARGET, TIME
from costloom.session import checkpointed, make_scratch_path
from costloom.sources.tables import read_optional_table, read_table, read_tables


def _read_production_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prediction_log", "deployments")


def _read_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_metrics")


def _load_holdout_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(
        holdout.build_holdout_set(_read_hourly_metrics(spark, data_dir))
    )


def deployment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each deployment has a valid drift profile matching its model name and version."""
    return profiles.validate_deployment_profiles(
        read_table(spark, data_dir, "deployments")
    )


def reference_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series' training profile of the cost index and return its bins."""
    deployments = read_optional_table(spark, data_dir, "deployments")
    output_dir = make_scratch_path(spark, "profiles")
    profiles_df = jobs.export_profiles(
        _read_hourly_metrics(spark, data_dir), output_dir, deployments
    )
    return profiles.explode_profile_bins(profiles_df).select(
        SERIES,
        BIN,
        "lower_edge",
        "upper_edge",
        "expected_proportion",
        *profiles.STATISTICS,
    )


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployed model's recent error and whether it has degraded since release."""
    return performance.compute_recent_performance(
        *_read_production_tables(spark, data_dir)
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drift of each deployed model's recent inputs from its training profile."""
    return drift.compute_recent_drift(*_read_production_tables(spark, data_dir))


def drift_bin_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each deployed model's drift by input bin."""
    return drift.compute_bin_contributions(*_read_production_tables(spark, data_dir))


def retraining_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each deployed model needs retraining, further monitoring or no action."""
    recommendations = decisions.recommend_retraining(
        *_read_production_tables(spark, data_dir)
    )
    return recommendations.drop("psi", "mae", "observations")


def scheduled_retraining_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return the recommendation of each six-hourly check across the prediction log."""
    return jobs.record_due_checks(
        *_read_production_tables(spark, data_dir), make_scratch_path(spark, "checks")
    )


def validation_test_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' metrics and target by PSI between the validation and test splits."""
    return holdout.compute_split_drift(
        _load_holdout_set(spark, data_dir), [*HOURLY_METRICS, TARGET]
    )


def rolling_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistence forecast's 24-hour rolling error over each series' test split."""
    return holdout.get_rolling_errors(
        holdout.build_holdout_set(_read_hourly_metrics(spark, data_dir))
    )


def sustained_degradation_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report if and when a series' rolling MAE exceeded its threshold for six consecutive hours."""
    return holdout.detect_degradation(_load_holdout_set(spark, data_dir))


def unified_monitoring_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series needs retraining due to metric drift or sustained high error."""
    return holdout.decide_retraining(_load_holdout_set(spark, data_dir))


def cost_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the severity of the highest-cost line item per account, provider and service."""
    line_items = normalize_provider_case(
        prepare_history(read_table(spark, data_dir, "cost_history"))
    )
    return classify_spikes(line_items, ["account_id", "provider", "service"], COST_USD)


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every hour with an isolation forest and flag the top five percent of each series."""
    scored_df = jobs.detect_anomalies(
        _read_hourly_metrics(spark, data_dir), make_scratch_path(spark, "anomalies")
    )
    return scored_df.select(SERIES, TIME, COST, anomalies.SCORE, anomalies.FLAG)


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of anomalous hours for each series."""
    return anomalies.anomaly_rates(
        anomalies.score_and_flag_hours(_read_hourly_metrics(spark, data_dir))
    )


def top_anomalous_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hours with the highest anomaly scores in each series."""
    return anomalies.get_top_anomalies(
        anomalies.score_and_flag_hours(_read_hourly_metrics(spark, data_dir))
    )


def anomaly_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric between the anomalous and normal hours of each series."""
    return anomalies.compare_with_normal(
        anomalies.score_and_flag_hours(_read_hourly_metrics(spark, data_dir))
    )
