"""Predefined retraining jobs and reports over the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costloom.monitoring.checks import CHECKED_AT
from costloom.monitoring.jobs import record_due_checks
from costloom.retraining import datasets, jobs, schedule
from costloom.schemas import SERIES
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table, read_tables

_PROGRESS_COLUMNS = (
    "monitoring_decision",
    "stage",
    "raw_hourly_rows",
    "test_samples",
    "champion_test_mae",
    "selected_candidate",
    "candidate_test_mae",
)


def _read_production_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prediction_log", "deployments")


def retraining_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each deployed model's valid, completed predictions as training records."""
    return jobs.publish_datasets(
        *_read_production_tables(spark, data_dir), make_scratch_path(spark, "datasets")
    )


def retraining_dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why logged predictions were excluded from each dataset and whether enough remain."""
    log, deployments = _read_production_tables(spark, data_dir)
    return datasets.build_acceptance_report(
        datasets.validate_and_deduplicate_documents(log, deployments), deployments
    )


def retraining_dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hash of each series' training records that changes only when the records change."""
    log, deployments = _read_production_tables(spark, data_dir)
    records = datasets.get_accepted_records(
        datasets.validate_and_deduplicate_documents(log, deployments)
    )
    return datasets.compute_dataset_fingerprints(records, deployments)


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one audited retraining attempt per deployed model and report the stage it reached."""
    read_hourly = partial(read_table, spark, data_dir, "hourly_metrics")
    report_dir = make_scratch_path(spark, "retraining")
    attempts = jobs.run_retraining(
        *_read_production_tables(spark, data_dir), read_hourly, report_dir
    )
    return attempts.report.select(SERIES, *_PROGRESS_COLUMNS, "job_status")


def scheduled_retraining_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining attempt report for each six-hourly monitoring check."""
    log, deployments = _read_production_tables(spark, data_dir)
    output_dir = make_scratch_path(spark, "schedule")
    record_due_checks(log, deployments, output_dir)
    read_hourly = partial(read_table, spark, data_dir, "hourly_metrics")
    reports = schedule.record_due_attempts(deployments, read_hourly, output_dir)
    return reports.select(
        SERIES, CHECKED_AT, *_PROGRESS_COLUMNS, "invalid_test_forecasts", "job_status"
    )
