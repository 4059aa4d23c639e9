"""Predefined scoring jobs and prediction log reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.serving import actuals, jobs, log, next_hour, requests, uploads
from costloom.session import make_scratch_path
from costloom.sources.tables import read_table, read_tables


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each forecast request."""
    return requests.validate_requests(read_table(spark, data_dir, "score_requests"))


def score_and_log_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log the requests, returning each one's forecast or rejection reason."""
    inputs = read_tables(spark, data_dir, "score_requests", "deployments")
    outcomes = jobs.score_and_log(*inputs, make_scratch_path(spark, "serving"))
    return outcomes.drop("received_at", "warnings")


def score_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion's forecast for every record in each valid upload."""
    return uploads.score_uploads(
        *read_tables(spark, data_dir, "score_uploads", "deployments")
    )


def latest_hour_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next-hour cost with its deployed 22-feature model."""
    inputs = read_tables(spark, data_dir, "hourly_metrics", "deployments")
    return next_hour.forecast_next_hour(*inputs)


def record_actual_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reported actual costs into a stored copy of the log and return the result."""
    output_dir = make_scratch_path(spark, "serving")
    imported = jobs.import_log(
        read_table(spark, data_dir, "prediction_log"), output_dir
    )
    completed = jobs.record_actuals(
        read_table(spark, data_dir, "actual_reports"), output_dir
    )
    return actuals.build_merge_summary(imported, completed)


def actual_report_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each reported cost completes a prediction, or why it is rejected."""
    reports, documents = read_tables(
        spark, data_dir, "actual_reports", "prediction_log"
    )
    return actuals.report_outcomes(
        reports, actuals.match_reports_to_documents(documents, reports)
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 predictions for each series."""
    return log.get_latest_predictions(read_table(spark, data_dir, "prediction_log"))
