"""Run each streaming job once over all files in a data directory and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.serving import log
from costloom.session import make_scratch_path
from costloom.streaming import costs, monitors, predictions, service, usage
from costloom.streaming.runner import StreamRun


def _create_final_run(spark: SparkSession, data_dir: str) -> StreamRun:
    return StreamRun(spark, data_dir, make_scratch_path(spark, "stream"), final=True)


def stream_provider_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost per account and provider, counting late line items on their event date."""
    return costs.track_provider_days(_create_final_run(spark, data_dir))


def stream_cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity of each day's highest-cost line item per account, provider and service."""
    return costs.track_daily_spikes(_create_final_run(spark, data_dir))


def stream_fleet_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly usage per fleet from the samples that arrived within ten minutes."""
    return usage.track_fleet_hours(_create_final_run(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one logged forecast per scorable request, deduplicating redeliveries."""
    log_df = predictions.score_arriving_requests(_create_final_run(spark, data_dir))
    return predictions.flatten_logged_requests(log_df)


def stream_serving_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all requests and reports to one log and return each deployed model's recommendation."""
    run = _create_final_run(spark, data_dir)
    recommendations = service.serve_and_monitor(run)
    return service.with_log_counts(
        recommendations, log.prediction_log_table(spark, run.output_dir).read()
    )


def stream_match_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending prediction with the first actual reported within three hours, if any."""
    matches = predictions.match_arriving_actuals(_create_final_run(spark, data_dir))
    return matches.drop(log.REPORT_ID, log.PREDICTED_AT)


def stream_sliding_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production error per series over 24-hour sliding windows that start on the hour."""
    return monitors.track_sliding_error(_create_final_run(spark, data_dir))


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input drift of each deployed model for every day on which it made predictions."""
    return monitors.track_daily_drift(_create_final_run(spark, data_dir))
