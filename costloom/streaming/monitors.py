"""Monitor production error and input drift from the prediction log stream.

Log documents can be imported long after their prediction time and must not be dropped, so these
jobs have no watermark. They keep only a few values of state per result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date, window

from costloom.functions.accuracy import error_summary
from costloom.functions.numeric import is_finite
from costloom.monitoring.binning import BIN, count_bins, collect_bin_counts
from costloom.monitoring.drift import get_monitored_inputs, with_drift_status
from costloom.monitoring.profiles import get_valid_profiles
from costloom.operators.projection import empty_dataframe
from costloom.schemas import COST, SERIES
from costloom.serving.log import (
    PREDICTED_AT,
    PREDICTION_ID,
    is_measurable,
    logged_error,
)
from costloom.session import checkpointed
from costloom.streaming.runner import StreamRun


def track_sliding_error(
    run: StreamRun, length: str = "24 hours", step: str = "1 hour"
) -> DataFrame:
    """Upsert error metrics per series and sliding window into ``error_windows``."""
    windowed_errors = (
        run.stream("prediction_log")
        .filter(is_measurable())
        .select(SERIES, PREDICTED_AT, logged_error().alias("error"))
        .groupBy(SERIES, window(PREDICTED_AT, length, step))
        .agg(struct(*error_summary("error")).alias("errors"))
        .select(
            SERIES,
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "errors.*",
        )
    )
    return run.keep_current(windowed_errors, "error_windows", [SERIES, "window_start"])


def track_daily_drift(run: StreamRun) -> DataFrame:
    """Upsert the daily PSI of each deployed model's inputs into ``daily_drift``.

    Each micro-batch inserts its bin counts into ``daily_bins`` keyed by batch ID, so replays are
    idempotent, and then recomputes drift for the affected days only. Joining the profiles per batch
    picks up new deployments and lets Spark split a skewed series.
    """
    model_keys = [SERIES, "model_version"]
    daily_keys = [*model_keys, "prediction_date"]
    bins_table = run.table(
        "daily_bins", [*daily_keys, BIN, "batch"], dated_by="prediction_date"
    )
    drift_table = run.table("daily_drift", [SERIES, "prediction_date"])

    def update_drift(batch_df: DataFrame, batch_id: int) -> None:
        profiles = get_valid_profiles(run.snapshot("deployments"))
        inputs = (
            get_monitored_inputs(batch_df, profiles)
            .filter(is_finite(COST) & col(PREDICTED_AT).isNotNull())
            .withColumn("prediction_date", to_date(PREDICTED_AT))
        )
        batch_counts = checkpointed(count_bins(inputs, daily_keys, col(COST)))
        bins_table.insert_new(
            batch_counts.withColumn("batch", lit(batch_id).cast("long")), same_day=True
        )
        daily_counts = (
            bins_table.read(days_of=batch_counts)
            .join(batch_counts, daily_keys, "left_semi")
            .groupBy(*daily_keys, BIN)
            .agg(F.sum("bin_count").alias("bin_count"))
        )
        drift_df = with_drift_status(
            collect_bin_counts(daily_counts, daily_keys).join(profiles, model_keys)
        )
        drift_table.upsert(
            drift_df.select(*drift_table.keys, "sample_count", "psi", "status")
        )

    log_stream = run.stream("prediction_log").select(
        SERIES, PREDICTION_ID, PREDICTED_AT, "input_features", "model"
    )
    run.drain(run.writer(log_stream).foreachBatch(update_drift))
    if not drift_table.exists():
        update_drift(empty_dataframe(run.spark, log_stream.schema), 0)
    return drift_table.read()
