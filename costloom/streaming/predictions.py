"""Score requests and match actual costs to predictions as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    lit,
    min_by,
    timestamp_micros,
    unix_micros,
    when,
)

from costloom.functions.times import SECONDS_PER_HOUR, bucket_number
from costloom.schemas import ACTUAL, PREDICTED, SERIES
from costloom.serving import actuals, requests
from costloom.serving.log import (
    AWAITING,
    COMPLETED,
    LOGGED_FORECAST,
    LOGGED_INPUT,
    LOGGED_VERSION,
    PREDICTED_AT,
    PREDICTION_ID,
    REPORT_ID,
    REQUEST_ID,
    STORED_DOCUMENT_SCHEMA,
    absolute_error,
    prediction_log_table,
)
from costloom.session import checkpointed
from costloom.streaming.runner import StreamRun, restore_event_time

# Watermark delay, needed because rows with the same event time can span a micro-batch boundary.
_TIE_MARGIN = "1 minute"


def log_requests(run: StreamRun, batch: DataFrame) -> DataFrame:
    """Score a batch with the current champion models, log the results and return them.

    New requests are inserted into ``prediction_log``, timestamped with their arrival time, or into
    ``rejected_requests``. Deduplicating against these tables detects a redelivery after any delay
    without unbounded streaming state. A redelivery has the same arrival time, so only the batch's
    day partitions are read.
    """
    scored_df = checkpointed(
        requests.score_requests(batch, run.snapshot("deployments"))
    )
    documents = requests.to_log_documents(scored_df, col("received_at"))
    prediction_log_table(run.spark, run.output_dir).insert_new(documents, same_day=True)
    rejected_table = run.table(
        "rejected_requests", [REQUEST_ID], dated_by="received_at"
    )
    rejected_table.insert_new(requests.get_rejected_requests(scored_df), same_day=True)
    return scored_df


def score_arriving_requests(run: StreamRun) -> DataFrame:
    """Run :func:`log_requests` on all new requests and return the log, which batch jobs can read."""
    run.drain(
        run.each_batch(
            run.stream("score_requests"), "append", partial(log_requests, run)
        )
    )
    return prediction_log_table(run.spark, run.output_dir).read_or_empty(
        STORED_DOCUMENT_SCHEMA
    )


def flatten_logged_requests(log_df: DataFrame) -> DataFrame:
    """Flatten the documents written by :func:`log_requests` into request and forecast columns."""
    return log_df.dropna(subset=REQUEST_ID).select(
        REQUEST_ID,
        SERIES,
        col(PREDICTED_AT).alias("received_at"),
        col(LOGGED_INPUT).alias(requests.CURRENT_COST),
        LOGGED_FORECAST,
        col(LOGGED_VERSION).alias("model_version"),
        "status",
    )


def match_arriving_actuals(run: StreamRun, max_wait_hours: int = 3) -> DataFrame:
    """Join pending predictions to actuals, write each once to ``matches`` and return that table.

    A prediction matches the earliest valid report received within ``max_wait_hours`` after it, and
    is written once both streams' watermarks pass that deadline. Unmatched reports go to
    ``unused_reports``. The files of both streams must arrive in event-time order.
    """
    pending_predictions = (
        run.stream("prediction_log")
        .filter((col("status") == AWAITING) & col(PREDICTED_AT).isNotNull())
        .select(PREDICTION_ID, SERIES, PREDICTED_AT, LOGGED_FORECAST)
    )
    pending_predictions = run.watermarked(
        pending_predictions, PREDICTED_AT, _TIE_MARGIN, prediction_id=lit("")
    )

    reports = actuals.filter_valid_reports(run.stream("actual_reports"))
    reports = run.watermarked(
        reports, "received_at", _TIE_MARGIN, prediction_id=lit("")
    )
    # Unlike dropDuplicates, groupBy deduplicates bursts of redeliveries before the shuffle.
    reports = reports.groupBy(col(PREDICTION_ID).alias("addressee"), "received_at").agg(
        F.min(REPORT_ID).alias(REPORT_ID), min_by(ACTUAL, REPORT_ID).alias(ACTUAL)
    )

    # Add a time bucket to the join key to reduce skew from sustained reports for one prediction.
    # Each prediction is replicated into the two buckets that its match window can span.
    max_wait_seconds = max_wait_hours * SECONDS_PER_HOUR
    time_bucket = bucket_number(PREDICTED_AT, max_wait_seconds)
    deadline = col(PREDICTED_AT) + expr(f"INTERVAL {max_wait_hours} hours")
    join_condition = (
        (col("addressee") == col(PREDICTION_ID))
        & (bucket_number("received_at", max_wait_seconds) == col("period"))
        & col("received_at").between(col(PREDICTED_AT), deadline)
    )
    report = col("report")
    matches = (
        pending_predictions.withColumn(
            "period", explode(array(time_bucket, time_bucket + 1))
        )
        .join(reports, join_condition, "left")
        # The aggregate allows one event-time column, so recompute this one to drop its watermark.
        .withColumn("received_at", timestamp_micros(unix_micros("received_at")))
        .groupBy(PREDICTION_ID, SERIES, PREDICTED_AT)
        .agg(first(PREDICTED).alias(PREDICTED), actuals.earliest_report_agg())
        .select(
            PREDICTION_ID,
            SERIES,
            when(report[REPORT_ID].isNull(), AWAITING)
            .otherwise(COMPLETED)
            .alias("status"),
            PREDICTED,
            f"report.{ACTUAL}",
            absolute_error(report[ACTUAL], PREDICTED).alias("absolute_error"),
            restore_event_time("report.received_at").alias("received_at"),
            f"report.{REPORT_ID}",
            restore_event_time(PREDICTED_AT).alias(PREDICTED_AT),
        )
    )

    matches_table = run.table("matches", [PREDICTION_ID], dated_by=PREDICTED_AT)
    run.drain(
        run.each_batch(
            matches, "append", partial(matches_table.insert_new, same_day=True)
        )
    )
    finalized_predictions = matches_table.read_or_empty(matches.schema)
    _record_expired_reports(run, finalized_predictions, max_wait_seconds)
    return finalized_predictions


def _record_expired_reports(
    run: StreamRun, finalized_predictions: DataFrame, max_wait_seconds: int
) -> None:
    """Record unmatched reports that are too old to match any pending prediction.

    ``judged_until`` stores the high-water mark, so each run reads only newer rows.
    """
    reports = run.snapshot("actual_reports")
    progress_table = run.table("judged_until")
    if progress_table.exists():
        previous_cutoff = timestamp_micros(lit(progress_table.read().first()["micros"]))
        reports = reports.filter(col("received_at") > previous_cutoff)
        lookback_start = previous_cutoff - expr(f"INTERVAL {max_wait_seconds} seconds")
        finalized_predictions = finalized_predictions.filter(
            col(PREDICTED_AT) > lookback_start
        )
    cutoff_micros = finalized_predictions.agg(F.max(unix_micros(PREDICTED_AT))).first()[
        0
    ]
    if not run.final:
        reports = reports.filter(unix_micros("received_at") <= lit(cutoff_micros))

    matched_report_ids = finalized_predictions.select(REPORT_ID).dropna()
    unused_reports = actuals.validate_reports(
        reports.distinct().join(matched_report_ids, REPORT_ID, "left_anti")
    )
    unused_reports = unused_reports.withColumnRenamed("problem", "reason").fillna(
        "unmatched", ["reason"]
    )
    run.table("unused_reports", [REPORT_ID], "received_at").insert_new(
        unused_reports, same_day=True
    )
    if cutoff_micros is not None:
        progress_table.replace(
            run.spark.range(cutoff_micros, cutoff_micros + 1, numPartitions=1).toDF(
                "micros"
            )
        )
