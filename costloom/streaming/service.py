"""Streaming service that logs predictions, records actual costs and recommends retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    lpad,
    struct,
    when,
    xxhash64,
)

from costloom.monitoring.decisions import recommend_retraining
from costloom.operators.joins import broadcast_if_small
from costloom.schemas import SERIES
from costloom.serving import actuals
from costloom.serving.jobs import import_log
from costloom.serving.log import (
    AWAITING,
    LOGGED_ACTUAL_TIME,
    PREDICTION_ID,
    REPORT_ID,
    REQUEST_ID,
    prediction_log_table,
)
from costloom.serving.requests import is_scored
from costloom.session import checkpointed
from costloom.sources.tables import read_optional_table
from costloom.streaming.predictions import log_requests
from costloom.streaming.runner import StreamRun

_MONITORING_COLUMNS = ("psi", "mae", "drift_status", "performance_status", "decision")


def serve_and_monitor(run: StreamRun) -> DataFrame:
    """Log new requests, record new reports, and return the updated ``recommendations``.

    The stored log is seeded from the data directory. After each micro-batch, the affected series
    are re-evaluated. Requests are processed first because a report can only reference an existing
    prediction. Every step is idempotent, so a restart neither loses nor duplicates data. No model
    is trained or modified.
    """
    if not prediction_log_table(run.spark, run.output_dir).exists():
        import_log(
            read_optional_table(run.spark, run.data_dir, "prediction_log"),
            run.output_dir,
        )

    def process_requests(batch: DataFrame) -> None:
        _refresh_recommendations(run, log_requests(run, batch).filter(is_scored()))

    def process_reports(batch: DataFrame) -> None:
        _refresh_recommendations(
            run, _record_reports(run, checkpointed(batch.distinct()))
        )

    run.drain(
        run.each_batch(
            run.stream("score_requests"), "append", process_requests, "requests"
        )
    )
    run.drain(
        run.each_batch(
            run.stream("actual_reports"), "append", process_reports, "reports"
        )
    )
    return _refresh_recommendations(run, run.snapshot("deployments").limit(0)).select(
        SERIES, *_MONITORING_COLUMNS
    )


def with_log_counts(recommendations: DataFrame, log: DataFrame) -> DataFrame:
    """Add per-series counts of log documents, logged requests and recorded actuals."""
    counts = log.groupBy(SERIES).agg(
        count("*").alias("document_count"),
        count(REQUEST_ID).alias("logged_requests"),
        count(REPORT_ID).alias("recorded_actuals"),
    )
    return counts.join(recommendations, SERIES, "right").fillna(0, counts.columns)


def _record_reports(run: StreamRun, reports: DataFrame) -> DataFrame:
    """Upsert a batch of reported actuals into the log and return the completed documents.

    A completed document is reopened if the incoming report sorts at or before the stored one by
    ``(received_at, report_id)``. This makes batch replays idempotent and breaks timestamp ties
    the same way regardless of batch boundaries.
    """
    log = prediction_log_table(run.spark, run.output_dir)
    reported_ids = broadcast_if_small(
        reports.select(lower(PREDICTION_ID).alias(PREDICTION_ID))
    )
    documents = log.read().join(reported_ids, PREDICTION_ID, "left_semi")
    stored_sort_key = struct(col(LOGGED_ACTUAL_TIME).alias("received_at"), REPORT_ID)
    takes_precedence = (
        struct("report.received_at", f"report.{REPORT_ID}") <= stored_sort_key
    )
    status = when(col(REPORT_ID).isNotNull() & takes_precedence, AWAITING).otherwise(
        col("status")
    )
    matched = actuals.match_reports_to_documents(documents, reports).withColumn(
        "status", status
    )
    matched = checkpointed(matched)

    rejected = (
        actuals.report_outcomes(reports, matched)
        .filter(col("outcome") != actuals.RECORDED)
        .join(reports, REPORT_ID)
        .select(REPORT_ID, "received_at", col("outcome").alias("reason"))
    )
    superseded = matched.filter(
        takes_precedence & (col(REPORT_ID) != col(f"report.{REPORT_ID}"))
    )
    superseded = superseded.select(
        REPORT_ID, LOGGED_ACTUAL_TIME, lit("already_recorded")
    )
    rejected_table = run.table("rejected_reports", [REPORT_ID], dated_by="received_at")
    rejected_table.insert_new(rejected.union(superseded).distinct(), same_day=True)
    return log.upsert(actuals.complete_pending_documents(matched))


def _refresh_recommendations(run: StreamRun, updated_documents: DataFrame) -> DataFrame:
    """Re-evaluate series with updated documents or a changed deployment; return all current rows."""
    table = run.table("recommendations", [SERIES])
    deployments = run.snapshot("deployments").withColumn(
        "deployment_key", xxhash64("*")
    )
    join_keys = [SERIES, "deployment_key"]
    to_refresh = deployments
    if table.exists():
        unaffected = table.read().join(
            updated_documents.select(SERIES).distinct(), SERIES, "left_anti"
        )
        to_refresh = checkpointed(deployments.join(unaffected, join_keys, "left_anti"))
    if not table.exists() or not to_refresh.isEmpty():
        log = prediction_log_table(run.spark, run.output_dir).read()
        log = log.join(
            broadcast_if_small(to_refresh.select(SERIES)), SERIES, "left_semi"
        )
        table.upsert(
            recommend_retraining(_with_tiebreak_ids(log), to_refresh).join(
                to_refresh[join_keys], SERIES
            )
        )
    return table.read().join(deployments, join_keys, "left_semi")


def _with_tiebreak_ids(log: DataFrame) -> DataFrame:
    """Replace prediction IDs with sort keys that break timestamp ties.

    Imported documents sort first, followed by logged requests in request ID order.
    """
    unsigned_hex = lpad(F.hex(col(REQUEST_ID).bitwiseXOR(-(2**63))), 16, "0")
    sort_key = coalesce(concat(lit("1"), unsigned_hex), concat(lit("0"), PREDICTION_ID))
    return log.withColumn(PREDICTION_ID, sort_key)
