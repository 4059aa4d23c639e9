"""Match reported actual costs to pending predictions, keeping the earliest valid report for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct, when

from costloom.functions.numeric import is_quantity
from costloom.functions.text import is_uuid
from costloom.operators.joins import join_group_summary
from costloom.schemas import ACTUAL, SERIES
from costloom.serving.log import (
    AWAITING,
    COMPLETED,
    LOGGED_ACTUAL,
    LOGGED_ACTUAL_TIME,
    LOGGED_FORECAST,
    PREDICTION_ID,
    REPORT_ID,
    absolute_error,
)

RECORDED = "recorded"


def validate_reports(reports: DataFrame) -> DataFrame:
    """Lowercase prediction IDs and add a ``problem`` column with any row-level validation error."""
    validation_error = when(~is_uuid(PREDICTION_ID), "invalid_id").when(
        ~is_quantity(ACTUAL), "invalid_cost"
    )
    return reports.withColumn(PREDICTION_ID, lower(PREDICTION_ID)).withColumn(
        "problem", validation_error
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that pass validation. Also supports streaming DataFrames."""
    return validate_reports(reports).filter(col("problem").isNull()).drop("problem")


def earliest_report_agg() -> Column:
    """Return an aggregate expression for the earliest received report, as a ``report`` struct."""
    report = struct("received_at", REPORT_ID, ACTUAL)
    return F.min(when(col(REPORT_ID).isNotNull(), report)).alias("report")


def match_reports_to_documents(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Inner join each log document to its earliest valid ``report``.

    Reports are deduplicated by prediction ID before the join, so a hot key cannot skew it.
    """
    earliest_reports = (
        filter_valid_reports(reports).groupBy(PREDICTION_ID).agg(earliest_report_agg())
    )
    return log.join(earliest_reports, PREDICTION_ID)


def complete_pending_documents(matched_documents: DataFrame) -> DataFrame:
    """Return only the pending rows from :func:`match_reports_to_documents`, updated to completed."""
    received_at = col("report.received_at").alias("received_timestamp_utc")
    actual = struct(f"report.{ACTUAL}", received_at)
    return (
        matched_documents.filter(col("status") == AWAITING)
        .withColumns({"actual": actual, "status": lit(COMPLETED)})
        .withColumn(REPORT_ID, col("report")[REPORT_ID])
        .drop("report")
    )


def report_outcomes(reports: DataFrame, matched_documents: DataFrame) -> DataFrame:
    """Classify each report as recorded or rejected, given the :func:`match_reports_to_documents` output."""
    documents = matched_documents.select(
        PREDICTION_ID,
        SERIES,
        "status",
        col(LOGGED_FORECAST).alias("forecast"),
        col(f"report.{REPORT_ID}").alias("first_report_id"),
    )
    status = col("status")
    is_valid = col("problem").isNull()
    outcome = (
        when(~is_valid, col("problem"))
        .when(col("first_report_id").isNull(), "unknown_prediction")
        .when(
            (status == AWAITING) & (col(REPORT_ID) == col("first_report_id")), RECORDED
        )
        .when(status.isin(AWAITING, COMPLETED), "already_recorded")
        .otherwise("not_recordable")
    )
    validated = validate_reports(reports.distinct())
    return join_group_summary(validated, documents, [PREDICTION_ID], "left").select(
        REPORT_ID,
        outcome.alias("outcome"),
        when(is_valid, col(SERIES)).alias(SERIES),
        when(outcome == RECORDED, absolute_error(ACTUAL, "forecast")).alias(
            "absolute_error"
        ),
    )


def build_merge_summary(original_log: DataFrame, completed: DataFrame) -> DataFrame:
    """Return the merged log, flattened, with each document's absolute error and an ``updated`` flag."""
    unchanged = original_log.join(completed, PREDICTION_ID, "left_anti")
    merged = unchanged.withColumn("updated", lit(False)).unionByName(
        completed.withColumn("updated", lit(True))
    )
    return merged.select(
        PREDICTION_ID,
        SERIES,
        "status",
        LOGGED_FORECAST,
        LOGGED_ACTUAL,
        absolute_error(LOGGED_ACTUAL, LOGGED_FORECAST).alias("absolute_error"),
        LOGGED_ACTUAL_TIME,
        "updated",
    )
