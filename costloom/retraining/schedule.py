"""Scheduled retraining: one attempt per recorded check. The champion model is never replaced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from costloom.monitoring.checks import CHECKED_AT
from costloom.monitoring.decisions import RETRAIN
from costloom.monitoring.jobs import get_check_audit_table
from costloom.retraining.attempts import DEFAULT_POLICY, RetrainingPolicy
from costloom.retraining.jobs import retrain_and_save
from costloom.schemas import SERIES
from costloom.sources.store import StoredTable


def attempt_audit_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the audit table of scheduled attempts, with one JSON report per series and check."""
    return StoredTable(
        spark, f"{output_dir}/attempts", [SERIES, CHECKED_AT], file_format="json"
    )


def record_due_attempts(
    deployments: DataFrame,
    read_hourly: Callable[[], DataFrame],
    output_dir: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Record an attempt for each unprocessed check in ``output_dir`` and return the new reports.

    Pending checks are derived only from the check and attempt audit tables, so a restart neither
    repeats nor skips an attempt. Attempts backfilled in the same run would all read the same hourly
    data, so each series is trained only once. Because scheduled attempts run unattended, an attempt
    fails if its challenger produces an invalid test forecast.
    """
    spark = deployments.sparkSession
    audit_table = attempt_audit_table(spark, output_dir)
    pending_checks = audit_table.unseen(get_check_audit_table(spark, output_dir).read())

    is_triggered = col("decision") == RETRAIN
    status = pending_checks.filter(is_triggered).select(
        SERIES, "decision", is_triggered.alias(RETRAIN)
    )
    attempts = retrain_and_save(
        status.distinct(), deployments, read_hourly, output_dir, policy
    )

    has_invalid_forecasts = col("invalid_test_forecasts") > 0
    return audit_table.append(
        pending_checks.withColumnRenamed("decision", "monitoring_decision")
        .join(attempts.report, [SERIES, "monitoring_decision"], "left")
        .fillna("skipped", ["stage", "job_status"])
        .withColumn(
            "job_status",
            when(has_invalid_forecasts, "failed").otherwise(col("job_status")),
        )
        .withColumn("model_path", when(~has_invalid_forecasts, col("model_path")))
    )
