"""Retraining jobs that write datasets, audit reports and ready models to an output directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from costloom.models.learners import save_model
from costloom.monitoring.decisions import recommend_retraining
from costloom.retraining import datasets
from costloom.retraining.attempts import (
    DEFAULT_POLICY,
    READY,
    RetrainingResult,
    RetrainingPolicy,
    attempt_retraining,
)
from costloom.schemas import SERIES
from costloom.session import checkpointed
from costloom.sources.store import StoredTable


def publish_datasets(
    log: DataFrame, deployments: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``records``, sorted by series, time and id, and the ``acceptance`` report."""
    spark = log.sparkSession
    validated = checkpointed(
        datasets.validate_and_deduplicate_documents(log, deployments)
    )
    report = datasets.build_acceptance_report(validated, deployments)
    StoredTable(spark, f"{output_dir}/acceptance").replace(report)
    records = datasets.get_accepted_records(validated).orderBy(
        SERIES, *datasets.RECORD_ORDER
    )
    return StoredTable(spark, f"{output_dir}/records").replace(records)


def get_audit_reports_table(spark: SparkSession, report_dir: str) -> StoredTable:
    """Return the audit table: one JSON report per attempt, partitioned by ``job_id``."""
    keys = ["attempt_id", SERIES]
    return StoredTable(
        spark, f"{report_dir}/reports", keys, "json", partition_by=["job_id"]
    )


def run_retraining(
    log: DataFrame,
    deployments: DataFrame,
    read_hourly: Callable[[], DataFrame],
    report_dir: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    job_id: str | None = None,
) -> RetrainingResult:
    """Monitor every deployment, retrain where needed, and write an audit report for each.

    ``job_id`` is sanitized for use in a file name and falls back to a random id if that leaves it
    empty. It can be reused, since every run has a unique ``attempt_id``.
    """
    monitoring_status = recommend_retraining(log, deployments)
    result = retrain_and_save(
        monitoring_status, deployments, read_hourly, report_dir, policy, job_id
    )
    get_audit_reports_table(log.sparkSession, report_dir).append(result.report)
    return result


def retrain_and_save(
    monitoring_status: DataFrame,
    deployments: DataFrame,
    read_hourly: Callable[[], DataFrame],
    report_dir: str,
    policy: RetrainingPolicy = DEFAULT_POLICY,
    job_id: str | None = None,
) -> RetrainingResult:
    """Retrain the series flagged in ``monitoring_status`` and add job metadata to the reports.

    Models are saved and returned only for series with a ready candidate, and only those series'
    reports have a ``model_path``.
    """
    attempt_id = str(uuid.uuid4())
    started_at = datetime.now(UTC)
    result = attempt_retraining(monitoring_status, deployments, read_hourly, policy)

    ready_candidate = when(col("job_status") == READY, col("selected_candidate"))
    ready_names = result.report.agg(collect_set(ready_candidate)).first()[0]
    ready_models = {
        name: result.models[name].for_series(
            result.report.filter(ready_candidate == name)
        )
        for name in ready_names
    }
    model_paths = [
        when(ready_candidate == name, save_model(model, report_dir, name))
        for name, model in ready_models.items()
    ]
    report = result.report.withColumns(
        {
            "job_id": lit(re.sub("[^0-9A-Za-z_-]", "", job_id or "") or attempt_id),
            "attempt_id": lit(attempt_id),
            "model_path": coalesce(*model_paths, lit(None).cast("string")),
            "started_at_utc": lit(started_at),
            "finished_at_utc": lit(datetime.now(UTC)),
        }
    )
    return replace(result, report=report, models=ready_models)
