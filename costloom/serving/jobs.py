"""Idempotent jobs that store forecasts and actual costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from costloom.serving import actuals
from costloom.serving.batches import score_records
from costloom.serving.log import REPORT_ID, STORED_DOCUMENT_SCHEMA, prediction_log_table
from costloom.serving.requests import score_requests, to_log_documents
from costloom.session import checkpointed
from costloom.sources.csv_records import FILE, parent_file_path, read_records
from costloom.sources.folders import list_data_files
from costloom.sources.store import StoredTable


def import_log(documents: DataFrame, output_dir: str) -> DataFrame:
    """Insert documents that are not yet in the stored log and return the inserted rows."""
    return prediction_log_table(documents.sparkSession, output_dir).insert_new(
        documents.to(STORED_DOCUMENT_SCHEMA)
    )


def score_and_log(
    requests: DataFrame, deployments: DataFrame, output_dir: str
) -> DataFrame:
    """Score the requests, log each new prediction, and return the outcome of every request."""
    outcomes = checkpointed(score_requests(requests, deployments))
    log_table = prediction_log_table(requests.sparkSession, output_dir)
    log_table.insert_new(to_log_documents(outcomes, current_timestamp()))
    return outcomes


def score_csv_files(
    path: str,
    deployments: DataFrame,
    output_dir: str,
    series_id: int | None = None,
    multipart: bool = False,
) -> DataFrame:
    """Score each record in CSV files of any size and publish the results as ``batch_forecasts``.

    ``path`` is a file or a directory; see :func:`score_records` for how the series is resolved. The
    table is partitioned by outcome, which quarantines bad records with their raw text and lists
    rejected files. Set ``multipart`` if each file is a directory of parts (see :func:`read_records`).
    """
    spark = deployments.sparkSession
    records = read_records(spark, path, multipart)
    files = list_data_files(spark, path)
    if multipart:
        files = files.select(parent_file_path(FILE).alias(FILE)).distinct()
    table = StoredTable(
        spark, f"{output_dir}/batch_forecasts", partition_by=["outcome"]
    )
    return table.replace(score_records(files, records, deployments, series_id))


def record_actuals(reports: DataFrame, output_dir: str) -> DataFrame:
    """Upsert actual costs into the stored log's pending predictions and return the updated documents.

    The ``report_outcomes`` table stores each report's outcome, including any rejection reason. It is
    written first, so a rerun after an interruption reapplies the reports but keeps their outcomes.
    """
    spark = reports.sparkSession
    log_table = prediction_log_table(spark, output_dir)
    matched_documents = checkpointed(
        actuals.match_reports_to_documents(log_table.read(), reports)
    )
    outcomes_table = StoredTable(
        spark, f"{output_dir}/report_outcomes", keys=[REPORT_ID]
    )
    outcomes_table.insert_new(actuals.report_outcomes(reports, matched_documents))
    return log_table.upsert(actuals.complete_pending_documents(matched_documents))
