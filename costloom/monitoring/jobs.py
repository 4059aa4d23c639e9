"""Monitoring jobs that write their results to an output directory."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from costloom.errors import DataQualityError
from costloom.forecasting.splits import TRAIN, in_split, assign_splits
from costloom.monitoring import anomalies, profiles
from costloom.monitoring.checks import (
    CHECKED_AT,
    DEFAULT_INTERVAL,
    get_due_checks,
    run_checks,
)
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.schemas import SERIES
from costloom.session import checkpointed
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_tables

MIN_INTERVAL_SECONDS = 60

_log = logging.getLogger(__name__)


def export_profiles(
    hourly_df: DataFrame,
    output_dir: str,
    deployments: DataFrame,
    as_files: bool = False,
) -> DataFrame:
    """Write a JSON profile of each series' training rows and return the profiles as a DataFrame.

    Each profile references the series' deployed model, so it can replace that model's existing
    profile. A series without a deployment defaults to version 1 of a model named after the series.
    The written files are read back and must pass the same validation as a deployed profile,
    including that the bin proportions sum to 1.
    """
    profiles_df = checkpointed(
        profiles.build_profiles(assign_splits(hourly_df).filter(in_split(TRAIN)))
    )
    default_model_name = concat(lit("next-hour-"), col(SERIES).cast("string"))
    manifests = (
        profiles_df.select(SERIES)
        .join(
            deployments.select(SERIES, *profiles.MODEL_IDENTITY_FIELDS), SERIES, "left"
        )
        .withColumn(
            "registered_model", coalesce("registered_model", default_model_name)
        )
        .fillna({"model_alias": "champion", "model_version": "1"})
    )
    documents = profiles.build_profile_documents(profiles_df, manifests)
    table = profiles.get_profiles_table(hourly_df.sparkSession, output_dir, as_files)
    if as_files:
        written_df = table.replace(
            repartition_for_parallelism(profiles.serialize_profiles(documents), SERIES)
        )
    else:
        written_df = profiles.serialize_profiles(table.replace(documents))

    parsed_df = profiles.parse_profiles(manifests.join(written_df, SERIES))
    if (
        invalid_row := parsed_df.dropna(subset="problem")
        .select(SERIES, "problem")
        .first()
    ):
        raise DataQualityError(
            f"The profile of series {invalid_row[SERIES]} has {invalid_row.problem}"
        )
    return profiles_df


def detect_anomalies(hourly_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``scored_hours`` and ``anomaly_rates``, and return the hours with anomaly flags."""
    spark = hourly_df.sparkSession
    scores_table = StoredTable(spark, f"{output_dir}/scored_hours")
    flagged_df = anomalies.flag_anomalies(
        scores_table.replace(anomalies.compute_hourly_isolation_scores(hourly_df))
    )
    StoredTable(spark, f"{output_dir}/anomaly_rates").replace(
        anomalies.anomaly_rates(flagged_df)
    )
    return flagged_df


def get_check_audit_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the audit table of retraining checks, with one JSON record per series and check."""
    return StoredTable(
        spark, f"{output_dir}/checks", [SERIES, CHECKED_AT], file_format="json"
    )


def record_due_checks(
    prediction_log: DataFrame,
    deployments: DataFrame,
    output_dir: str,
    interval: int = DEFAULT_INTERVAL,
    now: datetime | None = None,
) -> DataFrame:
    """Run the due checks missing from the audit table, append them and return the new records.

    Progress is tracked only in the audit table, so a restart neither repeats nor skips a check.
    """
    validate_interval(interval)
    audit_table = get_check_audit_table(prediction_log.sparkSession, output_dir)
    pending_checks = audit_table.unseen(
        get_due_checks(prediction_log, deployments, interval, now)
    )
    return audit_table.append(
        run_checks(pending_checks, prediction_log, deployments, interval)
    )


def try_run_due_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    interval: int = DEFAULT_INTERVAL,
    follow_up: Callable[[DataFrame], object] | None = None,
) -> bool:
    """Run the due checks once against the current tables and return whether the run succeeded.

    ``follow_up`` is called with the deployments after the checks are recorded, for example to
    retrain. Failures are written to ``failed_checks`` instead of being raised, and the next run
    backfills any missed checks.
    """
    validate_interval(interval)
    now = datetime.now(UTC)
    try:
        prediction_log, deployments = read_tables(
            spark, data_dir, "prediction_log", "deployments"
        )
        record_due_checks(prediction_log, deployments, output_dir, interval, now)
        if follow_up:
            follow_up(deployments)
    except Exception as error:
        _log.exception("The retraining check at %s failed", now)
        failure_df = spark.createDataFrame(
            [(now, type(error).__name__, str(error))],
            "attempted_at timestamp, error_type string, message string",
        )
        StoredTable(spark, f"{output_dir}/failed_checks", file_format="json").append(
            failure_df
        )
        return False
    return True


def validate_interval(interval: int) -> None:
    """Raise ``ValueError`` if the check interval is shorter than ``MIN_INTERVAL_SECONDS``."""
    if interval < MIN_INTERVAL_SECONDS:
        raise ValueError(
            f"Checks must be at least {MIN_INTERVAL_SECONDS} seconds apart"
        )
