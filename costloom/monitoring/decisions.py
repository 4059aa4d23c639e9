"""Retraining recommendations based on drift and production error. Has no side effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from costloom.functions.text import non_empty_strings
from costloom.monitoring.drift import compute_recent_drift
from costloom.monitoring.performance import compute_recent_performance
from costloom.schemas import SERIES

RETRAIN = "trigger_retraining"
DRIFT_REASON = "Significant production input drift detected."
PERFORMANCE_REASON = "Production model performance has degraded."

_INCONCLUSIVE_STATUSES = ("unavailable", "insufficient_data")
# Report messages for the statuses that don't trigger retraining.
_STATUS_MESSAGES = (
    ("drift_status", "moderate", "The inputs are starting to drift and need watching."),
    ("drift_status", "stable", "The inputs still resemble the training data."),
    (
        "drift_status",
        "insufficient_data",
        "Too few inputs have been scored to measure drift.",
    ),
    (
        "drift_status",
        "unavailable",
        "There is no usable profile to measure drift against.",
    ),
    ("performance_status", "stable", "The error is within its limit."),
    (
        "performance_status",
        "insufficient_data",
        "Too few actual costs are in to judge the error.",
    ),
    (
        "performance_status",
        "unavailable",
        "There is no released error to compare with.",
    ),
)


def with_decision(statuses_df: DataFrame) -> DataFrame:
    """Add the retraining decision based on ``drift_status`` and ``performance_status``.

    A null status is treated as unavailable.
    """
    drift_status = col("drift_status")
    performance_status = col("performance_status")
    has_drifted = drift_status == "significant"
    has_degraded = performance_status == "degraded"
    decision = (
        when(has_drifted | has_degraded, RETRAIN)
        .when(drift_status == "moderate", "monitor_closely")
        .when(
            drift_status.isin(*_INCONCLUSIVE_STATUSES)
            & performance_status.isin(*_INCONCLUSIVE_STATUSES),
            "wait_for_data",
        )
        .otherwise("no_retraining")
    )
    reasons = non_empty_strings(
        when(has_drifted, DRIFT_REASON), when(has_degraded, PERFORMANCE_REASON)
    )
    observations = [
        when(col(name) == status, message) for name, status, message in _STATUS_MESSAGES
    ]
    return statuses_df.fillna(
        "unavailable", ["drift_status", "performance_status"]
    ).withColumns(
        {
            "decision": decision,
            "trigger_retraining": has_drifted | has_degraded,
            "trigger_reasons": reasons,
            "observations": non_empty_strings(*observations),
        }
    )


def recommend_retraining(log_df: DataFrame, deployments_df: DataFrame) -> DataFrame:
    """Return one row per deployment with PSI, MAE, their statuses, the decision and its reasons."""
    drift_df = compute_recent_drift(log_df, deployments_df).withColumnRenamed(
        "status", "drift_status"
    )
    drift_df = drift_df.select(SERIES, "psi", "drift_status")
    performance_df = compute_recent_performance(log_df, deployments_df).select(
        SERIES, "mae", "performance_status"
    )
    return with_decision(drift_df.join(performance_df, SERIES, "right"))
