"""Model performance monitoring, comparing production error with the baseline at release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from costloom.functions.accuracy import error_summary, mape
from costloom.functions.numeric import percentage, positive_or_null
from costloom.operators.ordering import top_n_per_group
from costloom.schemas import ACTUAL, SERIES
from costloom.serving.log import (
    LOGGED_ACTUAL,
    PREDICTED_AT,
    PREDICTION_ID,
    RECENT_DOCUMENT_LIMIT,
    is_measurable,
    logged_error,
    newest_first_order,
)

MIN_COMPLETED_PREDICTIONS = 30
DEGRADATION_FACTOR = 1.2


def get_baseline_errors(deployments: DataFrame) -> DataFrame:
    """Return each deployment's ``baseline_mae``: its test MAE at release if positive, else null."""
    return deployments.select(
        SERIES, positive_or_null("production_test_mae").alias("baseline_mae")
    )


def with_performance_status(
    metrics_df: DataFrame,
    minimum_samples: int = MIN_COMPLETED_PREDICTIONS,
    degradation_factor: float = DEGRADATION_FACTOR,
) -> DataFrame:
    """Add performance status columns based on ``sample_count``, ``mae`` and ``baseline_mae``."""
    mae = col("mae")
    baseline = col("baseline_mae")
    mae_threshold = degradation_factor * baseline
    status = (
        when(baseline.isNull(), "unavailable")
        .when(
            mae.isNull() | (col("sample_count") < minimum_samples), "insufficient_data"
        )
        .when(mae > mae_threshold, "degraded")
        .otherwise("stable")
    )
    return metrics_df.withColumns(
        {
            "mae_limit": mae_threshold,
            "degradation_percent": percentage(mae - baseline, baseline),
            "performance_status": status,
            "retraining_candidate": status == "degraded",
        }
    )


def compute_recent_performance(
    prediction_log: DataFrame,
    deployments: DataFrame,
    recent: int = RECENT_DOCUMENT_LIMIT,
    minimum_samples: int = MIN_COMPLETED_PREDICTIONS,
    degradation_factor: float = DEGRADATION_FACTOR,
) -> DataFrame:
    """Compute each deployment's error metrics over its latest ``recent`` completed predictions.

    Predictions from all model versions are included.
    """
    completed_df = prediction_log.filter(is_measurable()).select(
        SERIES,
        PREDICTION_ID,
        PREDICTED_AT,
        LOGGED_ACTUAL,
        logged_error().alias("error"),
    )
    errors_df = (
        top_n_per_group(completed_df, [SERIES], newest_first_order(), recent)
        .groupBy(SERIES)
        .agg(*error_summary("error"), mape("error", ACTUAL).alias("mape_percent"))
    )
    metrics_df = errors_df.join(
        get_baseline_errors(deployments), SERIES, "right"
    ).fillna(0, ["sample_count"])
    return with_performance_status(metrics_df, minimum_samples, degradation_factor)
