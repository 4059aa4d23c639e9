"""Input drift detection, comparing production inputs with a model's training profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, transform, when

from costloom.functions.numeric import is_finite
from costloom.monitoring import binning
from costloom.monitoring.profiles import explode_profile_bins, get_valid_profiles
from costloom.operators.ordering import top_n_per_group
from costloom.schemas import COST, SERIES
from costloom.serving.log import (
    LOGGED_INPUT,
    LOGGED_VERSION,
    PREDICTED_AT,
    PREDICTION_ID,
    RECENT_DOCUMENT_LIMIT,
    newest_first_order,
)


def get_monitored_inputs(prediction_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the inputs scored by the deployed model versions, with their profile's ``edges``."""
    inputs = prediction_log.select(
        SERIES,
        col(LOGGED_VERSION).alias("model_version"),
        PREDICTION_ID,
        PREDICTED_AT,
        LOGGED_INPUT,
    )
    bin_edges = profiles.select(SERIES, "model_version", "edges")
    return inputs.filter(col(COST).isNotNull()).join(
        bin_edges, [SERIES, "model_version"]
    )


def _bin_psi_term(expected: Column, index: Column) -> Column:
    min_proportion = lit(binning.MIN_BIN_PROPORTION)
    observed = binning.share_in_bin(index)
    return binning.psi_term(
        greatest(observed, min_proportion), greatest(expected, min_proportion)
    )


def with_drift_status(bin_counts: DataFrame) -> DataFrame:
    """Add ``psi`` and ``status`` to collected bin counts that are joined with their profile."""
    has_enough_samples = col("sample_count") >= greatest("minimum_samples", lit(1))
    psi = col("psi")
    status = (
        when(psi.isNull(), "insufficient_data")
        .when(psi < col("moderate"), "stable")
        .when(psi < col("significant"), "moderate")
        .otherwise("significant")
    )
    psi_expr = when(
        has_enough_samples, binning.array_sum(transform("expected", _bin_psi_term))
    )
    return bin_counts.withColumn("psi", psi_expr).withColumn("status", status)


def compute_recent_drift(
    prediction_log: DataFrame,
    deployments: DataFrame,
    recent: int = RECENT_DOCUMENT_LIMIT,
) -> DataFrame:
    """Compute drift over the latest ``recent`` inputs of each deployment with a valid profile."""
    profiles = get_valid_profiles(deployments)
    inputs = get_monitored_inputs(prediction_log, profiles).drop("edges")
    latest_inputs = (
        top_n_per_group(inputs, [SERIES], newest_first_order(), recent)
        .filter(is_finite(COST))
        .join(profiles.select(SERIES, "edges"), SERIES)
    )
    bin_counts = binning.collect_bin_counts(
        binning.count_bins(latest_inputs, [SERIES], col(COST)), [SERIES]
    )
    status = col("status")
    return with_drift_status(profiles.join(bin_counts, SERIES, "left")).select(
        SERIES,
        coalesce("sample_count", lit(0)).alias("production_sample_count"),
        "psi",
        status,
        status.isin("moderate", "significant").alias("drift_detected"),
        (status == "significant").alias("retraining_candidate"),
    )


def compute_bin_contributions(
    prediction_log: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Compute each bin's PSI contribution over all inputs scored by a deployed model version."""
    profiles = get_valid_profiles(deployments)
    inputs = get_monitored_inputs(prediction_log, profiles).filter(is_finite(COST))
    bin_counts = binning.collect_bin_counts(
        binning.count_bins(inputs, [SERIES], col(COST)), [SERIES]
    )
    index = col(binning.BIN)
    return explode_profile_bins(profiles.join(bin_counts, SERIES)).select(
        SERIES,
        index,
        "lower_edge",
        "upper_edge",
        binning.get_bin_count(index).alias("production_count"),
        binning.share_in_bin(index).alias("production_proportion"),
        "expected_proportion",
        _bin_psi_term(col("expected_proportion"), index).alias("psi_term"),
    )
