"""Point-in-time retraining recommendations, computed in one batch for many scheduled checks.

Checks are numbered from the epoch, and a period is the interval between two consecutive checks.
Running monitoring separately for each check would re-rank the log every time. However, a check's
most recent documents span some complete periods plus part of one boundary period. Per-period counts
identify that boundary period, so only its documents need to be ranked for the check.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lead, least, lit, when

from costloom.functions.numeric import is_finite
from costloom.functions.times import SECONDS_PER_HOUR, bucket_number, bucket_start
from costloom.monitoring.binning import BIN, bin_index, collect_bin_counts
from costloom.monitoring.decisions import with_decision
from costloom.monitoring.drift import get_monitored_inputs, with_drift_status
from costloom.monitoring.performance import get_baseline_errors, with_performance_status
from costloom.monitoring.profiles import get_valid_profiles
from costloom.operators.joins import broadcast_if_small
from costloom.operators.ordering import top_n_per_group
from costloom.operators.timelines import explode_range
from costloom.schemas import COST, SERIES
from costloom.serving.log import (
    LOGGED_ACTUAL_TIME,
    PREDICTED_AT,
    PREDICTION_ID,
    RECENT_DOCUMENT_LIMIT,
    is_measurable,
    logged_error,
    newest_first_order,
)
from costloom.session import checkpointed

CHECKED_AT = "checked_at"
DEFAULT_INTERVAL = 6 * SECONDS_PER_HOUR

# A series' most recent documents are selected separately for drift and for error.
_MEASURE_KEYS = (SERIES, "measure")


def _first_check_after(timestamp: Column | str, interval: int) -> Column:
    return bucket_number(timestamp, interval) + 1


def get_due_checks(
    log_df: DataFrame,
    deployments_df: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    now: datetime | None = None,
) -> DataFrame:
    """Return the check times for each deployed series.

    They run from the first check after the series' earliest document to the first check after its
    latest document, or to ``now`` if that is earlier.
    """
    first_check = col("first")
    last_check = col("last")
    if now is not None:
        last_check = least(last_check, bucket_number(lit(now), interval))
    check_ranges_df = (
        log_df.groupBy(SERIES)
        .agg(
            _first_check_after(F.min(PREDICTED_AT), interval).alias("first"),
            _first_check_after(F.max(PREDICTED_AT), interval).alias("last"),
        )
        .filter(first_check <= last_check)
        .join(deployments_df, SERIES, "left_semi")
    )
    checks_df = explode_range(check_ranges_df, "check", first_check, last_check)
    return checks_df.select(
        SERIES, bucket_start(col("check"), interval).alias(CHECKED_AT)
    )


def run_checks(
    checks_df: DataFrame,
    log_df: DataFrame,
    deployments_df: DataFrame,
    interval: int = DEFAULT_INTERVAL,
    recent: int = RECENT_DOCUMENT_LIMIT,
) -> DataFrame:
    """Compute drift, error and the decision per check, using only data available at check time."""
    keys = [SERIES, "check"]
    checks_df = checkpointed(
        checks_df.withColumn("check", bucket_number(CHECKED_AT, interval))
    )
    check_ranges_df = checks_df.groupBy(SERIES).agg(
        F.min("check").alias("first"), F.max("check").alias("last")
    )
    profiles_df = get_valid_profiles(deployments_df)
    documents_df = _expand_documents_by_measure(log_df, profiles_df, interval).join(
        check_ranges_df, SERIES
    )
    totals_df = checkpointed(
        _aggregate_per_check(documents_df.filter("enters <= last"), recent)
    )

    bins_df = totals_df.dropna(subset=BIN).withColumnRenamed(
        "sample_count", "bin_count"
    )
    counts_df = checks_df.join(profiles_df, SERIES).join(
        collect_bin_counts(bins_df, keys), keys, "left"
    )
    drift_df = with_drift_status(counts_df).select(
        *keys, "psi", col("status").alias("drift_status")
    )

    mae = col("error_sum") / col("sample_count")
    errors_df = totals_df.filter("measure = 'error'").withColumn("mae", mae)
    performance_df = checks_df.join(get_baseline_errors(deployments_df), SERIES).join(
        errors_df, keys, "left"
    )

    return with_decision(
        with_performance_status(performance_df).join(drift_df, keys, "left")
    ).select(
        SERIES,
        CHECKED_AT,
        "psi",
        "mae",
        "drift_status",
        "performance_status",
        "decision",
    )


def _expand_documents_by_measure(
    log_df: DataFrame, profiles_df: DataFrame, interval: int
) -> DataFrame:
    """Return one row per document and applicable measure, with its ``period``.

    ``enters`` is the first check at which the row is visible.
    """
    timestamped_df = log_df.filter(col(PREDICTED_AT).isNotNull())
    period = _first_check_after(PREDICTED_AT, interval)
    id_cols = (SERIES, PREDICTED_AT, PREDICTION_ID, period.alias("period"))
    inputs_df = get_monitored_inputs(timestamped_df, profiles_df).select(
        *id_cols,
        lit("drift").alias("measure"),
        period.alias("enters"),
        when(is_finite(COST), bin_index(col(COST), "edges")).alias(BIN),
    )
    errors_df = timestamped_df.filter(
        is_measurable() & col(LOGGED_ACTUAL_TIME).isNotNull()
    ).select(
        *id_cols,
        lit("error").alias("measure"),
        greatest(period, _first_check_after(LOGGED_ACTUAL_TIME, interval)).alias(
            "enters"
        ),
        F.abs(logged_error()).alias("error_sum"),
    )
    combined_df = inputs_df.unionByName(errors_df, allowMissingColumns=True)
    return combined_df.withColumn("sample_count", lit(1))


def _aggregate_per_check(documents_df: DataFrame, recent: int) -> DataFrame:
    """Aggregate the latest ``recent`` documents visible at each check, by measure and bin."""
    # Prune early: of the documents that become visible at the same check, only the latest count.
    documents_df = checkpointed(
        top_n_per_group(
            documents_df, [*_MEASURE_KEYS, "enters"], newest_first_order(), recent
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("sample_count", "error_sum")]
    partials_df = documents_df.groupBy(
        *_MEASURE_KEYS, "first", "last", "period", "enters", BIN
    ).agg(*sum_exprs)
    partials_df = checkpointed(_with_expiry_check(partials_df, recent))
    first_check = greatest("enters", "first")
    last_check = col("last")
    per_check_df = explode_range(
        partials_df.filter(first_check <= last_check), "check", first_check, last_check
    )

    boundaries_df = _find_boundary_periods(
        per_check_df.filter(col("total") > recent), recent
    )
    boundaries_df = broadcast_if_small(checkpointed(boundaries_df))
    full_periods_df = per_check_df.join(
        boundaries_df, [*_MEASURE_KEYS, "check"], "left"
    ).filter("boundary IS NULL OR period > boundary")
    boundary_docs_df = documents_df.withColumnRenamed("period", "boundary").join(
        boundaries_df, [*_MEASURE_KEYS, "boundary"]
    )
    visible_df = boundary_docs_df.filter("enters <= check")
    remainder_df = top_n_per_group(
        visible_df, [*_MEASURE_KEYS, "check"], newest_first_order(), recent
    ).filter("rank <= room")
    combined_df = full_periods_df.unionByName(remainder_df, allowMissingColumns=True)
    return combined_df.groupBy(*_MEASURE_KEYS, "check", BIN).agg(*sum_exprs)


def _with_expiry_check(partials_df: DataFrame, recent: int) -> DataFrame:
    """Add each measure's ``total`` and cap ``last`` at the check before the period expires.

    A period is guaranteed to have expired once the next ``recent`` documents are all visible.
    """
    periods_df = partials_df.groupBy(*_MEASURE_KEYS, "period").agg(
        F.sum("sample_count").alias("size"), F.max("enters").alias("complete")
    )
    measure_window = Window.partitionBy(*_MEASURE_KEYS)
    offset_window = measure_window.orderBy("before")
    periods_df = periods_df.withColumns(
        {
            "before": F.sum("size").over(measure_window.orderBy("period"))
            - col("size"),
            "total": F.sum("size").over(measure_window),
        }
    )
    all_visible_check = F.max("complete").over(
        offset_window.rangeBetween(0, recent - 1)
    )
    limit_reached_check = when(
        col("total") - col("before") >= recent, all_visible_check
    )
    expiry_df = periods_df.withColumn("filled", limit_reached_check).select(
        *_MEASURE_KEYS,
        "period",
        "total",
        lead("filled").over(offset_window).alias("out"),
    )
    last_check = least("last", col("out") - 1)
    return partials_df.join(expiry_df, [*_MEASURE_KEYS, "period"]).withColumn(
        "last", last_check
    )


def _find_boundary_periods(per_check_df: DataFrame, recent: int) -> DataFrame:
    """Find the period in which each check reaches the ``recent`` limit, counting from the newest.

    ``room`` is the number of documents to take from that period.
    """
    newest_first_window = Window.partitionBy(*_MEASURE_KEYS, "check").orderBy(
        desc("boundary")
    )
    return (
        per_check_df.groupBy(*_MEASURE_KEYS, "check", col("period").alias("boundary"))
        .agg(F.sum("sample_count").alias("size"))
        .withColumn(
            "room", recent - F.sum("size").over(newest_first_window) + col("size")
        )
        .filter("room BETWEEN 1 AND size")
        .drop("size")
    )
