"""Monitoring backtests that use each series' test split as a proxy for production data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    lead,
    least,
    lit,
    map_from_entries,
    min_by,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from costloom.forecasting.baselines import persistence_error
from costloom.forecasting.series import POSITION, get_valid_series_rows
from costloom.forecasting.splits import (
    DEFAULT_SPLIT_RATIOS,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATION,
    SplitRatios,
    in_split,
)
from costloom.forecasting.validation import HOUR_COUNT
from costloom.functions.numeric import total
from costloom.monitoring.binning import BIN, MIN_BIN_PROPORTION, bin_index, psi_term
from costloom.monitoring.performance import DEGRADATION_FACTOR
from costloom.monitoring.profiles import PSI_THRESHOLDS
from costloom.operators.joins import join_group_summary
from costloom.operators.projection import explode_rows
from costloom.operators.quantiles import compute_distinct_deciles
from costloom.schemas import COST, HOURLY_METRICS, SERIES, TARGET, TIME


def build_holdout_set(
    hourly_df: DataFrame,
    window_hours: int = 24,
    sustained_hours: int = 6,
    ratios: SplitRatios = DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Return the validation and test rows, with the persistence forecast error on the test rows.

    ``rolling_mae`` and ``rolling_rmse`` cover the last ``window_hours`` test hours.
    ``sustained_mae`` is the minimum rolling MAE over the last ``sustained_hours`` test hours.
    """

    def add_error_columns(df: DataFrame, series_window: WindowSpec) -> DataFrame:
        error = col("absolute_error")
        rolling_window = series_window.rowsBetween(1 - window_hours, 0)
        sustained_window = series_window.rowsBetween(1 - sustained_hours, 0)
        is_full_window = (
            F.count("rolling_mae").over(sustained_window) == sustained_hours
        )
        return (
            df.filter(col(POSITION) > ratios.sizes()[TRAIN])
            .withColumns(
                {SPLIT: ratios.label(), TARGET: lead(COST).over(series_window)}
            )
            .withColumn(
                "absolute_error", when(in_split(TEST), F.abs(persistence_error()))
            )
            .withColumns(
                {
                    "rolling_mae": avg(error).over(rolling_window),
                    "rolling_rmse": sqrt(avg(error * error).over(rolling_window)),
                }
            )
            .withColumn(
                "sustained_mae",
                when(is_full_window, F.min("rolling_mae").over(sustained_window)),
            )
        )

    errors_df = get_valid_series_rows(
        hourly_df, add_error_columns, back=window_hours + sustained_hours - 2, ahead=1
    )
    return errors_df.filter(in_split(VALIDATION, TEST)).drop(HOUR_COUNT)


def get_rolling_errors(holdout_df: DataFrame) -> DataFrame:
    """Return the forecast, actual cost, absolute error and rolling errors for each test hour."""
    return holdout_df.filter(in_split(TEST)).select(
        SERIES,
        TIME,
        col(COST).alias("predicted_cost"),
        col(TARGET).alias("actual_cost"),
        "absolute_error",
        "rolling_mae",
        "rolling_rmse",
    )


def detect_degradation(
    holdout_df: DataFrame, factor: float = DEGRADATION_FACTOR
) -> DataFrame:
    """Report if and when each series' rolling MAE stayed above ``factor`` times its test MAE."""
    test_df = holdout_df.filter(in_split(TEST))
    mean_error = avg("absolute_error")
    thresholds = test_df.groupBy(SERIES).agg(
        mean_error.alias("reference_mae"), (factor * mean_error).alias("mae_threshold")
    )
    is_alert = col("sustained_mae") > col("mae_threshold")
    alert_time = when(is_alert, col(TIME))
    return (
        join_group_summary(test_df, thresholds, [SERIES])
        .groupBy(*thresholds.columns)
        .agg(
            count_if(col("rolling_mae") > col("mae_threshold")).alias("hours_above"),
            count_if(is_alert).alias("alert_hours"),
            (count_if(is_alert) > 0).alias("degraded"),
            F.min(alert_time).alias("first_alert_time"),
            min_by("rolling_mae", alert_time).alias("first_alert_mae"),
        )
    )


def compute_split_drift(holdout_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's PSI between the validation and test splits, ranked per series.

    Bins are the validation deciles. Unlike in production drift, they are bounded by the validation
    minimum and maximum. Out-of-range test values fall into no bin but still count towards the
    total, which lowers the bin proportions.
    """
    keys = [SERIES, "feature"]
    value = col("value")
    deciles = col("deciles")
    validation_df = holdout_df.filter(in_split(VALIDATION))
    feature_values = validation_df.unpivot(SERIES, list(features), "feature", "value")
    # Collect one row of bin edges per series so each hour is joined once, not once per feature.
    bin_edges = (
        compute_distinct_deciles(feature_values, keys, "value")
        .groupBy(SERIES)
        .agg(
            map_from_entries(collect_list(struct("feature", deciles))).alias("deciles")
        )
    )
    exploded_features = explode_rows(
        *[
            {"feature": lit(name), "value": col(name), "deciles": deciles[name]}
            for name in features
        ]
    )
    is_binned = (size(deciles) >= 3) & value.between(
        get(deciles, 0), element_at(deciles, -1)
    )
    bin_id = when(is_binned, least(bin_index(value, deciles), size(deciles) - 1))

    def bin_proportion(split: str) -> Column:
        count = col(split)
        total_count = F.sum(count).over(Window.partitionBy(*keys))
        return when(count == 0, MIN_BIN_PROPORTION).otherwise(count / total_count)

    rank_window = Window.partitionBy(SERIES).orderBy(
        F.round("psi", 9).desc(), "feature"
    )
    return (
        join_group_summary(holdout_df, bin_edges, [SERIES])
        .select(SERIES, SPLIT, exploded_features)
        .groupBy(*keys, bin_id.alias(BIN))
        .agg(*[count_if(in_split(split)).alias(split) for split in (VALIDATION, TEST)])
        .repartition(SERIES)
        .withColumn("term", psi_term(bin_proportion(TEST), bin_proportion(VALIDATION)))
        .groupBy(*keys)
        .agg(total("term", col(BIN).isNotNull()).alias("psi"))
        .withColumn("psi_rank", row_number().over(rank_window))
    )


def decide_retraining(
    holdout_df: DataFrame, psi_threshold: float = PSI_THRESHOLDS["significant"]
) -> DataFrame:
    """Recommend retraining for series with a drifted metric or sustained error degradation."""
    drifted_feature = when(col("psi") > psi_threshold, col("feature"))
    drift = (
        compute_split_drift(holdout_df, HOURLY_METRICS)
        .groupBy(SERIES)
        .agg(
            sort_array(collect_list(drifted_feature)).alias("drifted_features"),
            F.count(drifted_feature).cast("int").alias("drifted_feature_count"),
            F.max("psi").alias("max_psi"),
        )
    )
    alerts = detect_degradation(holdout_df).select(
        SERIES, col("degraded").alias("performance_degraded")
    )
    needs_retraining = (col("drifted_feature_count") > 0) | col("performance_degraded")
    return drift.join(alerts, SERIES).withColumn("trigger_retraining", needs_retraining)
