"""Features for the next-hour forecast. To avoid leakage, none uses data from later hours."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    dayofmonth,
    desc,
    lead,
    sin,
    stddev_samp,
    unix_micros,
)

from costloom.forecasting.series import (
    POSITION,
    is_interior_hour,
    get_valid_series_rows,
)
from costloom.forecasting.validation import has_valid_metrics
from costloom.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from costloom.operators.ordering import RANK, top_n_per_group
from costloom.schemas import COST, HOURLY_METRICS, SERIES, TARGET, TIME

CALENDAR_FEATURES = (
    "hour",
    "day_of_week",
    "day_of_month",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
)
# Maps each hour-over-hour change feature to its source metric.
CHANGE_FEATURES = {
    "cpu_change": "cpu_mean",
    "memory_change": "memory_mean_gb",
    "disk_change": "disk_activity_kbps",
    "network_change": "network_activity_kbps",
    "active_vms_change": "active_vms",
    "resource_cost_change": "resource_cost_index",
}
# The 22 model inputs. Order matters: deployed coefficients refer to them by position.
FEATURES = (*HOURLY_METRICS, *CALENDAR_FEATURES, *CHANGE_FEATURES, "cost_lag_1")

COST_LAGS = (1, 2, 3, 6, 12, 24)
HISTORY_FEATURES = (
    *[f"cost_lag_{lag}" for lag in COST_LAGS],
    "cost_roll_mean_3",
    "cost_roll_mean_6",
    "cost_roll_std_6",
)


def _derived_features(lag_fn: Callable[[str], Column]) -> dict[str, Column]:
    """Build the 15 derived features. Training and serving differ only in their ``lag_fn``."""
    hour, weekday = F.hour(TIME), F.weekday(TIME)
    day_angle = math.tau * hour / 24
    week_angle = math.tau * weekday / 7
    return {
        "hour": hour,
        "day_of_week": weekday,
        "day_of_month": dayofmonth(TIME),
        "is_weekend": (weekday >= 5).cast("int"),
        "hour_sin": sin(day_angle),
        "hour_cos": cos(day_angle),
        "dow_sin": sin(week_angle),
        "dow_cos": cos(week_angle),
        **{
            name: col(metric) - lag_fn(metric)
            for name, metric in CHANGE_FEATURES.items()
        },
        "cost_lag_1": lag_fn(COST),
    }


def _history_features(window: WindowSpec) -> dict[str, Column]:
    window_3h = window.rowsBetween(-3, -1)
    window_6h = window.rowsBetween(-6, -1)
    return {
        **{f"cost_lag_{lag}": F.lag(COST, lag).over(window) for lag in COST_LAGS},
        "cost_roll_mean_3": avg(COST).over(window_3h),
        "cost_roll_mean_6": avg(COST).over(window_6h),
        "cost_roll_std_6": stddev_samp(COST).over(window_6h),
    }


def build_modelling_rows(
    hourly: DataFrame, with_history: bool = False, spans: DataFrame | None = None
) -> DataFrame:
    """Build ``FEATURES`` and the target for each valid series, excluding its first and last hour.

    ``with_history`` adds ``HISTORY_FEATURES``, which are complete where
    :func:`has_full_history` is true.
    """

    def add_features_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        feature_exprs = _derived_features(lambda metric: F.lag(metric).over(window))
        if with_history:
            feature_exprs.update(_history_features(window))
        return df.withColumns({**feature_exprs, TARGET: lead(COST).over(window)})

    lookback = max(COST_LAGS) if with_history else 1
    features_df = get_valid_series_rows(
        hourly, add_features_and_target, lookback, ahead=1, spans=spans
    )
    return features_df.filter(is_interior_hour())


def has_full_history() -> Column:
    """Return whether a modelling row has enough preceding hours for the longest lag."""
    return col(POSITION) >= max(COST_LAGS)


def build_history_table(hourly: DataFrame) -> DataFrame:
    """Build a table of the cost, its lags, its trailing rolling statistics and the target."""
    return (
        build_modelling_rows(hourly, with_history=True)
        .filter(has_full_history())
        .select(SERIES, TIME, COST, *HISTORY_FEATURES, TARGET)
    )


def build_latest_features(hourly: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for the latest hour of each series whose last two rows are valid.

    Those rows must be one hour apart, with valid metrics and unique timestamps. The third-latest
    row is read only to detect a duplicate timestamp. Violations in older rows are ignored.
    """
    newest_first_window = Window.partitionBy(SERIES).orderBy(RANK)

    def previous_value(column: Column | str, offset: int = 1) -> Column:
        return lead(column, offset).over(newest_first_window)

    time_micros = unix_micros(TIME)
    metrics_valid = has_valid_metrics()
    is_servable = (
        (
            time_micros - previous_value(time_micros)
            == SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        & ~previous_value(time_micros).eqNullSafe(previous_value(time_micros, 2))
        & metrics_valid
        & previous_value(metrics_valid)
    )
    return (
        top_n_per_group(hourly.dropna(subset=TIME), [SERIES], [desc(TIME)], 3)
        .withColumns({**_derived_features(previous_value), "is_servable": is_servable})
        .filter((col(RANK) == 1) & col("is_servable"))
        .select(SERIES, TIME, *FEATURES)
    )
