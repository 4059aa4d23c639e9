"""Exploratory analysis of hourly series, including those that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from costloom.forecasting.validation import compute_hourly_intervals
from costloom.functions.numeric import all_of, finite_or_null, is_finite
from costloom.functions.times import MICROS_PER_SECOND
from costloom.operators.ordering import top_and_bottom_n_per_group
from costloom.operators.quantiles import describe
from costloom.schemas import COST, HOURLY_METRICS, SERIES, TIME


def compute_metric_statistics(hourly: DataFrame) -> DataFrame:
    """Compute exact summary statistics of the finite values per series and metric."""
    unpivoted = hourly.unpivot(SERIES, list(HOURLY_METRICS), "metric", "value")
    return describe(
        unpivoted.withColumn("value", finite_or_null("value")),
        [SERIES, "metric"],
        "value",
        unusable_count=count_if(col("value").isNull()),
    )


def find_extreme_cost_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` lowest-cost and ``n`` highest-cost hours of each series."""
    context_cols = ("resource_cost_index", "active_vms")
    valid_df = hourly.dropna(subset=TIME).filter(
        all_of(map(is_finite, (COST, *context_cols)))
    )
    extremes = top_and_bottom_n_per_group(
        valid_df, [SERIES], COST, [TIME, *context_cols], n, "cost_rank"
    )
    return extremes.select(SERIES, "direction", "cost_rank", TIME, COST, *context_cols)


def count_series_intervals(hourly: DataFrame) -> DataFrame:
    """Count the occurrences of each interval between consecutive rows, per series."""
    return (
        compute_hourly_intervals(hourly)
        .groupBy(
            SERIES,
            (col("interval_micros") / MICROS_PER_SECOND).alias("interval_seconds"),
        )
        .agg(F.sum("occurrences").alias("interval_count"))
    )
