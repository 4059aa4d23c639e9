"""Fleet-level usage and cost time series at five-minute and hourly granularity.

Samples are aggregated per VM and then per fleet before any window function runs, so each window
partition has one row per time bucket regardless of how many VMs the fleet has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from costloom.functions.numeric import is_finite, min_max_scale
from costloom.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    bucket_number,
    floor_time,
)
from costloom.operators.timelines import fill_gaps, drop_boundary_buckets
from costloom.schemas import COST, HOURLY_METRICS, TIME
from costloom.telemetry.samples import (
    FLEET,
    READING_COLUMNS,
    SAMPLED_AT,
    SCORE_WEIGHTS,
    USAGE_COLUMNS,
    VM,
    clean_samples,
    resource_cost_index,
    usage_means,
)

BUCKET_SECONDS = 5 * SECONDS_PER_MINUTE


def aggregate_fleet_usage(samples: DataFrame, bucket: Column) -> DataFrame:
    """Aggregate usage per fleet and ``bucket`` as the mean of per-VM means.

    This weights VMs equally regardless of their sampling rate. Also counts the samples and the
    VMs with positive CPU usage. Supports both batch and streaming DataFrames.
    """
    is_active = coalesce(F.max("cpu_pct") > 0, lit(False))
    per_vm = (
        clean_samples(samples)
        .groupBy(bucket, FLEET, VM)
        .agg(
            *usage_means(),
            is_active.alias("is_active"),
            count("*").alias("sample_count"),
        )
    )
    return per_vm.groupBy(FLEET, per_vm.columns[0]).agg(
        *[avg(name).alias(name) for name in USAGE_COLUMNS],
        count_if("is_active").alias("active_vms"),
        F.sum("sample_count").alias("sample_count"),
    )


def _scale_within_fleet(name: str, zero_range_value: float | None) -> Column:
    window = Window.partitionBy(FLEET)
    return min_max_scale(
        col(name), F.min(name).over(window), F.max(name).over(window), zero_range_value
    )


def build_five_minute_series(samples: DataFrame) -> DataFrame:
    """Build five-minute fleet usage with per-fleet min-max scores and their weighted cost index."""
    usage = aggregate_fleet_usage(
        samples, floor_time(SAMPLED_AT, BUCKET_SECONDS).alias(TIME)
    )
    scores = {
        score: _scale_within_fleet(name, 0.0)
        for score, name in zip(SCORE_WEIGHTS, USAGE_COLUMNS)
    }
    return (
        usage.drop("sample_count")
        .withColumns(scores)
        .withColumn("resource_cost_index", resource_cost_index())
    )


def summarise_coverage(five_minute_series: DataFrame) -> DataFrame:
    """Summarise each fleet's gaps and unscored buckets, which hourly averaging would hide."""
    bucket_id = bucket_number(TIME, BUCKET_SECONDS)
    cost_index = col("resource_cost_index")
    missing_buckets = (
        bucket_id - lag(bucket_id).over(Window.partitionBy(FLEET).orderBy(TIME)) - 1
    )
    return (
        five_minute_series.withColumn("silent", coalesce(missing_buckets, lit(0)))
        .groupBy(FLEET)
        .agg(
            F.min(TIME).alias("first_bucket"),
            F.max(TIME).alias("last_bucket"),
            count("*").alias("bucket_count"),
            F.sum("silent").alias("silent_buckets"),
            (F.max("silent") * (BUCKET_SECONDS // SECONDS_PER_MINUTE)).alias(
                "longest_silence_minutes"
            ),
            count_if(cost_index.isNull()).alias("unscored_buckets"),
            F.min(cost_index).alias("min_index"),
            F.max(cost_index).alias("max_index"),
        )
    )


def build_hourly_series(five_minute_series: DataFrame) -> DataFrame:
    """Rescale the cost index to 0-100 per fleet and downsample the series to hourly means.

    Missing hours get rows with null metrics so that validation detects them. Nothing is imputed.
    """
    hourly = (
        five_minute_series.withColumn(
            COST, 100 * _scale_within_fleet("resource_cost_index", None)
        )
        .groupBy(FLEET, floor_time(TIME, SECONDS_PER_HOUR).alias(TIME))
        .agg(*[avg(name).alias(name) for name in HOURLY_METRICS])
    )
    return fill_gaps(hourly, [FLEET], TIME, SECONDS_PER_HOUR, spread=False)


def trim_edge_hours(hourly: DataFrame) -> DataFrame:
    """Drop each fleet's first and last hour, which are only partially observed."""
    return drop_boundary_buckets(hourly, [FLEET], TIME)


def approximate_decile_edges(
    samples: DataFrame, minimum_samples: int = 30, accuracy: int = 2000
) -> DataFrame:
    """Approximate the nine decile edges of each fleet's raw readings (rank error 1 / accuracy)."""
    deciles = [n / 10 for n in range(1, 10)]

    def aggregate_deciles(metric: str) -> Column:
        value = when(is_finite(metric), col(metric))
        edges = percentile_approx(value, deciles, accuracy)
        return struct(count(value).alias("sample_count"), edges.alias("edges")).alias(
            metric
        )

    return (
        samples.groupBy(FLEET)
        .agg(*map(aggregate_deciles, READING_COLUMNS))
        .unpivot(FLEET, list(READING_COLUMNS), "metric", "sketch")
        .filter(col("sketch.sample_count") >= minimum_samples)
        .select("*", posexplode("sketch.edges").alias("index", "edge"))
        .withColumn("decile", col("index") + 1)
        .select(FLEET, "metric", "decile", "sketch.sample_count", "edge")
    )
