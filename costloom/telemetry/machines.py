"""Per-VM usage summaries, fleet-relative features and sampling intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    unix_micros,
    when,
)

from costloom.functions.numeric import min_max_scale, sample_std
from costloom.functions.text import read_number, read_time
from costloom.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_divide,
    floor_time,
)
from costloom.operators.joins import join_group_summary
from costloom.operators.quantiles import aggregate_with_quantiles
from costloom.operators.timelines import compute_consecutive_intervals, fill_gaps
from costloom.schemas import TIME
from costloom.session import checkpointed
from costloom.sources.csv_files import read_text_columns
from costloom.telemetry.samples import (
    FLEET,
    KB_PER_GB,
    SAMPLED_AT,
    VM,
    clean_samples,
    resource_cost_index,
    usage_means,
)

NEAR_ZERO_INDEX = 0.001

# Maps each score to its source feature, which is min-max scaled within the fleet.
SCORED_FEATURES = {
    "cpu_score": "cpu_intensity",
    "memory_score": "memory_intensity",
    "disk_score": "disk_read_ratio",
    "network_score": "network_receive_ratio",
}
VM_FEATURES = (
    "observation_span_hours",
    "cpu_burst_gap",
    "cpu_intensity",
    "cpu_peak_intensity",
    "memory_intensity",
    "disk_activity_kbps",
    "network_activity_kbps",
    "io_activity_kbps",
    "disk_read_ratio",
    "network_receive_ratio",
    *SCORED_FEATURES,
    "resource_cost_index",
)
_SUMMARY_USAGE_COLUMNS = (
    "cpu_mean",
    "cpu_max",
    "memory_mean_gb",
    "disk_read_mean_kbps",
    "disk_write_mean_kbps",
    "network_received_mean_kbps",
    "network_transmitted_mean_kbps",
)


def summarise_vms(samples: DataFrame) -> DataFrame:
    """Return each VM's observation period, mean usage and peak CPU."""
    return (
        clean_samples(samples)
        .groupBy(FLEET, VM)
        .agg(
            count("*").alias("sample_count"),
            F.min(SAMPLED_AT).alias("start_time"),
            F.max(SAMPLED_AT).alias("end_time"),
            avg("cpu_pct").alias("cpu_mean"),
            F.max("cpu_pct").alias("cpu_max"),
            avg("memory_kb").alias("memory_mean_kb"),
            (avg("memory_kb") / KB_PER_GB).alias("memory_mean_gb"),
            avg("disk_read_kbps").alias("disk_read_mean_kbps"),
            avg("disk_write_kbps").alias("disk_write_mean_kbps"),
            avg("net_received_kbps").alias("network_received_mean_kbps"),
            avg("net_transmitted_kbps").alias("network_transmitted_mean_kbps"),
        )
    )


def read_vm_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read an external VM summary from CSV. ``fleet_id`` defaults to 0 if the column is missing."""
    parsers = {
        VM: lambda name: col(name).try_cast("long"),
        **dict.fromkeys(("start_time", "end_time"), read_time),
        **dict.fromkeys(_SUMMARY_USAGE_COLUMNS, read_number),
    }
    summary = read_text_columns(spark, path, list(parsers), "The VM summary")
    fleet_id = col(FLEET) if FLEET in summary.columns else lit(0)
    typed_columns = [parse(name).alias(name) for name, parse in parsers.items()]
    return summary.select(fleet_id.try_cast("long").alias(FLEET), *typed_columns)


def _workload_features() -> dict[str, Column]:
    disk_read = col("disk_read_mean_kbps")
    network_received = col("network_received_mean_kbps")
    disk_total = disk_read + col("disk_write_mean_kbps")
    network_total = network_received + col("network_transmitted_mean_kbps")
    span_micros = unix_micros("end_time") - unix_micros("start_time")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return when(denominator > 0, numerator / denominator).otherwise(0.0)

    return {
        "observation_span_hours": span_micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND),
        "cpu_burst_gap": col("cpu_max") - col("cpu_mean"),
        "cpu_intensity": col("cpu_mean") / 100,
        "cpu_peak_intensity": col("cpu_max") / 100,
        "memory_intensity": col("memory_mean_gb"),
        "disk_activity_kbps": disk_total,
        "network_activity_kbps": network_total,
        "io_activity_kbps": disk_total + network_total,
        "disk_read_ratio": safe_divide(disk_read, disk_total),
        "network_receive_ratio": safe_divide(network_received, network_total),
    }


def vm_features(summary: DataFrame) -> DataFrame:
    """Add ``VM_FEATURES`` to the VM summary, including a cost index relative to the fleet."""
    features = checkpointed(summary).withColumns(_workload_features())
    fleet_ranges = features.groupBy(FLEET).agg(
        *[F.min(name).alias(f"_low_{name}") for name in SCORED_FEATURES.values()],
        *[F.max(name).alias(f"_high_{name}") for name in SCORED_FEATURES.values()],
    )
    scores = [
        min_max_scale(col(name), col(f"_low_{name}"), col(f"_high_{name}"), 0.0).alias(
            score
        )
        for score, name in SCORED_FEATURES.items()
    ]
    return (
        join_group_summary(features, fleet_ranges, [FLEET])
        .select(*features.columns, *scores)
        .withColumn("resource_cost_index", resource_cost_index())
    )


def summarise_cost_index(features: DataFrame) -> DataFrame:
    """Summarise each fleet's VM cost index distribution and count VMs with a near-zero index."""
    index_column = "resource_cost_index"
    summary = aggregate_with_quantiles(
        features,
        [FLEET],
        index_column,
        {"median_index": 0.5},
        count("*").alias("vm_count"),
        count(index_column).alias("indexed_vms"),
        F.min(index_column).alias("min_index"),
        avg(index_column).alias("mean_index"),
        F.max(index_column).alias("max_index"),
        sample_std(index_column).alias("std_index"),
        count_if(col(index_column) < NEAR_ZERO_INDEX).alias("near_zero_vms"),
    )
    stat_columns = [f"{name}_index" for name in ("min", "mean", "median", "max", "std")]
    return summary.select(
        FLEET, "vm_count", "indexed_vms", *stat_columns, "near_zero_vms"
    )


def count_sampling_intervals(samples: DataFrame) -> DataFrame:
    """Build a per-fleet histogram of whole-second intervals between a VM's consecutive samples."""
    seconds = floor_divide(col("interval_micros"), MICROS_PER_SECOND).alias(
        "interval_seconds"
    )
    return (
        compute_consecutive_intervals(
            samples, [FLEET, VM], SAMPLED_AT, block_seconds=SECONDS_PER_HOUR
        )
        .groupBy(FLEET, seconds)
        .agg(
            F.sum("occurrences").alias("interval_count"),
            count_distinct(VM).alias("vm_count"),
        )
    )


def build_hourly_vm_usage(samples: DataFrame) -> DataFrame:
    """Build gap-filled hourly usage per VM. Missing hours get a zero count and null means."""
    hourly = (
        clean_samples(samples)
        .groupBy(FLEET, VM, floor_time(SAMPLED_AT, SECONDS_PER_HOUR).alias(TIME))
        .agg(count("*").alias("sample_count"), *usage_means())
    )
    return fill_gaps(hourly, [FLEET, VM], TIME, SECONDS_PER_HOUR).fillna(
        0, ["sample_count"]
    )
