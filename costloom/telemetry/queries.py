"""Predefined telemetry queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.session import make_scratch_path
from costloom.sources.tables import read_table
from costloom.telemetry import archive, fleets, jobs, machines
from costloom.telemetry.samples import FLEET, VM


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vm_samples")


def fleet_five_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each fleet's five-minute usage and cost index, written in time order."""
    output_dir = make_scratch_path(spark, "telemetry")
    return jobs.publish_five_minute_series(_read_samples(spark, data_dir), output_dir)


def fleet_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness and cost index range of each fleet's five-minute series."""
    return fleets.summarise_coverage(
        fleets.build_five_minute_series(_read_samples(spark, data_dir))
    )


def fleet_hourly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each fleet's hourly series with a 0-100 cost index, without edge hours."""
    five_minute_series = fleets.build_five_minute_series(_read_samples(spark, data_dir))
    return jobs.publish_hourly_series(
        five_minute_series, make_scratch_path(spark, "telemetry")
    )


def vm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VM's observation period, mean usage and peak CPU."""
    return machines.summarise_vms(_read_samples(spark, data_dir))


def vm_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each VM's workload features and fleet-relative cost index."""
    output_dir = make_scratch_path(spark, "telemetry")
    features = jobs.publish_vm_features(vm_summary(spark, data_dir), output_dir)
    return features.select(FLEET, VM, *machines.VM_FEATURES)


def vm_cost_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's VM cost index distribution and its number of near-idle VMs."""
    return machines.summarise_cost_index(
        machines.vm_features(vm_summary(spark, data_dir))
    )


def vm_sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's sampling interval histogram, which shows gaps, jitter and duplicates."""
    return machines.count_sampling_intervals(_read_samples(spark, data_dir))


def vm_hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly usage over each VM's observation period, including hours with no samples."""
    return machines.build_hourly_vm_usage(_read_samples(spark, data_dir))


def approx_fleet_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate deciles of each fleet's raw readings, as bin edges for drift profiles."""
    return fleets.approximate_decile_edges(_read_samples(spark, data_dir))


def telemetry_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived files that can't be parsed, each with its skip reason."""
    return archive.parse_files(read_table(spark, data_dir, "telemetry_files")).skipped
