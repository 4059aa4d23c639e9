"""Telemetry jobs. Each writes its tables to an output directory and returns its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.schemas import TIME
from costloom.sources.store import StoredTable
from costloom.telemetry import archive, fleets, machines
from costloom.telemetry.samples import FLEET


def ingest_archive(spark: SparkSession, archive_dir: str, output_dir: str) -> DataFrame:
    """Read samples from a directory of per-VM files, listing invalid files in ``skipped_files``."""
    samples, skipped = archive.read_archive(spark, archive_dir)
    StoredTable(spark, f"{output_dir}/skipped_files").replace(skipped)
    return samples


def publish_five_minute_series(samples: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``five_minute_series`` in time order."""
    series = fleets.build_five_minute_series(samples).orderBy(TIME, FLEET)
    return StoredTable(
        samples.sparkSession, f"{output_dir}/five_minute_series"
    ).replace(series)


def publish_hourly_series(
    five_minute_series: DataFrame, output_dir: str, clean_format: str = "parquet"
) -> DataFrame:
    """Publish ``hourly_series`` and, without the edge hours, ``clean_hourly_series``."""
    spark = five_minute_series.sparkSession
    hourly_table = StoredTable(spark, f"{output_dir}/hourly_series")
    clean_table = StoredTable(
        spark, f"{output_dir}/clean_hourly_series", file_format=clean_format
    )
    hourly = hourly_table.replace(fleets.build_hourly_series(five_minute_series))
    return clean_table.replace(
        fleets.trim_edge_hours(hourly).sortWithinPartitions(FLEET, TIME)
    )


def publish_vm_features(summary: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``vm_features``: the VM summary together with the features derived from it."""
    table = StoredTable(summary.sparkSession, f"{output_dir}/vm_features")
    return table.replace(machines.vm_features(summary))


def archive_to_hourly_cost(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Run the full pipeline from per-VM files to the five-minute, hourly and clean hourly series.

    The clean series is written as CSV, the input format for training.
    """
    samples = ingest_archive(spark, archive_dir, output_dir)
    return publish_hourly_series(
        publish_five_minute_series(samples, output_dir), output_dir, "csv"
    )
