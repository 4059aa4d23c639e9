"""Read the telemetry archive, a directory tree with one text file per VM.

Each file is named ``VM_ID.csv``. Its fleet comes from the enclosing ``fleet_id=N`` partition
directory and defaults to 0. Headers and column order vary per file, which Spark's CSV source
doesn't support, so the files are read as text and parsed with array functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    first,
    get,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    timestamp_seconds,
    transform,
    trim,
    when,
)

from costloom.functions.numeric import total
from costloom.functions.text import read_number
from costloom.operators.joins import join_group_summary
from costloom.operators.projection import union_all, with_columns_once
from costloom.operators.quantiles import describe
from costloom.schemas import SAMPLE_METRICS
from costloom.session import checkpointed, configure
from costloom.sources.folders import list_files, read_lines, read_whole_files

# Maps each sample column to its header name. Despite its name, the timestamp is in epoch seconds.
HEADER_NAMES = {
    "sampled_at": "Timestamp [ms]",
    "cpu_cores": "CPU cores",
    "cpu_capacity_mhz": "CPU capacity provisioned [MHZ]",
    "cpu_usage_mhz": "CPU usage [MHZ]",
    "cpu_pct": "CPU usage [%]",
    "memory_capacity_kb": "Memory capacity provisioned [KB]",
    "memory_kb": "Memory usage [KB]",
    "disk_read_kbps": "Disk read throughput [KB/s]",
    "disk_write_kbps": "Disk write throughput [KB/s]",
    "net_received_kbps": "Network received throughput [KB/s]",
    "net_transmitted_kbps": "Network transmitted throughput [KB/s]",
}
SEPARATOR = ";\t"

_FLEET_PARTITION_PATTERN = r"(?<![^/])fleet_id=(-?\d+)/"
_VM_FILE_PATTERN = r"(?<![^/])(\d{1,18})\.csv\z"
_BAD_NAME = "bad_name"
_MEGABYTE = 1024**2


class ParsedArchive(NamedTuple):
    """Typed ``samples`` from the valid files, and the ``skipped`` files with their skip reason."""

    samples: DataFrame
    skipped: DataFrame


def with_fleet_id(files: DataFrame) -> DataFrame:
    """Extract the ``fleet_id=N`` partition into a column and strip it from ``file_path``."""
    fleet_id = regexp_extract("file_path", _FLEET_PARTITION_PATTERN, 1).try_cast("long")
    return files.withColumns(
        {
            "fleet_id": coalesce(fleet_id, lit(0)),
            "file_path": regexp_replace("file_path", _FLEET_PARTITION_PATTERN, ""),
        }
    )


def read_archive(
    spark: SparkSession, archive_dir: str, large_bytes: int = 16 * _MEGABYTE
) -> ParsedArchive:
    """Recursively parse all files under ``archive_dir``.

    Files up to ``large_bytes`` are parsed whole, which avoids a shuffle. Larger files are read
    line by line so that they can be split across tasks. Files with invalid names could contain
    anything and are never opened.
    """
    listing = list_files(configure(spark), archive_dir)
    is_vm_file = col("file_path").rlike(_VM_FILE_PATTERN)
    results = [
        parse_files(
            with_fleet_id(
                read_whole_files(listing, archive_dir, _VM_FILE_PATTERN, large_bytes)
            )
        )
    ]
    if not listing.filter(is_vm_file & (col("size") > large_bytes)).isEmpty():
        results.append(
            parse_lines(
                with_fleet_id(
                    read_lines(spark, archive_dir, _VM_FILE_PATTERN, large_bytes)
                )
            )
        )
    samples, skipped = zip(*results)
    misnamed = with_fleet_id(listing.filter(~is_vm_file)).withColumn(
        "reason", lit(_BAD_NAME)
    )
    return ParsedArchive(
        union_all(samples), union_all([*skipped, _select_skipped_files(misnamed)])
    )


def parse_files(files: DataFrame) -> ParsedArchive:
    """Parse a DataFrame with one row per file: ``fleet_id``, ``file_path`` and ``content``."""
    lines = F.filter(split("content", r"\r?\n"), _is_non_blank)
    with_lines = with_columns_once(files, {"lines": lines})
    max_fields = array_max(transform("lines", _field_count))
    validated = _validate_files(
        with_lines.withColumns({"first_line": get("lines", 0), "widest": max_fields})
    )
    samples = _parse_samples(
        _select_readable_files(validated).withColumn("line", explode("lines"))
    )
    return ParsedArchive(samples, _select_skipped_files(validated))


def parse_lines(lines: DataFrame) -> ParsedArchive:
    """Parse a DataFrame with one row per line.

    Expects ``fleet_id``, ``file_path``, ``line`` and ``place`` (the line's position in its file).
    """
    file_keys = ["fleet_id", "file_path"]
    lines = lines.filter(_is_non_blank(col("line")))
    file_summaries = lines.groupBy(*file_keys).agg(
        min_by("line", "place").alias("first_line"),
        F.max(_field_count(col("line"))).alias("widest"),
    )
    validated = checkpointed(_validate_files(file_summaries))
    return ParsedArchive(
        _parse_samples(
            join_group_summary(lines, _select_readable_files(validated), file_keys)
        ),
        _select_skipped_files(validated),
    )


def _is_non_blank(line: Column) -> Column:
    return trim(line) != ""


def _field_count(line: Column) -> Column:
    """Count the fields in a line without splitting it."""
    without_separators = replace(line, lit(SEPARATOR), lit(""))
    return (octet_length(line) - octet_length(without_separators)) / len(SEPARATOR) + 1


def _validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``vm_id``, ``header`` and skip ``reason`` (null for valid files).

    Expects ``file_path``, ``first_line`` and ``widest`` (the maximum field count of any line).
    """
    with_metadata = with_columns_once(
        files,
        {
            "vm_id": regexp_extract("file_path", _VM_FILE_PATTERN, 1).try_cast("long"),
            "header": transform(
                split("first_line", SEPARATOR), lambda name: trim(name)
            ),
        },
    )
    missing_columns = array_except(lit(list(HEADER_NAMES.values())), "header")
    reason = (
        when(col("vm_id").isNull(), _BAD_NAME)
        .when(col("header").isNull(), "empty_file")
        .when(size(missing_columns) > 0, "missing_columns")
        .when(col("widest") > size("header"), "overlong_line")
    )
    return with_metadata.withColumn("reason", reason)


def _select_skipped_files(validated: DataFrame) -> DataFrame:
    return validated.dropna(subset="reason").select("fleet_id", "file_path", "reason")


def _select_readable_files(validated: DataFrame) -> DataFrame:
    """Filter to valid files and add the zero-based field index of each sample column."""
    field_indexes = {
        f"{column}_at": (array_position("header", name) - 1).cast("int")
        for column, name in HEADER_NAMES.items()
    }
    return with_columns_once(validated.filter(col("reason").isNull()), field_indexes)


def _parse_samples(lines: DataFrame) -> DataFrame:
    """Parse lines into typed samples, dropping headers and other lines with no valid timestamp."""

    def get_field(column: str) -> Column:
        return get("fields", col(f"{column}_at"))

    epoch_seconds = get_field("sampled_at")
    return (
        with_columns_once(lines, {"fields": split("line", SEPARATOR)})
        .filter(epoch_seconds.rlike(r"\A *\d{1,10} *\z"))
        .select(
            "fleet_id",
            "vm_id",
            timestamp_seconds(epoch_seconds.try_cast("long")).alias("sampled_at"),
            *[
                read_number(get_field(metric)).alias(metric)
                for metric in SAMPLE_METRICS
            ],
        )
    )


def summarise_csv_files(listing: DataFrame, largest: int = 10) -> DataFrame:
    """Return one row of count and size statistics for the ``.csv`` files in a listing.

    Expects ``file_path`` and ``size`` columns.
    """
    csv_files = listing.filter(col("file_path").endswith(".csv"))
    largest_files = (
        csv_files.orderBy(desc("size"), "file_path")
        .limit(largest)
        .agg(sort_array(collect_list(struct(-col("size"), "file_path")))["file_path"])
    )
    sizes_mb = csv_files.select(
        lit("csv").alias("kind"), (col("size") / _MEGABYTE).alias("mb")
    )
    size_stats = describe(sizes_mb, ["kind"], "mb", volume=F.sum("mb") / 1024)
    stat_columns = (
        "mean_mb",
        "std_mb",
        "min_mb",
        "p25_mb",
        "p50_mb",
        "p75_mb",
        "max_mb",
    )
    # A global aggregation over the single group returns a row even when there are no files.
    return (
        size_stats.agg(
            total("value_count"), total("volume"), *map(first, size_stats.columns[3:])
        )
        .toDF("file_count", "total_gb", *stat_columns)
        .withColumn("largest_files", largest_files.scalar())
    )
