"""Data quality checks for problems that would silently corrupt a series' lags and targets."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    isnan,
    lit,
    pmod,
    shiftright,
    unix_micros,
    when,
)

from costloom.errors import require_columns
from costloom.functions.numeric import sum_columns, all_of, is_quantity, total
from costloom.functions.text import read_time
from costloom.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, bucket_number
from costloom.operators.joins import broadcast_if_small
from costloom.operators.projection import explode_rows
from costloom.operators.timelines import compute_consecutive_intervals
from costloom.schemas import HOURLY_METRICS, SERIES, TIME
from costloom.session import checkpointed
from costloom.sources.csv_files import read_text_columns

HOUR_COUNT = "hour_count"
MINIMUM_ROWS = 3
VIOLATION_COUNT_COLUMNS = (
    "invalid_timestamps",
    "missing_cells",
    "infinite_cells",
    "negative_cells",
    "duplicate_timestamps",
)

_DATASET_LABEL = "The hourly series"


def read_hourly(spark: SparkSession, path: str, key: str | None = SERIES) -> DataFrame:
    """Read hourly series from CSV files, raising an error that lists any missing required columns.

    ``key`` names the series ID column; without it, all rows are assigned to series 0.
    Unparseable values become null and infinite values are kept, so validation can report them.
    """
    columns = [*([key] if key else []), TIME, *HOURLY_METRICS]
    parsed_df = read_text_columns(spark, path, columns, _DATASET_LABEL).select(
        (col(key) if key else lit(0)).cast("long").alias(SERIES),
        read_time(TIME).alias(TIME),
        *[col(name).try_cast("double").alias(name) for name in HOURLY_METRICS],
    )
    # Every job scans the data twice (validation, then processing), so checkpoint to parse it once.
    return checkpointed(parsed_df)


def has_valid_metrics() -> Column:
    """Return whether all seven metrics of a row are finite and non-negative."""
    return all_of(is_quantity(name) for name in HOURLY_METRICS)


def compute_hourly_intervals(hourly: DataFrame) -> DataFrame:
    """Compute the intervals between consecutive rows of each series."""
    return compute_consecutive_intervals(
        hourly, [SERIES], TIME, block_seconds=7 * 24 * SECONDS_PER_HOUR
    )


def compute_series_spans(hourly: DataFrame) -> DataFrame:
    """Compute each series' ``hour_count``, ``first_hour`` bucket number and ``is_valid`` flag.

    Also returns the ``VIOLATION_COUNT_COLUMNS`` and an ``is_hourly`` flag. This takes one scan and
    no sort: each timestamp sets a bit in a 64-hour bitmask. A series is hourly if the number of set
    bits equals the number of timestamps, the bits are contiguous, and all timestamps have the same
    offset within the hour.
    """
    require_columns(hourly.columns, (SERIES, TIME, *HOURLY_METRICS), _DATASET_LABEL)

    def count_cells(predicate: Callable[[Column], Column]) -> Column:
        return sum_columns(
            when(predicate(col(name)), 1).otherwise(0) for name in HOURLY_METRICS
        )

    invalid_cell_counts = {
        "missing_cells": count_cells(lambda value: value.isNull() | isnan(value)),
        "infinite_cells": count_cells(lambda value: F.abs(value) == math.inf),
        "negative_cells": count_cells(lambda value: value < 0),
    }
    hour = bucket_number(TIME, SECONDS_PER_HOUR)
    offset_in_hour = pmod(
        unix_micros(TIME), lit(SECONDS_PER_HOUR * MICROS_PER_SECOND)
    ).alias("phase")
    hour_bit = call_function(
        "shiftleft", lit(1).cast("long"), hour.bitwiseAND(63).cast("int")
    )
    bitmasks = hourly.groupBy(SERIES, offset_in_hour, shiftright(hour, 6)).agg(
        F.count("*").alias("rows"),
        F.count(TIME).alias("times"),
        bit_or(hour_bit).alias("mask"),
        F.min(hour).alias("first"),
        F.max(hour).alias("last"),
        *[F.sum(count).alias(name) for name, count in invalid_cell_counts.items()],
    )

    timestamp_count = F.sum("times")
    distinct_timestamp_count = total(bit_count("mask"))
    is_hourly = (timestamp_count == 0) | (
        (distinct_timestamp_count == timestamp_count)
        & (F.max("last") - F.min("first") + 1 == timestamp_count)
        & (F.min("phase") == F.max("phase"))
    )
    spans = bitmasks.groupBy(SERIES).agg(
        F.sum("rows").alias(HOUR_COUNT),
        F.min("first").alias("first_hour"),
        (F.sum("rows") - timestamp_count).alias("invalid_timestamps"),
        *[F.sum(name).alias(name) for name in invalid_cell_counts],
        (timestamp_count - distinct_timestamp_count).alias("duplicate_timestamps"),
        is_hourly.alias("is_hourly"),
    )
    return spans.withColumn("is_valid", all_of(_check_conditions().values()))


def _check_conditions() -> dict[str, Column]:
    """Map each check name to its pass condition on a row of :func:`compute_series_spans`."""
    return {
        "row_count": col(HOUR_COUNT) >= MINIMUM_ROWS,
        **{name: col(name) == 0 for name in VIOLATION_COUNT_COLUMNS},
        "non_hourly_intervals": col("is_hourly"),
    }


def build_validation_report(hourly: DataFrame) -> DataFrame:
    """Return one row per series and check, with the observed value, result and series validity."""
    spans = checkpointed(compute_series_spans(hourly))
    # Counting irregular intervals requires a sort, so limit it to the series flagged as non-hourly.
    non_hourly_series = broadcast_if_small(
        spans.filter(~col("is_hourly")).select(SERIES)
    )
    irregular_interval_counts = (
        compute_hourly_intervals(hourly.join(non_hourly_series, SERIES, "left_semi"))
        .filter(col("interval_micros") != SECONDS_PER_HOUR * MICROS_PER_SECOND)
        .groupBy(SERIES)
        .agg(F.sum("occurrences").alias("non_hourly_intervals"))
    )
    checks = [
        {
            "check_name": lit(name),
            "observed": coalesce(name, lit(0)),
            "result": when(passes, "PASS").otherwise("FAIL"),
        }
        for name, passes in _check_conditions().items()
    ]
    return (
        spans.withColumn("row_count", col(HOUR_COUNT))
        .join(irregular_interval_counts, SERIES, "left")
        .select(SERIES, explode_rows(*checks), col("is_valid").alias("series_valid"))
    )


def find_rejected_series(spans: DataFrame) -> DataFrame:
    """Return the invalid series from :func:`compute_series_spans`, with their failed checks."""
    failed_checks = array_compact(
        array(*[when(~passes, name) for name, passes in _check_conditions().items()])
    )
    return spans.filter(~col("is_valid")).select(
        SERIES, col(HOUR_COUNT).alias("row_count"), failed_checks.alias("failed_checks")
    )
