"""Windows over valid hourly series, partitioned into blocks to avoid skew from long series."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence

from costloom.forecasting.validation import HOUR_COUNT, compute_series_spans
from costloom.functions.times import SECONDS_PER_HOUR, bucket_number, floor_divide
from costloom.schemas import HOURLY_METRICS, SERIES, TIME

POSITION = "position"
BLOCK_HOURS = 1024

_BLOCK = "_block"


def get_valid_series_rows(
    hourly: DataFrame,
    transform: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
    back: int = 0,
    ahead: int = 0,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of all valid series, with a zero-based ``position`` and the ``hour_count``.

    ``transform`` receives a per-series window ordered by time, and may add columns that read up to
    ``back`` preceding and ``ahead`` following rows. Pass the result of
    :func:`compute_series_spans` as ``spans``, if already available, to save a scan.

    The window is partitioned by series and block of hours. Rows near a block boundary are
    replicated into the adjacent block, and the copies are dropped afterwards. The validation result
    is joined on the same keys, so the join and the window share one shuffle, and invalid series
    are filtered out before the sort.
    """

    def explode_blocks(start_hour: Column, end_hour: Column) -> Column:
        block_bounds = floor_divide(start_hour, BLOCK_HOURS), floor_divide(
            end_hour, BLOCK_HOURS
        )
        return explode(sequence(*block_bounds))

    first_hour = col("first_hour")
    hour = col("_hour")
    valid_blocks = (
        (compute_series_spans(hourly) if spans is None else spans)
        .filter("is_valid")
        .select(SERIES, first_hour, HOUR_COUNT)
        .withColumn(
            _BLOCK, explode_blocks(first_hour, first_hour + col(HOUR_COUNT) - 1)
        )
    )
    df = (
        hourly.select(
            SERIES,
            TIME,
            *HOURLY_METRICS,
            bucket_number(TIME, SECONDS_PER_HOUR).alias("_hour"),
        )
        .withColumn(_BLOCK, explode_blocks(hour - ahead, hour + back))
        .join(valid_blocks, [SERIES, _BLOCK])
        .withColumn(POSITION, hour - first_hour)
    )
    if transform is not None:
        df = transform(df, Window.partitionBy(SERIES, _BLOCK).orderBy(hour))
    is_original_row = col(_BLOCK) == floor_divide(hour, BLOCK_HOURS)
    return df.filter(is_original_row).drop(_BLOCK, "_hour", "first_hour")


def is_interior_hour() -> Column:
    """Return whether a row of :func:`get_valid_series_rows` has a previous and a next hour."""
    return col(POSITION).between(1, col(HOUR_COUNT) - 2)
