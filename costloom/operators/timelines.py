"""Operators for grouped time series: intervals, gap filling and boundary trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from costloom.functions.times import (
    MICROS_PER_SECOND,
    bucket_number,
    bucket_start,
    floor_divide,
)
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.operators.projection import explode_rows

_FILL_STRIDE = 4096


def compute_consecutive_intervals(
    df: DataFrame, keys: Sequence[str], time_col: str, block_seconds: int
) -> DataFrame:
    """Compute the intervals between each group's consecutive timestamps as ``interval_micros``.

    Each row represents ``occurrences`` intervals of that length, and a length can appear in several
    rows. Duplicate timestamps produce zero-length intervals; null timestamps are ignored.

    Duplicates are counted before the shuffle, and consecutive timestamps are paired within blocks
    of ``block_seconds``. Only each block's first and last timestamps enter the per-group window.
    """
    epoch_micros = col("_at")
    timestamps = (
        df.filter(col(time_col).isNotNull())
        .select(*keys, unix_micros(time_col).alias("_at"))
        .withColumn(
            "_block", floor_divide(epoch_micros, block_seconds * MICROS_PER_SECOND)
        )
    )

    def interval_row(length: Column, occurrences: Column) -> dict[str, Column]:
        return {
            "interval_micros": length.cast("long"),
            "occurrences": occurrences.cast("long"),
        }

    within_blocks = (
        timestamps.groupBy(*keys, "_block", "_at")
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_before",
            lag(epoch_micros).over(
                Window.partitionBy(*keys, "_block").orderBy(epoch_micros)
            ),
        )
        .select(
            *keys,
            explode_rows(
                interval_row(epoch_micros - col("_before"), lit(1)),
                interval_row(lit(0), col("_copies") - 1),
            ),
        )
    )
    between_blocks = (
        timestamps.groupBy(*keys, "_block")
        .agg(F.min(epoch_micros).alias("_first"), F.max(epoch_micros).alias("_last"))
        .withColumn(
            "_before", lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
        )
        .select(
            *keys, explode_rows(interval_row(col("_first") - col("_before"), lit(1)))
        )
    )
    is_valid = col("interval_micros").isNotNull() & (col("occurrences") > 0)
    return within_blocks.unionByName(between_blocks).filter(is_valid)


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, spread: bool = True
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, stored in ``output_col``.

    The range is exploded in chunks, so an outlier timestamp centuries away can't create a huge
    array. ``spread`` first repartitions the chunks across all tasks. Disable it if the next step
    shuffles each group back into a single partition.
    """
    chunk_start = col("_stride")
    chunks = df.withColumn("_stride", explode(sequence(first, last, lit(_FILL_STRIDE))))
    range_values = explode(
        sequence(chunk_start, least(chunk_start + _FILL_STRIDE - 1, last))
    )
    if spread:
        chunks = repartition_for_parallelism(chunks)
    return chunks.withColumn(output_col, range_values).drop("_stride")


def fill_gaps(
    buckets: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_seconds: int,
    spread: bool = True,
) -> DataFrame:
    """Add a row of nulls for every missing bucket between a group's first and last bucket.

    ``buckets`` must already be aggregated to one row per group and bucket, so the window size is
    bounded by the number of buckets in the time range, regardless of the raw data volume.
    """
    source_bucket = col("_own")
    output_bucket = col("_step")
    next_bucket = lead(source_bucket).over(
        Window.partitionBy(*keys).orderBy(source_bucket)
    )
    spans = buckets.withColumn(
        "_own", bucket_number(time_col, bucket_seconds)
    ).withColumn("_until", coalesce(next_bucket - 1, source_bucket))
    value_cols = [name for name in buckets.columns if name not in (*keys, time_col)]
    return explode_range(spans, "_step", source_bucket, col("_until"), spread).select(
        *keys,
        bucket_start(output_bucket, bucket_seconds).alias(time_col),
        *[
            when(output_bucket == source_bucket, col(name)).alias(name)
            for name in value_cols
        ],
    )


def drop_boundary_buckets(
    buckets: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Drop each group's first and last bucket, which are usually incomplete."""
    window = Window.partitionBy(*keys)
    is_interior = (col(time_col) > F.min(time_col).over(window)) & (
        col(time_col) < F.max(time_col).over(window)
    )
    return buckets.withColumn("_inside", is_interior).filter("_inside").drop("_inside")
