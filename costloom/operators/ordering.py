"""Skew-resistant ranking, running totals and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from costloom.operators.joins import join_group_summary
from costloom.session import checkpointed

RANK = "rank"
GROUP_SIZE = "group_size"

_WHOLE = "_whole"
_ORIGIN = "_origin"
_SLICE = "_slice"
_ROW = "_row"
_ONE = "_one"
_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    accumulate: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's rows by ``order_by`` without sending a whole group to a single task.

    Adds ``rank`` (1-based, without ties) and ``group_size``. Each non-null column ``x`` in
    ``accumulate`` adds ``running_x``, its cumulative sum including the current row, and
    ``group_x``, its group total. Each column ``x`` in ``carry`` adds ``previous_x``, its last
    non-null value before the current row. With no keys, the entire DataFrame is one group.

    Range partitioning distributes the data evenly, splitting large groups across partitions. Each
    partition is then processed independently, using one summary row for the preceding partitions.
    """
    if not keys:
        single_group_df = df.withColumn(_WHOLE, lit(0))
        return rank_within_groups(
            single_group_df, [_WHOLE], order_by, accumulate, carry
        ).drop(_WHOLE)

    sorted_df = _range_partition_and_sort(df, [*keys, *order_by]).withColumn(
        _ONE, lit(1)
    )
    local_keys = [_SLICE, *keys]
    # Only a partition's first and last groups can span partitions, so the broadcast offsets have
    # at most two rows per partition.
    sorted_df = join_group_summary(
        sorted_df,
        broadcast(_compute_partition_offsets(sorted_df, keys, accumulate, carry)),
        local_keys,
        "left",
    )

    local_window = Window.partitionBy(*local_keys).orderBy(_ROW)
    running_window = local_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_total(name: str) -> Column:
        return coalesce(f"_before_{name}", lit(0)) + F.sum(name).over(running_window)

    def group_total(name: str) -> Column:
        return coalesce(f"_group_{name}", F.sum(name).over(unbounded_window))

    new_cols = [running_total(_ONE).alias(RANK), group_total(_ONE).alias(GROUP_SIZE)]
    for name in accumulate:
        new_cols += [
            running_total(name).alias(f"running_{name}"),
            group_total(name).alias(f"group_{name}"),
        ]
    for name in carry:
        local_previous = last(name, ignorenulls=True).over(preceding_window)
        new_cols.append(
            coalesce(local_previous, f"_last_before_{name}").alias(f"previous_{name}")
        )
    return sorted_df.select(*df.columns, *new_cols)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort and checkpoint so that every consumer sees the same sampled partition boundaries.

    The input partition ID breaks ties, which lets a long run of equal rows span several partitions.
    """
    sorted_df = df.withColumn(_ORIGIN, spark_partition_id()).orderBy(*order_by, _ORIGIN)
    position_cols = {_SLICE: spark_partition_id(), _ROW: monotonically_increasing_id()}
    return checkpointed(sorted_df.drop(_ORIGIN).withColumns(position_cols))


def _compute_partition_offsets(
    sorted_df: DataFrame,
    keys: Sequence[str],
    accumulate: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Compute per-partition offsets, totals and carried values for groups that span partitions."""
    sum_cols = (_ONE, *accumulate)
    partial_aggs = sorted_df.groupBy(_SLICE, *keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols],
        *[
            max_by(name, when(col(name).isNotNull(), col(_ROW))).alias(f"_last_{name}")
            for name in carry
        ],
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_aggs.select(
        _SLICE,
        *keys,
        count("*").over(unbounded_window).alias("_pieces"),
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[
            F.sum(name).over(unbounded_window).alias(f"_group_{name}")
            for name in sum_cols
        ],
        *[
            last(f"_last_{name}", ignorenulls=True)
            .over(preceding_window)
            .alias(f"_last_before_{name}")
            for name in carry
        ],
    ).filter(col("_pieces") > 1)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = RANK,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank.

    Spark's window group limit keeps only the first ``n`` rows per group in each input task, which
    shrinks skewed groups before the shuffle. It applies only up to a configured threshold, so a
    larger ``n`` falls back to :func:`rank_within_groups`.
    """
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        top_df = rank_within_groups(df, keys, order_by).filter(col(RANK) <= n)
        return top_df.select(*df.columns, col(RANK).cast("int").alias(rank_col))
    if not keys:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def top_and_bottom_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tiebreakers: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top and bottom ``n`` rows by ``value_col``, labeled by ``direction``."""
    exploded_df = df.withColumn("direction", explode(lit(["lowest", "highest"])))
    sort_key = when(col("direction") == "lowest", col(value_col)).otherwise(
        -col(value_col)
    )
    return top_n_per_group(
        exploded_df, [*keys, "direction"], [sort_key, *tiebreakers], n, rank_col
    )
