"""Exact quantiles for groups of any size, without sorting the rows.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory, so group sizes
are counted first. For oversized groups, mergeable sketches iteratively narrow the bounds around
each quantile until few values remain inside them. Every value outside is then clamped to a bound.
This preserves the ordering, and therefore the quantiles, while leaving few distinct values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from costloom.functions.numeric import any_of, sample_std
from costloom.operators.joins import join_group_summary, broadcast_if_small
from costloom.session import checkpointed

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maximum number of values per group that a task has to hold in memory.
GROUP_VALUE_LIMIT = 250_000

_GRID_STEPS = 2000
_SKETCH_ACCURACY = 4 * _GRID_STEPS
# With many more quantiles, the bounds would cover the whole grid and never converge.
_MAX_QUANTILES = 101
_LOWS = "_lows"
_HIGHS = "_highs"
_UNSETTLED = "_unsettled"
_COARSE = "_coarse"


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``groupBy(*keys).agg(*aggregates)`` plus the named ``quantiles`` of ``value``.

    Quantiles use linear interpolation, ignore nulls, and are null for a group with no values.
    ``df`` may be evaluated several times, so it must be deterministic. Values must be finite.
    """
    if len(quantiles) > _MAX_QUANTILES:
        raise ValueError(f"At most {_MAX_QUANTILES} quantiles can be found at once")
    shares = list(quantiles.values())
    percentiles = percentile(_COARSE, shares)
    return (
        _with_quantized_values(df, keys, col(value), shares)
        .groupBy(*keys)
        .agg(
            *aggregates,
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _with_quantized_values(
    df: DataFrame, keys: Sequence[str], value: Column, shares: Sequence[float]
) -> DataFrame:
    """Add a column with the same quantiles as ``value`` but few distinct values per group."""
    is_large = col(_UNSETTLED) > GROUP_VALUE_LIMIT
    large_groups = checkpointed(
        df.groupBy(*keys).agg(count("*").alias(_UNSETTLED)).filter(is_large)
    )
    if large_groups.isEmpty():
        return df.withColumn(_COARSE, value)

    initial_bounds = {
        _LOWS: lit([-math.inf] * len(shares)),
        _HIGHS: lit([math.inf] * len(shares)),
    }
    bounds = large_groups.withColumns(initial_bounds)
    while not bounds.filter(is_large).isEmpty():
        bounded_df = join_group_summary(df, broadcast_if_small(bounds), keys)
        bounds = checkpointed(_refine_quantile_bounds(bounded_df, keys, value, shares))

    clamped = [
        when(value >= low, least(value, high))
        for low, high in _get_quantile_bounds(shares)
    ]
    quantized = when(value.isNull() | col(_LOWS).isNull(), value).otherwise(
        greatest(array_min(_LOWS), *clamped)
    )
    return join_group_summary(df, broadcast_if_small(bounds), keys, "left").withColumn(
        _COARSE, quantized
    )


def _get_quantile_bounds(shares: Sequence[float]) -> list[tuple[Column, Column]]:
    return [(col(_LOWS)[i], col(_HIGHS)[i]) for i in range(len(shares))]


def _refine_quantile_bounds(
    bounded_df: DataFrame, keys: Sequence[str], value: Column, shares: Sequence[float]
) -> DataFrame:
    """Narrow each quantile's bounds using an approximate percentile grid of the in-bounds values."""
    bounds = _get_quantile_bounds(shares)
    is_inside = col("_is_inside")
    grid = expr(
        f"array({', '.join(f'{n / _GRID_STEPS}D' for n in range(_GRID_STEPS + 1))})"
    )
    rank_offsets = [count_if(~is_inside & (value <= low)) for low, _ in bounds]
    sketches = (
        bounded_df.withColumn(
            "_is_inside", any_of((value > a) & (value < b) for a, b in bounds)
        )
        .groupBy(*keys)
        .agg(
            first(_LOWS).alias(_LOWS),
            first(_HIGHS).alias(_HIGHS),
            count(value).alias("_all"),
            count_if(is_inside).alias("_inside"),
            array(*rank_offsets).alias("_passed_over"),
            percentile_approx(when(is_inside, value), grid, _SKETCH_ACCURACY).alias(
                "_grid"
            ),
        )
    )

    def to_grid_index(rank: Column) -> Column:
        step = try_divide(rank * _GRID_STEPS, col("_inside"))
        return floor(least(greatest(step, lit(0)), lit(_GRID_STEPS))).cast("int")

    # Pad each side by two ranks and one grid step to allow for interpolation and sketch error.
    lows, highs = [], []
    for i, (share, (low, high)) in enumerate(zip(shares, bounds)):
        rank = (col("_all") - 1) * float(share) - col("_passed_over")[i]
        new_low = coalesce(get("_grid", to_grid_index(rank - 2) - 1), low)
        new_high = coalesce(get("_grid", to_grid_index(rank + 2) + 2), high)
        lows.append(least(greatest(new_low, low), high))
        highs.append(least(greatest(new_high, low), high))
    # Each interval spans at most four ranks and four grid steps, plus one more for sketch error.
    max_inside_count = len(shares) * (5 * col("_inside") / _GRID_STEPS + 6)
    return sketches.select(
        *keys,
        array(*lows).alias(_LOWS),
        array(*highs).alias(_HIGHS),
        max_inside_count.alias(_UNSETTLED),
    )


def describe(
    df: DataFrame, keys: Sequence[str], value: str, **extra_aggs: Column
) -> DataFrame:
    """Return each group's count, ``extra_aggs``, mean, standard deviation, min, quartiles and max."""
    summary = aggregate_with_quantiles(
        df,
        keys,
        value,
        QUARTILES,
        count(value).alias("value_count"),
        avg(value).alias("mean"),
        sample_std(value).alias("std"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
    )
    statistics = ("mean", "std", "minimum", *QUARTILES, "maximum")
    return summary.select(*keys, "value_count", *extra_aggs, *statistics)


def compute_distinct_deciles(
    df: DataFrame, keys: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Return each group's ``aggregates`` and a ``deciles`` array of the quantiles 0, 0.1, ..., 1.

    Deciles are rounded to nine decimal places and deduplicated, so that floating-point error in
    the interpolation can't put a value that lies exactly on a decile into the wrong bin.
    """
    quantiles = {f"_decile_{n}": n / 10 for n in range(11)}
    deciles = array_distinct(array(*[F.round(name, 9) for name in quantiles]))
    summary = aggregate_with_quantiles(df, keys, value, quantiles, *aggregates)
    return summary.withColumn("deciles", deciles).drop(*quantiles)
