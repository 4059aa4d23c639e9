"""Table profiling: null counts, cardinality, value counts, histograms and fingerprints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    try_divide,
    when,
    xxhash64,
)

from costloom.functions.numeric import percentage
from costloom.operators.ordering import RANK, rank_within_groups, top_n_per_group
from costloom.operators.projection import explode_rows
from costloom.session import checkpointed


def count_missing_values(df: DataFrame) -> DataFrame:
    """Return one row per column that contains nulls, ranked by null count, in a single scan."""
    missing_count = col("missing_count")
    row_count = col("_rows")
    counts = (
        df.agg(
            count("*").alias("_rows"),
            *[count_if(col(name).isNull()).alias(name) for name in df.columns],
        )
        .unpivot("_rows", df.columns, "column_name", "missing_count")
        .filter(missing_count > 0)
        .select(
            "column_name",
            missing_count,
            percentage(missing_count, row_count).alias("missing_pct"),
            (missing_count == row_count).alias("is_empty"),
        )
    )
    return top_n_per_group(
        counts,
        [],
        [missing_count.desc(), "column_name"],
        len(df.columns),
        "missing_rank",
    )


def _count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("record_count"))
    )


def compute_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count and null count for each of the given columns."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        matches_column = col("column_name") == name
        is_null = col("column_value").isNull()
        null_count = F.sum(when(matches_column & is_null, col("record_count")))
        return {
            "column_name": lit(name),
            "unique_values": count_if(matches_column & ~is_null),
            "missing_values": coalesce(null_count, lit(0)),
        }

    return _count_frequencies(df, columns).select(
        explode_rows(*map(build_count_exprs, columns))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency and frequency rank of each value in the columns, including null."""
    order_by = [desc("record_count"), asc_nulls_last("column_value")]
    counts = _count_frequencies(df, columns)
    return rank_within_groups(counts, ["column_name"], order_by).select(
        *counts.columns, col(RANK).cast("int").alias("count_rank")
    )


def compute_histograms(
    df: DataFrame, expressions: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram for each named expression, including empty bins.

    Bins include their lower edge; the last bin also includes its upper edge. If all values are
    equal, the histogram covers a range of width 1 centred on that value.
    """
    values = df.select(
        explode_rows(
            *[
                {"scale_name": lit(name), "value": value}
                for name, value in expressions.items()
            ]
        )
    ).filter(col("value").isNotNull())
    value, low, high, bin_index = map(col, ("value", "low", "high", "bin_index"))
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges = checkpointed(
        values.groupBy("scale_name").agg(
            (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
        )
    )

    def bin_edge(index: Column) -> Column:
        return when(index == num_bins, high).otherwise(
            low + index * ((high - low) / num_bins)
        )

    # Floating-point division can be off by one bin for a value on an edge, so correct the
    # estimate against the reported edges.
    estimate = floor(try_divide(value - low, high - low) * num_bins)
    corrected = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    counts = (
        values.join(broadcast(ranges), "scale_name")
        .groupBy(
            "scale_name",
            least(corrected, lit(num_bins - 1)).cast("int").alias("bin_index"),
        )
        .agg(count("*").alias("record_count"))
    )
    return (
        ranges.withColumn("bin_index", explode(sequence(lit(0), lit(num_bins - 1))))
        .join(counts, ["scale_name", "bin_index"], "left")
        .select(
            "scale_name",
            bin_index,
            bin_edge(bin_index).alias("lower_edge"),
            bin_edge(bin_index + 1).alias("upper_edge"),
            coalesce("record_count", lit(0)).alias("record_count"),
        )
    )


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit row hash as two columns, to compare wide rows without shuffling them."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    hash_inputs = [*columns, *map(isnull, columns)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"_digest_{seed}") for seed in (1, 2)
    ]


def unordered_fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate expression for an order-independent fingerprint of a group's rows.

    Row digests are summed as decimals, which avoids overflow and supports partial aggregation.
    """
    sums = [F.sum(digest.cast("decimal(28,0)")) for digest in row_digest(columns)]
    return sha2(concat_ws(":", count("*"), *sums), 256)
