"""Helpers for histograms with open-ended bins and the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    try_element_at,
)

BIN = "bin_index"
MIN_BIN_PROPORTION = 1e-6


def bin_index(value: Column, edges: Column | str) -> Column:
    """Return the bin index of ``value`` given ascending ``edges``. Lower edges are inclusive."""
    return size(F.filter(edges, lambda edge: edge <= value))


def count_bins(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute ``bin_count`` per key and non-empty bin, using each row's ``edges`` column."""
    grouped = df.groupBy(*keys, bin_index(value, "edges").alias(BIN))
    return grouped.agg(count("*").alias("bin_count"))


def collect_bin_counts(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, with its ``sample_count`` and a map of ``counts`` by bin."""
    return bins_df.groupBy(*keys).agg(
        F.sum("bin_count").alias("sample_count"),
        map_from_entries(collect_list(struct(BIN, "bin_count"))).alias("counts"),
    )


def get_bin_count(index: Column) -> Column:
    """Return a bin's count from a :func:`collect_bin_counts` row, or 0 if the bin is empty."""
    return coalesce(try_element_at("counts", index), lit(0))


def share_in_bin(index: Column) -> Column:
    """Return a bin's proportion of the samples in a :func:`collect_bin_counts` row."""
    return try_divide(get_bin_count(index), col("sample_count"))


def psi_term(observed: Column, expected: Column) -> Column:
    """Compute one bin's contribution to the PSI. Both proportions must be positive."""
    return (observed - expected) * log(observed / expected)


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles. The result is null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
