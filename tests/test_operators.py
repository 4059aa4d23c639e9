"""Tests that compare the generic operators with plain Python on skewed data with one hot key."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    floor,
    log,
    when,
    xxhash64,
)

from costloom.operators import ordering, profiling, quantiles, timelines
from costloom.operators.joins import join_group_summary
from costloom.operators.quantiles import describe, aggregate_with_quantiles
from costloom.operators.sequential import scan_groups
from tests.support import (
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    settings,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["cold", None]
    notes = [None] * 150 + ["x", "y"]
    return [
        (rng.choice(keys), n, rng.randint(0, 40) / 4, rng.choice(notes))
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, id long, value double, note string")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_running_sums_and_forward_fill_span_partitions(frame, rows, keys):
    ranked_df = ordering.rank_within_groups(
        frame, keys, [desc("value"), "id"], ["value"], ["note"]
    )
    actual = collect_by_key(
        ranked_df,
        "id",
        "rank",
        "group_size",
        "running_value",
        "group_value",
        "previous_note",
    )
    for key in {row[: len(keys)] for row in rows}:
        group = sorted(
            (r for r in rows if r[: len(keys)] == key), key=lambda r: (-r[2], r[1])
        )
        running_sums = list(accumulate(row[2] for row in group))
        previous_note = None
        for rank, (row, running_sum) in enumerate(zip(group, running_sums), start=1):
            assert actual[row[1]] == (
                rank,
                len(group),
                running_sum,
                running_sums[-1],
                previous_note,
            )
            previous_note = row[3] or previous_note


def test_top_n_is_identical_above_and_below_window_group_limit_threshold(spark, frame):
    below_threshold_df = ordering.top_n_per_group(frame, ["key"], ["value", "id"], 70)
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        above_threshold_df = ordering.top_n_per_group(
            frame, ["key"], ["value", "id"], 70
        )
    assert above_threshold_df.dtypes == below_threshold_df.dtypes
    assert_same_rows(above_threshold_df, below_threshold_df)


def test_quantiles_are_exact_and_skip_nulls(spark):
    rng = random.Random(2)
    groups = {size: [rng.random() for _ in range(size)] for size in (1, 2, 4, 5, 502)}
    values = [
        (size, value) for size, group in groups.items() for value in [*group, None]
    ]
    df = spark.createDataFrame([*values, (0, None)], "size int, value double")
    actual = collect_by_key(
        describe(df, ["size"], "value"), "value_count", "p25", "p50", "p75"
    )
    assert actual.pop(0) == (None, None, None)
    for size, group in groups.items():
        assert actual[size] == pytest.approx(np.quantile(group, [0.25, 0.5, 0.75]))


DISTRIBUTIONS = {
    "random": "xxhash64(id) / 1e18",
    "rising": "id / 7",
    "falling": "-id",
    "few_values": "pmod(id * id, 11)",
    "half_copies": "if(id % 2 = 0, 0, abs(xxhash64(id) / 1e18))",
}


@pytest.mark.parametrize("value", DISTRIBUTIONS.values(), ids=DISTRIBUTIONS)
def test_quantiles_stay_exact_over_multiple_refinement_passes(
    spark, monkeypatch, value
):
    monkeypatch.setattr(quantiles, "GROUP_VALUE_LIMIT", 100)
    group_col = floor(log(1.6, col("id") + 1)).alias("size")
    df = spark.range(0, 400_000, 1, 13).select(
        group_col, expr(value).cast("double").alias("x")
    )
    probabilities = {f"q{n}": n / 20 for n in (0, 1, 2, 5, 6, 10, 14, 19, 20)}
    actual = collect_by_key(
        aggregate_with_quantiles(df, ["size"], "x", probabilities),
        "size",
        *probabilities,
    )
    for key, group in df.toPandas().groupby("size")["x"]:
        assert actual[key] == pytest.approx(
            np.quantile(group, list(probabilities.values())), rel=1e-12
        )


def test_quantiles_limit_distinct_values_per_task_for_large_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "GROUP_VALUE_LIMIT", 100)
    value_col = when(col("id") < 200_000, xxhash64("id") / 1e18).alias("x")
    df = spark.range(0, 201_000, 1, 5).select(
        value_col, value_col.isNull().alias("is_blank")
    )
    distinct_count = count_distinct("_coarse").alias("held")
    summary_df = aggregate_with_quantiles(
        df, ["is_blank"], "x", quantiles.QUARTILES, distinct_count
    )
    actual = collect_by_key(summary_df, "is_blank", "held", "p50")
    assert 6 <= actual[False][0] <= 100
    assert actual[True] == (0, None)


def test_join_group_summary_matches_null_keys(frame, rows):
    counts_df = join_group_summary(frame, frame.groupBy("key").count(), ["key"]).select(
        "key", "count"
    )
    assert collect_by_key(counts_df.distinct(), "key", "count") == Counter(
        row[0] for row in rows
    )


def test_intervals_span_blocks_and_count_duplicate_timestamps(spark):
    seconds = [-70, -1, 0, 0, 0, 59, 60, 61, 500, 500]
    df = spark.createDataFrame(
        [(1, time_at(seconds=second)) for second in seconds] + [(1, None)],
        "key int, time timestamp",
    )
    intervals_df = timelines.compute_consecutive_intervals(
        df, ["key"], "time", block_seconds=60
    )
    counts_df = intervals_df.groupBy("interval_micros").agg(
        F.sum("occurrences").alias("count")
    )
    expected = Counter(
        (later - earlier) * 10**6 for earlier, later in pairwise(seconds)
    )
    assert collect_by_key(counts_df, "interval_micros", "count") == expected


def test_gaps_of_any_length_are_filled_with_nulls(spark):
    df = spark.createDataFrame(
        [(1, time_at(0), 5), (1, time_at(9000), 6)], "key int, t timestamp, x int"
    )
    filled_df = timelines.fill_gaps(df, ["key"], "t", 3600)
    assert collect_by_key(filled_df, "t", "x") == {
        time_at(n): {0: 5, 9000: 6}.get(n) for n in range(9001)
    }


def test_scan_groups_passes_complete_sorted_groups_across_arrow_batches(
    spark, frame, rows
):
    def concat_ids(group):
        yield (",".join(str(row_id) for row_id, in group),)

    scanned_df = scan_groups(
        frame, ["key"], [desc("id")], ["id"], concat_ids, "ids string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_by_key(scanned_df, "key", "ids")
    assert actual == {
        key: ",".join(str(row[1]) for row in reversed(rows) if row[0] == key)
        for key in ("hot", "cold", None)
    }


@pytest.mark.parametrize("values", [[n / 10 for n in range(1, 102)], [3.0, 3.0]])
def test_histograms_match_numpy_at_bin_edges(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    bins = collect_records(
        profiling.compute_histograms(df, {"plain": col("x")}, 100), "bin_index"
    )
    counts, edges = np.histogram(values, 100)
    assert [row["record_count"] for row in bins] == counts.tolist()
    assert [row["lower_edge"] for row in bins] == edges[:-1].tolist()


def test_fingerprint_ignores_row_order_but_not_duplicates(frame):
    def compute_fingerprint(df):
        return df.agg(profiling.unordered_fingerprint(df.columns)).first()[0]

    assert compute_fingerprint(frame) == compute_fingerprint(frame.orderBy("value"))
    dfs_with_duplicates = [
        frame.union(row_df).union(row_df)
        for row_df in map(frame.where, ["id = 1", "id = 2"])
    ]
    assert len({compute_fingerprint(df) for df in (frame, *dfs_with_duplicates)}) == 3
