"""Tests for partitioning and query plans under data skew, where one key holds most rows."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from costloom.billing import queries as billing
from costloom.forecasting.features import build_modelling_rows
from costloom.monitoring import queries as monitoring
from costloom.operators import joins
from costloom.operators.ordering import rank_within_groups
from costloom.schemas import HOURLY_METRICS
from costloom.session import checkpointed
from costloom.telemetry import fleets
from tests.builders import sample
from tests.support import settings, table

MANY_PARTITIONS = {"spark.sql.shuffle.partitions": "12"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 10 > 0, 0).otherwise(col("id") % 70)
    return spark.range(0, 60_000, 1, 12).select("id", key.alias("key"))


@pytest.fixture
def executed_plan(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("accumulate", [[], ["id"]])
def test_ranking_spreads_hot_key_across_partitions(spark, skewed, accumulate):
    with settings(spark, MANY_PARTITIONS | NO_BROADCAST):
        assert (
            largest_partition_share(
                rank_within_groups(skewed, ["key"], ["id"], accumulate)
            )
            < 0.4
        )


def test_feature_engineering_spreads_long_series_across_partitions(spark):
    hourly_df = spark.range(100_000).select(
        lit(1).alias("series_id"),
        timestamp_seconds(col("id") * 3600).alias("time_bucket"),
        *[lit(1.0).alias(name) for name in HOURLY_METRICS],
    )
    with settings(spark, MANY_PARTITIONS | NO_BROADCAST):
        assert largest_partition_share(build_modelling_rows(hourly_df)) < 0.2


def test_skew_join_splits_hot_key_when_summary_is_not_broadcast(
    spark, skewed, executed_plan
):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, MANY_PARTITIONS | NO_BROADCAST | low_skew_thresholds):
        joined_df = joins.join_group_summary(
            skewed, skewed.groupBy("key").count(), ["key"]
        )
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        )


def test_summary_is_broadcast_only_below_size_threshold(
    spark, skewed, executed_plan, monkeypatch
):
    summary_df = checkpointed(skewed.groupBy("key").count())
    for threshold, is_broadcast in {10_000: True, 10: False}.items():
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        with settings(spark, NO_BROADCAST):
            plan = executed_plan(
                joins.join_group_summary(
                    skewed, joins.broadcast_if_small(summary_df), ["key"]
                )
            )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_latest_documents_limit_is_applied_before_shuffle(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(monitoring.performance_report(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 1000, Partial", plan)


def test_cost_report_prunes_unused_columns(spark, sample_dir, executed_plan):
    plan = executed_plan(billing.cost_by_resource(spark, sample_dir))
    assert (
        "ReadSchema: struct<account_id:bigint,billed_cost:string,resource_id:string>"
        in plan
    )


def test_trimmed_hourly_series_requires_three_shuffles(spark, executed_plan):
    samples_df = table(spark, "vm_samples", [sample(60 * hour) for hour in range(4)])
    hourly_df = fleets.trim_edge_hours(
        fleets.build_hourly_series(fleets.build_five_minute_series(samples_df))
    )
    assert executed_plan(hourly_df).count("Exchange ") == 3
