"""Tests for retraining attempts and the experiment and lifecycle pipelines."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from costloom.forecasting.features import FEATURES
from costloom.models.jobs import train_forecaster
from costloom.models.linear import PerSeriesLinearLearner
from costloom.models.selection import DEFAULT_CANDIDATES
from costloom.monitoring.jobs import try_run_due_checks
from costloom.monitoring.profiles import validate_deployment_profiles
from costloom.plans import experiment, lifecycle, registration
from costloom.registry.bundles import read_latest_bundles
from costloom.registry.jobs import Registry
from costloom.retraining import schedule
from costloom.retraining.attempts import RetrainingPolicy
from costloom.retraining.jobs import run_retraining
from costloom.schemas import COST, PREDICTED
from costloom.serving.log import prediction_log_table
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table, read_tables
from costloom.sql_statements import load_statements
from tests import builders
from tests.support import (
    INF,
    add_parquet_file,
    assert_same_rows,
    assert_same_tables,
    collect_by_key,
    collect_records,
    run_sql,
    table,
)

CALM, SHORT, FAULTY, IMPROVABLE, PERFECT, UNPERMITTED, INCOMPATIBLE = range(1, 8)
LINEAR_ONLY_POLICY = RetrainingPolicy(learners=[PerSeriesLinearLearner()])
FAST_TREES_POLICY = RetrainingPolicy(
    learners=[replace(x, rounds=3) for x in DEFAULT_CANDIDATES]
)


@pytest.fixture
def data_dir(tmp_path):
    """Write input tables for seven persistence-model deployments, all degraded except the first.

    Most costs alternate between 10 and 12. Linear and tree models can learn this pattern, while
    the persistence baseline is always off by 2.
    """
    alternating_costs = [10, 12] * 101
    costs = {
        SHORT: alternating_costs[:-1],
        FAULTY: [-1, *alternating_costs],
        PERFECT: [5] * 202,
    }
    for series_id in range(1, 8):
        indices = range(
            100 * series_id, 100 * series_id + (0 if series_id == CALM else 30)
        )
        log = [builders.make_document(i, 15, 25, series_id=series_id) for i in indices]
        output_name = (
            "other" if series_id == INCOMPATIBLE else "predicted_next_hour_cost"
        )
        model_run = builders.run(series_id, series_id=series_id, candidate_version="4")
        add_parquet_file(
            tmp_path,
            "prediction_log",
            [*log, builders.make_document(series_id, series_id=series_id)],
        )
        add_parquet_file(
            tmp_path,
            "deployments",
            [builders.make_deployment(series_id, output_name=output_name)],
        )
        add_parquet_file(
            tmp_path,
            "hourly_metrics",
            builders.make_hourly_series(
                costs.get(series_id, alternating_costs), series_id
            ),
        )
        add_parquet_file(tmp_path, "model_runs", [model_run])
        add_parquet_file(
            tmp_path,
            "actual_reports",
            [builders.report(series_id, series_id, 25.0, 70)],
        )
        score_request = builders.make_request(
            series_id, builders.cost_body(10), series_id
        )
        add_parquet_file(tmp_path, "score_requests", [score_request])
    return str(tmp_path)


def retrain(spark, data_dir, output_dir, policy, job_id=None):
    inputs = read_tables(spark, data_dir, "prediction_log", "deployments")
    read_hourly = partial(read_table, spark, data_dir, "hourly_metrics")
    return run_retraining(*inputs, read_hourly, output_dir, policy, job_id)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_retraining_stages_match_reference_sql(spark, request, output_dir, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(load_statements()["retraining_stages"], data_dir)
    columns = [
        *expected.column_names,
        "selected_candidate",
        "candidate_test_mae",
        "job_status",
    ]
    actual = (
        retrain(spark, data_dir, output_dir, FAST_TREES_POLICY)
        .report.select(columns)
        .toArrow()
    )
    assert_same_tables(actual.select(expected.column_names), expected)
    trained = [row for row in actual.to_pylist() if row["selected_candidate"]]
    assert len(trained) == expected["stage"].to_pylist().count("evaluated")
    for row in trained:
        is_ready = row["candidate_test_mae"] <= 0.98 * row["champion_test_mae"] < INF
        assert row["job_status"] == (
            "candidate_ready" if is_ready else "candidate_rejected"
        )


def test_hourly_data_is_not_read_when_retraining_is_not_triggered(
    spark, tmp_path, output_dir
):
    add_parquet_file(tmp_path, "prediction_log", [builders.make_document(1)])
    add_parquet_file(tmp_path, "deployments", [builders.make_deployment()])
    (report,) = retrain(
        spark, str(tmp_path), output_dir, LINEAR_ONLY_POLICY
    ).report.collect()
    assert (report["monitoring_decision"], report["job_status"]) == (
        "wait_for_data",
        "skipped",
    )


def test_attempts_with_same_job_id_do_not_overwrite_reports(
    spark, tmp_path, output_dir
):
    add_parquet_file(tmp_path, "prediction_log", [])
    add_parquet_file(tmp_path, "deployments", [builders.make_deployment()])
    add_parquet_file(tmp_path, "hourly_metrics", [])
    retrain(spark, str(tmp_path), output_dir, LINEAR_ONLY_POLICY, "nightly")
    add_parquet_file(
        tmp_path,
        "prediction_log",
        [builders.make_document(n, 15, 25) for n in range(30)],
    )
    retrain(spark, str(tmp_path), output_dir, LINEAR_ONLY_POLICY, "nightly")
    reports_df = StoredTable.open(spark, f"{output_dir}/reports").read()
    assert collect_by_key(reports_df, "job_status", "job_id") == {
        "skipped": "nightly",
        "blocked": "nightly",
    }


def test_records_one_attempt_per_check_and_backfills_after_failure(
    spark, tmp_path, output_dir
):
    def run_scheduled_checks():
        read_hourly = partial(read_table, spark, str(tmp_path), "hourly_metrics")

        def record_attempts(deployments_df):
            schedule.record_due_attempts(
                deployments_df, read_hourly, output_dir, LINEAR_ONLY_POLICY
            )

        return try_run_due_checks(
            spark, str(tmp_path), output_dir, follow_up=record_attempts
        )

    # Starting ten years back, log 20 inaccurate forecasts every six hours. That is below the
    # minimum sample size at the first check, but enough for the later ones.
    start_minute = -3650 * 24 * 60
    for series_id in (1, 2):
        minutes = range(start_minute + series_id, start_minute + 1080, 18)
        log = [
            builders.make_document(minute, 15, 25, series_id=series_id)
            for minute in minutes
        ]
        add_parquet_file(tmp_path, "prediction_log", log)
        add_parquet_file(tmp_path, "deployments", [builders.make_deployment(series_id)])
    assert not run_scheduled_checks()

    # Series 2 reaches zero within its test split, so its linear model predicts negative costs.
    declining_costs = [max(0, 380 - 2 * hour) for hour in range(202)]
    add_parquet_file(
        tmp_path, "hourly_metrics", builders.make_hourly_series([10, 12] * 101)
    )
    add_parquet_file(
        tmp_path, "hourly_metrics", builders.make_hourly_series(declining_costs, 2)
    )
    assert run_scheduled_checks() and run_scheduled_checks()
    reports = collect_records(
        schedule.attempt_audit_table(spark, output_dir).read(),
        "series_id",
        "checked_at",
    )
    actual = [
        (x["job_status"], x["raw_hourly_rows"], x["invalid_test_forecasts"])
        for x in reports
    ]
    skipped = ("skipped", None, None)
    ready = ("candidate_ready", 202, 0)
    failed = ("failed", 202, 11)
    assert actual == [skipped, ready, ready, skipped, failed, failed]
    assert [bool(report["model_path"]) for report in reports] == [
        x == ready for x in actual
    ]


def test_improved_models_are_registered_once_even_if_incompatible(
    spark, data_dir, output_dir
):
    deployments_df, runs_df = read_tables(spark, data_dir, "deployments", "model_runs")
    registry = Registry(deployments_df, output_dir)
    attempts = retrain(spark, data_dir, output_dir, FAST_TREES_POLICY)
    columns = "line_outcome", "line_version", "tree_outcome", "tree_version"
    for _ in range(2):
        challengers_df = registration.register_retrained(attempts, registry, runs_df)
        assert collect_by_key(
            registration.pivot_challengers(challengers_df), "series_id", *columns
        ) == {
            **dict.fromkeys(
                [IMPROVABLE, UNPERMITTED], ("approved", 5, "incompatible", 6)
            ),
            INCOMPATIBLE: ("incompatible", 5, "incompatible", 6),
            PERFECT: ("rejected", None, "rejected", None),
        }
    aliases = collect_by_key(
        registry.aliases.read(), "series_id", "champion_version", "challenger_version"
    )
    assert (aliases[IMPROVABLE], aliases[PERFECT]) == (("1", "6"), ("1", None))

    registered_df = registration.registered_models(spark, output_dir).read()
    improvable_df = registered_df.filter(col("series_id") == IMPROVABLE)
    extra_features = collect_by_key(
        improvable_df, "candidate_version", "extra_features"
    )
    assert registered_df.count() == 6 and extra_features == {
        "5": [],
        "6": sorted(set(FEATURES) - {COST}),
    }
    features_df = attempts.rows.filter(
        (col("series_id") == IMPROVABLE) & (col(COST) == 10)
    )
    for version in (5, 6):
        model = registration.load_model_version(spark, output_dir, IMPROVABLE, version)
        assert model.predict(features_df).first()[PREDICTED] == pytest.approx(12)


def test_challenger_serves_predictions_only_after_approval(spark, data_dir, output_dir):
    def run_and_collect(*columns):
        summary_df = lifecycle.run_lifecycle(
            spark, data_dir, output_dir, FAST_TREES_POLICY
        )
        return collect_by_key(
            summary_df, "series_id", *columns, "champion_version", PREDICTED
        )

    wildcard_approvals = [
        builders.make_approval(n, "*", n != UNPERMITTED, series_id=n)
        for n in range(1, 8)
    ]
    add_parquet_file(Path(data_dir), "promotion_approvals", wildcard_approvals)
    improved = ("5", pytest.approx(12))
    assert run_and_collect(
        "recorded_actuals", "line_outcome", "tree_outcome", "registry_decision"
    ) == {
        **dict.fromkeys([CALM, SHORT, FAULTY], (1, None, None, None, "1", 10)),
        PERFECT: (1, "rejected", "rejected", None, "1", 10),
        IMPROVABLE: (1, "approved", "incompatible", "candidate_promoted", *improved),
        UNPERMITTED: (1, "approved", "incompatible", "promotion_pending", "1", 10),
        INCOMPATIBLE: (1, "incompatible", "incompatible", None, "1", 10),
    }
    exported_df = read_latest_bundles(spark, f"{output_dir}/bundles")
    usable = collect_by_key(
        validate_deployment_profiles(exported_df), "series_id", "usable"
    )
    assert usable == {IMPROVABLE: True, UNPERMITTED: True}

    version_approval = builders.make_approval(9, "5", series_id=UNPERMITTED)
    add_parquet_file(Path(data_dir), "promotion_approvals", [version_approval])
    new_request = builders.make_request(99, builders.cost_body(20), IMPROVABLE)
    add_parquet_file(Path(data_dir), "score_requests", [new_request])
    second_run = run_and_collect("registry_decision")
    assert second_run[IMPROVABLE] == (None, "5", pytest.approx(2))
    assert second_run[UNPERMITTED] == ("candidate_promoted", *improved)
    assert_same_rows(read_latest_bundles(spark, f"{output_dir}/bundles"), exported_df)
    (log_record,) = collect_records(
        prediction_log_table(spark, output_dir).read().filter("model.version = '5'")
    )
    assert log_record["prediction"][PREDICTED] == pytest.approx(2)


def test_models_without_training_data_have_no_feature_importances(spark, output_dir):
    short_series_df = table(
        spark, "hourly_metrics", builders.make_hourly_series([1, 2])
    )
    runs = experiment.execute_tracked_runs(short_series_df, output_dir)
    reasons = collect_by_key(
        experiment.get_top_feature_importances(runs),
        "model_name",
        "importance_rank",
        "reason",
    )
    assert reasons.pop("persistence") == (0, "persistence_baseline")
    assert list(reasons.values()) == [(0, "no_data")] * 3
