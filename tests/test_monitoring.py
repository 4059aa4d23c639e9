"""Tests for drift and performance monitoring, scheduled checks, and spike and anomaly detection."""

import json
import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from costloom.monitoring import (
    anomalies,
    checks,
    decisions,
    drift,
    jobs,
    performance,
    profiles,
)
from costloom.monitoring.isolation_forest import compute_isolation_scores
from costloom.monitoring.spikes import classify_spikes
from costloom.schemas import ACTUAL, COST, HOURLY_METRICS
from costloom.session import checkpointed
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table
from tests.builders import (
    make_daily_cycle,
    make_deployment,
    make_document,
    make_hourly_series,
)
from tests.support import (
    NAN,
    add_parquet_file,
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    table,
)


def make_production_tables(spark, documents):
    return table(spark, "prediction_log", documents), table(
        spark, "deployments", [make_deployment()]
    )


@pytest.mark.parametrize(
    ("costs", "count", "status"),
    [
        ([5, 15, 25], 3, "insufficient_data"),
        ([5, 10, 15, 20] * 10, 40, "stable"),
        ([5] * 4 + [15] * 24 + [25] * 12, 40, "moderate"),
        ([24] * 100, 40, "significant"),
        ([15] * 40 + [NAN] * 11 + [None], 29, "insufficient_data"),
    ],
)
def test_drift_status_uses_most_recent_inputs(spark, costs, count, status):
    inputs = make_production_tables(
        spark, [make_document(n, cost) for n, cost in enumerate(costs)]
    )
    (row,) = collect_records(drift.compute_recent_drift(*inputs, recent=40))
    assert (row["production_sample_count"], row["status"]) == (count, status)


@pytest.mark.parametrize(
    ("errors", "status"),
    [
        ([9] * 29, "insufficient_data"),
        ([9] * 9 + [1] * 30, "stable"),
        ([-1.25] * 30, "degraded"),
    ],
)
def test_performance_status_uses_most_recent_predictions(spark, errors, status):
    inputs = make_production_tables(
        spark, [make_document(n, 15, 15 + error) for n, error in enumerate(errors)]
    )
    assert (
        performance.compute_recent_performance(*inputs, recent=30)
        .first()
        .performance_status
        == status
    )


def test_decision_for_every_drift_and_performance_status_pair(spark):
    wait = "wait_for_data"
    no_retraining = "no_retraining"
    monitor = "monitor_closely"
    retrain = "trigger_retraining"
    performance_statuses = [None, "insufficient_data", "stable", "degraded"]
    expected_by_drift = {
        None: [wait, wait, no_retraining, retrain],
        "insufficient_data": [wait, wait, no_retraining, retrain],
        "stable": [no_retraining, no_retraining, no_retraining, retrain],
        "moderate": [monitor, monitor, monitor, retrain],
        "significant": [retrain, retrain, retrain, retrain],
    }
    statuses_df = spark.createDataFrame(
        list(product(expected_by_drift, performance_statuses)),
        "drift_status string, performance_status string",
    )
    results = decisions.with_decision(statuses_df).collect()
    assert [row.decision for row in results] == sum(expected_by_drift.values(), [])
    assert all(bool(row.trigger_reasons) == row.trigger_retraining for row in results)
    assert all(len(row.trigger_reasons + row.observations) == 2 for row in results)
    assert results[-1].trigger_reasons == [
        decisions.DRIFT_REASON,
        decisions.PERFORMANCE_REASON,
    ]


def test_checks_resume_without_duplicates_or_gaps(spark, output_dir):
    documents = [make_document(n, n % 30, n % 7) for n in range(0, 1500, 5)]
    first_run_df = jobs.record_due_checks(
        *make_production_tables(spark, documents[:160]), output_dir, now=time_at(13)
    )
    assert set(collect_by_key(first_run_df, "checked_at", "decision")) == {
        time_at(6),
        time_at(12),
    }

    inputs = make_production_tables(spark, documents)
    assert jobs.record_due_checks(*inputs, output_dir, now=time_at(99)).count() == 3
    assert jobs.record_due_checks(*inputs, output_dir, now=time_at(99)).count() == 0
    single_batch_df = checks.run_checks(checks.get_due_checks(*inputs), *inputs)
    assert_same_rows(
        jobs.get_check_audit_table(spark, output_dir).read(), single_batch_df
    )


@pytest.mark.parametrize("recent", [1000, 40])
def test_checks_use_latest_records_for_hot_series_with_late_actuals(spark, recent):
    rng, log = random.Random(recent), []
    for i in range(3000):
        predicted_at = time_at(
            minutes=rng.choice([rng.randrange(4000), rng.randrange(1500, 1700)])
        )
        row = make_document(i, rng.uniform(0, 30), rng.uniform(0, 30))
        delay_hours = rng.choice([1, 1, 1, 9, 30, 500])
        row["actual"]["received_timestamp_utc"] = predicted_at + timedelta(
            hours=delay_hours
        )
        log.append({**row, "prediction_timestamp_utc": predicted_at})
    log.sort(key=lambda row: (row["prediction_timestamp_utc"], row["prediction_id"]))

    inputs = make_production_tables(spark, log)
    results = collect_records(
        checks.run_checks(checks.get_due_checks(*inputs), *inputs, recent=recent)
    )
    assert len(results) == 12
    for check in results:
        predictions = [
            row for row in log if row["prediction_timestamp_utc"] < check["checked_at"]
        ]
        labeled = [
            x
            for x in predictions
            if x["actual"]["received_timestamp_utc"] < check["checked_at"]
        ]
        errors = [
            abs(x["actual"][ACTUAL] - x["input_features"][COST])
            for x in labeled[-recent:]
        ]
        costs = [row["input_features"][COST] for row in predictions[-recent:]]
        observed = np.histogram(costs, [0, 10, 20, 31])[0] / len(costs)
        expected = [0.25, 0.5, 0.25]
        psi = sum((observed - expected) * np.log(observed / expected))
        assert (check["mae"], check["psi"]) == pytest.approx((np.mean(errors), psi))


def test_failed_check_is_recorded_and_retried_on_next_run(spark, tmp_path, output_dir):
    add_parquet_file(
        tmp_path,
        "prediction_log",
        [make_document(1, prediction_timestamp_utc=time_at(days=-3650))],
    )
    assert not jobs.try_run_due_checks(spark, str(tmp_path), output_dir)
    failures_table = StoredTable(
        spark, f"{output_dir}/failed_checks", file_format="json"
    )
    (failure,) = collect_records(failures_table.read())
    assert "deployments" in failure["message"]

    add_parquet_file(tmp_path, "deployments", [make_deployment()])
    assert jobs.try_run_due_checks(spark, str(tmp_path), output_dir)
    assert jobs.get_check_audit_table(spark, output_dir).read().count() == 1
    with pytest.raises(ValueError, match="60 seconds"):
        jobs.try_run_due_checks(spark, str(tmp_path), output_dir, interval=59)


def test_exported_profiles_pass_deployment_validation(spark, output_dir):
    rows = (
        make_daily_cycle(102, 1)
        + make_hourly_series([50] * 102, 2)
        + make_daily_cycle(40, 3)
    )
    deployments_df = table(
        spark, "deployments", [make_deployment(n, model_version="4") for n in (1, 2, 3)]
    )
    hourly_df = table(spark, "hourly_metrics", rows)
    jobs.export_profiles(hourly_df, output_dir, deployments_df, as_files=True)
    jobs.export_profiles(hourly_df, output_dir, deployments_df)

    files = sorted(Path(output_dir).glob("profile_files/*/series_id=*/part-*"))
    varying_profile, constant_profile = (json.loads(path.read_text()) for path in files)
    assert (
        varying_profile["schema_version"],
        varying_profile["minimum_production_samples"],
    ) == ("1.0", 30)
    assert varying_profile["psi_thresholds"] == {"moderate": 0.1, "significant": 0.25}
    assert varying_profile["features"][COST][
        "expected_bin_proportions"
    ] == pytest.approx([0.1] * 10)
    assert constant_profile["features"][COST]["internal_bin_edges"] == [49.5, 50.5]
    json_lines = "".join(
        path.read_text() for path in Path(output_dir).glob("profiles/*/part-*")
    )
    assert {"series_id": 2, **constant_profile} in map(
        json.loads, json_lines.splitlines()
    )

    exported_df = profiles.get_profiles_table(spark, output_dir, as_files=True).read()
    redeployed_df = deployments_df.drop(profiles.PROFILE).join(exported_df, "series_id")
    validated_df = profiles.validate_deployment_profiles(redeployed_df)
    assert collect_by_key(validated_df, "series_id", "bin_count") == {1: 10, 2: 3}


def test_spike_severity_on_both_sides_of_each_threshold(spark):
    # A single value above n equal values has a z-score of sqrt(n).
    z_score_cases = {
        8: "normal",
        10: "moderate",
        15: "moderate",
        17: "high",
        35: "high",
        37: "critical",
    }
    # Six values cannot reach a z-score of 3. With a mean of 1, the peak equals the peak-to-mean ratio.
    ratio_cases = {
        2.4: "normal",
        2.6: "moderate",
        2.9: "moderate",
        3.1: "high",
        4.9: "high",
    }
    ratio_cases |= {5.1: "critical", 1: "normal"}
    cases = [([1000] * n + [1001], severity) for n, severity in z_score_cases.items()]
    cases += [
        ([(6 - peak) / 5] * 5 + [peak], severity)
        for peak, severity in ratio_cases.items()
    ]
    rows = [
        (case_id, float(cost))
        for case_id, (costs, _) in enumerate(cases)
        for cost in costs
    ]
    spikes_df = classify_spikes(
        spark.createDataFrame(rows, "number int, x double"), ["number"], "x"
    )
    assert [row["severity"] for row in collect_records(spikes_df, "number")] == [
        severity for _, severity in cases
    ]


def test_isolation_forest_matches_recursive_reference_implementation():
    rng = np.random.default_rng(0)
    samples = np.c_[rng.normal(size=(40, 2)).round(1), np.ones(40)]
    samples[:5], samples[-1] = samples[0], (6, 6, 1)

    def average_path_length(size):
        return (
            size - 1
            if size < 3
            else 2 * (np.log(size - 1) + np.euler_gamma - 1 + 1 / size)
        )

    def compute_path_lengths(rows, depth):
        splittable_features = np.flatnonzero(np.ptp(rows, axis=0))
        if depth == 6 or not len(splittable_features):
            return np.full(len(rows), depth + average_path_length(len(rows)), float)
        values = rows[:, rng.choice(splittable_features)]
        left = values <= rng.uniform(values.min(), values.max())
        result = np.empty(len(rows))
        result[left], result[~left] = compute_path_lengths(
            rows[left], depth + 1
        ), compute_path_lengths(rows[~left], depth + 1)
        return result

    expected = 2 ** (
        -np.mean([compute_path_lengths(samples, 0) for _ in range(1500)], axis=0)
        / average_path_length(40)
    )
    assert compute_isolation_scores(
        np.stack([samples] * 3000), samples, 1
    ) == pytest.approx(expected, abs=0.015)


@pytest.fixture(scope="module")
def scored_hours(spark, sample_dir):
    return checkpointed(
        anomalies.score_and_flag_hours(read_table(spark, sample_dir, "hourly_metrics"))
    )


def test_flagged_hours_are_outliers_above_95th_percentile_score(scored_hours):
    pdf = scored_hours.toPandas()
    by_series = pdf.groupby("series_id")
    thresholds = by_series["anomaly_score"].transform("quantile", 0.95)
    assert pdf["anomaly_score"].between(0, 1, inclusive="right").all()
    assert pdf["anomaly_flag"].equals(pdf["anomaly_score"] > thresholds)
    z_scores = by_series[list(HOURLY_METRICS)].transform(
        lambda x: (x - x.mean()) / x.std(ddof=0)
    )
    mean_distance = (
        np.sqrt((z_scores**2).sum(axis=1)).groupby(pdf["anomaly_flag"]).mean()
    )
    assert mean_distance[True] > 1.5 * mean_distance[False]


def test_anomaly_reports_match_pandas_aggregations(scored_hours):
    pdf = scored_hours.toPandas()
    ranked_pdf = pdf.sort_values(
        ["series_id", "anomaly_score"], ascending=[True, False]
    )
    top_anomalies = collect_records(
        anomalies.get_top_anomalies(scored_hours), "series_id", "anomaly_rank"
    )
    expected = ranked_pdf.groupby("series_id")["anomaly_score"].head(10)
    assert [row["anomaly_score"] for row in top_anomalies] == list(expected)

    rates = collect_by_key(
        anomalies.anomaly_rates(scored_hours), "series_id", "anomaly_rate"
    )
    assert rates == pytest.approx(dict(pdf.groupby("series_id")["anomaly_flag"].mean()))

    groups = pdf.groupby(["series_id", "anomaly_flag"])
    comparisons = collect_records(anomalies.compare_with_normal(scored_hours))
    assert len(comparisons) == 7 * groups.ngroups
    for row in comparisons:
        group_key = row["series_id"], row["hour_type"] == "anomalous"
        values = groups.get_group(group_key)[row["metric"]]
        actual = [row[name] for name in ("mean", "median", "minimum", "maximum")]
        assert actual == pytest.approx(
            list(values.agg(["mean", "median", "min", "max"]))
        )


def test_anomaly_scores_are_independent_of_chunk_size_and_row_order(spark):
    rows = make_daily_cycle(700) + make_hourly_series([4, -1, 4], series_id=2)
    for outlier_index in (5, 150, 699):
        rows[outlier_index].update(dict.fromkeys(HOURLY_METRICS, 99.0))

    def compute_scores(input_rows, chunk_rows):
        config = anomalies.IsolationForestConfig(
            trees=20, tree_rows=32, chunk_rows=chunk_rows
        )
        scored_df = anomalies.score_and_flag_hours(
            table(spark, "hourly_metrics", input_rows), config
        )
        return [
            row["anomaly_score"] for row in collect_records(scored_df, "time_bucket")
        ]

    baseline = compute_scores(rows, 100_000)
    assert baseline == compute_scores(rows[::-1], 37) and len(baseline) == 700
    assert baseline[5] == baseline[150] == baseline[699] == max(baseline)


def test_tree_subsamples_span_entire_long_series():
    sample_indices = anomalies.DEFAULT_FOREST_CONFIG.draws(8400)
    assert sample_indices.shape == (300, 256) and all(
        len(set(subsample)) == 256 for subsample in sample_indices
    )
    assert len(np.unique(sample_indices)) > 8390


def test_scores_hours_outside_pandas_timestamp_range(spark):
    rows = make_daily_cycle(20, start=24 * 365 * 400)
    scored = collect_records(
        anomalies.score_and_flag_hours(table(spark, "hourly_metrics", rows)),
        "time_bucket",
    )
    assert [row["time_bucket"] for row in scored] == [
        row["time_bucket"] for row in rows
    ]
