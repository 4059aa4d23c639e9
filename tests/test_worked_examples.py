"""Small test cases with hand-calculated results that validate both the jobs and their SQL."""

import hashlib
import math

import pytest

from costloom.catalogue import QUERIES
from costloom.forecasting.features import FEATURES
from costloom.schemas import COST, HOURLY_METRICS, TARGET
from tests import builders
from tests.support import NAN, add_parquet_file, collect_records


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that appends rows to the test's tables, runs a query and returns sorted rows."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            add_parquet_file(tmp_path, table_name, rows)
        result_df = QUERIES[query_name](spark, str(tmp_path))
        return [
            tuple(row.values())
            for row in collect_records(result_df, *result_df.columns)
        ]

    return run_query


def make_constant_usage_series(costs):
    return [
        {**row, **dict.fromkeys(HOURLY_METRICS[:-1], 1.0)}
        for row in builders.make_hourly_series(costs)
    ]


def test_promoted_challenger_is_champion_in_later_rounds(ask):
    # The model y = 8 - x fits exactly until the cost settles at 1, which covers all round 3 targets.
    costs = [7, 1] * 116 + [1] * 30
    result = ask(
        "champion_challenger_replay", hourly_metrics=builders.make_hourly_series(costs)
    )
    assert [row[3:] for row in result] == [
        pytest.approx((0, 6, 0, True), abs=1e-9),
        pytest.approx((1, 0, 0, False), abs=1e-9),
        pytest.approx((1, 6, 6, False), abs=1e-9),
    ]


def test_sustained_degradation_triggers_alert_and_retraining(ask):
    # The last 10 of 30 test hours have an error of 6. The threshold is 1.2 * 60 / 30, and the rolling
    # error exceeds it only in the last hour, at 60 / 24, so no alert fires. If those 10 hours come first,
    # the rolling error is 6 and then falls from 60 / 11 to 60 / 24, so 24 consecutive hours exceed it.
    late_error_rows = make_constant_usage_series([9] * 192 + [3, 9] * 5)
    early_error_rows = [
        {**row, "series_id": 2}
        for row in make_constant_usage_series([9] * 172 + [3, 9] * 5 + [9] * 20)
    ]
    alerts = ask(
        "sustained_degradation_alert", hourly_metrics=late_error_rows + early_error_rows
    )
    assert alerts == [
        (1, 2, 2.4, 1, 0, False, None, None),
        (2, 2, 2.4, 24, 19, True, early_error_rows[176]["time_bucket"], 6),
    ]
    assert ask("unified_monitoring_decision") == [
        (1, [], 0, 0, False, False),
        (2, [], 0, 0, True, True),
    ]


def test_metric_concentrated_in_one_decile_is_flagged_as_drift(ask):
    # The validation set has 30 distinct values, three per decile; all test values fall in the lowest.
    rows = make_constant_usage_series([5] * 202)
    for index, row in enumerate(rows[141:171]):
        row["active_vms"] = float(index)
    psi = 0.9 * math.log(10) + 9 * (1e-6 - 0.1) * math.log(1e-5)
    result = {
        row[1]: row[2:] for row in ask("validation_test_psi", hourly_metrics=rows)
    }
    assert result["active_vms"] == (pytest.approx(psi), 1) and result[TARGET] == (0, 8)
    expected_decision = (1, ["active_vms"], 1, pytest.approx(psi), False, True)
    assert ask("unified_monitoring_decision") == [expected_decision]


def test_rolling_mean_excludes_current_hour(ask):
    # Only the eighth of 10 rows is in the validation set: its cost is 20 and the previous six average 4.
    costs = [90, 1, 2, 3, 5, 6, 7, 20, 17, 0, 0]
    result = ask(
        "rolling_mean_baseline", hourly_metrics=builders.make_hourly_series(costs)
    )
    assert result == [(1, 1, 13, 13, 3, 3)]


def test_daily_movers_include_new_and_discontinued_services(ask):
    daily_costs = [
        (1, "old", 4),
        (1, "both", 5),
        (2, "both", 7),
        (2, "new", 1),
        (4, "after a gap", 9),
    ]
    charges = [
        builders.make_charge(
            charge_period_start=f"2026-01-0{day}",
            service_name=name,
            billed_cost=f"{cost}",
        )
        for day, name, cost in daily_costs
    ]
    expected_changes = [("both", 5, 7, 2), ("new", 0, 1, 1), ("old", 4, 0, -4)]
    result = ask("daily_service_movers", billing_charges=charges)
    assert [row[3:] for row in result] == expected_changes + expected_changes[::-1]


def test_feature_importance_is_coefficient_magnitude_times_deviation(ask):
    # The modelling rows are hours 1 and 2, whose costs of 10 and 30 each deviate from the mean by 10.
    weights = {COST: -0.5, "hour": 12.0, "cpu_mean": 99.0}
    model = builders.make_telemetry_model(
        coefficients=[weights.get(name, 0.0) for name in FEATURES]
    )
    result = ask(
        "linear_model_explanation",
        hourly_metrics=make_constant_usage_series([0, 10, 30, 0]),
        deployments=[builders.make_deployment(telemetry_model=model)],
    )
    assert [row[2:] for row in result[:3]] == [
        ("hour", 6, 12),
        (COST, 5, -0.5),
        ("cpu_mean", 0, 99),
    ]


def test_serving_contract_requires_same_features_in_same_order(ask):
    feature_lists = [["a", "b"], ["b", "a"], ["a", "c"], ["a", "a"]]
    result = ask(
        "serving_contract_check",
        model_runs=[
            builders.run(n, feature_names=names)
            for n, names in enumerate(feature_lists)
        ],
        deployments=[builders.make_deployment(input_features=["a", "b"])],
    )
    assert [row[2:] for row in result] == [
        (True, [], [], True, True, True),
        (True, [], [], False, True, False),
        (True, ["b"], ["c"], False, True, False),
        (False, None, None, None, None, False),
    ]


def test_retraining_dataset_rows_rejection_counts_and_fingerprint(ask):
    documents = [
        builders.make_document(1, 1.0, 1.0, prediction_id="a"),
        builders.make_document(3, 0.1, 42.0, prediction_id=" a"),
        builders.make_document(2, 2.5, 0.0, prediction_id="b"),
        builders.make_document(4),
        builders.make_document(5, NAN, -1.0),
        builders.make_document(6, 1.0, -1.0),
        builders.make_document(7, 1.0, 1.0, model=None, data_quality=None),
    ]
    dataset = ask(
        "retraining_dataset",
        prediction_log=documents,
        deployments=[builders.make_deployment()],
    )
    assert [(row[1], *row[3:5]) for row in dataset] == [("a", 0.1, 42), ("b", 2.5, 0)]
    assert ask("retraining_dataset_report") == [
        (1, 7, 2, 5, 1, 1, 0, 0, 0, 1, 1, 1, False)
    ]
    serialised_rows = b"b|2026-01-01T00:02:00+00:00|2.5|0|1\n"
    serialised_rows += b"a|2026-01-01T00:03:00+00:00|0.10000000000000001|42|1"
    assert ask("retraining_dataset_fingerprint") == [
        (1, 2, hashlib.sha256(serialised_rows).hexdigest())
    ]
