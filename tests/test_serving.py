"""Tests for scoring and the prediction log, using synthetic request bodies and uploads."""

import csv
import io
import math
import uuid

import pytest

from costloom.schemas import COST, PREDICTED, TABLE_SCHEMAS
from costloom.serving import jobs, queries, requests
from costloom.serving.log import prediction_log_table
from costloom.sources.store import StoredTable
from tests.builders import (
    cost_body,
    make_deployment,
    make_document,
    report,
    make_request,
)
from tests.support import (
    time_at,
    collect_by_key,
    collect_records,
    read_stored_rows,
    table,
)


def make_requests(spark, bodies):
    return table(
        spark,
        "score_requests",
        [make_request(n, body) for n, body in enumerate(bodies)],
    )


def test_duplicate_key_uses_last_value_and_is_listed_once(spark):
    bodies = map(
        cost_body, [f'"7", "z": 1, "a": 2, "z": 3, "{COST}": 7', f'7, "{COST}": "7"']
    )
    results_df = requests.validate_requests(make_requests(spark, bodies))
    assert collect_by_key(
        results_df, "request_id", "error_message", "unexpected_features"
    ) == {
        0: (None, ["z", "a"]),
        1: (f"{COST} must be numeric.", []),
    }


def test_numbers_parse_identically_with_and_without_extra_keys(spark):
    valid = [
        "0",
        "-0",
        "-0.0",
        "7",
        " 0.1\t",
        "1E+2",
        "1e-400",
        "9" * 30,
        "0.30000000000000004",
    ]
    malformed = ["01", "+1", ".5", "5.", "1e", "NaN", "0x1", "1\f", "١"]
    values = [*valid, *malformed]
    expected = {
        n: float(text) if text in valid else None for n, text in enumerate(values)
    }
    for extra_keys in ("", ', "z": 1'):
        bodies = [cost_body(value + extra_keys) for value in values]
        validated_df = requests.validate_bodies(make_requests(spark, bodies))
        assert (
            collect_by_key(validated_df, "request_id", f"features.{COST}") == expected
        )


def test_required_features_and_bounds_are_configurable(spark):
    required = {
        "a": requests.Bounds(),
        "b": requests.Bounds(0, 5),
        "c": requests.Bounds(),
    }
    validated_df = requests.validate_bodies(
        make_requests(spark, ['{"b": 6, "x": 1, "y": 1}']), required
    )
    (row,) = collect_records(validated_df)
    assert row["errors"] == [
        "Missing required features: a, c",
        "b must be less than or equal to 5.",
    ]
    assert row["warnings"] == ["Unexpected features received: x, y"]
    assert (row["passed"], row["checked_feature_count"]) == (False, 3)


def test_each_scored_request_is_logged_exactly_once(spark, output_dir):
    deployments_df = table(
        spark, "deployments", [make_deployment(intercept=-4.0, slope=2.0)]
    )
    rows = [make_request(1, cost_body('5, "zone": 1'))] * 3 + [
        make_request(2, cost_body(1)),
        make_request(3, cost_body("true")),
        make_request(4, cost_body("true"), series_id=None),
        make_request(5, cost_body(2)),
    ]
    jobs.score_and_log(
        table(spark, "score_requests", rows[:4]), deployments_df, output_dir
    )
    outcomes_df = jobs.score_and_log(
        table(spark, "score_requests", rows), deployments_df, output_dir
    )
    assert collect_by_key(
        outcomes_df, "request_id", "outcome", PREDICTED, "model_version"
    ) == {
        1: ("scored", 6, "1"),
        2: ("invalid_prediction", None, None),
        3: ("invalid_input", None, None),
        4: ("no_deployment", None, None),
        5: ("scored", 0, "1"),
    }

    log_df = prediction_log_table(spark, output_dir).read()
    assert (
        log_df.drop("request_id", "report_id").schema == TABLE_SCHEMAS["prediction_log"]
    )
    first, second = collect_records(log_df, "prediction_timestamp_utc")
    ids = collect_by_key(outcomes_df, "request_id", "prediction_id")
    assert [first["prediction_id"], second["prediction_id"]] == [
        ids[1],
        str(uuid.UUID(ids[5])),
    ]
    assert first["data_quality"]["warnings"] == ["Unexpected features received: zone"]
    assert (
        set(first["actual"].values()) == {None} and first["status"] == "awaiting_actual"
    )


def test_record_actuals_is_idempotent(spark, output_dir):
    documents = [make_document(1), make_document(2, actual=3.0), make_document(3)]
    reports = [report(11, 1, 20.0, 70), report(12, 1, 17.0, 65), report(13, 2, 9.0, 70)]
    reports += [report(14, 9, 1.0, 70), report(15, 3, -1.0, 70)]
    jobs.import_log(table(spark, "prediction_log", documents), output_dir)

    actual = {
        "actual_next_hour_cost": 17,
        "received_timestamp_utc": time_at(minutes=65),
    }
    expected = [row | {"request_id": None, "report_id": None} for row in documents]
    expected[0].update(status="completed", actual=actual, report_id=12)
    for expected_updates in (1, 0):
        completed_df = jobs.record_actuals(
            table(spark, "actual_reports", reports * 2), output_dir
        )
        assert completed_df.count() == expected_updates
        assert (
            collect_records(
                prediction_log_table(spark, output_dir).read(), "prediction_id"
            )
            == expected
        )
        outcomes_df = StoredTable(spark, f"{output_dir}/report_outcomes").read()
        assert collect_by_key(outcomes_df, "report_id", "outcome") == {
            11: "already_recorded",
            12: "recorded",
            13: "already_recorded",
            14: "unknown_prediction",
            15: "invalid_cost",
        }


def score_with_csv_module(upload, model):
    """Return the predicted costs for an upload, or its outcome string if it is rejected."""
    if model is None:
        return "no_deployment"
    if not (upload["file_name"] or "").lower().endswith(".csv"):
        return "not_csv"
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(upload["content"] + "\nend", newline=""))
    )
    if last_row != ["end"] or not rows or max(map(len, rows)) > len(rows[0]):
        return "unparsable"
    if COST not in rows[0]:
        return "missing_column"
    try:
        costs = [float(row[rows[0].index(COST)].replace("\n", "?")) for row in rows[1:]]
    except (ValueError, IndexError):
        return "invalid_value"
    if not all(0 <= cost < math.inf for cost in costs):
        return "invalid_value"
    forecasts = [model["intercept"] + model["slope"] * cost for cost in costs]
    return (
        forecasts
        if all(0 <= value < math.inf for value in forecasts)
        else "invalid_prediction"
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_upload_parsing_matches_csv_module(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    models = {
        row["series_id"]: row for row in read_stored_rows(data_dir, "deployments")
    }
    expected = []
    for upload in read_stored_rows(data_dir, "score_uploads"):
        result = score_with_csv_module(upload, models.get(upload["series_id"]))
        if isinstance(result, str):
            expected.append((upload["upload_id"], 0, result, None))
        else:
            expected += [
                (upload["upload_id"], n, "scored", x) for n, x in enumerate(result, 1)
            ]
    result_df = queries.score_csv_uploads(spark, data_dir).select(
        "upload_id", "record_number", "outcome", "predicted_next_hour_cost"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
