"""Tests for column expressions. All malformed strings in this module are synthetic."""

import uuid

import pytest
from pyspark.sql.functions import col

from costloom.functions import accuracy, json_values, numeric, text, times
from tests.support import INF, NAN, time_at, collect_records


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    rows = collect_records(
        df.select("place", column_fn(col("value")).alias("result")), "place"
    )
    return [row["result"] for row in rows]


def test_read_time_parses_supported_formats(spark):
    cases = {
        "2026-01-01": time_at(),
        " 2026-01-01 03:00:00 ": time_at(3),
        "2026-01-01T03:00:00.25Z": time_at(3, milliseconds=250),
        "2026-01-01T03:00:00+02:00": time_at(1),
        "2025-12-31T17:30:00.000001-07:30": time_at(1, microseconds=1),
    }
    assert evaluate(spark, text.read_time, cases) == list(cases.values())


def test_read_time_returns_null_for_malformed_or_invalid_timestamps(spark):
    values = [
        "2026",
        "2026-1-1",
        "2026-02-30",
        "2026-01-01T03:00",
        "2026-01-01\n",
        "now",
        "",
        None,
    ]
    assert set(evaluate(spark, text.read_time, values)) == {None}


def test_read_number_parses_only_finite_decimals(spark):
    cases = {" 1.5 ": 1.5, "-2E-3": -0.002, "+.5": 0.5, "3.": 3.0}
    assert evaluate(spark, text.read_number, cases) == list(cases.values())
    invalid = ["NaN", "inf", "1e999", "1.5d", "0x1p3", "1,204.50", "\t1", "١", "", None]
    assert set(evaluate(spark, text.read_number, invalid)) == {None}


def test_is_quantity_requires_finite_non_negative_values(spark):
    values = [0.0, -0.0, 2.0, -1.0, NAN, INF, -INF, None]
    assert (
        evaluate(spark, numeric.is_quantity, values, "double")
        == [True] * 3 + [False] * 5
    )


def test_floor_divide_is_exact_for_negative_and_large_values(spark):
    values = [-7, -5, 0, 7, 2**62 + 1]
    actual = evaluate(spark, lambda value: times.floor_divide(value, 5), values, "long")
    assert actual == [value // 5 for value in values]


def test_name_based_uuid_is_deterministic_and_well_formed(spark):
    first, second, repeated = evaluate(spark, text.name_based_uuid, ["a", "b", "a"])
    assert first == repeated != second
    assert str(uuid.UUID(first)) == first and uuid.UUID(first).version == 8


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    def is_json_object(value):
        return json_values.parse_json_object(value).isNotNull()

    assert all(evaluate(spark, is_json_object, ["{}", ' {"a": {"b": 1, "b": 2}}\n']))
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2]',
        "{},{}",
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1,}', '{"a": 01}', '{"a": [1', "[{}]", "null", "", None]
    assert not any(evaluate(spark, is_json_object, invalid))


def test_accuracy_metrics_match_known_values(spark):
    df = spark.createDataFrame([(1.0, -1.0), (3.0, 1.0)], "actual double, error double")
    metrics = df.agg(
        *accuracy.error_summary("error"),
        accuracy.mape("error", "actual"),
        accuracy.r_squared("error", "actual"),
    ).first()
    assert tuple(metrics) == pytest.approx((2, 1, 1, 0, 200 / 3, 0))


def test_constant_values_have_zero_std_and_null_r_squared(spark):
    df = spark.createDataFrame([(0.1,)] * 7, "x double")
    agg_exprs = (
        numeric.sample_std("x"),
        numeric.population_std("x"),
        accuracy.r_squared("x", "x"),
    )
    assert tuple(df.agg(*agg_exprs).first()) == (0, 0, None)
