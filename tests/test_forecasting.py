"""Tests for validation, feature engineering and dataset splits of hourly series."""

import pytest

from costloom.errors import MissingColumnsError
from costloom.forecasting import features, jobs, splits, validation
from costloom.schemas import TARGET
from costloom.sources.csv_files import write_csv
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table
from tests.builders import make_daily_cycle, make_hourly_series
from tests.support import (
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    table,
)


def make_hourly_df(spark, *series):
    return table(spark, "hourly_metrics", [row for rows in series for row in rows])


def test_series_span_validity_matches_full_validation_report(spark, awkward_dir):
    hourly_df = read_table(spark, awkward_dir, "hourly_metrics")
    report_df = validation.build_validation_report(hourly_df).filter(
        "check_name = 'row_count'"
    )
    validity_by_series = collect_by_key(
        validation.compute_series_spans(hourly_df), "series_id", "is_valid"
    )
    assert validity_by_series == collect_by_key(report_df, "series_id", "series_valid")
    assert set(validity_by_series.values()) == {True, False}


def test_csv_round_trip_preserves_invalid_data(spark, awkward_dir, output_dir):
    hourly_df = read_table(spark, awkward_dir, "hourly_metrics")
    write_csv(hourly_df, output_dir)
    assert_same_rows(validation.read_hourly(spark, output_dir), hourly_df)


def test_read_hourly_allows_single_series_without_key_but_requires_all_metrics(
    spark, tmp_path
):
    hourly_df = make_hourly_df(spark, make_hourly_series([1, 2, 3], series_id=0))
    write_csv(hourly_df.drop("series_id"), str(tmp_path / "single"))
    assert_same_rows(
        validation.read_hourly(spark, str(tmp_path / "single"), key=None), hourly_df
    )
    write_csv(hourly_df.drop("cpu_mean", "active_vms"), str(tmp_path / "narrow"))
    with pytest.raises(MissingColumnsError, match="active_vms, cpu_mean"):
        validation.read_hourly(spark, str(tmp_path / "narrow"))


def test_builds_features_for_valid_series_and_records_rejection_reasons(
    spark, output_dir
):
    duplicated_series = make_hourly_series([1, 2, 3], series_id=2)
    valid_series = make_hourly_series([41, 17, 88, 60, 3, 72])
    hourly_df = make_hourly_df(
        spark, valid_series, duplicated_series, duplicated_series[:1]
    )
    feature_rows = collect_records(
        jobs.build_modelling_table(hourly_df, output_dir), "time_bucket"
    )
    assert len(feature_rows) == 4 and list(feature_rows[0])[2:] == [
        *features.FEATURES,
        TARGET,
    ]
    expected = {
        "time_bucket": time_at(1),
        "day_of_week": 3,
        "cost_lag_1": 41,
        TARGET: 88,
    }
    expected["cpu_change"] = valid_series[1]["cpu_mean"] - valid_series[0]["cpu_mean"]
    assert expected.items() <= feature_rows[0].items()
    rejected_df = StoredTable(spark, f"{output_dir}/refused_series").read()
    assert collect_by_key(rejected_df, "series_id", "failed_checks") == {
        2: ["duplicate_timestamps", "non_hourly_intervals"]
    }


def test_features_do_not_leak_future_data(spark):
    past_rows = make_daily_cycle(40)

    def build_cutoff_row(future_rows):
        features_df = features.build_modelling_rows(
            make_hourly_df(spark, past_rows, future_rows), with_history=True
        )
        return collect_records(
            features_df.filter(features_df.time_bucket == time_at(39))
        )[0]

    baseline_row, spike_row = (
        build_cutoff_row(make_hourly_series([cost] * 3, start=40)) for cost in (50, 99)
    )
    assert {name for name in baseline_row if baseline_row[name] != spike_row[name]} == {
        TARGET
    }


def test_serving_features_match_training_features(spark):
    series = make_daily_cycle(60)
    serving_df = features.build_latest_features(make_hourly_df(spark, series[-3:-1]))
    training_df = features.build_modelling_rows(make_hourly_df(spark, series)).select(
        serving_df.columns
    )
    assert (
        collect_records(serving_df) == collect_records(training_df, "time_bucket")[-1:]
    )


def test_split_sizes_use_float_arithmetic_and_short_series_are_reported(
    spark, output_dir
):
    expected = {7: [4, 1, 2], 90: [62, 13, 15], 100: [70, 15, 15], 717: [501, 107, 109]}
    hourly_df = make_hourly_df(
        spark,
        *[
            make_hourly_series(range(size + 2), series_id=size)
            for size in (6, *expected)
        ],
    )
    periods = collect_records(
        splits.summarize_split_periods(jobs.publish_splits(hourly_df, output_dir)),
        "first_hour",
    )
    for size, counts in expected.items():
        assert [
            row["sample_count"] for row in periods if row["series_id"] == size
        ] == counts
    unsplittable_df = StoredTable(spark, f"{output_dir}/unsplittable_series").read()
    assert collect_by_key(unsplittable_df, "series_id", "hour_count") == {6: 8}


@pytest.mark.parametrize("shares", [(0, 0.2), (0.7, 0), (0.8, 0.2)])
def test_split_ratios_must_all_be_positive(shares):
    with pytest.raises(ValueError):
        splits.SplitRatios(*shares)
