"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from costloom import cli
from costloom.catalogue import QUERIES
from costloom.sources.csv_files import write_csv
from tests import builders
from tests.support import (
    add_parquet_file,
    time_at,
    collect_by_key,
    collect_records,
    table,
    write_files,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("data")
    old_timestamp = time_at(days=-3650)
    inputs = {
        "billing_charges": [builders.make_charge()],
        "cost_history": [builders.make_cost_line()],
        "vm_samples": [builders.sample(0)],
        "hourly_metrics": builders.make_daily_cycle(60),
        "deployments": [builders.make_deployment()],
        "model_runs": [builders.run(1)],
        "promotion_approvals": [builders.make_approval(1, "2")],
        "score_requests": [builders.make_request(1, builders.cost_body(5))],
        "prediction_log": [
            builders.make_document(1, prediction_timestamp_utc=old_timestamp)
        ],
        "actual_reports": [builders.report(1, 1, 2.0, 70)],
    }
    for name, rows in inputs.items():
        add_parquet_file(input_dir, name, rows)
    for name in ("billing_charges", "cost_history", "hourly_metrics"):
        write_csv(table(spark, name, inputs[name]), str(input_dir / f"{name}.csv"))
    return input_dir


def test_list_prints_every_query_with_one_line_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("query top_charges --data {0} --format csv", "top_charges"),
        ("billing --input {0}/billing_charges.csv --rows 1 --columns 17", "daily_cost"),
        ("cost-history --input {0}/cost_history.csv", "cost_history"),
        ("split --hourly-csv {0}/hourly_metrics.csv", "splits"),
        ("vm-features --data {0}", "vm_features"),
        ("forecast --data {0}", "next_hour"),
        ("score-csv --data {0} --input {0}/hourly_metrics.csv", "batch_forecasts"),
        ("profiles --data {0}", "profiles"),
        ("anomalies --data {0}", "anomaly_rates"),
        ("score --data {0}", "prediction_log"),
        ("record-actuals --data {0}", "report_outcomes"),
        ("check --data {0} --run-once --interval-seconds 60", "checks"),
        ("check --data {0} --run-once --retrain", "attempts"),
        ("cost-history --input {0}/cost_history.csv --single-line", "cost_history"),
        ("retrain --data {0} --register", "registered_models"),
        ("approve --data {0}", "ledger"),
        ("datasets --data {0}", "acceptance"),
        ("retrain --data {0} --minimum-rows 50 --minimum-improvement 5", "reports"),
        ("promote --data {0}", "versions"),
        ("stream provider-days --data {0} --state-partitions 1", "provider_days"),
    ],
)
def test_command_writes_output_table(data_dir, output_dir, command, written):
    assert cli.main([*command.format(data_dir).split(), "--output", output_dir]) == 0
    assert list(Path(output_dir, written).glob("*/_SUCCESS"))


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "billing --input {0}/billing_charges.csv --rows 2",
            "row_count is 1, expected 2",
        ),
        ("telemetry --input {0}/absent", "not found"),
        ("check --data {0} --interval-seconds 59", "at least 60 seconds"),
    ],
)
def test_invalid_input_exits_with_error_message(
    data_dir, output_dir, capsys, command, message
):
    assert cli.main([*command.format(data_dir).split(), "--output", output_dir]) == 1
    assert message in capsys.readouterr().err
    assert not Path(output_dir).exists()


def test_jobs_read_upstream_output_from_shared_directory(spark, tmp_path):
    def run_cli(command):
        assert (
            cli.main([*command.format(tmp_path).split(), "--output", str(tmp_path)])
            == 0
        )

    write_files(
        tmp_path / "bundle",
        {"deployment_manifest.json": builders.make_manifest(slope=2)},
    )
    run_cli("deploy --input {0}/bundle")
    add_parquet_file(
        tmp_path,
        "score_requests",
        [builders.make_request(1, builders.cost_body(5), series_id=0)],
    )
    run_cli("score --data {0}")
    (prediction,) = collect_records(QUERIES["recent_predictions"](spark, str(tmp_path)))
    actual_report = builders.report(
        1, 1, 13.0, 70, prediction_id=prediction["prediction_id"]
    )
    add_parquet_file(tmp_path, "actual_reports", [actual_report])
    run_cli("record-actuals --data {0}")
    run_cli("table prediction_log --compact")
    assert collect_by_key(
        QUERIES["performance_report"](spark, str(tmp_path)), "series_id", "mae"
    ) == {0: 3}


@pytest.mark.parametrize(
    ("command", "name", "rows"),
    [
        ("score --data {0}", "recent_predictions", 2),
        ("cost-history --input {0}/cost_history.csv", "cost_spike_report", 1),
    ],
)
def test_stored_table_can_be_used_as_query_input(
    spark, data_dir, output_dir, command, name, rows
):
    assert cli.main([*command.format(data_dir).split(), "--output", output_dir]) == 0
    assert QUERIES[name](spark, output_dir).count() == rows


def test_split_accepts_clean_series_from_telemetry_job(tmp_path, output_dir):
    readings = [[1_767_225_600 + 3600 * hour, *[hour] * 10] for hour in range(12)]
    archive_dir = write_files(
        tmp_path / "archive", {"1.csv": builders.make_vm_file(readings)}
    )
    assert cli.main(["telemetry", "--input", archive_dir, "--output", output_dir]) == 0
    series_args = [
        "--hourly-csv",
        f"{output_dir}/clean_hourly_series",
        "--series-column",
        "fleet_id",
    ]
    assert cli.main(["split", *series_args, "--output", output_dir]) == 0
    assert len(list(Path(output_dir).glob("splits/*/split_name=*"))) == 3


def test_exported_champions_can_be_redeployed(spark, data_dir, output_dir):
    assert cli.main(["export", "--data", str(data_dir), "--output", output_dir]) == 0
    assert (
        cli.main(["deploy", "--input", f"{output_dir}/bundles", "--output", output_dir])
        == 0
    )
    check_df = QUERIES["deployment_check"](spark, output_dir)
    assert collect_by_key(
        check_df, "series_id", "usable", "reference_sample_count"
    ) == {1: (True, 40)}


def test_ticks_align_to_interval_boundaries(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(cli.time, "time", lambda: 130.0)
    monkeypatch.setattr(cli.time, "sleep", sleep_durations.append)
    ticker = cli.ticks(60)
    assert [next(ticker), next(ticker), *cli.ticks(None)] == [None] * 3
    assert sleep_durations == [50]
