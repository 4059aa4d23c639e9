"""Tests for streaming jobs with late-arriving files, restarts and replayed micro-batches."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from costloom.errors import DataQualityError
from costloom.monitoring.queries import performance_report
from costloom.schemas import ACTUAL
from costloom.serving.log import prediction_log_table
from costloom.sources.store import StoredTable
from costloom.sql_statements import load_statements
from costloom.streaming import costs, monitors, predictions, service, usage
from costloom.streaming.runner import StreamRun
from tests.awkward_data import edge_case_rows
from tests.builders import (
    cost_body,
    make_deployment,
    make_document,
    prediction_id,
    report,
    make_request,
    sample,
)
from tests.support import (
    add_parquet_file,
    assert_same_tables,
    time_at,
    collect_by_key,
    collect_records,
    run_sql,
)


def logged_requests(run):
    return predictions.flatten_logged_requests(predictions.score_arriving_requests(run))


# SQL statement name -> (job, {source table: arrival time column, or None}).
JOBS = {
    "stream_provider_daily_cost": (costs.track_provider_days, {"cost_history": None}),
    "stream_cost_spikes": (costs.track_daily_spikes, {"cost_history": None}),
    "stream_sliding_error": (monitors.track_sliding_error, {"prediction_log": None}),
    "stream_daily_drift": (monitors.track_daily_drift, {"prediction_log": None}),
    "stream_score_requests": (logged_requests, {"score_requests": None}),
    "stream_fleet_hourly_usage": (
        usage.track_fleet_hours,
        {"vm_samples": "received_at"},
    ),
    "stream_match_actuals": (
        predictions.match_arriving_actuals,
        {"prediction_log": "prediction_timestamp_utc", "actual_reports": "received_at"},
    ),
}


@pytest.fixture
def run(spark, tmp_path, output_dir):
    return StreamRun(spark, str(tmp_path), output_dir, state_partitions=2)


def write_feed_chunk(run, feeds, chunk_index):
    for name, time_col in feeds.items():
        rows = edge_case_rows(name)
        if time_col:
            rows.sort(key=lambda row, time_col=time_col: row[time_col] or time_at())
        chunk_size = len(rows) // 3 + 1
        add_parquet_file(
            Path(run.data_dir),
            name,
            rows[chunk_index * chunk_size : (chunk_index + 1) * chunk_size],
        )


@pytest.mark.parametrize("name", JOBS)
def test_failure_between_write_and_commit_does_not_lose_or_duplicate_rows(
    run, monkeypatch, name
):
    monkeypatch.setattr(
        "costloom.streaming.runner.is_single_machine", lambda spark: False
    )
    job, feeds = JOBS[name]
    add_parquet_file(Path(run.data_dir), "deployments", edge_case_rows("deployments"))
    write_feed_chunk(run, feeds, 0)
    job(run)

    def inject_failure(write):
        def write_then_fail(table, df):
            write(table, df)
            raise RuntimeError("stopped on purpose")

        return write_then_fail

    write_feed_chunk(run, feeds, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(StoredTable, "upsert", inject_failure(StoredTable.upsert))
        patch.setattr(StoredTable, "append", inject_failure(StoredTable.append))
        job(run)

    write_feed_chunk(run, feeds, 2)
    result_df = job(replace(run, final=True))
    expected = run_sql(load_statements()[name], run.data_dir)
    assert_same_tables(result_df.select(expected.column_names).toArrow(), expected)


def test_hourly_windows_are_written_on_close_and_not_closed_by_clock_skew(
    run, tmp_path
):
    future_sample = sample(6000, delay_minutes=-5920, vm_id=2)
    add_parquet_file(
        tmp_path, "vm_samples", [sample(0), sample(30, 11), sample(75), future_sample]
    )
    assert collect_by_key(
        usage.track_fleet_hours(run), "time_bucket", "sample_count"
    ) == {time_at(0): 1}

    add_parquet_file(tmp_path, "vm_samples", [sample(71, 10), sample(5, 80)])
    add_parquet_file(tmp_path, "vm_samples", [sample(90)])
    closed_df = usage.track_fleet_hours(replace(run, final=True, files_per_batch=1))
    assert collect_by_key(closed_df, "time_bucket", "sample_count") == {
        time_at(0): 1,
        time_at(1): 3,
        time_at(100): 1,
    }
    late_counts_df = run.table("late_sample_counts", ["fleet_id"]).read()
    assert collect_by_key(late_counts_df, "fleet_id", "count") == {1: 2}
    with pytest.raises(DataQualityError, match="declared ended"):
        usage.track_fleet_hours(run)


def test_out_of_order_files_raise_data_quality_error(run, tmp_path):
    add_parquet_file(tmp_path, "vm_samples", [sample(600)])
    usage.track_fleet_hours(run)
    add_parquet_file(tmp_path, "vm_samples", [sample(0)])
    for attempt in (run, run, replace(run, final=True)):
        with pytest.raises(DataQualityError, match="out of order"):
            usage.track_fleet_hours(attempt)


def test_earliest_report_in_window_is_matched_and_others_are_quarantined(run, tmp_path):
    add_parquet_file(
        tmp_path,
        "prediction_log",
        [make_document(0), make_document(1), make_document(2)],
    )
    add_parquet_file(
        tmp_path, "actual_reports", [report(1, 2, 9.0, 1), report(3, 0, 20.0, 60)]
    )
    later_reports = [
        report(2, 0, 18.0, 60),
        report(4, 1, -1.0, 61),
        report(5, 1, 16.0, 181),
    ]
    add_parquet_file(
        tmp_path,
        "actual_reports",
        [*later_reports, *later_reports, report(6, 2, 9.0, 183)],
    )
    matches_df = predictions.match_arriving_actuals(
        replace(run, final=True, files_per_batch=1)
    )
    assert collect_by_key(
        matches_df, "prediction_id", "report_id", "absolute_error"
    ) == {
        prediction_id(0): (2, 3),
        prediction_id(1): (5, 1),
        prediction_id(2): (None, None),
    }
    unused = collect_by_key(run.table("unused_reports").read(), "report_id", "reason")
    assert unused == {1: "unmatched", 3: "unmatched", 4: "invalid_cost", 6: "unmatched"}


def test_rejected_requests_are_quarantined_once(run, tmp_path):
    add_parquet_file(tmp_path, "deployments", [make_deployment()])
    for _ in range(2):
        rows = [
            make_request(1, cost_body(5)),
            make_request(2, "{"),
            make_request(3, cost_body(5), series_id=9),
        ]
        add_parquet_file(tmp_path, "score_requests", rows)
    logged_df = logged_requests(replace(run, files_per_batch=1))
    assert collect_by_key(logged_df, "request_id", "predicted_next_hour_cost") == {1: 5}
    rejected = collect_by_key(
        run.table("rejected_requests").read(), "request_id", "reason", "received_at"
    )
    assert rejected == {
        2: ("invalid_input", time_at() + timedelta(minutes=2)),
        3: ("no_deployment", time_at() + timedelta(minutes=3)),
    }


@pytest.mark.parametrize("name", ["stream_match_actuals", "stream_fleet_hourly_usage"])
def test_epoch_and_sentinel_timestamps_do_not_drop_rows(run, tmp_path, name):
    timestamps = [datetime(year, 1, 1, tzinfo=UTC) for year in (1900, 1970, 2026)]
    timestamps.append(datetime(9999, 12, 31, 5, tzinfo=UTC))
    for n, timestamp in enumerate(timestamps):
        add_parquet_file(
            tmp_path,
            "prediction_log",
            [make_document(n, prediction_timestamp_utc=timestamp)],
        )
        add_parquet_file(
            tmp_path, "actual_reports", [report(n, n, 9.0, 0, received_at=timestamp)]
        )
        add_parquet_file(
            tmp_path,
            "vm_samples",
            [sample(0, sampled_at=timestamp, received_at=timestamp)],
        )
    expected = run_sql(load_statements()[name], run.data_dir)
    result_df = JOBS[name][0](replace(run, final=True))
    assert expected.num_rows == 4
    assert_same_tables(result_df.select(expected.column_names).toArrow(), expected)


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (predictions.score_arriving_requests, "prediction_log"),
        (monitors.track_daily_drift, "daily_bins"),
    ],
)
def test_micro_batch_reads_only_affected_day_partitions(run, tmp_path, job, stored):
    def write_and_process_batch(minute):
        add_parquet_file(
            tmp_path, "score_requests", [make_request(minute, cost_body(5))]
        )
        add_parquet_file(tmp_path, "prediction_log", [make_document(minute)])
        job(run)

    add_parquet_file(tmp_path, "deployments", [make_deployment()])
    write_and_process_batch(1)
    (first_day_file,) = Path(run.output_dir, stored).glob("*/day=2026-01-01/*.parquet")
    first_day_file.write_text("ruined on purpose, so that reading it would fail")
    write_and_process_batch(2000)
    write_and_process_batch(2000)
    assert len(list(Path(run.output_dir, stored).glob("*/day=2026-01-02"))) >= 1


def test_streamed_prediction_is_completed_and_appears_in_batch_report(spark, tmp_path):
    run = StreamRun(spark, str(tmp_path), str(tmp_path))
    add_parquet_file(tmp_path, "deployments", [make_deployment()])
    add_parquet_file(
        tmp_path,
        "score_requests",
        [make_request(1, cost_body(5)), make_request(2, "{")],
    )
    assert collect_by_key(service.serve_and_monitor(run), "series_id", "mae") == {
        1: None
    }

    (log_record,) = collect_records(prediction_log_table(spark, run.output_dir).read())
    # Two reports with the same timestamp arrive in different micro-batches; the tie-break winner arrives second.
    prediction_id = log_record["prediction_id"]
    losing_report, winning_report = (
        report(n, 0, 5.0 + n, 70, prediction_id=prediction_id) for n in (8, 3)
    )
    for batch in (
        [losing_report, report(1, 404, 1.0, 60)],
        [winning_report, losing_report],
    ):
        add_parquet_file(tmp_path, "actual_reports", batch)
    recommendations_df = service.serve_and_monitor(replace(run, files_per_batch=1))
    assert collect_by_key(recommendations_df, "series_id", "mae", "decision") == {
        1: (3, "wait_for_data")
    }
    assert collect_by_key(
        performance_report(spark, run.data_dir), "series_id", "mae"
    ) == {1: 3}
    rejected = collect_by_key(
        run.table("rejected_reports").read(), "report_id", "reason"
    )
    assert rejected == {1: "unknown_prediction", 8: "already_recorded"}
    with pytest.raises(ValueError, match="can't be streamed"):
        monitors.track_sliding_error(run)


def sql_rows(name, data_dir):
    return run_sql(load_statements()[name], data_dir).to_pylist()


def expected_log_after_serving(data_dir):
    """Return the expected final log documents, derived from SQL, and the newly completed ids.

    Newly logged documents are given ids that sort after the existing ones.
    """
    merged_rows = sql_rows("record_actual_costs", data_dir)
    actuals = {
        row["prediction_id"]: row[ACTUAL] for row in merged_rows if row["updated"]
    }
    documents = edge_case_rows("prediction_log")
    for row in documents:
        if row["prediction_id"] in actuals:
            row.update(
                status="completed", actual={ACTUAL: actuals[row["prediction_id"]]}
            )
    for row in sql_rows("stream_score_requests", data_dir):
        new_document = make_document(
            0, row["current_hour_cost"], prediction_id=f"~{row['request_id']:09d}"
        )
        new_document.update(
            series_id=row["series_id"], prediction_timestamp_utc=row["received_at"]
        )
        new_document["model"]["version"] = row["model_version"]
        documents.append(new_document)
    return documents, set(actuals)


def test_service_matches_batch_results_after_failure_and_restart(
    run, tmp_path, monkeypatch
):
    feeds = {"score_requests": "received_at", "actual_reports": "received_at"}
    for name in ("deployments", "prediction_log"):
        add_parquet_file(tmp_path, name, edge_case_rows(name))
    write_feed_chunk(run, feeds, 0)

    def fail_after_log_upsert(table, df, upsert=StoredTable.upsert):
        result = upsert(table, df)
        if table.path.endswith("prediction_log"):
            raise RuntimeError("stopped on purpose")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(StoredTable, "upsert", fail_after_log_upsert)
        service.serve_and_monitor(run)
    write_feed_chunk(run, feeds, 1)
    write_feed_chunk(run, feeds, 2)
    recommendations_df = service.serve_and_monitor(run)
    log_df = prediction_log_table(run.spark, run.output_dir).read()

    expected_log, completed_ids = expected_log_after_serving(tmp_path)
    add_parquet_file(tmp_path / "final", "prediction_log", expected_log)
    add_parquet_file(tmp_path / "final", "deployments", edge_case_rows("deployments"))
    status, drift, performance = (
        {row["series_id"]: row for row in sql_rows(name, tmp_path / "final")}
        for name in ("retraining_status", "drift_report", "performance_report")
    )
    records = collect_records(service.with_log_counts(recommendations_df, log_df))
    assert len(records) == len(status)
    for row in records:
        series_id = row["series_id"]
        ids = [
            entry["prediction_id"]
            for entry in expected_log
            if entry["series_id"] == series_id
        ]
        counts = (
            len(ids),
            sum(x.startswith("~") for x in ids),
            sum(x in completed_ids for x in ids),
        )
        assert (
            row["document_count"],
            row["logged_requests"],
            row["recorded_actuals"],
        ) == counts
        assert row["decision"] == status[series_id]["decision"]
        expected = drift.get(series_id, {}).get("psi"), performance[series_id]["mae"]
        assert (row["psi"], row["mae"]) == pytest.approx(expected)
