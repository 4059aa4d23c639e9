"""Tests for the telemetry archive and its derived time series. Malformed files are synthetic."""

from operator import itemgetter
from pathlib import Path

import numpy as np
import pytest

from costloom.session import checkpointed
from costloom.sources.csv_files import write_csv
from costloom.sources.folders import list_files
from costloom.sources.store import StoredTable
from costloom.sources.tables import read_table
from costloom.telemetry import archive, fleets, jobs, machines
from tests.builders import sample, make_vm_file
from tests.support import (
    EPOCH,
    assert_same_rows,
    time_at,
    collect_by_key,
    collect_records,
    settings,
    table,
    write_files,
)

HEADER = list(archive.HEADER_NAMES.values())


def make_sample_fields(minutes, cpu=50):
    return [
        int(EPOCH.timestamp()) + 60 * minutes,
        2,
        4000,
        2000,
        cpu,
        4096,
        1024,
        1,
        2,
        3,
        4,
    ]


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    padded_header = [f" {name} " for name in HEADER]
    dirty_rows = [
        make_sample_fields(0, "n/a"),
        [],
        HEADER,
        make_sample_fields(5)[:3],
        ["soon"],
        make_sample_fields(9, " 7 "),
    ]
    files = {
        "fleet_id=7/site a/1.csv": make_vm_file(
            [make_sample_fields(0, 10), make_sample_fields(0, 10)]
        ),
        "fleet_id=7/site a/2.csv": make_vm_file(
            [make_sample_fields(0, 20)[::-1]], padded_header[::-1]
        ),
        "fleet_id=8/x/y/z/3.csv": "\r\n"
        + make_vm_file(dirty_rows).replace("\n", "\r\n"),
        "_old/4.csv": make_vm_file([make_sample_fields(0, 40)]),
        "fleet_id=8/5.csv": "",
        "fleet_id=8/6.csv": make_vm_file([make_sample_fields(0)[:10]], HEADER[:10]),
        "fleet_id=8/7.csv": make_vm_file(
            [make_sample_fields(0), [*make_sample_fields(5), 1]]
        ),
        "fleet_id=8/8 (c++ 5%).csv": make_vm_file([make_sample_fields(0)]),
        "fleet_id=8/_9.csv": make_vm_file([make_sample_fields(0)]),
        "fleet_id=8/notes.txt": "moved racks",
    }
    return write_files(tmp_path_factory.mktemp("archive"), files)


def test_each_file_is_parsed_using_its_own_header(spark, archive_dir, output_dir):
    samples = collect_records(
        jobs.ingest_archive(spark, archive_dir, output_dir), "vm_id", "sampled_at"
    )
    get_fields = itemgetter("fleet_id", "vm_id", "sampled_at", "cpu_pct")
    assert [get_fields(row) for row in samples] == [
        (7, 1, time_at(), 10),
        (7, 1, time_at(), 10),
        (7, 2, time_at(), 20),
        (8, 3, time_at(), None),
        (8, 3, time_at(minutes=5), None),
        (8, 3, time_at(minutes=9), 7),
        (0, 4, time_at(), 40),
    ]
    skipped_df = StoredTable(spark, f"{output_dir}/skipped_files").read()
    assert collect_by_key(skipped_df, "file_path", "reason") == {
        "5.csv": "empty_file",
        "6.csv": "missing_columns",
        "7.csv": "overlong_line",
        "8 (c++ 5%).csv": "bad_name",
        "_9.csv": "bad_name",
        "notes.txt": "bad_name",
    }


@pytest.mark.parametrize("large_bytes", [1, 10**6])
def test_special_characters_in_paths_do_not_fail_the_job(spark, tmp_path, large_bytes):
    invalid_names = [
        "dump 10:30.csv",
        "1[a].csv",
        "*.csv",
        "{1,2}.csv",
        "1.csv.gz",
        ".1.csv",
    ]
    names = [*invalid_names, "at 10:30/2.csv", "rack[1]/3.csv"]
    input_dir = write_files(
        tmp_path, dict.fromkeys(names, make_vm_file([make_sample_fields(0)]))
    )
    samples_df, skipped_df = archive.read_archive(spark, input_dir, large_bytes)
    assert collect_by_key(samples_df, "vm_id", "cpu_pct") == {2: 50, 3: 50}
    assert collect_by_key(skipped_df, "file_path", "reason") == dict.fromkeys(
        invalid_names, "bad_name"
    )


def test_split_file_reads_match_whole_file_reads(spark, archive_dir):
    whole = archive.read_archive(spark, archive_dir)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        split = archive.read_archive(spark, archive_dir, large_bytes=100)
        assert_same_rows(split.samples, whole.samples)
        assert_same_rows(split.skipped, whole.skipped)


def test_approximate_deciles_have_rank_error_within_half_a_percent(spark, sample_dir):
    samples_df = read_table(spark, sample_dir, "vm_samples")
    by_fleet = samples_df.toPandas().groupby("fleet_id")
    edges = collect_records(fleets.approximate_decile_edges(samples_df))
    assert {row["decile"] for row in edges} == set(range(1, 10))
    for row in edges:
        values = by_fleet.get_group(row["fleet_id"])[row["metric"]].loc[np.isfinite]
        assert row["sample_count"] == len(values) >= 30
        assert (values < row["edge"]).sum() <= (row["decile"] / 10 + 0.005) * len(
            values
        ) + 1
        assert (values <= row["edge"]).sum() >= (row["decile"] / 10 - 0.005) * len(
            values
        ) - 1


def test_inventory_counts_empty_and_unreadable_files(spark, archive_dir):
    sizes = [path.stat().st_size for path in Path(archive_dir).rglob("*.csv")]
    files_df = archive.with_fleet_id(list_files(spark, archive_dir))
    (row,) = collect_records(archive.summarise_csv_files(files_df, largest=2))
    assert (row["file_count"], row["min_mb"]) == (9, 0)
    assert (row["total_gb"], row["max_mb"]) == (sum(sizes) / 2**30, max(sizes) / 2**20)
    assert row["largest_files"] == ["x/y/z/3.csv", "7.csv"]


def test_vm_features_match_after_summary_csv_round_trip(spark, awkward_dir, output_dir):
    summary_df = checkpointed(
        machines.summarise_vms(read_table(spark, awkward_dir, "vm_samples"))
    )
    write_csv(summary_df, output_dir)
    columns = ("fleet_id", "vm_id", *machines.VM_FEATURES)
    csv_features_df = machines.vm_features(machines.read_vm_summary(spark, output_dir))
    assert_same_rows(
        csv_features_df.select(*columns),
        machines.vm_features(summary_df).select(*columns),
    )


def test_vms_are_weighted_equally_regardless_of_sample_count(spark):
    rows = [sample(minute, cpu_pct=90.0) for minute in range(5)] + [
        sample(0, vm_id=2, cpu_pct=0.0)
    ]
    (bucket,) = collect_records(
        fleets.build_five_minute_series(table(spark, "vm_samples", rows))
    )
    assert (bucket["cpu_mean"], bucket["active_vms"]) == (45, 1)


def test_score_normalisation_ignores_floating_point_noise(spark):
    rows = [sample(minute, cpu_pct=0.1) for minute in (0, 5, 6, 7)]
    series_df = fleets.build_five_minute_series(
        table(spark, "vm_samples", rows).coalesce(1)
    )
    assert len({row["cpu_mean"] for row in collect_records(series_df)}) == 2
    assert {row["cpu_score"] for row in collect_records(series_df)} == {0}


def test_archive_job_builds_clean_hourly_series_idempotently(
    spark, tmp_path, output_dir
):
    rows = [
        make_sample_fields(30, 0),
        make_sample_fields(60, 20),
        make_sample_fields(65, 40),
        make_sample_fields(180, 50),
        make_sample_fields(240, 100),
    ]
    files = {
        "fleet_id=1/1.csv": make_vm_file(rows),
        "fleet_id=2/1.csv": make_vm_file([make_sample_fields(0, 999)]),
    }
    input_dir = write_files(tmp_path / "archive", files)

    first_run_df = jobs.archive_to_hourly_cost(spark, input_dir, output_dir)
    costs = collect_by_key(first_run_df, "time_bucket", "estimated_cost_index")
    assert costs == {
        time_at(1): pytest.approx(30),
        time_at(2): None,
        time_at(3): pytest.approx(50),
    }

    jobs.archive_to_hourly_cost(spark, input_dir, output_dir)
    clean_table = StoredTable(
        spark, f"{output_dir}/clean_hourly_series", file_format="csv"
    )
    assert_same_rows(clean_table.read(), first_run_df)
    assert StoredTable(spark, f"{output_dir}/five_minute_series").read().count() == 6
    assert StoredTable(spark, f"{output_dir}/hourly_series").read().count() == 6
