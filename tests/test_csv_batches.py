"""Tests for reading and scoring CSV files split across tasks. Invalid records are synthetic."""

import csv
import io
import random

from pyspark.sql.functions import spark_partition_id

from costloom.billing.history import read_history
from costloom.schemas import COST, PREDICTED
from costloom.serving.jobs import score_csv_files
from costloom.sources import csv_records
from tests.builders import make_deployment
from tests.support import collect_records, settings, table, write_files

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
}


def run_csv_scoring(spark, input_path, output_dir, **options):
    deployments_df = table(
        spark, "deployments", [make_deployment(1, intercept=-1.0), make_deployment(2)]
    )
    rows = collect_records(
        score_csv_files(input_path, deployments_df, output_dir, **options),
        "record_number",
    )
    results_by_file = {}
    for row in rows:
        result = row["record_number"], row[PREDICTED] or row["outcome"]
        results_by_file.setdefault(row["file_path"].rpartition("/")[2], []).append(
            result
        )
    return results_by_file


def test_records_are_numbered_in_order_when_quoted_fields_span_splits(spark, tmp_path):
    rng = random.Random(1)
    notes = [
        "",
        "plain",
        'say "hi"',
        "a,b",
        "two\nlines",
        "\n\n",
        'x\n"\n' * 150,
        "back\\",
    ]
    rows = [
        [str(number), rng.choice(notes), rng.choice(notes[:4])] for number in range(60)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n\n").writerows(rows)
    with settings(spark, SMALL_SPLITS):
        actual = csv_records.read_records(
            spark, write_files(tmp_path, {"a.csv": buffer.getvalue()})
        )
        actual = collect_records(actual, "record_number")
    assert [row["record_number"] for row in actual] == list(range(60))
    assert list(csv.reader(row["record"] for row in actual)) == rows


def test_invalid_records_and_files_do_not_fail_the_batch(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_LINES", 5)
    files = {
        "series_id=1/mixed.csv": f'note,{COST}\n"a,\nb",10\nc," 20.5 "\n\nd,n/a\ne\nf,1,2\ng,0',
        "series_id=2/turned.csv": f'"{COST}",note,{COST}\r\n7,x,8\r\n',
        "series_id=2/open.csv": f'{COST}\n3\n"4' + "\n5" * 20,
        "series_id=2/bare.csv": f"{COST}\n",
        "series_id=2/empty.csv": "",
        "series_id=2/other.csv": f" {COST}\n1\n",
        "series_id=9/undeployed.csv": f"{COST}\n1\n",
        "own series.csv": f"series_id,{COST}\n1,5\n2,5\n9,5\n",
    }
    expected_errors = [
        "invalid_value",
        "invalid_value",
        "malformed",
        "invalid_prediction",
    ]
    for _ in range(2):
        assert run_csv_scoring(
            spark, write_files(tmp_path / "batches", files), output_dir
        ) == {
            "mixed.csv": list(enumerate([9, 19.5, *expected_errors], 1)),
            "turned.csv": [(1, 7)],
            "open.csv": [(1, 3), (2, "malformed")],
            "empty.csv": [(0, "missing_column")],
            "other.csv": [(0, "missing_column")],
            "undeployed.csv": [(0, "no_deployment")],
            "own series.csv": [(1, 4), (2, 5), (3, "no_deployment")],
        }


def test_file_without_series_column_requires_explicit_series_id(
    spark, tmp_path, output_dir
):
    path = write_files(tmp_path, {"one.csv": f"{COST}\n10\n"}) + "/one.csv"
    assert run_csv_scoring(spark, path, output_dir) == {
        "one.csv": [(0, "missing_column")]
    }
    assert run_csv_scoring(spark, path, output_dir, series_id=1) == {
        "one.csv": [(1, 9)]
    }


def test_large_history_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    for multi_line, service in ((True, "two\nlines"), (False, "one line")):
        text = (
            "time_bucket,provider,service,cost_usd\n"
            + f'2026-01-01,p,"{service}",1\n' * 100
        )
        with settings(spark, SMALL_SPLITS):
            rows = read_history(
                spark, write_files(tmp_path, {"a.csv": text}), multi_line
            )
            rows = rows.select("service", spark_partition_id().alias("task")).collect()
        assert [row.service for row in rows] == [service] * 100
        assert len({row.task for row in rows}) >= 4
