"""Tests for stored tables, CSV I/O and the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from costloom.errors import MissingColumnsError
from costloom.session import get_shared_dir
from costloom.sources import files
from costloom.sources.csv_files import read_csv, write_csv
from costloom.sources.store import StoredTable
from tests.support import time_at, collect_by_key, collect_records


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value long")


def read_key_values(table):
    return collect_by_key(table.read(), "key", "value")


def test_inserts_and_upserts_are_idempotent(spark, output_dir):
    table = StoredTable(spark, output_dir, ["key"])
    assert not table.exists()
    for _ in range(2):
        table.insert_new(pairs(spark, a=1, b=2))
        table.upsert(pairs(spark, b=3, c=4))
        table.insert_new(pairs(spark, c=0, d=5))
        table.upsert(pairs(spark, c=6, d=7))
        assert read_key_values(table) == {"a": 1, "b": 3, "c": 6, "d": 7}
    table.compact()
    assert len(table.folders()) == 1
    assert read_key_values(table) == {"a": 1, "b": 3, "c": 6, "d": 7}


@pytest.mark.parametrize(
    "layout", [{"file_format": "csv"}, {"partition_by": ["value"]}]
)
def test_table_can_be_opened_by_path_alone(spark, output_dir, layout):
    table = StoredTable(spark, output_dir, ["key"], **layout)
    table.replace(pairs(spark, a=1, b=2))
    for values in ({}, {}):
        table.upsert(pairs(spark, **values))
    assert read_key_values(StoredTable.open(spark, output_dir)) == {"a": 1, "b": 2}
    for value in range(12, 2, -1):
        table.upsert(pairs(spark, b=value))
    assert read_key_values(StoredTable.open(spark, output_dir)) == {"a": 1, "b": 3}


def test_upsert_matches_null_keys(spark, output_dir):
    table = StoredTable(spark, output_dir, ["key"])
    for value in (1, 2, 3):
        table.upsert(spark.createDataFrame([(None, value)], "key string, value long"))
        assert read_key_values(table) == {None: value}


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = StoredTable(spark, output_dir, ["key"])
    table.replace(pairs(spark, a=1))
    failing_col = when(col("value") < 3, col("value")).otherwise(raise_error("stopped"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(pairs(spark, a=2, b=3).withColumn("value", failing_col))
    assert read_key_values(table) == {"a": 1}
    table.replace(pairs(spark, b=4))
    assert read_key_values(table) == {"b": 4}


def test_append_and_read_do_not_probe_older_writes(spark, output_dir, monkeypatch):
    table = StoredTable(spark, output_dir)
    for write in (table.replace, table.append, table.replace, table.append):
        write(pairs(spark, a=1))

    def get_probed_versions(action):
        with monkeypatch.context() as patch:
            patch.setattr(files, "exists", exists_spy := Mock(wraps=files.exists))
            action()
        return [
            int(Path(call.args[1]).parent.name[:8])
            for call in exists_spy.call_args_list
        ]

    assert get_probed_versions(lambda: table.append(pairs(spark, b=2))) == [4]
    assert get_probed_versions(table.read) == [5, 4, 3]


def test_replace_does_not_delete_existing_files(spark, output_dir):
    table = StoredTable(spark, output_dir)
    previous_df = table.replace(pairs(spark, a=1))
    Path(output_dir, "notes.txt").write_text("kept")
    table.replace(pairs(spark, b=2))
    assert Path(output_dir, "notes.txt").exists()
    assert collect_by_key(previous_df, "key", "value") == {"a": 1}


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_round_trip_exactly_in_every_format(spark, output_dir, file_format):
    rows = [("007", time_at(microseconds=1), 0.1 + 0.2), ("b", None, None)]
    df = spark.createDataFrame(rows, "key string, time timestamp, value double")
    table = StoredTable(
        spark, output_dir, file_format=file_format, partition_by=["key"]
    )
    assert collect_records(table.replace(df), "key") == collect_records(df, "key")


def test_special_characters_round_trip_through_csv(spark, output_dir):
    texts = [
        " a ",
        " ",
        'a,"b"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\\",
        'a\\"',
        "#",
        "ü\U0001f600",
    ]
    df = spark.createDataFrame(
        [(text, n) for n, text in enumerate(texts)], ["text", "n"]
    )
    write_csv(df, output_dir)
    assert collect_records(
        read_csv(spark, output_dir, df.schema, [], "x"), "n"
    ) == collect_records(df, "n")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_bytes(b"Extra,BilledCost\r\nx,7\r\n")
    schema = StructType.fromDDL("billed_cost long, region string")
    records = collect_records(
        read_csv(spark, str(path), schema, ["billed_cost"], "The file")
    )
    assert records == [{"Extra": "x", "billed_cost": 7}]
    with pytest.raises(
        MissingColumnsError, match="lacks required columns: area, region"
    ):
        read_csv(
            spark, str(path), schema, ["region", "billed_cost", "area"], "The file"
        )


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    df = read_csv(
        spark, str(tmp_path), StructType.fromDDL("a long, b long"), [], "The files"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
