"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from costloom.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
EPOCH = datetime(2026, 1, 1, tzinfo=UTC)


def time_at(hours: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from 2026-01-01 00:00 UTC, a Thursday."""
    return EPOCH + timedelta(hours=hours, **offset)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet file to an input table in ``data_dir``."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``base_dir`` and return that directory."""
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by the given columns."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: _sort_key([row[name] for name in sort_cols]))


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict keyed by ``key_col``. Values are scalars for one column, otherwise tuples."""
    rows = collect_records(df.select(key_col, *value_cols))
    values_by_key = {row[key_col]: tuple(row.values())[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key_col} is not unique"
    return {
        key: row[0] if len(value_cols) == 1 else row
        for key, row in values_by_key.items()
    }


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_tables = (
        sorted((list(row.values()) for row in tbl.to_pylist()), key=_sort_key)
        for tbl in (actual, expected)
    )
    for row, expected_row in zip(*sorted_tables):
        assert all(
            map(_same_value, row, expected_row)
        ), f"\n   found {row}\nexpected {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames are equal according to :func:`assert_same_tables`."""
    assert_same_tables(actual.toArrow(), expected.toArrow())


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: list) -> tuple:
    """Build a sort key that compares non-float values first, so rounding can't reorder rows."""
    exact, rounded = [], []
    for value in row:
        is_double = isinstance(value, float)
        comparable = repr(value) if isinstance(value, list | dict) else value
        exact.append(() if value is None or is_double else (comparable,))
        rounded.append(
            (round(value, 6),) if is_double and not math.isnan(value) else ()
        )
    return exact, rounded
