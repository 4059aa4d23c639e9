"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from costloom.errors import require_columns
from costloom.operators.partitioning import repartition_for_parallelism
from costloom.session import configure
from costloom.sources.files import require_path

# These options let strings and timestamps round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Iterable[str],
    dataset_name: str,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, using the column types in ``schema``.

    Header matching ignores order, case and underscores, so ``BilledCost`` is read as
    ``billed_cost``. Missing ``required_columns`` raise an error that lists them, and columns not in
    the schema are kept as strings. The read fails if a file's header differs from the others, so
    its values can't end up in the wrong columns.

    Disable ``multi_line`` if no field contains a line break, which makes large files splittable.
    Otherwise each file is parsed by a single task, and the rows are repartitioned across all cores.
    """
    require_path(configure(spark), path, dataset_name)
    options = {
        **CSV_OPTIONS,
        "multiLine": str(multi_line).lower(),
        "enforceSchema": "false",
    }
    header = spark.read.options(**options).csv(path).columns

    fields_by_name = {_normalize_column_name(field.name): field for field in schema}
    fields = [
        fields_by_name.get(
            _normalize_column_name(name), StructField(name, StringType())
        )
        for name in header
    ]
    column_names = [field.name for field in fields]
    require_columns(column_names, required_columns, dataset_name)

    file_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(header, fields)]
    )
    df = spark.read.options(**options).schema(file_schema).csv(path).toDF(*column_names)
    return repartition_for_parallelism(df) if multi_line else df


def read_text_columns(
    spark: SparkSession, path: str, required_columns: Sequence[str], dataset_name: str
) -> DataFrame:
    """Read all columns as strings with :func:`read_csv`. Fields must not contain line breaks."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in required_columns]
    )
    return read_csv(
        spark, path, string_schema, required_columns, dataset_name, multi_line=False
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory in the format that :func:`read_csv` expects."""
    df.write.options(**CSV_OPTIONS).csv(path)


def _normalize_column_name(name: str) -> str:
    return name.strip().replace("_", "").lower()
