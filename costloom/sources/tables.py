"""Read input tables, each a Parquet file or directory named ``TABLE.parquet`` in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.projection import empty_dataframe
from costloom.schemas import TABLE_SCHEMAS
from costloom.session import configure
from costloom.sources import files
from costloom.sources.store import StoredTable


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    path = f"{data_dir}/{name}"
    return files.exists(spark, f"{path}.parquet") or StoredTable(spark, path).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    A :class:`StoredTable` of the same name in ``data_dir``, such as the prediction log, takes
    precedence. Jobs can therefore be chained by using the data directory as their output directory.
    """
    path = f"{data_dir}/{name}"
    if StoredTable(configure(spark), path).exists():
        return StoredTable.open(spark, path).read().to(TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{path}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table doesn't exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return empty_dataframe(configure(spark), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first, with its declared schema.

    Raises ``ValueError`` for a :class:`StoredTable`, whose rows can change and whose files are
    therefore not an append-only source.
    """
    if StoredTable(spark, f"{data_dir}/{name}").exists():
        raise ValueError(
            f"{data_dir}/{name} is a stored table, which can't be streamed. Use the batch reports "
            "or the serving monitor on it, or stream from a folder of arriving files."
        )
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path would have to be a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
