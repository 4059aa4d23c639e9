"""Small metadata operations on any file system that Spark is configured for."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark reports it for the files it reads."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or []


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether anything matches the path or glob pattern."""
    return len(_glob(spark, pattern)) > 0


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. False for files, glob patterns and missing paths."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if nothing exists at the path or pattern."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{description} was not found at {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails without overwriting if the file already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
