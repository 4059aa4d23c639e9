"""List and read directory trees that contain many small files."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    url_decode,
)

from costloom.session import checkpointed
from costloom.sources.files import is_directory, qualify_path, require_path

_LISTING_SCHEMA = pa.schema([("file_path", pa.string()), ("size", pa.int64())])
_LISTING_DDL = "file_path string, size long"
_LISTING_FANOUT_DEPTH = 2
# Paths that Spark's file sources skip as metadata or in-progress copies.
_HIDDEN_PATH_PATTERN = r"(?<![^/])(?:\.|_[^/=]*+(?!=))|\._COPYING_(?![^/])"


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop path, for use on executors."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list each file in a directory with its relative ``file_path`` and byte ``size``.

    Spark's file sources skip empty and hidden files, so the executors walk the tree directly.
    The top levels are repartitioned across all tasks, and each task then lists its own subtrees.
    """
    require_path(spark, directory, "The folder")
    root = qualify_path(spark, directory)
    num_partitions = spark.sparkContext.defaultParallelism

    def expand_entries(entries: DataFrame, recursive: bool) -> DataFrame:
        return entries.mapInArrow(
            lambda batches: _expand_directories(batches, root, recursive), _LISTING_DDL
        )

    entries = spark.range(0, 1, numPartitions=1).select(
        lit("").alias("file_path"), lit(None).cast("long").alias("size")
    )
    for _ in range(_LISTING_FANOUT_DEPTH):
        entries = expand_entries(entries, recursive=False).repartition(
            num_partitions, "file_path"
        )
    return checkpointed(expand_entries(entries, recursive=True).dropna(subset="size"))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the qualified ``file_path`` of a file, or of every non-hidden file in a directory."""
    root = qualify_path(spark, path)
    if not is_directory(spark, path):
        return spark.range(1).select(lit(root).alias("file_path"))
    visible_files = list_files(spark, path).where(
        ~col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    )
    return visible_files.select(concat(lit(f"{root}/"), "file_path").alias("file_path"))


def _expand_directories(
    batches: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and replace directories (null size) with their contents."""
    file_system, base_path = arrow_file_system(root)
    for batch in batches:
        yield batch.drop_null().cast(_LISTING_SCHEMA)
        for directory in batch.filter(batch["size"].is_null())["file_path"].to_pylist():
            selector = fs.FileSelector(
                f"{base_path}/{directory}".rstrip("/"), recursive=recursive
            )
            entries = file_system.get_file_info(selector)
            paths = [entry.path[len(base_path) + 1 :] for entry in entries]
            yield pa.record_batch(
                [paths, [entry.size for entry in entries]], schema=_LISTING_SCHEMA
            )


def read_whole_files(
    listing: DataFrame, directory: str, name_pattern: str, max_bytes: int
) -> DataFrame:
    """Return ``file_path`` and ``content`` for the listed files no larger than ``max_bytes``.

    Only files whose name matches the regex ``name_pattern`` are opened.
    """
    spark = listing.sparkSession
    root = qualify_path(spark, directory)
    regular_files = (
        spark.read.load(directory, format="binaryFile", recursiveFileLookup="true")
        .where(
            col("_metadata.file_name").rlike(name_pattern)
            & (col("length") <= max_bytes)
        )
        .select(_relative_path(col("path"), root), "content")
        .where(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))
    )

    @pandas_udf("binary")
    def read_contents(paths: pd.Series) -> pd.Series:
        file_system, base_path = arrow_file_system(root)
        return paths.map(
            lambda path: file_system.open_input_file(f"{base_path}/{path}").readall()
        )

    matching_files = listing.where(
        substring_index("file_path", "/", -1).rlike(name_pattern)
    )
    empty_or_hidden_files = matching_files.where(
        (col("size") == 0) | col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    )
    contents = regular_files.union(
        empty_or_hidden_files.select("file_path", read_contents("file_path"))
    )
    return contents.withColumn("content", col("content").cast("string"))


def read_lines(
    spark: SparkSession, directory: str, name_pattern: str, threshold_bytes: int
) -> DataFrame:
    """Return ``file_path``, the sort key ``place`` and ``line`` for files over ``threshold_bytes``.

    Each file is split across tasks. Only files whose name matches ``name_pattern`` are read.
    """
    line_position = struct("_metadata.file_block_start", monotonically_increasing_id())
    return (
        spark.read.text(directory, lineSep="\n", recursiveFileLookup=True)
        .where(col("_metadata.file_name").rlike(name_pattern))
        .where(col("_metadata.file_size") > threshold_bytes)
        .select(
            _relative_path(decoded_path(), qualify_path(spark, directory)),
            line_position.alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )


def decoded_path() -> Column:
    """Return the decoded, qualified path of a row's source file."""
    # The path is URI-encoded, so escape literal plus signs to keep them from decoding as spaces.
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))


def _relative_path(path: Column, root: str) -> Column:
    return substr(path, lit(len(root) + 2)).alias("file_path")
