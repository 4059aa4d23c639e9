"""Read numbered records from CSV files that are too large for one task.

Spark can split a CSV file only if no field contains a line break. This module splits every file
using quote parity: a line starts a record if an even number of quotes precede it. Each split counts
its quotes and its record starts for both parities, then joins a per-split summary row to determine
which parity applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
)

from costloom.operators.joins import join_group_summary, broadcast_if_small
from costloom.session import checkpointed
from costloom.sources.files import require_path
from costloom.sources.folders import decoded_path

FILE, RECORD_NUMBER = "file_path", "record_number"

# A record with more lines than this is assumed to come from an unclosed quote.
MOST_RECORD_LINES = 100_000

_SPLIT_KEYS = (FILE, "part", "split")


def parent_file_path(path: Column | str) -> Column:
    """Return the logical file path of a part file, which is its parent directory."""
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def read_records(spark: SparkSession, path: str, multipart: bool = False) -> DataFrame:
    """Return ``file_path``, ``record_number`` and ``record`` text for all files at a path.

    The header is record 0, and blank lines are skipped. Records longer than ``MOST_RECORD_LINES``
    have null text. With ``multipart``, each file is a directory of part files, which allows parallel
    writes. Each part contains complete lines and is named by its sequence number in the file.
    """
    lines = checkpointed(_read_lines_with_counts(spark, path, multipart))
    lines_with_offsets = join_group_summary(
        lines,
        broadcast_if_small(checkpointed(_compute_split_offsets(lines))),
        _SPLIT_KEYS,
    )
    is_continuation = (
        col("quotes_before") + col("quotes") - col("own_quotes")
    ) % 2 == 1
    record_number = (col("records_before") + _record_start_count() - 1).alias(
        RECORD_NUMBER
    )
    record_lines = lines_with_offsets.filter(is_continuation | col("is_filled")).select(
        FILE,
        record_number,
        struct("part", "split", "place", "line").alias("piece"),
        (~is_continuation & (col("own_quotes") % 2 == 0)).alias("is_whole"),
    )

    keys = [FILE, RECORD_NUMBER]
    fragments = record_lines.filter("NOT is_whole")
    fragment_within_limit = when(col("count") <= MOST_RECORD_LINES, col("piece"))
    record_text = array_join(
        sort_array(collect_list(fragment_within_limit))["line"], "\n"
    )
    grouped_fragments = join_group_summary(
        fragments, fragments.groupBy(keys).count(), keys
    ).groupBy(keys)
    return (
        record_lines.filter("is_whole")
        .select(*keys, col("piece.line").alias("record"))
        .union(grouped_fragments.agg(nullif(record_text, lit(""))))
    )


def _read_lines_with_counts(
    spark: SparkSession, path: str, multipart: bool
) -> DataFrame:
    """Read lines with per-split running counts of ``quotes`` and candidate record starts."""
    require_path(spark, path, "The CSV input")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        (parent_file_path(decoded_path()) if multipart else decoded_path()).alias(FILE),
        (col("_metadata.file_name") if multipart else lit(0))
        .cast("long")
        .alias("part"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
        regexp_count("value", lit('"')).alias("own_quotes"),
    )
    split_window = (
        Window.partitionBy(*_SPLIT_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_even = (col("quotes") - col("own_quotes")) % 2 == 0
    return lines.withColumns(
        {
            "is_filled": trim("line") != "",
            "quotes": F.sum("own_quotes").over(split_window),
        }
    ).withColumns(
        {
            "even_starts": count_if(col("is_filled") & is_even).over(split_window),
            "odd_starts": count_if(col("is_filled") & ~is_even).over(split_window),
        }
    )


def _record_start_count() -> Column:
    is_even = col("quotes_before") % 2 == 0
    return when(is_even, col("even_starts")).otherwise(col("odd_starts"))


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Count the quotes and records that precede each split in its file."""
    split_totals = [
        F.max(name).alias(name) for name in ("quotes", "even_starts", "odd_starts")
    ]
    file_window = Window.partitionBy(FILE).orderBy("part", "split")
    return (
        lines.groupBy(*_SPLIT_KEYS)
        .agg(*split_totals)
        .withColumn("quotes_before", F.sum("quotes").over(file_window) - col("quotes"))
        .withColumn(
            "records_before",
            F.sum(_record_start_count()).over(file_window) - _record_start_count(),
        )
        .select(*_SPLIT_KEYS, "quotes_before", "records_before")
    )
