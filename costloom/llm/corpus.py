"""Corpus table schemas and the null and duplicate handling shared by the document operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from costloom.errors import require_columns
from costloom.session import checkpointed, configure

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let AQE skip the sort with a shuffled hash join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` with its declared schema."""
    return (
        configure(spark).read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ``doc_id`` are dropped. Among duplicates, the row with the lexicographically
    greatest text is kept. IDs are checked for uniqueness first, so the text is shuffled only if
    there are duplicates.
    """
    require_columns(documents.columns, ["doc_id", "text"], "The document table")
    valid_df = documents.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    row_struct = struct("*")
    packed_df = valid_df.select(
        "doc_id", struct("text", to_json(row_struct)).alias("order"), row_struct
    )
    packed_df = packed_df.toDF("doc_id", "order", "row")
    return (
        packed_df.groupBy("doc_id")
        .agg(max_by("row", "order").alias("row"))
        .select("row.*")
    )


def select_document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, applying :func:`deduplicate_by_doc_id`.

    All other columns are dropped, so they can't collide with an operator's internal columns.
    """
    require_columns(
        documents.columns, ["doc_id", "text", *extra_cols], "The document table"
    )
    deduplicated_df = deduplicate_by_doc_id(
        documents.select("doc_id", "text", *extra_cols)
    )
    return deduplicated_df.select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text"), *extra_cols
    )


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), reproducible across runs."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark clean up its upstream shuffle files.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _CHECKPOINT_CONF}
    try:
        for name, value in _CHECKPOINT_CONF.items():
            conf.set(name, value)
        # Spark reads the cleanup setting when a DataFrame is created, so create a new one.
        return checkpointed(df.select("*"))
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
