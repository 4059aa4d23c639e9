"""Queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costloom.llm.corpus import read_corpus_table
from costloom.llm.exact_dedup import find_copies
from costloom.llm.jaccard_join import similar_groups
from costloom.llm.line_dedup import remove_repeated_lines
from costloom.llm.stages import (
    plan_mix,
    classify_document_quality,
    compute_token_digests,
)
from costloom.llm.substring_dedup import remove_repeated_passages


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within two edits of an earlier line in the corpus."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained copy and the number of exact copies for each document."""
    return find_copies(read_corpus_table(spark, data_dir, "documents"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return compute_token_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "input_ids"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that are exact or near duplicates of text in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it passes the quality filter."""
    return classify_document_quality(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return similar_groups(read_corpus_table(spark, data_dir, "documents"))
