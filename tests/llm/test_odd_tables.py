"""Tests for how every document operator handles empty tables and null or duplicate IDs."""

import pytest
from pyspark.sql.functions import col

from costloom.errors import MissingColumnsError
from costloom.llm.exact_dedup import find_copies
from costloom.llm.fingerprints import build_lexicon, fingerprint_documents
from costloom.llm.jaccard_join import similar_groups
from costloom.llm.line_dedup import remove_repeated_lines
from costloom.llm.quality import select_by_importance
from costloom.llm.stages import plan_mix
from costloom.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora


def fingerprint(documents):
    return fingerprint_documents(documents, build_lexicon(documents))


def select(documents):
    labels_df = documents.sparkSession.range(2).select(col("id").alias("doc_id"), "id")
    return select_by_importance(documents, labels_df.withColumnRenamed("id", "quality"))


pytestmark = pytest.mark.parametrize(
    "operator",
    [
        remove_repeated_lines,
        find_copies,
        fingerprint,
        remove_repeated_passages,
        select,
        plan_mix,
        similar_groups,
    ],
)


def table(spark, rows):
    rows = spark.createDataFrame(rows, "doc_id int, text string, source string")
    return corpora.with_conflicting_columns(rows.coalesce(1))


def test_empty_table_returns_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


def test_deduplicates_ids_keeping_max_text(spark, operator):
    clean_rows = [
        (1, "same words", "web"),
        (2, "zebra crossing", None),
        (3, None, None),
    ]
    dirty_rows = [
        clean_rows[0],
        (2, "same words", "web"),
        (2, None, "web"),
        (None, "same words", "web"),
    ]
    actual = sorted(operator(table(spark, dirty_rows + clean_rows)).collect())
    assert [row.doc_id for row in actual] == [1, 2, 3]
    assert actual == sorted(operator(table(spark, clean_rows)).collect())


def test_error_names_missing_column(spark, operator):
    with pytest.raises(MissingColumnsError, match="text"):
        operator(table(spark, []).drop("text"))
