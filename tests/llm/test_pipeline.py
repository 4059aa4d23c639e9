"""Tests for each stage of the corpus pipeline. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from costloom.llm.corpus import TABLES
from tests.llm import corpora


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (i, text, None, ["web", "books", None][i % 3], None)
        for i, text in texts.items()
    ]
    spark.createDataFrame(rows, TABLES["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, TABLES["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output_dir):
    rng = random.Random(9)
    clean = {i: corpora.random_text(rng, 20) for i in range(90)}
    low_quality = {100 + i: clean[i].replace(" ", " ### ") for i in range(12)} | {
        150: None,
        151: "",
    }
    duplicates = {200: clean[0], 201: corpora.replace_random_words(rng, clean[1], 2)}
    labels = [(i, int(i in clean), 0) for i in clean | low_quality if i % 2]
    data_dir = write_corpus(spark, tmp_path, clean | low_quality | duplicates, labels)

    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)
    stage_names = ["1-quality", "2-exact_dedup", "3-near_dedup", "4-mixing"]
    stage_dfs = [spark.read.parquet(f"{output_dir}/{name}") for name in stage_names]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(r.doc_id for r in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*clean, 200, 201])
    assert exact_deduped == filtered - Counter([0])
    assert near_deduped == exact_deduped - Counter([201])
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert mixed.total() == pytest.approx(1.5 * 90, abs=1.5)
    assert Counter(row.doc_id for row in tokens_df.collect()) == mixed
    assert (
        tokens_df.filter("n_tokens != size(input_ids) OR n_tokens < 200").collect()
        == []
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [1]),
        ("exact_dedup", [1, 3]),
        ("near_dedup", [1, 2, 3]),
        ("mixing", [1]),
        ("encoding", [1, 1, 2, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, expected
):
    long_text = corpora.random_text(random.Random(1), 10_000)
    rows = [
        (1, long_text, None),
        (1, long_text, None),
        (2, None, "a"),
        (3, "", "a"),
        (None, "lost", "a"),
    ]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents_df = corpora.with_conflicting_columns(rows)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, documents_df, write_corpus(spark, tmp_path, {}, []))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)
    assert name == "encoding" or result_df.columns == documents_df.columns
