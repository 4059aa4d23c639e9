"""Tests for importance resampling. The low-quality texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, col

from costloom.llm.corpus import read_corpus_table
from costloom.llm.quality import select_by_importance
from tests.llm import corpora

RNG = random.Random(6)
HIGH_QUALITY_TEXTS = {
    i: corpora.random_text(RNG, RNG.randint(2, 30)) for i in range(150)
}
LOW_QUALITY_TEXTS = {
    200
    + i: [text.replace(" ", " | "), text.upper().replace(" ", "!! "), f"w{i} " * 99][
        i % 3
    ]
    for i, text in list(HIGH_QUALITY_TEXTS.items())[:45]
}


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality long")


@pytest.fixture(scope="module")
def half_labelled(spark):
    rows = [
        (doc_id, int(doc_id in HIGH_QUALITY_TEXTS))
        for doc_id in HIGH_QUALITY_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 2
    ]
    return make_labels(spark, [*rows, (0, None), (None, 1), (9999, 0), (201, 1)])


def kept_ids(result_df):
    return set(corpora.collect_by_id(result_df.filter("kept")))


def test_drops_low_quality_text_and_keeps_prose_of_any_length(spark, half_labelled):
    long_text = corpora.random_text(random.Random(1), 5000)
    texts = (
        HIGH_QUALITY_TEXTS
        | LOW_QUALITY_TEXTS
        | {500: None, 501: "", 502: " \n", 503: long_text}
    )
    result_df = select_by_importance(corpora.documents(spark, texts), half_labelled)
    assert kept_ids(result_df) == {*HIGH_QUALITY_TEXTS, 503}
    assert corpora.collect_by_id(result_df)[500] == (500, None, None, False)


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, sample_dir, n) for n in ("documents", "labels")
    )
    result_df = select_by_importance(documents_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = result_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.98
    assert retention_rates[0] <= 0.1


def test_sample_has_requested_size_and_is_deterministic_per_seed(spark, half_labelled):
    documents_df = corpora.documents(
        spark,
        dict.fromkeys(HIGH_QUALITY_TEXTS, HIGH_QUALITY_TEXTS[0]) | LOW_QUALITY_TEXTS,
    )
    baseline_ids, repartitioned_ids, reseeded_ids = (
        kept_ids(select_by_importance(df, half_labelled, sample_size=40, seed=seed))
        for df, seed in [
            (documents_df, 1),
            (documents_df.repartition(7), 1),
            (documents_df, 2),
        ]
    )
    assert len(baseline_ids) == len(reseeded_ids) == 40
    assert baseline_ids == repartitioned_ids != reseeded_ids
    assert baseline_ids | reseeded_ids <= set(HIGH_QUALITY_TEXTS)


@pytest.mark.parametrize("rows", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_texts_when_a_label_class_is_missing(spark, rows):
    documents_df = corpora.documents(
        spark, {1: HIGH_QUALITY_TEXTS[1], 2: LOW_QUALITY_TEXTS[200], 3: None}
    )
    assert kept_ids(select_by_importance(documents_df, make_labels(spark, rows))) == {
        1,
        2,
    }
