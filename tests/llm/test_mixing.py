"""Tests for mixing sources to target weights."""

import random
from collections import Counter

import pytest

from costloom.llm.mixing import mix_sources, named_weights, round_robin_weights
from tests.llm import corpora


def make_corpus(spark, sizes_by_source):
    """Build a corpus with one document for each word count listed per source."""
    texts = [
        (source, "word\t" * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return corpora.with_conflicting_columns(df)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights 5, 2, 1, 5 split a 1,500-word budget. "B" is capped immediately, and the null source
    # after the first redistribution.
    sizes = {"B": [10] * 5, "a": [10] * 35, "é": [10] * 30, None: [10] * 30}
    mix = mix_sources(
        make_corpus(spark, sizes), round_robin_weights([5, 2, 1]), 1.5
    ).collect()
    assert {row.source: row.target for row in mix} == pytest.approx(
        {"B": 100, None: 600, "a": 800 * 2 / 3, "é": 800 / 3}
    )
    assert Counter((row.source, row.copies) for row in mix) == {
        ("B", 2): 5,
        (None, 2): 30,
        ("a", 2): 18,
        ("a", 1): 17,
        ("é", 1): 27,
        ("é", 0): 3,
    }


def test_mix_is_deterministic_and_within_half_a_document_of_targets(spark):
    rng = random.Random(1)
    doc_counts = {"hot": 2000, "small": 9, "other": 400, "unwanted": 20}
    sizes = {
        name: [rng.randrange(60) for _ in range(count)]
        for name, count in doc_counts.items()
    }
    documents_df = make_corpus(spark, sizes | {"blank": [0, 0]})
    weights = named_weights({"hot": 3, "unwanted": 0}, default=1)
    mix = sorted(mix_sources(documents_df, weights).collect())
    assert mix == sorted(mix_sources(documents_df.repartition(5), weights).collect())
    for source in [*doc_counts, "blank"]:
        rows = [row for row in mix if row.source == source]
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 30
        assert all(
            row.taken == row.copies * row.size and row.copies <= 2 for row in rows
        )
    assert not any(
        row.copies for row in mix if row.source == "unwanted" or not row.size
    )


def test_inclusion_odds_are_proportional_to_preference(spark):
    documents_df = make_corpus(spark, {"only": [1, 4] * 4000})
    mix_df = mix_sources(
        documents_df, round_robin_weights([1]), 0.5, preference=lambda size: size
    )
    inclusion_rates = dict(mix_df.groupBy("size").avg("copies").collect())
    odds = {size: rate / (1 - rate) for size, rate in inclusion_rates.items()}
    assert odds[4] / odds[1] == pytest.approx(4, rel=0.15)


def test_budget_above_all_caps_uses_max_epochs_including_long_texts(spark):
    mix_df = mix_sources(
        make_corpus(spark, {"a": [300_000], "b": [3]}), round_robin_weights([1]), 9, 3
    )
    assert sorted(mix_df.select("size", "taken").collect()) == [
        (3, 9),
        (300_000, 900_000),
    ]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="below zero"):
        named_weights({"a": -1})
