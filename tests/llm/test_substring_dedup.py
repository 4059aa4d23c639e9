"""Tests for MinHash LSH banding and substring deduplication."""

import random

import numpy as np
import pytest

from costloom.llm.minhash import Banding, compute_band_keys, tune_bands
from costloom.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora


def expected_remaining_words(texts, ngram_size):
    """Return each text's words that are not covered by an n-gram from an earlier text."""
    seen, remaining = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].split()
        ngrams = [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(ngram_size)
        }
        remaining[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams)
    return remaining


def test_tune_bands_picks_longest_and_fewest_bands_for_target_recall():
    assert tune_bands(0.75, 0.99, 64) == Banding(bands=13, rows=4)
    with pytest.raises(ValueError, match="can't reach"):
        tune_bands(0.1, 0.999, 8)


def test_collision_rate_at_similarity_threshold_meets_target_recall():
    banding = tune_bands(0.75, 0.99, 64)
    unions = np.random.default_rng(1).integers(0, 2**64, (4000, 80), np.uint64)
    offsets = np.arange(4001) * 70
    paired_sets = unions[:, 10:], unions[:, :70]
    left_keys, right_keys = (
        compute_band_keys(sets.ravel(), offsets, banding) for sets in paired_sets
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.985
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_handles_each_type_of_duplicate(spark):
    rng = random.Random(2)
    passage = corpora.random_text(rng, 8)
    phrase = corpora.random_text(rng, 2)
    short_lines = "\n".join(corpora.random_text(rng, 1) for _ in range(6))
    unique_texts = [corpora.random_text(rng, 9) for _ in range(9)]
    long_text = corpora.random_text(rng, 20_000)
    texts = {
        1: f"{passage}\n{phrase}\n{unique_texts[0]}\n{short_lines}\n{passage}",
        2: f"Ünï😀 {unique_texts[1]}\n{passage.upper()}\n{unique_texts[2]}",
        3: f"{unique_texts[3]}\n{passage.replace('.', '', 1)}",
        4: f"{unique_texts[4]} {passage} {unique_texts[5]}",
        5: f"{short_lines}\n{unique_texts[6]}",
        6: f"{unique_texts[7]}\n{phrase}\n{unique_texts[8]}",
        7: None,
        8: " \n",
        9: long_text,
        10: long_text,
    }
    actual = corpora.collect_by_id(
        remove_repeated_passages(corpora.documents(spark, texts))
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        2: f"Ünï😀 {unique_texts[1]}\n{unique_texts[2]}",
        3: f"{unique_texts[3]}\n",
        4: f"{unique_texts[4]} {unique_texts[5]}",
        5: unique_texts[6],
        7: "",
        10: "",
    }
    assert [actual[i].removed_words for i in texts] == [
        0,
        80,
        80,
        80,
        60,
        0,
        0,
        0,
        0,
        200_000,
    ]
    [(start, end)] = actual[2].removed_spans
    assert texts[2][start:end] == passage.upper() + "\n"


def test_paragraph_dedup_matches_brute_force_connected_components(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        variants = [" ".join(corpora.random_words(rng, rng.randint(45, 150)))]
        for _ in range(14):
            variants.append(
                corpora.replace_random_words(
                    rng, rng.choice(variants), rng.randint(0, 4)
                )
            )
        texts += variants
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    shingles = {doc_id: corpora.shingle_set(text) for doc_id, text in texts.items()}
    component_ids = corpora.brute_force_components(
        shingles,
        lambda a, b: 4 * len(shingles[a] & shingles[b])
        >= 3 * len(shingles[a] | shingles[b]),
    )
    duplicate_ids = {
        doc_id
        for doc_id, component_id in component_ids.items()
        if doc_id != component_id
    }
    actual = corpora.collect_by_id(
        remove_repeated_passages(corpora.documents(spark, texts))
    )
    expected_words = expected_remaining_words(texts, 40)
    removed_ids = {doc_id for doc_id in duplicate_ids if not actual[doc_id].text}
    for doc_id in texts.keys() - removed_ids:
        assert actual[doc_id].text.split() == expected_words[doc_id]
    assert {doc_id for doc_id, row in actual.items() if not row.text} <= duplicate_ids
    assert len(removed_ids) >= 0.98 * len(duplicate_ids) > 50


@pytest.mark.parametrize("sentence_words", [30, None])
def test_mid_sentence_duplicates_are_removed_at_exact_word_boundaries(
    spark, sentence_words
):
    rng = random.Random(4)
    texts, lengths = {}, [39, 40, *range(51, 81)]
    for length in lengths:
        source = corpora.random_words(rng, 300)
        if sentence_words:
            source[::sentence_words] = [f"{word}." for word in source[::sentence_words]]
        start = rng.randrange(200)
        unique_words = [f"own{length}x{i}" for i in range(200)]
        texts[length] = " ".join(source)
        texts[100 + length] = " ".join(
            unique_words[:start] + source[start : start + length] + unique_words[start:]
        )
    actual = corpora.collect_by_id(
        remove_repeated_passages(corpora.documents(spark, texts))
    )
    assert {
        doc_id: row.text.split() for doc_id, row in actual.items()
    } == expected_remaining_words(texts, 40)
    assert [actual[100 + length].removed_words for length in lengths] == [
        0,
        *lengths[1:],
    ]


@pytest.mark.parametrize("min_words", [7, 40])
def test_overlapping_repetitive_and_rewrapped_passages_match_brute_force(
    spark, min_words
):
    rng = random.Random(min_words)
    # The runs of repeated words are synthetic test data.
    source = corpora.random_words(rng, 900) + ["la"] * 90 + ["ding", "dong"] * 60
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 60):
        words = []
        for start in rng.choices(range(len(source)), k=3):
            passage = source[start : start + rng.randint(1, 120)]
            words += [*passage, *(f"own{doc_id}x{len(words) + i}" for i in range(60))]
        wrap_index = rng.randrange(len(words))
        texts[doc_id] = " ".join(
            [f"head{doc_id}x{i}" for i in range(60)] + words[:wrap_index]
        )
        texts[doc_id] += "\n" + " ".join(words[wrap_index:])
    actual = corpora.collect_by_id(
        remove_repeated_passages(corpora.documents(spark, texts), min_words)
    )
    assert {
        i: row.text.split() for i, row in actual.items()
    } == expected_remaining_words(texts, min_words)
