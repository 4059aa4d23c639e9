"""Tests for I-Match lexicons and fingerprints."""

import math
import random
import re
from collections import Counter
from functools import partial
from itertools import combinations
from statistics import mean

import pytest

from costloom.llm import fingerprints
from costloom.llm.fingerprints import build_lexicon, fingerprint_documents, likeness
from tests.llm import corpora

RNG = random.Random(8)
CORPUS = {i: corpora.random_text(RNG, 30) for i in range(60)} | {
    60: None,
    61: "Ärger ärger",
}


def extract_terms(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpora.documents(spark, CORPUS))


def compute_fingerprints(spark, lexicon, texts):
    rows_by_id = corpora.collect_by_id(
        fingerprint_documents(corpora.documents(spark, texts), lexicon)
    )
    return {doc_id: row.fingerprint for doc_id, row in rows_by_id.items()}


def recover_term_subsets(spark, lexicon):
    """Recover the lexicon subset used for each hash by fingerprinting single-term documents."""
    terms = [row.term for row in lexicon.collect()]
    term_fingerprints = compute_fingerprints(spark, lexicon, dict(enumerate(terms)))
    hashes_by_subset = zip(
        *(term_fingerprints[i].split("-") for i in range(len(terms)))
    )
    return [
        {term for term, value in zip(terms, hashes) if value}
        for hashes in hashes_by_subset
    ]


def likenesses(spark, pairs, measure=likeness):
    scores_df = spark.createDataFrame(list(pairs), "a string, b string").select(
        measure("a", "b")
    )
    return [score for (score,) in scores_df.collect()]


def test_lexicon_contains_terms_within_idf_range(spark):
    doc_freqs = Counter(
        term for text in CORPUS.values() for term in extract_terms(text)
    )
    idf = {term: math.log(len(CORPUS) / count) for term, count in doc_freqs.items()}
    lexicon_df = build_lexicon(corpora.documents(spark, CORPUS), (1.0, 3.5)).select(
        "term", "idf"
    )
    assert dict(lexicon_df.collect()) == pytest.approx(
        {t: x for t, x in idf.items() if 1 <= x <= 3.5}
    )


def test_each_round_is_a_distinct_geometric_partition_of_lexicon(spark, lexicon):
    all_terms, *subsets = recover_term_subsets(spark, lexicon)
    round_size = fingerprints.SUBSETS_PER_ROUND
    rounds = [
        subsets[start : start + round_size]
        for start in range(0, len(subsets), round_size)
    ]
    assert (
        len({frozenset(round_subsets[0]) for round_subsets in rounds})
        == fingerprints.NUM_SUBSET_ROUNDS
    )
    for round_subsets in rounds:
        assert sorted(term for subset in round_subsets for term in subset) == sorted(
            all_terms
        )
        fractions = [len(subset) / len(all_terms) for subset in round_subsets[:3]]
        assert fractions == pytest.approx([1 / 2, 1 / 4, 1 / 8], abs=0.06)


def test_hashes_match_iff_term_subsets_match(spark, lexicon):
    rng = random.Random(1)
    texts = {i: corpora.replace_random_words(rng, CORPUS[i % 2], i) for i in range(12)}
    hashes = {
        i: value.split("-")
        for i, value in compute_fingerprints(spark, lexicon, texts).items()
    }
    for index, subset in enumerate(recover_term_subsets(spark, lexicon)):
        doc_terms = {i: extract_terms(text) & subset for i, text in texts.items()}
        for a, b in combinations(texts, 2):
            assert (hashes[a][index] == hashes[b][index]) == (
                doc_terms[a] == doc_terms[b]
            )


def test_fingerprint_ignores_order_case_repeats_and_non_lexicon_terms(spark, lexicon):
    text = CORPUS[0]
    variants = [
        text,
        " ".join(reversed(text.upper().split())),
        f"w1 {text} unseen",
        text * 1000,
    ]
    assert (
        len(
            set(
                compute_fingerprints(spark, lexicon, dict(enumerate(variants))).values()
            )
        )
        == 1
    )


def test_texts_with_too_few_terms_match_only_exact_duplicates(spark, lexicon):
    actual = compute_fingerprints(
        spark, lexicon, dict(enumerate([None, "", "?!", "...", "w1", "w1 w2"]))
    )
    assert actual[0] == actual[1]
    assert len(set(actual.values())) == 5
    assert likenesses(spark, [(actual[0], actual[1]), (actual[2], actual[3])]) == [
        1.0,
        0.0,
    ]


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    rng, doc_ids = random.Random(2), range(60)
    before = compute_fingerprints(spark, lexicon, CORPUS)
    means = []
    for num_replacements in (0, 3, 60, 300):
        edited = {
            i: corpora.replace_random_words(rng, CORPUS[i], num_replacements)
            for i in doc_ids
        }
        after = compute_fingerprints(spark, lexicon, edited)
        means.append(mean(likenesses(spark, [(before[i], after[i]) for i in doc_ids])))
    assert 1 == means[0] > means[1] > 0.6 > means[2] > 0.1 > means[3] == 0


@pytest.mark.parametrize("length", [30, 300, 6000])
def test_jaccard_estimate_is_accurate_across_text_lengths(spark, length):
    def make_text(pair_id, start):
        return " ".join(f"p{pair_id}t{n}" for n in range(start, start + length))

    # The two texts in a pair share two thirds of their terms, for a Jaccard similarity of 0.5.
    pair_ids = range(30)
    texts = {
        2 * i + shift: make_text(i, shift * length // 3)
        for i in pair_ids
        for shift in (0, 1)
    }
    by_id = compute_fingerprints(
        spark, build_lexicon(corpora.documents(spark, texts)), texts
    )
    estimate_jaccard = partial(
        likenesses, spark, measure=fingerprints.estimated_jaccard
    )
    pair_estimates = estimate_jaccard(
        (by_id[2 * i], by_id[2 * i + 1]) for i in pair_ids
    )
    assert (
        mean(pair_estimates) == pytest.approx(0.5, abs=0.1) and min(pair_estimates) > 0
    )
    assert (
        estimate_jaccard((by_id[0], by_id[2 * i]) for i in pair_ids) == [1] + [0] * 29
    )
