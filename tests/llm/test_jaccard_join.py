"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from costloom.llm import jaccard_join, queries
from costloom.sql_statements import load_statements
from tests.llm import corpora
from tests.support import assert_same_tables


def make_near_duplicate_texts(seed):
    """Generate near-duplicate clusters from a small vocabulary, with many near-threshold pairs."""
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "two one",
        "É b c d e",
        "é b c d e",
    ]
    footer = corpora.random_text(rng, 2)
    for _ in range(8):
        cluster = [" ".join(corpora.random_words(rng, rng.randint(30, 120), 8))]
        for _ in range(12):
            variant = corpora.replace_random_words(
                rng, rng.choice(cluster), rng.randint(0, 3)
            )
            cluster.append(
                rng.choice(
                    [variant, variant.upper(), variant[5:], f"{variant} {footer}"]
                )
            )
        texts += cluster
    texts += [
        f"{footer} {' '.join(corpora.random_words(rng, n % 7))}" for n in range(20)
    ]
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def jaccard_similarity(first, second):
    return len(first & second) / max(len(first | second), 1)


@pytest.mark.parametrize(
    ("width", "least", "hot"), [(5, 0.75, 256), (5, 0.75, 3), (2, 0.5, 256)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, least, hot):
    monkeypatch.setattr(jaccard_join, "LEAST_HOT_DOCUMENTS", hot)
    monkeypatch.setattr(jaccard_join, "SHARD_POSTINGS", 1000)
    texts = make_near_duplicate_texts(hot + width)
    shingles = {
        doc_id: corpora.shingle_set(text, width) for doc_id, text in texts.items()
    }
    labels = corpora.brute_force_components(
        shingles, lambda a, b: jaccard_similarity(shingles[a], shingles[b]) >= least
    )
    result_df = jaccard_join.similar_groups(
        corpora.documents(spark, texts), width, least
    )
    assert sorted(result_df.collect()) == sorted(
        (i, len(shingles[i]), labels[i]) for i in texts
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts(4)
    shingles = {doc_id: corpora.shingle_set(text) for doc_id, text in texts.items()}
    canonical_ids = corpora.brute_force_components(
        shingles, lambda a, b: bool(shingles[a]) and shingles[a] == shingles[b]
    )
    pairs_df, membership_df = jaccard_join.find_similar_pairs(
        corpora.documents(spark, texts)
    )
    assert dict(membership_df.collect()) == canonical_ids
    assert sorted(pairs_df.select("a", "b", "overlap").collect()) == [
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(set(canonical_ids.values())), 2)
        if jaccard_similarity(shingles[a], shingles[b]) >= 0.75
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{number}" for number in range(count))

    common_prefix = make_numbered_words("s", 150_000)
    texts = {1: make_numbered_words("a", 104), 2: make_numbered_words("a", 79)}
    texts |= {3: make_numbered_words("b", 104), 4: make_numbered_words("b", 78)}
    texts |= {
        5: f"{common_prefix} {make_numbered_words('t', 30_000)}",
        6: f"{common_prefix} {make_numbered_words('u', 30_000)}",
    }
    texts[7] = texts[6] + " more"
    result_df = jaccard_join.similar_groups(corpora.documents(spark, texts)).drop(
        "n_shingles"
    )
    assert dict(result_df.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpora.run_reference_sql(
        load_statements()["near_copy_groups"], sample_dir
    )
    assert_same_tables(queries.near_copy_groups(spark, sample_dir).toArrow(), expected)
