"""Tests for exact deduplication with Grace hash partitioning."""

import hashlib
import random

from costloom.llm import exact_dedup, queries
from costloom.llm.exact_dedup import ContentHashTable, find_copies
from costloom.sql_statements import load_statements
from tests.llm import corpora
from tests.support import assert_same_tables


def expected_rows(texts):
    contents = {doc_id: (text or "").encode().lower() for doc_id, text in texts.items()}
    for doc_id, content in sorted(contents.items()):
        group_ids = [other_id for other_id in contents if contents[other_id] == content]
        digest = hashlib.sha256(content).hexdigest()
        yield doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids), digest


def test_hash_collisions_get_separate_entries():
    table = ContentHashTable(10_000)
    assert [table.entry_for(text, 7) for text in (b"a", b"b", b"a", b"", b"b")] == [
        0,
        1,
        0,
        2,
        1,
    ]


def test_full_hash_table_still_finds_existing_entries():
    table = ContentHashTable(10)
    assert [table.entry_for(text, 0) for text in (b"x" * 99, b"y", b"x" * 99)] == [
        0,
        None,
        0,
    ]


def test_ignores_only_ascii_case_differences(spark):
    long_text = "Long " * 500_000
    texts = [None, "", " ", "Ab", "aB", "ab ", "É", "é", "a\0b", "a\0c"]
    texts = dict(enumerate([*texts, long_text, long_text.upper(), long_text + "!"], -3))
    result_df = find_copies(corpora.documents(spark, texts))
    assert sorted(result_df.collect()) == list(expected_rows(texts))


def test_overflowing_buckets_are_repartitioned(spark, monkeypatch):
    rng = random.Random(3)
    texts = {
        i: "hot" if i % 3 == 0 else f"Text {rng.randrange(4000)}" for i in range(3000)
    }
    texts |= {1000: "big" * 999, 1001: "BIG" * 999}
    calls = []
    read_buckets = exact_dedup._read_buckets
    monkeypatch.setattr(
        exact_dedup,
        "_read_buckets",
        lambda *args: calls.append(1) or read_buckets(*args),
    )
    result_df = find_copies(corpora.documents(spark, texts), table_bytes=300)
    assert len(calls) >= 3
    assert sorted(result_df.collect()) == list(expected_rows(texts))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpora.run_reference_sql(load_statements()["exact_copies"], sample_dir)
    assert_same_tables(queries.exact_copies(spark, sample_dir).toArrow(), expected)
