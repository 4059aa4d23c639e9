"""Tests for edit distance and line deduplication against a reference Levenshtein algorithm."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id, when

from costloom.llm import edit_distance, line_dedup
from costloom.llm.line_dedup import remove_repeated_lines
from tests.llm import corpora
from tests.support import settings

LETTERS = "abé😀"


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *LETTERS]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(LETTERS, k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(1500)
    ]
    text_pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 7))) for text in texts
    ]
    rows = [(a, b, corpora.edit_distance(a, b)) for a, b in text_pairs]
    return spark.createDataFrame(
        [*rows, (None, "a", None)], "a string, b string, distance int"
    )


@pytest.mark.parametrize("limit", [0, 1, 2, 5, edit_distance.MAX_SUPPORTED_EDITS])
def test_banded_edit_distance_is_exact_up_to_limit(pairs, limit):
    actual = edit_distance.banded_edit_distance(col("a"), col("b"), limit)
    expected = when(col("distance") <= limit, col("distance"))
    assert pairs.filter(~actual.eqNullSafe(expected)).collect() == []


def test_character_sketch_never_overestimates_difference(pairs):
    sketches = [edit_distance.character_sketch(col(name)) for name in "ab"]
    lower_bound = edit_distance.character_difference_lower_bound(*sketches)
    max_difference = 2 * col("distance") - F.abs(F.length("a") - F.length("b"))
    assert pairs.filter(lower_bound > max_difference).collect() == []
    assert pairs.filter(lower_bound > 2).count() > 0


def expected_removals(texts, max_edits, min_length):
    lines = {
        (doc_id, pos): line.strip(" ")
        for doc_id, text in texts.items()
        for pos, line in enumerate((text or "").split("\n"))
        if line.strip()
    }

    def is_near_duplicate(left_key, right_key):
        a, b = sorted([lines[left_key], lines[right_key]], key=len)
        edit_limit = min(max_edits, len(a) * max_edits // min_length)
        return (
            a == b
            or len(b) - len(a) <= edit_limit
            and corpora.edit_distance(a, b) <= edit_limit
        )

    return {
        key
        for key, first_key in corpora.brute_force_components(
            lines, is_near_duplicate
        ).items()
        if key != first_key
    }


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 30), (3, 8)])
def test_removed_lines_match_brute_force(spark, max_edits, min_length):
    rng = random.Random(max_edits)
    lines = ["", "  ", "\r", "ab", " ab ", "ba"]
    for length in range(min_length - 2, min_length + 8):
        cluster = ["".join(rng.choices(LETTERS, k=length))]
        for _ in range(rng.choice([3, 50])):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster[:9]), rng.randint(0, max_edits + 2)
                )
            )
        lines += cluster
    rng.shuffle(lines)
    texts = {-i: "\n".join(lines[i::40]) for i in range(40)} | {
        1: None,
        2: "",
        3: "\n\n",
    }

    expected_removed = expected_removals(texts, max_edits, min_length)
    result_df = remove_repeated_lines(
        corpora.documents(spark, texts), max_edits, min_length
    )
    rows_by_id = corpora.collect_by_id(result_df)
    assert {
        (i, pos) for i in texts for pos in rows_by_id[i].removed_lines
    } == expected_removed
    for doc_id, text in texts.items():
        doc_lines = (text or "").split("\n")
        remaining = [
            line
            for pos, line in enumerate(doc_lines)
            if (doc_id, pos) not in expected_removed
        ]
        row = rows_by_id[doc_id]
        assert (row.n_lines, row.n_removed) == (
            len(doc_lines),
            len(doc_lines) - len(remaining),
        )
        assert row.text == "\n".join(remaining)


def test_long_lines_are_compared_in_full(spark):
    line = corpora.random_text(random.Random(1), 2000)
    texts = {1: f"a{line}a", 2: f"b{line}b", 3: f"c{line}cc"}
    result_df = remove_repeated_lines(corpora.documents(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 1, 3: 0}


def test_shorter_lines_allow_fewer_edits(spark):
    # The lines and their misspellings are synthetic.
    rng, line_pairs = random.Random(6), []
    for length in (14, 15, 16, 17, 22, 29, 30, 31, 32):
        for pos in range(length):
            for inserted, num_deleted in [
                ("", 1),
                ("#", 0),
                ("#", 1),
                ("##", 0),
                ("##", 2),
                ("", 2),
            ]:
                line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
                line_pairs.append(
                    (line, line[:pos] + inserted + line[pos + num_deleted :])
                )
    texts = dict(enumerate(map("\n".join, line_pairs)))
    result_df = remove_repeated_lines(corpora.documents(spark, texts)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {
        doc_id: int(corpora.edit_distance(*pair) <= min(map(len, pair)) // 15)
        for doc_id, pair in enumerate(line_pairs)
    }


def test_probe_codegen_stays_below_jit_method_size_limit(spark, capsys):
    lines_df = spark.createDataFrame(
        [("a" * 40, 40, 1)], "line string, size int, key long"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._find_segment_matches(lines_df, 2, 30).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_small_edge_set_is_coalesced_into_one_partition(spark):
    lines_df = spark.range(40).select("id", concat(lit("a" * 40), "id"))
    pairs_df = spark.range(39).selectExpr("id AS a", "id + 1 AS b")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        edges_df = line_dedup._verify_line_pairs(lines_df, 2, 30, pairs_df)
        assert edges_df.select(spark_partition_id()).collect() == [(0,)] * 39
