"""I-Match document fingerprints with randomised lexicons (Kołcz, Chowdhury and Alspector, 2004).

The lexicon contains terms with mid-range inverse document frequency (IDF): common terms carry
little information, and rare ones are often noise. A document's distinct lexicon terms are sorted
and hashed, once for the full lexicon and once for each of many random subsets. An edit only
changes the hashes of subsets that contain the edited terms.

Subsets are generated by randomly partitioning the lexicon in several rounds. In each round, half
of the terms go to the first subset, half of the remainder to the second, and so on. At any text
length, some subsets therefore contain so few of its terms that an edit is unlikely to affect them.

Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from costloom.llm.corpus import select_document_texts, materialise
from costloom.operators.joins import broadcast_if_small

TERM_PATTERN = r"[\p{L}\p{N}]+"

# Keep terms that occur in between 0.01% and 10% of documents.
IDF_RANGE = (math.log(10), math.log(10_000))

NUM_SUBSET_ROUNDS = 6
SUBSETS_PER_ROUND = 16

MIN_TERMS = 5

_SEPARATOR = "-"


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def build_lexicon(
    documents: DataFrame, idf_range: tuple[float, float] = IDF_RANGE, seed: int = 42
) -> DataFrame:
    """Return ``term``, ``idf`` and ``code`` for terms whose ``ln(N / df)`` is in ``idf_range``.

    Terms are lowercased runs of letters and digits, counted over all documents; a null text is
    treated as an empty document. ``code`` is a seeded hash that represents the term in fingerprints
    and determines which subsets it belongs to.
    """
    texts = select_document_texts(documents)
    min_idf, max_idf = idf_range
    doc_freqs = (
        texts.select(explode(_extract_terms(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    return materialise(
        doc_freqs.select("term", log(texts.count() / col("count")).alias("idf"))
        .filter(col("idf").between(min_idf, max_idf))
        .withColumn("code", F.hash(lit(seed), "term"))
    )


def fingerprint_documents(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_terms`` (lexicon terms only) and ``fingerprint`` for each document.

    A fingerprint is a hexadecimal hash for the full lexicon followed by one per subset, left empty
    if the text has no terms in that subset. Identical texts have identical fingerprints regardless
    of length. A text with fewer than ``MIN_TERMS`` lexicon terms would collide with unrelated ones,
    so its first hash falls back to all of its terms, or to the raw text if it has none. Null is
    treated as empty. IDs follow :func:`~costloom.llm.corpus.select_document_texts`, and empty input
    produces an empty result.
    """
    term_codes = broadcast_if_small(
        lexicon.select(xxhash64("term").alias("key"), "code")
    )
    terms = select_document_texts(documents).select(
        "doc_id", "text", explode_outer(_extract_terms(col("text"))).alias("term")
    )
    doc_codes = (
        terms.select("doc_id", xxhash64(coalesce("term", "text")).alias("key"))
        .join(term_codes, "key", "left")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("code")).alias("codes"), bit_xor("key").alias("all")
        )
    )
    full_hash = when(size("codes") >= MIN_TERMS, xxhash64("codes")).otherwise(
        col("all")
    )
    round_hashes = [
        _subset_hashes(col("codes"), round_index)
        for round_index in range(NUM_SUBSET_ROUNDS)
    ]
    return doc_codes.select(
        "doc_id",
        size("codes").cast("long").alias("n_terms"),
        lower(concat_ws(_SEPARATOR, F.hex(full_hash), *round_hashes)).alias(
            "fingerprint"
        ),
    )


def _subset_hashes(codes: Column, round_index: int) -> Column:
    """Return one round's subset hashes. The lowest set bit of a term's hash selects its subset."""

    def split_on_bit(acc: Column, bit: Column) -> Column:
        subset = F.filter(acc["rest"], lambda term_hash: term_hash.bitwiseAND(bit) != 0)
        remaining = F.filter(
            acc["rest"], lambda term_hash: term_hash.bitwiseAND(bit) == 0
        )
        return struct(
            remaining.alias("rest"), array_append(acc["taken"], subset).alias("taken")
        )

    def hash_subset(subset: Column) -> Column:
        short_hash = F.hex(shiftrightunsigned(xxhash64(subset), 32))
        return when(size(subset) > 0, short_hash).otherwise("")

    def hash_all_subsets(acc: Column) -> Column:
        return transform(array_append(acc["taken"], acc["rest"]), hash_subset)

    term_hashes = transform(codes, lambda code: F.hash(lit(round_index), code))
    initial = struct(term_hashes, array()).cast(
        "struct<rest: array<int>, taken: array<array<int>>>"
    )
    bits = lit([1 << subset_index for subset_index in range(SUBSETS_PER_ROUND - 1)])
    return aggregate(bits, initial, split_on_bit, hash_all_subsets)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes (0 to 1) over subsets where either text has a term.

    The score depends on the number of differing terms, so it can distinguish between very close
    near-duplicates.
    """
    return try_divide(*_count_matching_and_compared(first, second))


def estimated_jaccard(first: Column | str, second: Column | str) -> Column:
    """Roughly estimate the Jaccard similarity of two texts' lexicon terms from their fingerprints.

    Returns 1 for identical fingerprints and 0 if no hashes match. Regardless of length, texts with
    similarity ``s`` match in about ``-log2(1 - s)`` subsets per round; this solves for ``s``.
    """
    matching, compared = _count_matching_and_compared(first, second)
    return try_divide(
        1 - 0.5 ** (matching / NUM_SUBSET_ROUNDS),
        1 - 0.5 ** (compared / NUM_SUBSET_ROUNDS),
    )


def _count_matching_and_compared(
    first: Column | str, second: Column | str
) -> tuple[Column, Column]:
    match_flags = array_compact(
        zip_with(
            split(first, _SEPARATOR),
            split(second, _SEPARATOR),
            lambda left, right: when((left != "") | (right != ""), left == right),
        )
    )
    return size(array_remove(match_flags, False)), size(match_flags)
