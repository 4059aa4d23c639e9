"""Exact Jaccard self-join on word n-grams, using vertical partitioning (Rong et al., 2017).

N-grams are sorted in a global order, rarest first. That order is partitioned into fragments,
which split each document's set into segments. The overlap of two documents is computed per
fragment and summed per pair, so no task needs either full set. Candidate pairs come from prefix
and positional filters over the same order, which produce no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, ceil, col, inline, posexplode, sha2

from costloom.llm import arrays
from costloom.llm.components import with_component
from costloom.llm.corpus import (
    select_document_texts,
    materialise,
    get_shuffle_partitions,
)
from costloom.llm.jaccard import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
    parity_bitmaps,
)
from costloom.llm.linking import (
    CandidateFilter,
    generate_candidate_pairs,
    cluster_postings,
)
from costloom.llm.shingles import (
    sort_and_deduplicate,
    split_lowercase_words,
    hash_shingles,
)
from costloom.operators.joins import join_group_summary

# Approximate number of postings (n-gram occurrences) that a task processes at a time.
SHARD_POSTINGS = 1_000_000

# A hot n-gram accounts for at least 1 / MAX_HOT_NGRAMS of all postings, which caps their number.
MAX_HOT_NGRAMS = 2**19
LEAST_HOT_DOCUMENTS = 256

# An n-gram's sort key is its log-scaled document frequency followed by its hash.
_HASH_BITS = 57
# A new fragment starts at each power of four of the document frequency.
_FRAGMENT_SHIFT = _HASH_BITS + 1

_SHARD_SCHEMA = "shard int, ngrams binary, doc_ids binary"


class _HotNgrams(NamedTuple):
    hashes: np.ndarray
    documents: np.ndarray


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical sets collapsed to one representative."""

    links: DataFrame
    membership: DataFrame


def similar_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in the component.

    A document's set contains its distinct shingles of ``width`` words, with ASCII letters
    lowercased. Two documents are linked if their Jaccard similarity is at least ``similarity``. A
    text with fewer words is a single shingle. A null, empty or blank text has no shingles and
    matches nothing. Texts are never truncated. IDs follow
    :func:`~costloom.llm.corpus.select_document_texts`, and empty input produces an empty result.
    """
    threshold = JaccardThreshold(similarity)
    sizes, sets = _build_ordered_sets(
        select_document_texts(documents), width, threshold
    )
    verify = partial(_verify_pairs, sets, threshold)
    components = cluster_postings(*_build_prefix_index(sets, threshold), verify)
    shingle_counts = sizes.select("doc_id", col("size").alias("n_shingles"))
    return with_component(shingle_counts, components, "doc_id", "component_id")


def find_similar_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> SimilarPairs:
    """Return every pair that :func:`similar_groups` considers linked.

    A cluster of near-duplicates can produce a very large number of pairs.

    ``membership`` maps each ``doc_id`` to its ``representative``, the smallest ID with the same
    non-empty set. ``links`` has ``a`` < ``b``, ``overlap`` and ``similarity`` for representatives.
    """
    threshold = JaccardThreshold(similarity)
    sizes, sets = _build_ordered_sets(
        select_document_texts(documents), width, threshold
    )
    set_digests = sets.filter(F.size("shared") == col("size")).select(
        "doc_id", sha2(col("shared").cast("string"), 256).alias("digest")
    )
    representatives = set_digests.groupBy("digest").agg(
        F.min("doc_id").alias("component")
    )
    duplicates = join_group_summary(set_digests, representatives, ["digest"]).filter(
        "doc_id != component"
    )
    duplicates = materialise(
        duplicates.select(col("doc_id").alias("node"), "component")
    )

    sets = materialise(sets.join(duplicates, col("doc_id") == col("node"), "left_anti"))
    links = _verify_pairs(
        sets, threshold, generate_candidate_pairs(*_build_prefix_index(sets, threshold))
    )
    membership = with_component(
        sizes.select("doc_id"), duplicates, "doc_id", "representative"
    )
    return SimilarPairs(links, membership)


def _verify_pairs(
    sets: DataFrame, threshold: JaccardThreshold, pairs: DataFrame
) -> DataFrame:
    """Sum each pair's overlap across fragments and return the pairs that meet the threshold."""
    segments = sets.select("doc_id", "size", "shared", inline("cuts")).select(
        "doc_id", "fragment", "size", F.slice("shared", "start", "length")
    )
    a_segments = segments.toDF("a", "fragment", "a_size", "a_segment")
    b_segments = segments.toDF("b", "fragment", "b_size", "b_segment")
    partial_overlap = F.size(array_intersect("a_segment", "b_segment"))
    overlap = col("overlap")
    a_size = col("a_size")
    b_size = col("b_size")
    return (
        pairs.join(a_segments, "a")
        .join(b_segments, ["b", "fragment"])
        .groupBy("a", "b", "a_size", "b_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(threshold.is_met(overlap, a_size, b_size))
        .select(
            "a",
            "b",
            "overlap",
            (overlap / (a_size + b_size - overlap)).alias("similarity"),
        )
    )


def _build_prefix_index(
    sets: DataFrame, threshold: JaccardThreshold
) -> tuple[DataFrame, CandidateFilter]:
    """Build an inverted index over document prefixes, along with a bitmap candidate filter.

    A document's prefix contains every n-gram that could be the first it shares with a match.
    """
    size, n_shared = col("size"), col("n_shared")
    max_skipped = F.size("shared") - ceil(size * threshold.part / threshold.whole)
    prefix = posexplode(F.slice("shared", 1, (max_skipped + 1).cast("int"))).alias(
        "skipped", "bucket"
    )
    postings = sets.select(
        "doc_id", "size", F.size("shared").alias("n_shared"), prefix
    ).select(
        "bucket",
        col("doc_id").alias("node"),
        (n_shared / size).alias("priority"),
        "size",
        threshold.reach(size, n_shared - col("skipped")).alias("reach"),
    )
    features = sets.select("doc_id", "bitmap", size - F.size("shared"))
    return postings, CandidateFilter(
        features.toDF("node", "bitmap", "unique"), threshold.bitmaps_allow
    )


def _build_ordered_sets(
    texts: DataFrame, width: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the set sizes of all documents and the ordered sets of those that could match.

    An n-gram that occurs in only one document cannot contribute to any overlap. Each set is
    therefore stored as its ``size`` and its ``shared`` n-grams, and is pruned if too few are shared.
    """
    if width < 1:
        raise ValueError("A shingle has at least one word.")
    ngram_stats = materialise(
        texts.mapInArrow(
            partial(_collect_ngram_stats, width),
            "documents array<struct<doc_id: long, slot: long, size: long>>, "
            "repeated array<struct<ngram: long, documents: long>>",
        )
    )
    sizes = ngram_stats.select(inline("documents"))
    num_postings = sizes.agg(F.sum("size")).first()[0] or 1
    hot = _find_hot_ngrams(ngram_stats, num_postings)

    num_partitions = get_shuffle_partitions(texts)
    num_shards = num_partitions * math.ceil(
        num_postings / (num_partitions * SHARD_POSTINGS)
    )

    def group_by_shard(df: DataFrame):
        return df.repartitionById(num_partitions, "shard").groupBy("shard")

    postings_by_ngram = texts.mapInArrow(
        partial(_shard_ngrams, width, hot, num_shards), _SHARD_SCHEMA
    )
    postings_by_document = group_by_shard(postings_by_ngram).applyInArrow(
        lambda shard: _rank_shared_ngrams(shard, hot, num_shards), _SHARD_SCHEMA
    )
    sharded_sizes = sizes.select(
        (col("slot") % num_shards).cast("int").alias("shard"), "doc_id", "size"
    )
    sets = (
        group_by_shard(postings_by_document)
        .cogroup(group_by_shard(sharded_sizes))
        .applyInArrow(
            lambda shard, doc_sizes: _assemble_sets(shard, doc_sizes, threshold),
            "doc_id long, size long, shared array<long>, bitmap array<long>, "
            "cuts array<struct<fragment: int, start: int, length: int>>",
        )
    )
    return sizes, materialise(sets)


def _find_hot_ngrams(ngram_stats: DataFrame, num_postings: int) -> _HotNgrams:
    """Return the n-grams that are too frequent to be counted by a single task."""
    min_doc_freq = max(LEAST_HOT_DOCUMENTS, math.ceil(num_postings / MAX_HOT_NGRAMS))
    doc_freqs = ngram_stats.select(inline("repeated")).groupBy("ngram").sum("documents")
    hot_table = (
        doc_freqs.toDF("ngram", "documents")
        .filter(col("documents") >= min_doc_freq)
        .toArrow()
    )
    hashes = hot_table["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return _HotNgrams(hashes[order], hot_table["documents"].to_numpy()[order])


def _build_ngram_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_lowercase_words(texts)
    hashes, offsets = hash_shingles(words.hashes, words.offsets, width)
    return sort_and_deduplicate(hashes >> (64 - _HASH_BITS), offsets)


def _slots(doc_ids: np.ndarray) -> np.ndarray:
    return arrays.mix64(doc_ids.view(np.uint64)) >> 1


def _collect_ngram_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch slice with its set sizes and the n-grams shared within the slice."""

    def to_struct_list(**fields: np.ndarray) -> pa.ListArray:
        structs = pa.StructArray.from_arrays(
            [column.view(np.int64) for column in fields.values()], fields
        )
        return arrays.to_list_array(structs, np.array([0, len(structs)]))

    for batch in arrays.slice_batches(batches, "text"):
        ngrams, offsets = _build_ngram_sets(batch["text"], width)
        distinct_ngrams, counts = np.unique(ngrams, return_counts=True)
        doc_ids = batch["doc_id"].to_numpy()
        documents = to_struct_list(
            doc_id=doc_ids, slot=_slots(doc_ids), size=np.diff(offsets)
        )
        repeated = to_struct_list(
            ngram=distinct_ngrams[counts > 1], documents=counts[counts > 1]
        )
        yield pa.record_batch({"documents": documents, "repeated": repeated})


def _pack_postings(
    shard_ids: np.ndarray, ngrams: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row of binary arrays per shard, which greatly reduces shuffle size."""
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    offsets = arrays.run_offsets(shard_ids[order])
    return pa.record_batch(
        {
            "shard": shard_ids[order[offsets[:-1]]].astype(np.int32),
            "ngrams": arrays.to_binary_array(ngrams[order], offsets),
            "doc_ids": arrays.to_binary_array(doc_ids[order], offsets),
        }
    )


def _unpack_postings(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams, doc_ids = (
        b"".join(shard[name].to_pylist()) for name in ("ngrams", "doc_ids")
    )
    return np.frombuffer(ngrams, np.uint64), np.frombuffer(doc_ids, np.int64)


@arrays.after_all_input
def _shard_ngrams(
    width: int, hot: _HotNgrams, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Shard postings by n-gram, salting hot n-grams by document to avoid skew."""
    for batch in arrays.slice_batches(batches, "text"):
        ngrams, offsets = _build_ngram_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        shard_keys = ngrams.copy()
        is_hot = arrays.lookup_sorted(hot.hashes, ngrams) >= 0
        shard_keys[is_hot] = _slots(doc_ids[is_hot])
        yield _pack_postings(shard_keys % num_shards, ngrams, doc_ids)


def _rank_shared_ngrams(shard: pa.Table, hot: _HotNgrams, num_shards: int) -> pa.Table:
    """Count a shard's n-grams and emit sort keys for the shared ones, resharded by document."""
    ngrams, doc_ids = _unpack_postings(shard)
    distinct_ngrams, inverse, counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    hot_indices = arrays.lookup_sorted(hot.hashes, distinct_ngrams)
    counts[hot_indices >= 0] = hot.documents[hot_indices[hot_indices >= 0]]
    is_shared = (counts > 1)[inverse]
    log_doc_freqs = np.log2(counts[inverse[is_shared]]).astype(np.uint64)
    sort_keys = log_doc_freqs << _HASH_BITS | ngrams[is_shared]
    return pa.table(
        _pack_postings(
            _slots(doc_ids[is_shared]) % num_shards, sort_keys, doc_ids[is_shared]
        )
    )


def _assemble_sets(
    shard: pa.Table, doc_sizes: pa.Table, threshold: JaccardThreshold
) -> pa.Table:
    """Sort the shared n-grams of each document in a shard and record the fragment boundaries."""
    doc_sizes = doc_sizes.sort_by("doc_id")
    doc_ids = doc_sizes["doc_id"].to_numpy()
    sizes = doc_sizes["size"].to_numpy()
    sort_keys, posting_doc_ids = _unpack_postings(shard)
    doc_indices = np.searchsorted(doc_ids, posting_doc_ids)
    shared_counts = np.bincount(doc_indices, minlength=len(doc_ids))
    can_match = (shared_counts > 0) & (
        shared_counts * threshold.whole >= sizes * threshold.part
    )

    sort_keys = sort_keys[can_match[doc_indices]].view(np.int64)
    doc_indices = doc_indices[can_match[doc_indices]]
    order = np.lexsort((sort_keys, doc_indices))
    sort_keys = sort_keys[order]
    doc_indices = doc_indices[order]
    offsets = arrays.lengths_to_offsets(shared_counts[can_match])

    fragments = sort_keys >> _FRAGMENT_SHIFT
    boundaries = arrays.run_offsets(doc_indices << (64 - _FRAGMENT_SHIFT) | fragments)
    starts = arrays.concat_ranges(1, shared_counts[can_match])[boundaries[:-1]]
    segments = pa.StructArray.from_arrays(
        [
            column.astype(np.int32)
            for column in (fragments[boundaries[:-1]], starts, np.diff(boundaries))
        ],
        ["fragment", "start", "length"],
    )
    return pa.table(
        {
            "doc_id": doc_ids[can_match],
            "size": sizes[can_match],
            "shared": arrays.to_list_array(sort_keys, offsets),
            "bitmap": parity_bitmaps(sort_keys.view(np.uint64), offsets),
            "cuts": arrays.to_list_array(
                segments, np.searchsorted(boundaries, offsets)
            ),
        }
    )
