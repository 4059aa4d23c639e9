"""Cross-document passage deduplication using MinHash LSH over paragraphs.

Paragraphs that share an LSH bucket are verified by exact Jaccard similarity and clustered into
connected components, each owned by the earliest document that contains it. A passage pasted into
the middle of a paragraph barely changes that paragraph's signature, so sentences that exactly
match one in an earlier document also count as duplicates. The same applies to any sufficiently
long word sequence, wherever it starts and ends. Long runs of duplicates are removed.

The ``unit`` column identifies a paragraph or sentence by the hash of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    posexplode,
)

from costloom.llm import arrays
from costloom.llm.components import with_component
from costloom.llm.corpus import WORD_PATTERN, select_document_texts, materialise
from costloom.llm.jaccard import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    JaccardThreshold,
    parity_bitmaps,
)
from costloom.llm.linking import CandidateFilter, cluster_postings
from costloom.llm.minhash import Banding, compute_band_keys, tune_bands
from costloom.llm.shingles import (
    TokenizedTexts,
    sort_and_deduplicate,
    split_lowercase_words,
    hash_sequences,
    hash_shingles,
)
from costloom.llm.word_windows import find_duplicate_windows
from costloom.operators.joins import join_group_summary

TARGET_RECALL = 0.99
MAX_HASHES = 64

# Lower than the usual 50 because punctuation can alter the words at either end of a pasted passage.
MIN_WORDS = 40

_WORD_PATTERN = re.compile(WORD_PATTERN)
_SENTENCE_TERMINATORS = list(b".!?")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``removed_words``, ``removed_spans`` and the deduplicated ``text``.

    Paragraphs are delimited by line feeds. Two paragraphs match if their sets of ``width``-word
    shingles, after ASCII lowercasing, have a Jaccard similarity of at least ``similarity``. Pairs
    exactly at the threshold are found with probability ``recall``, and identical paragraphs are
    always found. Any ``min_words`` consecutive words that appear in an earlier document are also
    duplicates, regardless of sentence and line boundaries. Consecutive duplicates are removed only
    if they total at least ``min_words`` words, so common phrases are retained. Spans are
    zero-based, end-exclusive code point offsets.

    The document with the smallest ``doc_id`` keeps a passage, even if it contains it twice. Null
    text is treated as empty, and long texts are never truncated. IDs are handled as in
    :func:`~costloom.llm.corpus.select_document_texts`. Empty input produces an empty result.
    """
    texts = select_document_texts(documents)
    banding = tune_bands(similarity, recall, MAX_HASHES)
    duplicate_windows = find_duplicate_windows(texts, max(min_words, 1))
    segmented_docs = materialise(
        texts.mapInArrow(
            partial(_segment_documents, width, banding),
            "doc_id long, unit array<long>, first array<int>, words array<int>, "
            "paragraphs array<long>, bands array<long>",
        )
    )
    units = segmented_docs.select(
        "doc_id", inline(arrays_zip("unit", "first", "words"))
    )
    near_duplicate_owners = _find_near_duplicate_owners(
        texts, segmented_docs, width, banding, JaccardThreshold(similarity)
    )
    docs_by_unit = (
        units.select("unit", "doc_id")
        .unionByName(near_duplicate_owners)
        .groupBy("unit")
    )
    owners = docs_by_unit.agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    duplicates = materialise(
        join_group_summary(units, owners.filter("owner < last"), ["unit"])
        .filter("doc_id > owner")
        .select(*duplicate_windows.columns)
        .union(duplicate_windows)
        .groupBy("doc_id")
        .agg(
            collect_list(array("first", "words")).alias("repeats"),
            F.sum("words").alias("n"),
        )
        .filter(col("n") >= min_words)
        .drop("n")
    )
    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_passages, min_words),
        "doc_id long, removed_words long, "
        "removed_spans array<struct<start: long, end: long>>, text string",
    )


def _find_near_duplicate_owners(
    texts: DataFrame,
    segmented_docs: DataFrame,
    width: int,
    banding: Banding,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Map each paragraph (``unit``) with an LSH collision to its component's lowest ``doc_id``."""
    band_keys = segmented_docs.select(
        "paragraphs", posexplode("bands").alias("place", "bucket")
    )
    paragraph_hash = col("paragraphs")[(col("place") / banding.bands).cast("int")]
    band_keys = band_keys.select("bucket", paragraph_hash.alias("node"))
    bucket_flags = band_keys.groupBy("bucket").agg(
        (F.min("node") < F.max("node")).alias("varied")
    )
    shared_buckets = materialise(bucket_flags.filter("varied").select("bucket"))
    collisions = materialise(
        join_group_summary(band_keys, shared_buckets, ["bucket"]).distinct()
    )

    shingle_sets = _load_shingle_sets(
        texts, segmented_docs, collisions.select("node").distinct(), width
    )
    postings = materialise(
        collisions.join(_compute_overlap_bounds(shingle_sets, threshold), "node")
    )
    verify_pairs = partial(_verify_candidate_pairs, shingle_sets, threshold)
    node_attributes = shingle_sets.select(
        "node", "bitmap", lit(0).cast("long").alias("unique")
    )
    components = cluster_postings(
        postings,
        CandidateFilter(node_attributes, threshold.bitmaps_allow),
        verify_pairs,
    )
    clustered_nodes = with_component(shingle_sets.select("node", "doc_id"), components)
    component_owners = clustered_nodes.groupBy("component").agg(
        F.min("doc_id").alias("doc_id")
    )
    node_owners = join_group_summary(
        clustered_nodes.drop("doc_id"), component_owners, ["component"]
    )
    return materialise(node_owners.select(col("node").alias("unit"), "doc_id"))


def _load_shingle_sets(
    texts: DataFrame, segmented_docs: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Return each ``node``, its lowest ``doc_id`` and ``shingles`` recomputed from that text."""
    paragraphs = segmented_docs.select("doc_id", explode("paragraphs").alias("node"))
    nodes_by_doc = (
        join_group_summary(paragraphs, nodes, ["node"])
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("node").alias("nodes"))
    )
    schema = "node long, doc_id long, shingles array<long>, bitmap array<long>"
    return materialise(
        texts.join(nodes_by_doc, "doc_id").mapInArrow(
            partial(_extract_shingle_sets, width), schema
        )
    )


def _compute_overlap_bounds(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each paragraph's shingle count and the match bound implied by its shared shingles.

    The bound prunes pairs among many variants of a paragraph when each has too many unique shingles.
    """
    nodes_by_shingle = shingle_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = nodes_by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("n")
    ).filter("n = 1")
    size = col("size")
    shared_count = size - coalesce("count", lit(0))
    return (
        shingle_sets.select("node", F.size("shingles").alias("size"))
        .join(unique_shingles.groupBy("node").count(), "node", "left")
        .withColumns(
            {
                "priority": shared_count / size,
                "reach": threshold.reach(size, shared_count),
            }
        )
        .drop("count")
    )


def _verify_candidate_pairs(
    shingle_sets: DataFrame, threshold: JaccardThreshold, pairs: DataFrame
) -> DataFrame:
    shingles = shingle_sets.select("node", "shingles")
    pair_shingles = pairs.join(shingles.toDF("a", "first"), "a").join(
        shingles.toDF("b", "second"), "b"
    )
    overlap = F.size(array_intersect("first", "second")).cast("long")
    return pair_shingles.filter(
        threshold.is_met(overlap, F.size("first"), F.size("second"))
    ).select("a", "b")


def _compute_paragraph_offsets(words: TokenizedTexts) -> np.ndarray:
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    return np.union1d(words.offsets, line_starts)


def _segment_documents(
    width: int, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's unit hashes and word ranges, and its paragraph hashes and band keys."""
    for batch in arrays.slice_batches(batches, "text"):
        words = split_lowercase_words(batch["text"])
        paragraph_offsets = _compute_paragraph_offsets(words)
        sentence_ends = np.flatnonzero(
            np.isin(words.data[words.ends - 1], _SENTENCE_TERMINATORS)
        )
        offsets_by_level = (
            paragraph_offsets,
            np.union1d(paragraph_offsets, sentence_ends + 1),
        )
        hashes = [
            hash_sequences(words.hashes, offsets).view(np.int64)
            for offsets in offsets_by_level
        ]

        starts = np.concatenate([offsets[:-1] for offsets in offsets_by_level])
        order = np.argsort(starts, kind="stable")
        doc_unit_offsets = np.searchsorted(starts[order], words.offsets)
        starts = starts[order] - np.repeat(
            words.offsets[:-1], np.diff(doc_unit_offsets)
        )
        lengths = np.concatenate([np.diff(offsets) for offsets in offsets_by_level])[
            order
        ]

        band_keys = compute_band_keys(
            *hash_shingles(words.hashes, paragraph_offsets, width), banding
        )
        doc_paragraph_offsets = np.searchsorted(paragraph_offsets, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "unit": arrays.to_list_array(
                    np.concatenate(hashes)[order], doc_unit_offsets
                ),
                "first": arrays.to_list_array(
                    starts.astype(np.int32), doc_unit_offsets
                ),
                "words": arrays.to_list_array(
                    lengths.astype(np.int32), doc_unit_offsets
                ),
                "paragraphs": arrays.to_list_array(hashes[0], doc_paragraph_offsets),
                "bands": arrays.to_list_array(
                    band_keys.view(np.int64).ravel(),
                    doc_paragraph_offsets * banding.bands,
                ),
            }
        )


def _extract_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one shingle set for each paragraph listed in a document's ``nodes`` column."""
    for batch in arrays.slice_batches(batches, "text"):
        words = split_lowercase_words(batch["text"])
        paragraph_offsets = _compute_paragraph_offsets(words)
        nodes = hash_sequences(words.hashes, paragraph_offsets).view(np.int64)
        row_indices = (
            np.searchsorted(words.offsets, paragraph_offsets[:-1], side="right") - 1
        )
        index_by_key = {
            key: index
            for index, key in enumerate(zip(row_indices.tolist(), nodes.tolist()))
        }
        requested = enumerate(batch["nodes"].to_pylist())
        selected = np.array(
            [
                index_by_key[row, node]
                for row, doc_nodes in requested
                for node in doc_nodes
            ],
            np.int64,
        )

        lengths = np.diff(paragraph_offsets)[selected]
        hashes = words.hashes[
            arrays.concat_ranges(paragraph_offsets[selected], lengths)
        ]
        shingles, offsets = sort_and_deduplicate(
            *hash_shingles(hashes, arrays.lengths_to_offsets(lengths), width)
        )
        yield pa.record_batch(
            {
                "node": nodes[selected],
                "doc_id": batch["doc_id"].take(row_indices[selected]),
                "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
                "bitmap": parity_bitmaps(shingles, offsets),
            }
        )


def _merge_duplicate_ranges(
    duplicates: list[list[int]], min_words: int
) -> list[list[int]]:
    """Merge ``[start, length]`` pairs into ``[start, end]`` ranges of at least ``min_words``."""
    merged: list[list[int]] = []
    for start, length in sorted(duplicates):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], start + length)
        else:
            merged.append([start, start + length])
    return [
        word_range
        for word_range in merged
        if word_range[1] - word_range[0] >= min_words
    ]


def _to_char_spans(text: str, word_ranges: list[list[int]]) -> list[tuple[int, int]]:
    """Convert word ranges to code point spans, including trailing whitespace."""
    if not word_ranges:
        return []
    word_starts = [word.start() for word in _WORD_PATTERN.finditer(text)] + [len(text)]
    return [(word_starts[start], word_starts[end]) for start, end in word_ranges]


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    boundaries = [0, *(boundary for span in spans for boundary in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_duplicate_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        word_ranges = [
            _merge_duplicate_ranges(duplicates or [], min_words)
            for duplicates in batch["repeats"].to_pylist()
        ]
        spans = list(map(_to_char_spans, texts, word_ranges))
        removed_counts = [
            sum(end - start for start, end in doc_ranges) for doc_ranges in word_ranges
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "removed_words": pa.array(removed_counts, pa.int64()),
                "removed_spans": pa.array(spans, _SPANS_TYPE),
                "text": pa.array(list(map(_remove_spans, texts, spans)), pa.string()),
            }
        )
