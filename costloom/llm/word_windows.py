"""Find fixed-length word windows that also appear in an earlier document.

Nearly every word starts a window, which is too many to shuffle, so the volume is reduced by
winnowing (Schleimer, Wilkerson and Aiken, 2003). A window's anchor is the minimum hash of its
half-length shingles, so identical windows have the same anchor regardless of position. Adjacent
windows with the same anchor form a segment, whose hash is stored in the ``stretch`` column. A
segment that appears in an earlier document is a duplicate in its entirety. Individual windows are
only compared when different segments share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    struct,
)

from costloom.llm import arrays
from costloom.llm.corpus import materialise
from costloom.llm.shingles import split_lowercase_words, hash_sequences, hash_shingles
from costloom.operators.joins import join_group_summary


def find_duplicate_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return duplicate ranges as ``doc_id``, ``first`` (word index) and ``words`` (word count).

    Ranges may overlap, and cover exactly the ``length``-word windows found in a smaller ``doc_id``.
    """
    shared_segments = _find_shared_segments(texts, length)
    owners = materialise(
        shared_segments.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("owner"))
    )
    segments_with_owner = join_group_summary(
        shared_segments, owners, ["anchor", "stretch"]
    )
    ambiguous_anchors = _find_cross_document_keys(
        owners.select("anchor", col("owner").alias("doc_id")), "anchor"
    )
    candidate_ranges = materialise(
        join_group_summary(
            segments_with_owner.filter("doc_id = owner"),
            ambiguous_anchors.select("anchor"),
            ["anchor"],
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("first", "words")).alias("places"))
        .select("doc_id", "places.first", "places.words")
    )
    windows = materialise(
        texts.join(candidate_ranges, "doc_id").mapInArrow(
            partial(_extract_windows, length),
            "doc_id long, start int, windows array<long>",
        )
    ).select("doc_id", "start", posexplode("windows").alias("place", "window"))
    shared_windows = join_group_summary(
        windows, materialise(_find_cross_document_keys(windows, "window")), ["window"]
    )
    duplicate_windows = shared_windows.filter("doc_id > owner").select(
        "doc_id",
        (col("start") + col("place")).alias("first"),
        lit(length).alias("words"),
    )
    return materialise(
        segments_with_owner.filter("doc_id > owner")
        .select(*duplicate_windows.columns)
        .union(duplicate_windows)
    )


def _find_cross_document_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` found in multiple documents, with the lowest ``doc_id`` as ``owner``."""
    doc_id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    return doc_id_bounds.filter("owner < last").drop("last")


def _find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor also appears in another document."""
    schema = "doc_id long, anchor array<long>, stretch array<long>, first array<int>, words array<int>"
    segmented_docs = materialise(
        texts.mapInArrow(partial(_extract_segments, length), schema)
    )
    segments = segmented_docs.select(
        "doc_id", inline(arrays_zip("anchor", "stretch", "first", "words"))
    )
    shared_anchors = materialise(
        _find_cross_document_keys(segments, "anchor").select("anchor")
    )
    return materialise(join_group_summary(segments, shared_anchors, ["anchor"]))


def _hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the hashes, anchors and offsets of all windows in each list of word hashes."""
    shingle_width = (length + 1) // 2
    shingles, shingle_offsets = hash_shingles(hashes, offsets, shingle_width)
    window_counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = arrays.concat_ranges(shingle_offsets[:-1], window_counts)
    last_shingle = length - shingle_width

    rolling_min, covered = shingles, 1
    while covered <= last_shingle:
        step = min(covered, last_shingle + 1 - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    window_hashes = arrays.mix64(shingles[starts]) + shingles[starts + last_shingle]
    return window_hashes, rolling_min[starts], arrays.lengths_to_offsets(window_counts)


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's segments with their anchors and word ranges."""
    for batch in arrays.slice_batches(batches, "text"):
        words = split_lowercase_words(batch["text"])
        window_hashes, anchors, offsets = _hash_windows(
            words.hashes, words.offsets, length
        )
        boundaries = np.union1d(offsets, arrays.run_offsets(anchors))
        doc_offsets = np.searchsorted(boundaries, offsets)
        columns = {
            "anchor": anchors[boundaries[:-1]].view(np.int64),
            "stretch": hash_sequences(window_hashes, boundaries).view(np.int64),
            "first": (
                boundaries[:-1] - np.repeat(offsets[:-1], np.diff(doc_offsets))
            ).astype(np.int32),
            "words": (np.diff(boundaries) + length - 1).astype(np.int32),
        }
        list_columns = {
            name: arrays.to_list_array(values, doc_offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **list_columns})


def _extract_windows(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the window hashes of each segment given by the ``first`` and ``words`` columns."""
    for batch in arrays.slice_batches(batches, "text"):
        words = split_lowercase_words(batch["text"])
        starts, doc_offsets = arrays.flatten_lists(batch["first"])
        lengths, _ = arrays.flatten_lists(batch["words"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(doc_offsets))
        hashes = words.hashes[
            arrays.concat_ranges(words.offsets[row_indices] + starts, lengths)
        ]
        window_hashes, _, offsets = _hash_windows(
            hashes, arrays.lengths_to_offsets(lengths), length
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "windows": arrays.to_list_array(window_hashes.view(np.int64), offsets),
            }
        )
