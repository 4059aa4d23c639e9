"""Quality selection by importance resampling (Xie et al., 2023).

Two generative models represent text as a bag of hashed unigrams and bigrams: the target model is
fitted to documents labelled as good, and the raw model to the whole corpus. A document's importance
weight is its likelihood ratio under the two models. Gumbel top-k sampling then selects documents by
weight without replacement.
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
from pyspark.sql.functions import broadcast, col, lit, log, when

from costloom.llm.arrays import mix64, slice_batches
from costloom.llm.corpus import (
    select_document_texts,
    materialise,
    deterministic_uniform,
)
from costloom.llm.shingles import WHITE_SPACE, split_words
from costloom.operators.ordering import RANK, rank_within_groups

FEATURE_BITS = 16
MAX_EXAMPLES = 50_000

# Cost of a false negative (dropping a good document) relative to a false positive.
MISCLASSIFICATION_COST = 5

# Log weights are normalised to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256

# Tokens are runs of letters and digits (all non-ASCII bytes count as letters) or of punctuation.
_BYTE_CLASSES = np.array(
    [
        0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
        for byte in range(256)
    ],
    np.uint8,
)
# Replaces a token equal to the previous one, so all consecutive repeats map to the same feature.
_REPEAT_MARKER = np.uint64(1)


class NgramCounts(NamedTuple):
    """Occurrence counts of each hashed feature in the target documents and in all documents."""

    target: np.ndarray
    raw: np.ndarray


def select_by_importance(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int | None = None,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sample_rank`` and ``kept`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). At most ``max_examples``
    labelled documents are used, sampled by hash; the raw model and the weights cover all documents.
    ``sample_size`` documents are kept. It defaults to the number of documents above the weight
    threshold that best separates good examples from bad, or to all if either class is missing.

    Null, empty and blank texts have no weight or rank and are never kept. Long texts are not
    truncated. Labels with a null or unknown id are ignored, and conflicting labels resolve to the
    lowest quality. Ties in weight are broken by the Gumbel noise, which depends only on ``seed``
    and ``doc_id``. Ids are handled as in :func:`~costloom.llm.corpus.select_document_texts`. Empty
    input returns an empty result.
    """
    texts = select_document_texts(documents)
    examples = _sample_labelled_examples(texts, labels, max_examples, seed)
    labelled_texts = texts.join(broadcast(examples), "doc_id", "left")
    score_batches = partial(_compute_log_weights, _count_ngrams(labelled_texts))
    weights = materialise(
        labelled_texts.mapInArrow(
            score_batches, "doc_id long, good boolean, log_weight double"
        )
    )
    if sample_size is None:
        sample_size = weights.filter(
            col("log_weight") > _find_weight_threshold(weights)
        ).count()

    gumbel_noise = -log(
        -log(deterministic_uniform(lit("resampling"), lit(seed), "doc_id"))
    )
    order_by = [(col("log_weight") + gumbel_noise).desc_nulls_last(), "doc_id"]
    has_weight = col("log_weight").isNotNull()
    return rank_within_groups(weights.drop("good"), [], order_by).select(
        "doc_id",
        "log_weight",
        when(has_weight, col(RANK)).alias("sample_rank"),
        (has_weight & (col(RANK) <= sample_size)).alias("kept"),
    )


def _sample_labelled_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return ``doc_id`` and ``good`` for at most ``max_examples`` labelled documents."""
    doc_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
    )
    # Downsample to about twice the limit so the final task doesn't merge a full top-k per partition.
    uniform = deterministic_uniform(lit("examples"), lit(seed), "doc_id")
    candidates = doc_labels.filter(
        uniform * doc_labels.count() <= 2 * max_examples + 100
    )
    return materialise(candidates.orderBy(uniform, "doc_id").limit(max_examples))


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hashed feature of every unigram and bigram."""
    words = split_words(texts, _BYTE_CLASSES)
    row_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    same_row = row_idx[1:] == row_idx[:-1]
    tokens = words.hashes.copy()
    tokens[1:][same_row & (words.hashes[1:] == words.hashes[:-1])] = _REPEAT_MARKER
    unigrams = mix64(tokens)
    bigrams = mix64(unigrams[:-1] + tokens[1:])[same_row]
    features = np.concatenate([unigrams, bigrams]) >> (64 - FEATURE_BITS)
    return np.concatenate([row_idx, row_idx[1:][same_row]]), features.view(np.int64)


def _count_ngrams(labelled_texts: DataFrame) -> NgramCounts:
    """Fit the target and raw models in one pass. Their size is fixed by ``FEATURE_BITS``."""
    num_features = 2**FEATURE_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, raw = np.zeros((2, num_features), np.int64)
        for batch in slice_batches(batches, "text"):
            row_idx, features = _extract_hashed_features(batch["text"])
            raw += np.bincount(features, minlength=num_features)
            target += np.bincount(
                features[_is_target(batch)[row_idx]], minlength=num_features
            )
        seen = np.flatnonzero(raw)
        yield pa.record_batch(
            {"feature": seen, "target": target[seen], "raw": raw[seen]}
        )

    partial_counts = labelled_texts.mapInArrow(
        count_partition, "feature long, target long, raw long"
    )
    features, *totals = (
        partial_counts.groupBy("feature").sum("target", "raw").toArrow().columns
    )
    return NgramCounts(
        *(np.bincount(features, total, num_features) for total in totals)
    )


def _is_target(batch: pa.RecordBatch) -> np.ndarray:
    return batch["good"].fill_null(False).to_numpy(zero_copy_only=False)


def _compute_log_weights(
    counts: NgramCounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's length-normalised log likelihood ratio.

    Both models are smoothed in proportion to their size, so a feature unseen by both is neutral.
    A document's own n-grams are subtracted from the counts first (leave-one-out); otherwise the
    training examples would score higher than unlabelled documents of the same quality.
    """
    target_share = counts.target.sum() / max(counts.raw.sum(), 1)
    for batch in slice_batches(batches, "text"):
        row_idx, features = _extract_hashed_features(batch["text"])
        packed_keys, term_counts = np.unique(
            row_idx << FEATURE_BITS | features, return_counts=True
        )
        row_idx = packed_keys >> FEATURE_BITS
        features = packed_keys & (2**FEATURE_BITS - 1)
        observed = counts.target[features] - term_counts * _is_target(batch)[row_idx]
        expected = (counts.raw[features] - term_counts) * target_share
        totals = np.bincount(
            row_idx, term_counts * np.log((observed + 1) / (expected + 1)), len(batch)
        )
        lengths = np.bincount(row_idx, term_counts, len(batch))
        log_weights = pa.array(
            PASSAGE_NGRAMS * totals / np.maximum(lengths, 1), mask=lengths == 0
        )
        yield batch.select(["doc_id", "good"]).append_column("log_weight", log_weights)


def _find_weight_threshold(weights: DataFrame) -> float:
    """Return the log weight threshold that minimises misclassification cost on the examples.

    Candidates are the midpoints between consecutive weights, and ties go to the widest gap. Returns
    ``-inf`` if either class is missing or no threshold improves on keeping every document.
    """
    examples = (
        weights.dropna().select("log_weight", "good").toArrow().sort_by("log_weight")
    )
    log_weights = examples["log_weight"].to_numpy()
    is_good = examples["good"].to_numpy()
    splits = np.flatnonzero(np.diff(log_weights) > 0)
    if not len(splits) or is_good.all() or not is_good.any():
        return -math.inf
    # Relative to keeping everything, rejecting a bad example removes a false positive and
    # rejecting a good one adds a false negative.
    cost_delta = np.cumsum(np.where(is_good, MISCLASSIFICATION_COST, -1))[splits]
    if cost_delta.min() >= 0:
        return -math.inf
    best_split = splits[np.lexsort((-np.diff(log_weights)[splits], cost_delta))[0]]
    return float(log_weights[best_split : best_split + 2].mean())
