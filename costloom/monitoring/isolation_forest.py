"""Isolation forest (Liu, Ting and Zhou, 2008), with all trees built together level by level."""

from __future__ import annotations

import math

import numpy as np

_SCORING_BATCH_SIZE = 2048


def sample_row_indices(
    row_count: int, num_trees: int, max_samples: int, seed: int
) -> np.ndarray:
    """Sample row indices without replacement, independently for each tree."""
    rng = np.random.default_rng([seed, row_count])
    sample_size = min(max_samples, row_count)
    return np.stack(
        [rng.choice(row_count, sample_size, replace=False) for _ in range(num_trees)]
    )


def compute_isolation_scores(
    samples: np.ndarray, rows: np.ndarray, seed: int
) -> np.ndarray:
    """Return anomaly scores in (0, 1] for ``rows``, fitting tree ``t`` on ``samples[t]``.

    The forest depends only on the samples and the seed, so scoring a subset of a series gives the
    same scores for those rows as scoring the full series.
    """
    num_trees, sample_size, num_features = samples.shape
    max_depth = math.ceil(math.log2(sample_size))
    feature, threshold, left_child, path_length = _build_trees(
        samples, max_depth, np.random.default_rng(seed)
    )

    def sum_path_lengths(batch: np.ndarray) -> np.ndarray:
        flat_values = batch.ravel()
        row_offsets = np.arange(len(batch)) * num_features
        node = np.arange(num_trees)[:, None]
        for _ in range(max_depth):
            node = left_child[node] + (
                flat_values[row_offsets + feature[node]] > threshold[node]
            )
        return sum(path_length[node])

    batches = np.split(rows, range(_SCORING_BATCH_SIZE, len(rows), _SCORING_BATCH_SIZE))
    total_path_lengths = np.concatenate([sum_path_lengths(batch) for batch in batches])
    return 2 ** (
        -total_path_lengths / num_trees / _average_path_length(np.array(sample_size))
    )


def _average_path_length(num_rows: np.ndarray) -> np.ndarray:
    """Return the expected path length to isolate one of ``num_rows`` rows in a random tree."""
    estimate = (
        2 * (np.log(np.maximum(num_rows - 1, 1)) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )
    return np.where(num_rows > 2, estimate, num_rows - 1)


def _build_trees(
    samples: np.ndarray, max_depth: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return arrays of each node's split feature, threshold, left child and path length.

    Root nodes come first. Leaf nodes point to themselves as their left child.
    """
    (num_trees, sample_size, num_features), flat_values = samples.shape, samples.ravel()
    # Track each sampled row's offset in ``flat_values`` and its node in the current level.
    row_offsets = np.arange(num_trees * sample_size) * num_features
    node = np.arange(num_trees).repeat(sample_size)
    level_offset = 0
    levels = []

    while len(node):
        node_sizes = np.bincount(node)
        feature = rng.integers(num_features, size=len(node_sizes))
        low, high = np.zeros((2, len(node_sizes)))
        if len(levels) < max_depth:
            low, high = _compute_node_ranges(
                flat_values[row_offsets + feature[node]], node, len(node_sizes)
            )

            # If the sampled feature is constant in a node, resample from the non-constant features.
            needs_resample = (low == high) & (node_sizes > 1)
            affected_rows = np.flatnonzero(needs_resample[node])
            all_features = np.arange(num_features)
            group_ids = (needs_resample.cumsum() - 1)[
                node[affected_rows], None
            ] * num_features + all_features
            lows, highs = _compute_node_ranges(
                flat_values[row_offsets[affected_rows, None] + all_features],
                group_ids,
                needs_resample.sum() * num_features,
            )
            priorities = ((1 + rng.random(len(lows))) * (highs > lows)).reshape(
                -1, num_features
            )
            feature[needs_resample] = priorities.argmax(axis=1)
            resampled_ids = (
                np.arange(len(priorities)) * num_features + feature[needs_resample]
            )
            low[needs_resample], high[needs_resample] = (
                lows[resampled_ids],
                highs[resampled_ids],
            )

        is_split = high > low
        node_ids = np.arange(len(node_sizes))
        threshold = np.minimum(
            low + (high - low) * rng.random(len(node_ids)), np.nextafter(high, low)
        )
        left_child = 2 * is_split.cumsum() - 2
        global_left_child = level_offset + np.where(
            is_split, len(node_ids) + left_child, node_ids
        )
        path_length = len(levels) + _average_path_length(node_sizes)
        levels.append(
            (
                feature,
                np.where(is_split, threshold, np.inf),
                global_left_child,
                path_length,
            )
        )

        is_active = is_split[node]
        row_offsets = row_offsets.compress(is_active)
        node = node.compress(is_active)
        node = left_child[node] + (
            flat_values[row_offsets + feature[node]] > threshold[node]
        )
        level_offset += len(node_ids)

    return [np.concatenate(level_arrays) for level_arrays in zip(*levels)]


def _compute_node_ranges(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(num_groups, np.inf)
    high = np.full(num_groups, -np.inf)
    np.minimum.at(low, group_ids.ravel(), values.ravel())
    np.maximum.at(high, group_ids.ravel(), values.ravel())
    return low, high
