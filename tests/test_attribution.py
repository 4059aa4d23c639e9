"""Tests for batched Shapley value computation."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import Row

from costloom.models import attribution


def random_tree(rng, depth, num_features):
    def make_node(node_id):
        threshold = [round(rng.random(), 1)]
        return Row(
            leftChild=2 * node_id + 1 if node_id < 2**depth - 1 else -1,
            rightChild=2 * node_id + 2,
            rawCount=2 ** (depth + 1 - (node_id + 1).bit_length()),
            prediction=rng.normal(),
            split=Row(
                featureIndex=rng.integers(num_features),
                leftCategoriesOrThreshold=threshold,
            ),
        )

    return attribution._build_leaf_paths(
        {n: make_node(n) for n in range(2 ** (depth + 1) - 1)}, 1.0
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 8])
def test_batched_shapley_values_match_per_row_values(depth):
    rng = np.random.default_rng(depth)
    trees = [random_tree(rng, depth, 12)]
    matrix = rng.random((100, 12)).round(1)
    per_row_values = np.vstack(
        [attribution.compute_shapley_values(trees, row[None]) for row in matrix]
    )
    assert attribution.compute_shapley_values(trees, matrix) == pytest.approx(
        per_row_values
    )


def test_does_not_materialize_rows_by_leaves_matrix():
    rng = np.random.default_rng(1)
    tree = random_tree(rng, 6, 2)
    matrix = rng.random((50_000, 2))
    tracemalloc.start()
    attribution.compute_shapley_values([tree], matrix)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < len(matrix) * tree.value.nbytes
