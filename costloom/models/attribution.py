"""Exact Shapley values for boosted tree forecasts.

Implements path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018), in which an absent feature
follows both branches of a split, weighted by training row counts. For a given leaf, each feature
on its path contributes a factor. If the feature is known, the factor is 1 when the row satisfies
its split conditions and 0 otherwise. If it is absent, the factor is the fraction of training rows
that satisfy them. The Shapley values of this product are integrals of a low-degree polynomial
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly, vectorized over a batch of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    desc,
    inline,
    lit,
    pandas_udf,
)

from costloom.models.boosting import FittedTrees
from costloom.operators.ordering import top_n_per_group
from costloom.schemas import PREDICTED, SERIES, TIME


class LeafPaths(NamedTuple):
    """A tree stored as arrays, with one row per leaf and one column per feature on its path.

    An input row satisfies a column's condition if ``low < value <= high``. Shorter paths are
    padded with always-true conditions, which do not affect the Shapley values.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


_UNCONSTRAINED = (-math.inf, math.inf, 1.0)

# Number of split outcomes that can be packed into an int64 alongside a group ID.
_SPLITS_PER_CODE = 30


def read_leaf_paths(
    spark: SparkSession, model: FittedTrees, path: str
) -> list[LeafPaths]:
    """Load the trees of the model saved at ``path``. Their size depends only on hyperparameters."""
    nodes_by_tree: dict[int, dict[int, Row]] = {}
    for tree_id, node in spark.read.parquet(f"{path}/stages/*/data").collect():
        nodes_by_tree.setdefault(tree_id, {})[node.id] = node
    weights = model.ensemble.treeWeights
    return [
        _build_leaf_paths(nodes_by_tree[tree_id], weight)
        for tree_id, weight in enumerate(weights)
    ]


def _build_leaf_paths(nodes: dict[int, Row], weight: float) -> LeafPaths:
    def iter_leaves(
        node: Row, constraints: dict[int, tuple]
    ) -> Iterator[tuple[float, dict[int, tuple]]]:
        if node.leftChild < 0:
            yield weight * node.prediction, constraints
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        low, high, share = constraints.get(feature, _UNCONSTRAINED)
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child_share = share * nodes[child_id].rawCount / node.rawCount
            yield from iter_leaves(
                nodes[child_id], {**constraints, feature: (*bounds, child_share)}
            )

    leaf_values, paths = zip(*iter_leaves(nodes[0], {}))
    path_table = np.tile(
        (0, *_UNCONSTRAINED), (len(paths), max(1, *map(len, paths)), 1)
    )
    for leaf, constraints in enumerate(paths):
        for column, (feature, constraint) in enumerate(constraints.items()):
            path_table[leaf, column] = (feature, *constraint)
    feature, low, high, share = np.moveaxis(path_table, 2, 0)
    return LeafPaths(np.array(leaf_values), feature.astype(int), low, high, share)


def compute_base_value(trees: list[LeafPaths]) -> float:
    """Return the SHAP base value: the expected forecast when no features are known."""
    return float(sum(tree.value @ tree.share.prod(axis=1) for tree in trees))


def _group_equivalent_rows(
    tree: LeafPaths, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by split outcomes. Return each row's group ID and one row index per group."""
    splits = {
        split for split in zip(tree.feature.flat, tree.high.flat) if split[1] < math.inf
    }
    group_ids = np.zeros(columns.shape[1], np.int64)
    for split_count, (feature, threshold) in enumerate(sorted(splits), 1):
        group_ids = 2 * group_ids + (columns[feature] <= threshold)
        if split_count % _SPLITS_PER_CODE == 0 or split_count == len(splits):
            group_ids = pd.factorize(group_ids)[0]
    representatives = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
    representatives[group_ids] = np.arange(len(group_ids))
    return group_ids, representatives


def compute_shapley_values(trees: list[LeafPaths], matrix: np.ndarray) -> np.ndarray:
    """Compute the Shapley value of every entry in a matrix of shape (rows, features)."""
    columns = np.ascontiguousarray(matrix.T)
    shap_values = np.zeros(matrix.shape)
    max_path_length = max(tree.feature.shape[1] for tree in trees)
    points, weights = np.polynomial.legendre.leggauss(math.ceil(max_path_length / 2))
    for tree in trees:
        group_ids, representatives = _group_equivalent_rows(tree, columns)
        values = columns[:, representatives][tree.feature]
        share = tree.share[..., None]
        factor_delta = (
            (values > tree.low[..., None]) & (values <= tree.high[..., None])
        ) - share
        integral = 0.0
        for point, weight in zip((points + 1) / 2, weights / 2):
            factors = share + point * factor_delta
            integral = integral + weight * factors.prod(axis=1, keepdims=True) / factors
        leaf_values_by_feature = (
            np.eye(len(columns))[:, tree.feature] * tree.value[:, None]
        )
        shap_values += np.tensordot(
            leaf_values_by_feature, factor_delta * integral
        ).T.take(group_ids, axis=0)
    return shap_values


def attribute_forecasts(
    df: DataFrame, model: FittedTrees, model_path: str
) -> DataFrame:
    """Return attributions per forecast and feature. With ``base_value`` they sum to the forecast."""
    spark = df.sparkSession
    trees = read_leaf_paths(spark, model, model_path)
    broadcast_trees = spark.sparkContext.broadcast([tuple(tree) for tree in trees])

    @pandas_udf("array<double>")
    def compute_attributions(feature_values: pd.Series) -> pd.Series:
        paths = [LeafPaths(*arrays) for arrays in broadcast_trees.value]
        return pd.Series(list(compute_shapley_values(paths, np.stack(feature_values))))

    feature_array = array(*[col(name).cast("double") for name in model.features])
    feature_attributions = arrays_zip(
        lit(list(model.features)).alias("feature"), "feature_value", "attribution"
    )
    return (
        model.predict(df)
        .select(SERIES, TIME, PREDICTED, feature_array.alias("feature_value"))
        .withColumn("attribution", compute_attributions("feature_value"))
        .select(
            SERIES,
            TIME,
            inline(feature_attributions),
            lit(compute_base_value(trees)).alias("base_value"),
            col(PREDICTED).alias("prediction"),
        )
    )


def get_top_features(attributions: DataFrame, count: int = 5) -> DataFrame:
    """Return the features with the highest mean absolute attribution."""
    importances = attributions.groupBy("feature").agg(
        avg(F.abs("attribution")).alias("importance")
    )
    return top_n_per_group(
        importances, [], [desc("importance"), "feature"], count, "importance_rank"
    )
