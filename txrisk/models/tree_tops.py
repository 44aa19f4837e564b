"""Compute a shallow forest's scores by truncating a deeper forest trained with the same data and seed.

Forests are grown level by level, and neither the row samples nor a level's feature subsets depend on the
maximum depth. The deeper forest therefore already contains every split of the shallow one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.decisions import FRAUD_INDEX

# Bounds the per-row cost and keeps each level well below the size at which MLlib would train it in multiple passes.
_MAX_LEAVES = 1024

# A truncated tree node: a leaf's class probabilities as a column vector, or a (feature, threshold, left, right) split.
_Top = np.ndarray | tuple[int, float, "_Top", "_Top"]


def is_small_top(num_trees: int, depth: int) -> bool:
    """Return whether a forest is small enough to score by truncating a deeper one. Larger ones need a separate fit."""
    return num_trees * 2**depth <= _MAX_LEAVES


def with_truncated_forest_score(
    forest: RandomForestClassificationModel, depth: int, scaled_df: DataFrame
) -> DataFrame:
    """Add the `fraud_score` that `forest` would produce if it had been trained with a maximum depth of `depth`.

    Rows are scored in batches because, as one SQL expression, the truncated trees cost more than the full forest.
    """
    if depth < 0:
        raise ValueError("a forest's depth must not be negative")
    truncated_trees = [
        _truncate_tree(tree._java_obj.rootNode(), depth)[0] for tree in forest.trees
    ]
    n_features = forest.numFeatures

    def predict_proba(node: _Top, features: np.ndarray) -> np.ndarray:
        if isinstance(node, np.ndarray):
            return node
        feature_index, threshold, left, right = node
        return np.where(
            features[feature_index] <= threshold,
            predict_proba(left, features),
            predict_proba(right, features),
        )

    def score_batch(vectors: pa.Array) -> pa.Array:
        features = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(-1, n_features).T
        )
        probability_sums = sum(
            (predict_proba(root, features) for root in truncated_trees),
            np.zeros((2, len(vectors))),
        )
        return pa.array(probability_sums[FRAUD_INDEX] / probability_sums.sum(axis=0))

    return scaled_df.withColumn(
        "fraud_score",
        F.arrow_udf(score_batch, "double")(
            vector_to_array(F.col(forest.getFeaturesCol()))
        ),
    )


def _truncate_tree(node: JavaObject, depth: int) -> tuple[_Top, set[float]]:
    """Return the subtree at `node` truncated to `depth` levels, and the classes that its leaves predict.

    A split whose leaves all predict the same class is collapsed into a leaf, matching MLlib's pruning.
    """
    if depth > 0 and node.numDescendants() > 0:
        left, left_classes = _truncate_tree(node.leftChild(), depth - 1)
        right, right_classes = _truncate_tree(node.rightChild(), depth - 1)
        if len(classes := left_classes | right_classes) > 1:
            split = node.split()
            return (split.featureIndex(), split.threshold(), left, right), classes
    weighted_counts = list(node.impurityStats().stats())
    return np.array(weighted_counts)[:, np.newaxis] / (sum(weighted_counts) or 1.0), {
        node.prediction()
    }
