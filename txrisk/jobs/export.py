"""Export a registered random forest as a flat table for serving and inspection without Spark.

Each tree is padded to a complete binary tree: node 1 is the root, and node k has children 2k and 2k + 1. A row
goes to 2k if its unscaled feature value is at most the split threshold. Its score is the mean leaf score across trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.features import feature_array, is_fraud, is_labelled, is_valid
from txrisk.jobs.scoring import ServedModel
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.forest import ForestSettings
from txrisk.models.inspection import fraud_probability, load_saved_trees
from txrisk.schema import FEATURES, INPUTS, LABEL_COLUMN
from txrisk.session import repartition_small_scan
from txrisk.sources.files import DocumentStore
from txrisk.sources.tables import create_local_dataframe, write_parquet
from txrisk.sources.tracking import POLICY_FILE, TrackingStore

SPLIT, LEAF, ABSENT = "split", "leaf", "absent"

_NODE = ["tree_index", "node_number"]
_TOLERANCE = 1e-9
_BISECTIONS = 64


@dataclass(frozen=True)
class NodeTable:
    """Arrays indexed by (tree, node). Only splits have a feature index >= 0 and a threshold; only leaves have a score."""

    features: np.ndarray
    cuts: np.ndarray
    scores: np.ndarray

    @classmethod
    def blank(cls, n_trees: int, max_node_number: int) -> NodeTable:
        shape = (n_trees, max_node_number + 1)
        return cls(np.full(shape, -1), np.full(shape, np.nan), np.full(shape, np.nan))

    @classmethod
    def of_trees(
        cls, trees: list[dict[int, Row]], scaler: StandardScalerModel, depth: int
    ) -> NodeTable:
        table = cls.blank(len(trees), 2 ** (depth + 1) - 1)
        queue = [(tree_index, 1, tree[0]) for tree_index, tree in enumerate(trees)]
        for tree_index, node_number, node in queue:
            if node.leftChild < 0:
                table.scores[tree_index, node_number] = fraud_probability(node)
                continue
            table.features[tree_index, node_number] = node.split.featureIndex
            table.cuts[tree_index, node_number] = node.split.leftCategoriesOrThreshold[
                0
            ]
            queue.append(
                (tree_index, 2 * node_number, trees[tree_index][node.leftChild])
            )
            queue.append(
                (tree_index, 2 * node_number + 1, trees[tree_index][node.rightChild])
            )
        split_mask = table.features >= 0
        mean, std = (
            vector.toArray()[table.features[split_mask]]
            for vector in (scaler.mean, scaler.std)
        )
        table.cuts[split_mask] = _unscaled(table.cuts[split_mask], mean, std)
        return table

    @classmethod
    def of_export(cls, exported_df: DataFrame) -> NodeTable:
        nodes = exported_df.collect()
        table = cls.blank(
            max(node.tree_index for node in nodes) + 1,
            max(node.node_number for node in nodes),
        )
        for node in nodes:
            index = node.tree_index, node.node_number
            if node.node_kind == SPLIT:
                table.features[index], table.cuts[index] = (
                    FEATURES.index(node.feature),
                    node.cut_value,
                )
            elif node.node_kind == LEAF:
                table.scores[index] = node.leaf_score
        return table

    def to_rows(self, spark: SparkSession) -> DataFrame:
        def get_node_fields(index: tuple[int, int]) -> tuple:
            if self.features[index] >= 0:
                return SPLIT, FEATURES[self.features[index]], self.cuts[index], None
            if np.isnan(self.scores[index]):
                return ABSENT, None, None, None
            return LEAF, None, None, self.scores[index]

        return create_local_dataframe(
            spark,
            [
                (*index, *get_node_fields(index))
                for index in np.ndindex(self.features.shape)
                if index[1] > 0
            ],
            "tree_index int, node_number int, node_kind string, feature string, cut_value double, leaf_score double",
        )

    def leaves_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the node number of the leaf that each feature vector reaches in each tree."""
        values = vectors.flatten().to_numpy().reshape(-1, len(FEATURES))
        tree_indices = np.arange(len(self.features))
        node_numbers = np.ones((len(values), len(tree_indices)), np.int64)
        while (
            (feature_indices := self.features[tree_indices, node_numbers]) >= 0
        ).any():
            goes_right = (
                np.take_along_axis(values, feature_indices, axis=1)
                > self.cuts[tree_indices, node_numbers]
            )
            node_numbers = np.where(
                feature_indices >= 0, 2 * node_numbers + goes_right, node_numbers
            )
        return node_numbers


def export_forest(
    store: TrackingStore,
    served_model: ServedModel,
    validation: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write a model version's policy and `nodes` table, with per-node fraud and legit counts from `validation`.

    The policy is written last, after verifying that the exported nodes reproduce the model's scores on `validation`.
    """
    *_, scaler, forest = served_model.model.stages
    # Keep the table size constant regardless of which production tree depth was selected.
    depth = max(forest.getMaxDepth(), *ForestSettings.depths)
    table = NodeTable.of_trees(
        load_saved_trees(store.spark, store.model_folder(served_model.version.run_id)),
        scaler,
        depth,
    )
    valid_df = repartition_small_scan(
        validation.filter(is_valid()).select(LABEL_COLUMN, *INPUTS)
    )
    nodes_df = table.to_rows(store.spark).join(
        _count_node_visits(table, valid_df.filter(is_labelled())), _NODE, "left"
    )
    exported_df = write_parquet(
        nodes_df.fillna(0, ["n_fraud", "n_legit"]), f"{output_dir}/nodes"
    )
    _validate_exported_scores(
        NodeTable.of_export(exported_df), with_fraud_score(served_model.model, valid_df)
    )
    DocumentStore(store.spark, output_dir).create(
        POLICY_FILE, store.policy_json(served_model.version.run_id)
    )
    return exported_df


def _count_node_visits(table: NodeTable, df: DataFrame) -> DataFrame:
    """Count fraud and legit rows per node. Each task counts rows per leaf, then rolls the counts up to the roots."""

    def count_partition_visits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        visits = np.zeros((2, *table.features.shape), np.int64)
        for batch in batches:
            labels = np.asarray(batch["fraud"]).astype(np.int64)
            np.add.at(
                visits,
                (
                    labels[:, None],
                    np.arange(visits.shape[1]),
                    table.leaves_of(batch["vector"]),
                ),
                1,
            )
        for node_number in range(visits.shape[2] - 1, 1, -1):
            visits[:, :, node_number // 2] += visits[:, :, node_number]
        tree_indices, node_numbers = visits.any(axis=0).nonzero()
        yield pa.record_batch(
            [tree_indices, node_numbers, *visits[::-1, tree_indices, node_numbers]],
            [*_NODE, "n_fraud", "n_legit"],
        )

    partial_counts_df = df.select(
        is_fraud().alias("fraud"), feature_array().alias("vector")
    ).mapInArrow(
        count_partition_visits,
        "tree_index bigint, node_number bigint, n_fraud bigint, n_legit bigint",
    )
    return partial_counts_df.groupBy(*_NODE).agg(
        *[F.sum(name).alias(name) for name in ("n_fraud", "n_legit")]
    )


def _validate_exported_scores(table: NodeTable, scored_df: DataFrame) -> None:
    def score_batch(vectors: pa.Array) -> pa.Array:
        return pa.array(
            table.scores[np.arange(len(table.scores)), table.leaves_of(vectors)].mean(
                axis=1
            )
        )

    score_diff = F.abs(
        F.arrow_udf(score_batch, "double")(feature_array()) - F.col("fraud_score")
    )
    if n_mismatches := scored_df.filter(score_diff > _TOLERANCE).count():
        raise RuntimeError(
            f"the exported forest scores {n_mismatches} validation rows unlike the saved model"
        )


def _unscaled(thresholds: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Bisect for the largest unscaled values that standardise to at most `thresholds`, so rounding never flips a split."""
    estimate = thresholds * std + mean
    margin = _TOLERANCE * (np.abs(estimate) + np.abs(mean) + std)
    lower = estimate - margin
    upper = estimate + margin
    for _ in range(_BISECTIONS):
        midpoint = (lower + upper) / 2
        goes_left = (midpoint - mean) * (1 / std) <= thresholds
        lower = np.where(goes_left, midpoint, lower)
        upper = np.where(goes_left, upper, midpoint)
    return lower
