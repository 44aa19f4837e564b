"""Global feature importance and per-transaction explanations for a fitted random forest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.decisions import FRAUD_INDEX
from txrisk.functions.features import feature_array, is_labelled
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.fitting import RAW_VECTOR, SCALED_VECTOR, SEED
from txrisk.models.policy import DecisionPolicy
from txrisk.operators.curves import exact_pr_auc
from txrisk.operators.ratios import valid_rows
from txrisk.operators.running import cumulative_sum, with_running_aggregates
from txrisk.schema import FEATURES, INPUTS, LABEL_COLUMN
from txrisk.session import repartition_small_scan
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import create_local_dataframe

_UNSHUFFLED = -1


@dataclass(frozen=True)
class ForestPaths:
    """A forest's split counts per feature and the feature contributions along each leaf's decision path.

    Each split on a decision path changes the fraud probability, and that change is attributed to the split's
    feature. A row's score is exactly `base_score` plus the contributions of its leaves. Memory use depends on
    the number and depth of the trees, not on the data size.
    """

    base_score: float
    n_splits: np.ndarray
    leaf_credits: list[np.ndarray]

    @classmethod
    def of(cls, spark: SparkSession, model_path: str) -> ForestPaths:
        trees = load_saved_trees(spark, model_path)

        def weighted_score(node: Row) -> float:
            return fraud_probability(node) / len(trees)

        n_splits = np.zeros(len(FEATURES), dtype=int)
        leaf_contributions = []
        for tree in trees:
            # Visit leaves from left to right to match MLlib's leaf indices.
            leaves = []
            stack = [(tree[0], np.zeros(len(FEATURES)))]
            while stack:
                node, contributions = stack.pop()
                if node.leftChild < 0:
                    leaves.append(contributions)
                    continue
                n_splits[node.split.featureIndex] += 1
                for child in (tree[node.rightChild], tree[node.leftChild]):
                    child_contributions = contributions.copy()
                    child_contributions[node.split.featureIndex] += weighted_score(
                        child
                    ) - weighted_score(node)
                    stack.append((child, child_contributions))
            leaf_contributions.append(np.array(leaves))
        return cls(
            sum(weighted_score(tree[0]) for tree in trees), n_splits, leaf_contributions
        )


def load_saved_trees(spark: SparkSession, model_path: str) -> list[dict[int, Row]]:
    """Load each tree's nodes, keyed by id (root is 0), from a saved model. MLlib's Python API does not expose them."""
    nodes_df = spark.read.parquet(
        f"{model_path}/stages/*_RandomForestClassifier_*/data"
    ).select("treeID", "nodeData.*")
    trees: dict[int, dict[int, Row]] = {}
    for node in nodes_df.collect():
        trees.setdefault(node.treeID, {})[node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def fraud_probability(node: Row) -> float:
    return node.impurityStats[FRAUD_INDEX] / sum(node.impurityStats)


def impurity_importance(
    spark: SparkSession, model: PipelineModel, paths: ForestPaths
) -> DataFrame:
    """Return each feature's importance (normalised weighted Gini decrease), split count and rank."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranking = sorted(range(len(FEATURES)), key=lambda index: -importances[index])
    return create_local_dataframe(
        spark,
        [
            (
                FEATURES[index],
                index,
                int(paths.n_splits[index]),
                importances[index],
                rank,
            )
            for rank, index in enumerate(ranking, start=1)
        ],
        "feature string, feature_index int, n_splits bigint, importance double, place int",
    )


def compute_permutation_importance(
    model: PipelineModel, validation_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Compute the drop in PR-AUC when each feature's values are permuted across all rows.

    All features share one permutation, and all variants are scored in a single pass. A row keeps its
    original score if the forest never splits on the feature or the permuted value equals the original.
    """
    used_indices = model.stages[-1].featureImportances.toArray().nonzero()[0].tolist()
    vector_pipeline = PipelineModel(model.stages[-2:])

    def score_features(df: DataFrame, features_expr: str) -> DataFrame:
        vectors_df = df.withColumn(RAW_VECTOR, array_to_vector(F.expr(features_expr)))
        return with_fraud_score(vector_pipeline, vectors_df).drop(RAW_VECTOR)

    valid_df = valid_rows(validation_df.where(is_labelled())).select(
        LABEL_COLUMN, feature_array().alias("own")
    )
    paired_df = score_features(
        repartition_small_scan(with_permuted_column(valid_df, "own", seed)), "own"
    ).withColumnRenamed("fraud_score", "own_score")
    variants_df = paired_df.withColumn(
        "variant", F.explode(F.lit([_UNSHUFFLED, *used_indices]))
    )
    permuted_exprs = ", ".join(
        f"if(variant = {index}, donor[{index}], own[{index}])"
        for index in range(len(FEATURES))
    )
    score_expr = "if(get(own, variant) <=> get(donor, variant), own_score, fraud_score) AS fraud_score"
    scores = score_features(variants_df, f"array({permuted_exprs})").selectExpr(
        "variant", LABEL_COLUMN, score_expr
    )
    metrics_by_variant = {
        row.variant: row for row in exact_pr_auc(scores, ["variant"]).collect()
    }
    if not metrics_by_variant:
        raise ValueError("the validation slice holds no valid, labelled row")
    baseline = metrics_by_variant[_UNSHUFFLED]
    auc_by_feature = {
        name: metrics_by_variant.get(index, baseline).pr_auc
        for index, name in enumerate(FEATURES)
    }
    return create_local_dataframe(
        validation_df.sparkSession,
        [
            (name, baseline.n_rows, baseline.pr_auc, auc, baseline.pr_auc - auc)
            for name, auc in auc_by_feature.items()
        ],
        "feature string, n_validation bigint, base_pr_auc double, shuffled_pr_auc double, auc_drop double",
    )


def with_permuted_column(df: DataFrame, column: str, seed: int) -> DataFrame:
    """Add `donor`, a uniform permutation of `column` across all rows, by joining two random orderings on row number."""

    def with_random_row_number(input_df: DataFrame, order_seed: int) -> DataFrame:
        keyed_df = input_df.withColumn(
            "_draw", F.xxhash64(F.rand(order_seed), F.lit(order_seed))
        )
        return with_running_aggregates(
            keyed_df, [], ["_draw"], _number=cumulative_sum(F.lit(1))
        ).drop("_draw")

    materialized_df = materialize(df)
    permuted_df = with_random_row_number(
        materialized_df.select(F.col(column).alias("donor")), seed + 1
    )
    return materialize(
        with_random_row_number(materialized_df, seed)
        .join(permuted_df, "_number")
        .drop("_number")
    )


def explain_flagged(
    model: PipelineModel,
    policy: DecisionPolicy,
    paths: ForestPaths,
    df: DataFrame,
    reasons: int = 3,
) -> DataFrame:
    """Return the top `reasons` features by score contribution for each flagged transaction, one row per feature."""
    id_columns = ["tx_id", "customer_id", "tx_datetime"]
    output_columns = [*id_columns, "fraud_score", "threshold"]
    predictions_df = policy.apply(
        model.transform(repartition_small_scan(df.select(*id_columns, *INPUTS)))
    )
    flagged_df = predictions_df.where("prediction = 1").select(
        *output_columns, RAW_VECTOR, SCALED_VECTOR
    )
    leaves_df = model.stages[-1].copy().setLeafCol("leaves").transform(flagged_df)
    contributions_df = leaves_df.select(
        *output_columns,
        vector_to_array(F.col(RAW_VECTOR)).alias("feature_value"),
        _feature_contributions(paths, vector_to_array(F.col("leaves"))).alias(
            "contribution"
        ),
        F.lit(list(FEATURES)).alias("feature"),
    )
    top_reasons = F.slice(
        F.sort_array(
            F.arrays_zip("contribution", "feature", "feature_value"), asc=False
        ),
        1,
        reasons,
    )
    return contributions_df.select(
        *output_columns, F.posexplode(top_reasons).alias("position", "reason")
    ).select(
        *output_columns,
        F.lit(paths.base_score).alias("base_score"),
        (F.col("position") + 1).alias("place"),
        "reason.feature",
        "reason.feature_value",
        "reason.contribution",
    )


def _feature_contributions(paths: ForestPaths, leaves: Column) -> Column:
    """Sum each feature's contributions over the leaves that a row reaches."""
    leaf_contributions = paths.leaf_credits

    def sum_contributions(leaf_indices: pd.Series) -> pd.Series:
        leaves_by_tree = np.stack(leaf_indices).astype(int).T
        return pd.Series(
            list(
                sum(
                    contributions[leaf]
                    for contributions, leaf in zip(
                        leaf_contributions, leaves_by_tree, strict=True
                    )
                )
            )
        )

    return F.pandas_udf(sum_contributions, "array<double>")(leaves)
