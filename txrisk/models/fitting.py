"""Training set preparation and the preprocessing stages saved with every model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import (
    SQLTransformer,
    StandardScaler,
    StandardScalerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from txrisk.functions.features import (
    feature_columns,
    feature_sql,
    is_fraud,
    is_labelled,
    is_valid,
)
from txrisk.operators.weights import WEIGHT_COLUMN, ClassWeights
from txrisk.schema import FEATURES, LABEL_COLUMN, RATIOS
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import create_local_dataframe

SEED = 42

RAW_VECTOR = "numeric_features"
SCALED_VECTOR = "features"
DRAW_COLUMN = "draw"
# The class weight, quantised so that a tree's sums are exact regardless of task completion order.
TREE_WEIGHT_COLUMN = "tree_weight"

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 2_000_000

_WEIGHT_STEP = 2.0**-16
_SCALER_DIGITS = 9
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """The valid, labelled rows of a training split as weighted feature vectors.

    Fitting scans the data dozens of times, and sampling depends on partitioning and row order. Rows are
    therefore partitioned and sorted by a hash of their values, then checkpointed. The same rows, seed and
    `n_partitions` produce the same model regardless of file layout, cluster or executor loss.
    `DRAW_COLUMN` is uniform on [0, 1) and is used for holdout splits.
    """

    rows: DataFrame
    weights: ClassWeights
    usable: ClassWeights
    n_partitions: int

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        seed: int = SEED,
        n_partitions: int | None = None,
        counts: Row | None = None,
    ) -> TrainingSet:
        """Build a training set. `weights` covers the full split, including skipped rows; `usable` only the fitted rows.

        Defaults to one partition per `ROWS_PER_PARTITION` rows, with a minimum of `MIN_PARTITIONS`.
        Pass precomputed `counts` from `count_classes` to avoid an extra scan.
        """
        counts = counts or count_classes(train_df, F.lit(True))
        weights = ClassWeights(counts.n_rows - counts.n_fraud, counts.n_fraud)
        usable = ClassWeights(
            counts.n_usable - counts.n_usable_fraud, counts.n_usable_fraud
        )
        n_partitions = n_partitions or max(
            math.ceil(counts.n_usable / ROWS_PER_PARTITION), MIN_PARTITIONS
        )
        label = (
            F.col(LABEL_COLUMN)
            .cast("double")
            .alias(LABEL_COLUMN, metadata=_BINARY_LABEL)
        )
        features_df = train_df.filter(_is_usable()).select(label, *feature_columns())
        hashed_df = features_df.withColumns(
            {"place": F.xxhash64("*"), "tie": F.hash("*")}
        )
        partitioned_df = hashed_df.repartition(
            n_partitions, "place"
        ).sortWithinPartitions("place", "tie")
        weighted_df = (
            partitioned_df.withColumn(RAW_VECTOR, _dense_vector())
            .select(
                RAW_VECTOR,
                LABEL_COLUMN,
                weights.column().alias(WEIGHT_COLUMN),
                F.rand(seed).alias(DRAW_COLUMN),
            )
            .withColumn(
                TREE_WEIGHT_COLUMN,
                F.rint(F.col(WEIGHT_COLUMN) / _WEIGHT_STEP) * _WEIGHT_STEP,
            )
        )
        return cls(materialize(weighted_df), weights, usable, n_partitions)

    @property
    def n_rows(self) -> int:
        return self.usable.n_rows

    @property
    def n_skipped(self) -> int:
        return self.weights.n_rows - self.usable.n_rows

    def fit(
        self, classifier: Estimator, features: Sequence[str] = FEATURES
    ) -> PipelineModel:
        """Fit the scaler and `classifier`. The returned pipeline derives the ratios, so it can score a feature table directly."""
        stages: list[Transformer] = [_build_ratio_transformer(), _build_assembler()]
        df, vector_column = self.rows, RAW_VECTOR
        if tuple(features) != FEATURES:
            vector_column = "chosen_features"
            indices = [FEATURES.index(name) for name in features]
            stages.append(
                VectorSlicer(
                    inputCol=RAW_VECTOR, outputCol=vector_column, indices=indices
                )
            )
            df = stages[-1].transform(df)
        scaler = fit_scaler(df, vector_column)
        return PipelineModel([*stages, scaler, classifier.fit(scaler.transform(df))])


def count_classes(df: DataFrame, is_train: Column, *extra_aggs: Column) -> Row:
    """Compute the `TrainingSet` counts for rows matching `is_train`, plus `extra_aggs` over all rows."""
    flagged_df = df.withColumns(
        {"_train": is_train, "_usable": is_train & _is_usable()}
    )
    return flagged_df.agg(
        F.count_if("_train").alias("n_rows"),
        F.count_if(F.col("_train") & is_fraud()).alias("n_fraud"),
        F.count_if("_usable").alias("n_usable"),
        F.count_if(F.col("_usable") & is_fraud()).alias("n_usable_fraud"),
        *extra_aggs,
    ).first()


def fit_scaler(df: DataFrame, input_column: str) -> StandardScalerModel:
    """Fit a scaler with rounded means and standard deviations, as their last digits depend on task completion order.

    MLlib can only create a scaler model by fitting, so it is refitted on three synthetic rows with the rounded statistics.
    """
    unrounded_scaler = build_scaler(input_column).fit(df)
    rounded_stats = [
        [float(f"{value:.{_SCALER_DIGITS}g}") for value in vector]
        for vector in (unrounded_scaler.mean, unrounded_scaler.std)
    ]
    synthetic_rows = [
        ([mean + sign * std for mean, std in zip(*rounded_stats, strict=True)],)
        for sign in (-1, 0, 1)
    ]
    synthetic_df = create_local_dataframe(
        df.sparkSession, synthetic_rows, "values array<double>"
    ).coalesce(1)
    return build_scaler(input_column).fit(
        synthetic_df.select(array_to_vector(F.col("values")).alias(input_column))
    )


def build_scaler(input_column: str) -> StandardScaler:
    return StandardScaler(
        inputCol=input_column, outputCol=SCALED_VECTOR, withMean=True, withStd=True
    )


def _is_usable() -> Column:
    return is_labelled() & is_valid()


def _dense_vector() -> Column:
    """Build the same feature values as `_build_assembler` for a valid row, without the intermediate sparse vector.

    Adding 0 normalises -0.0 to 0.0, matching the sparse conversion.
    """
    return array_to_vector(
        F.expr(f"array({', '.join(f'{name} + 0.0D' for name in FEATURES)})")
    )


def _build_ratio_transformer() -> SQLTransformer:
    ratios = ", ".join(f"{feature_sql(name)} AS {name}" for name in RATIOS)
    return SQLTransformer(statement=f"SELECT *, {ratios} FROM __THIS__")


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(
        inputCols=list(FEATURES), outputCol=RAW_VECTOR, handleInvalid="skip"
    )
