"""Evaluation of a fitted model on held-out data. All metrics are unweighted."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.ml import Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.decisions import FRAUD_INDEX
from txrisk.functions.features import is_labelled
from txrisk.operators.splitting import TimeSplit
from txrisk.operators.thresholds import (
    CHOSEN,
    MAX_FPR,
    ONE_CLASS,
    select_and_evaluate_thresholds,
)
from txrisk.schema import INPUTS, LABEL_COLUMN
from txrisk.session import repartition_small_scan
from txrisk.sources.scratch import materialize


@dataclass(frozen=True)
class OperatingPoint:
    """The threshold selected on the validation set, with its validation and test metrics (None where undefined)."""

    outcome: str
    n_validation: int
    n_test: int
    n_test_fraud: int
    lowest_val_fpr: float | None
    threshold: float | None
    val_recall: float | None
    val_fpr: float | None
    test_recall: float | None
    test_fpr: float | None

    @classmethod
    def of(
        cls,
        held_out_scores: DataFrame,
        max_fpr: float = MAX_FPR,
        needs_fraud: bool = True,
    ) -> OperatingPoint:
        metrics = select_and_evaluate_thresholds(
            held_out_scores, [], max_fpr, needs_fraud
        ).first()
        return cls(**{field.name: metrics[field.name] for field in fields(cls)})

    def require_threshold(self) -> float:
        if self.outcome == ONE_CLASS:
            raise ValueError(
                "the validation slice must hold both fraud and legit transactions"
            )
        if self.outcome != CHOSEN:
            raise ValueError(
                "every candidate threshold exceeds the cap on the validation false-positive rate"
            )
        return self.threshold


def with_fraud_score(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the predicted fraud probability as `fraud_score`. Rows that the model cannot score are dropped."""
    score = vector_to_array(F.col("probability"))[FRAUD_INDEX]
    return model.transform(df).select(*df.columns, score.alias("fraud_score"))


def score_held_out(model: Transformer, df: DataFrame, split: TimeSplit) -> DataFrame:
    """Return the split name, label and score of each labelled validation and test row, materialized for reuse."""
    held_out_df = split.held_out(df.filter(is_labelled())).select(
        "split_name", LABEL_COLUMN, *INPUTS
    )
    return materialize(
        with_fraud_score(model, repartition_small_scan(held_out_df)).select(
            "split_name", LABEL_COLUMN, "fraud_score"
        )
    )


def pr_auc(scores: DataFrame, split_name: str | None = None) -> float | None:
    """Compute one model's exact PR-AUC, optionally for a single split. Return None if there are no rows."""
    if split_name is not None:
        scores = scores.filter(F.col("split_name") == split_name)
    if scores.isEmpty():
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_score", labelCol=LABEL_COLUMN, numBins=0
    )
    return evaluator.setMetricName("areaUnderPR").evaluate(scores)
