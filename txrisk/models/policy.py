"""The threshold policy that converts a model's probabilities into decisions."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.decisions import FRAUD_INDEX, prediction
from txrisk.operators.thresholds import MAX_FPR


@dataclass(frozen=True)
class DecisionPolicy:
    """Flag a transaction as `positive_class` when `score_column[score_index] >= threshold`.

    The threshold is selected after training and is not part of the saved model, so it is stored alongside it.
    """

    threshold: float
    positive_class: int = 1
    score_column: str = "probability"
    score_index: int = FRAUD_INDEX
    comparison: str = ">="
    max_validation_fpr: float = MAX_FPR

    def __post_init__(self) -> None:
        if isinstance(self.threshold, bool) or not isinstance(
            self.threshold, int | float
        ):
            raise ValueError(
                f"a policy needs a numeric threshold, not {self.threshold!r}"
            )
        if not 0 <= self.threshold <= 1:
            raise ValueError(f"the threshold {self.threshold!r} is no probability")
        if self.comparison != ">=":
            raise ValueError(f"the comparison {self.comparison!r} is not supported")

    @classmethod
    def from_json(cls, json_str: str) -> DecisionPolicy:
        """Parse a policy from JSON, ignoring unknown fields."""
        payload = json.loads(json_str)
        if not isinstance(payload, dict) or "threshold" not in payload:
            raise ValueError("a policy must be a JSON object with a threshold")
        return cls(
            **{
                field.name: payload[field.name]
                for field in fields(cls)
                if field.name in payload
            }
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    def apply(self, predictions_df: DataFrame) -> DataFrame:
        """Add `fraud_score` and `threshold` to a model's output and overwrite its `prediction` column."""
        score = vector_to_array(F.col(self.score_column))[self.score_index]
        scored_df = predictions_df.withColumns(
            {"fraud_score": score, "threshold": F.lit(float(self.threshold))}
        )
        return scored_df.withColumn(
            "prediction", prediction(F.col("fraud_score"), F.col("threshold"))
        )
