"""Batch inference with a registered model and the decision policy from its training run."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import is_valid
from txrisk.models.policy import DecisionPolicy
from txrisk.operators.transactions import derive_features_with_history
from txrisk.schema import INPUTS, TRANSACTION_TYPES, require_columns
from txrisk.session import repartition_small_scan
from txrisk.sources.files import DocumentStore
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import write_parquet
from txrisk.sources.tracking import ModelVersion, TrackingStore

REPORT_FILE = "_report.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServedModel:
    """A registered model version and its decision policy, always loaded and replaced together."""

    version: ModelVersion
    model: PipelineModel
    policy: DecisionPolicy

    @classmethod
    def load(
        cls, store: TrackingStore, model_name: str, version: int | None = None
    ) -> ServedModel:
        """Load a model version. Defaults to the promoted version, falling back to the latest."""
        resolved_version = store.serving_version(model_name, version)
        policy = DecisionPolicy.from_json(store.policy_json(resolved_version.run_id))
        return cls(resolved_version, store.model(resolved_version.run_id), policy)

    def decide(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the score, threshold and prediction for each valid row of a batch or streaming DataFrame.

        Passes through `extra_columns` and any transaction ID, timestamp and label columns present in the input.
        """
        require_columns(df, INPUTS)
        available_columns = {name.lower() for name in df.columns}
        passthrough_columns = [
            *[name for name in TRANSACTION_TYPES if name in available_columns],
            *extra_columns,
        ]
        scored_df = self.policy.apply(
            self.model.transform(
                df.select(*dict.fromkeys([*passthrough_columns, *INPUTS]))
            )
        )
        version = (
            F.lit(self.version.model_version).cast("bigint").alias("model_version")
        )
        return scored_df.select(
            *passthrough_columns, "fraud_score", "threshold", "prediction", version
        )

    def decide_or_skip(self, features_df: DataFrame) -> DataFrame:
        """Score a stored feature table, keeping the model inputs. Invalid rows stay unscored and marked `skipped`."""
        df = features_df.select(*TRANSACTION_TYPES, *INPUTS)
        scored_df = self.decide(repartition_small_scan(df), *INPUTS).withColumn(
            "skipped", F.lit(False)
        )
        defaults = {
            "threshold": self.policy.threshold,
            "model_version": self.version.model_version,
            "skipped": True,
        }
        skipped_df = df.filter(~is_valid()).withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
        return scored_df.unionByName(skipped_df, allowMissingColumns=True)


@dataclass(frozen=True)
class ScoringResult:
    decisions: DataFrame
    n_scored: int
    n_skipped: int


def score_table(
    df: DataFrame, served_model: ServedModel, output_path: str
) -> ScoringResult:
    """Write a decision for each valid row, along with a report of scored and skipped row counts."""
    decisions = write_parquet(
        served_model.decide(repartition_small_scan(df)), output_path
    )
    n_scored = decisions.count()
    result = ScoringResult(decisions, n_scored, df.count() - n_scored)
    report = {
        "model_name": served_model.version.model_name,
        "model_version": served_model.version.model_version,
        "n_scored": result.n_scored,
        "n_skipped": result.n_skipped,
    }
    DocumentStore(df.sparkSession, output_path).create(
        REPORT_FILE, json.dumps(report, indent=2)
    )
    log.info(
        "Scored %d rows and skipped %d invalid ones", result.n_scored, result.n_skipped
    )
    return result


def score_feed(
    feed: DataFrame, history: DataFrame, served_model: ServedModel, output_path: str
) -> DataFrame:
    """Write features and a decision for each clean transaction in a raw feed, using `history` for lookback.

    Transactions with invalid model inputs are kept unscored and marked `skipped`.
    """
    features_df = materialize(
        derive_features_with_history(history, feed).select(*TRANSACTION_TYPES, *INPUTS)
    )
    return write_parquet(served_model.decide_or_skip(features_df), output_path)
