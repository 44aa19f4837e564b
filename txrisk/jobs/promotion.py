"""Promote a new model version only if it performs as well as the version it would replace.

Training registers a version regardless of its metrics. Without this check, a bad export affects scoring the same day.
"""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import timestamp_ntz_literal
from txrisk.functions.features import is_fraud, is_labelled, is_legit
from txrisk.jobs.scoring import ServedModel
from txrisk.models.evaluation import pr_auc
from txrisk.operators.run_history import pivot_entries
from txrisk.operators.scores import flagged_rate
from txrisk.operators.thresholds import MAX_FPR
from txrisk.runs import MODEL_NAME_SUFFIX, PARAM
from txrisk.schema import LABEL_COLUMN, TIME_COLUMN, require_columns
from txrisk.session import run_concurrently, repartition_small_scan
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import create_local_dataframe
from txrisk.sources.tracking import ModelVersion, TrackingStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelMetrics:
    """Holdout metrics for a model version under its own decision policy. Undefined metrics are None."""

    model_version: int
    threshold: float
    n_rows: int
    recall: float | None
    fpr: float | None
    pr_auc: float | None


@dataclass(frozen=True)
class Gate:
    """Regression tolerances relative to the incumbent, so that noise in weekly metrics does not block promotion.

    Small daily increases could accumulate, so the false-positive rate also has an absolute cap, `max_fpr`.
    """

    max_pr_auc_drop: float = 0.02
    max_fpr_rise: float = 0.02
    max_fpr: float = 2 * MAX_FPR

    def admits(self, candidate: ModelMetrics, incumbent: ModelMetrics) -> bool:
        """Return whether the candidate qualifies. A holdout missing either class is inconclusive and returns False."""
        return (
            None not in (candidate.recall, candidate.fpr)
            and candidate.pr_auc >= incumbent.pr_auc - self.max_pr_auc_drop
            and candidate.fpr <= min(incumbent.fpr + self.max_fpr_rise, self.max_fpr)
        )


def promote_latest(
    store: TrackingStore, model_name: str, rows: DataFrame, criteria: Gate = Gate()
) -> DataFrame:
    """Compare the latest version with the incumbent on a feature table and promote the winner.

    The incumbent is the promoted version or, if there is none, the version before the latest. Returns one row
    per version, or a single row if the candidate is also the incumbent.
    """
    require_columns(rows)
    candidate = store.find_version(model_name)
    promoted_number = store.promoted_number(model_name)
    incumbent = store.find_version(
        model_name, promoted_number or max(candidate.model_version - 1, 1)
    )
    versions = list(dict.fromkeys([incumbent, candidate]))
    holdout_df = _filter_holdout_rows(store, versions, rows.filter(is_labelled()))
    results = run_concurrently(
        store.spark,
        [
            partial(_evaluate_version, store, version, holdout_df)
            for version in versions
        ],
    )
    winner = candidate if criteria.admits(results[-1], results[0]) else incumbent
    if winner.model_version != promoted_number:
        store.promote(winner)
    log.info(
        "Version %d of %s is in service after comparing %s",
        winner.model_version,
        model_name,
        results,
    )
    return create_local_dataframe(
        store.spark,
        [
            (
                model_name,
                *astuple(metrics),
                metrics.model_version == winner.model_version,
            )
            for metrics in results
        ],
        "model_name string, model_version bigint, threshold double, n_rows bigint, recall double, fpr double,"
        " pr_auc double, in_service boolean",
    )


def _filter_holdout_rows(
    store: TrackingStore, versions: list[ModelVersion], rows: DataFrame
) -> DataFrame:
    """Keep rows at or after the versions' latest `test_start`, which none used for fitting or threshold tuning."""
    entries = store.entries(versions[0].model_name.removesuffix(MODEL_NAME_SUFFIX))
    run_entries = entries.filter(
        F.col("run_id").isin([version.run_id for version in versions])
    )
    (test_start,) = (
        pivot_entries(run_entries, {"test_start": (PARAM, "timestamp_ntz")})
        .agg(F.max("test_start"))
        .first()
    )
    return rows.filter(F.col(TIME_COLUMN) >= timestamp_ntz_literal(test_start))


def _evaluate_version(
    store: TrackingStore, version: ModelVersion, rows: DataFrame
) -> ModelMetrics:
    served_model = ServedModel.load(store, version.model_name, version.model_version)
    decisions = served_model.decide(repartition_small_scan(rows))
    scores = materialize(
        decisions.selectExpr(LABEL_COLUMN, "fraud_score", "prediction = 1 AS flagged")
    )
    metrics = scores.agg(
        F.count("*"), flagged_rate(is_fraud()), flagged_rate(is_legit())
    ).first()
    return ModelMetrics(
        version.model_version, served_model.policy.threshold, *metrics, pr_auc(scores)
    )
