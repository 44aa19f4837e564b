"""Experiments that compare the production model against other classifiers, features, training windows and cutoffs.

Models are fitted sequentially because each fit caches its own copy of the training data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import timestamp_ntz_literal
from txrisk.functions.features import is_labelled
from txrisk.models.evaluation import OperatingPoint, pr_auc, score_held_out
from txrisk.models.fitting import SEED, TrainingSet
from txrisk.models.forest import CLASSIFIER_COLUMNS, ForestSettings
from txrisk.operators.ratios import valid_rows
from txrisk.operators.splitting import TEST, TimeSplit
from txrisk.operators.weights import WEIGHT_COLUMN
from txrisk.schema import FEATURES, INPUTS, TIME_COLUMN
from txrisk.session import run_concurrently
from txrisk.sources.tables import create_local_dataframe

FOREST_DEPTH = 7

FEATURE_SETS = {
    "all": FEATURES,
    "no_ratios": INPUTS,
    "no_time_counters": tuple(
        name for name in FEATURES if name not in ("tx_time_seconds", "tx_time_days")
    ),
}


@dataclass(frozen=True)
class Trial:
    """A fitted model and its scores on the held-out rows after its training period."""

    model: PipelineModel
    n_train: int
    scores: DataFrame

    @classmethod
    def run(
        cls,
        training_set: TrainingSet,
        classifier: Estimator,
        rows: DataFrame,
        split: TimeSplit,
        features: Sequence[str] = FEATURES,
    ) -> Trial:
        model = training_set.fit(classifier, features)
        return cls(model, training_set.n_rows, score_held_out(model, rows, split))


def random_forest() -> Estimator:
    """Build the production random forest with a fixed depth, so each experiment changes only one variable."""
    return ForestSettings().classifier(FOREST_DEPTH)


def boosted_trees() -> Estimator:
    """Build a GBT with a few shallow trees and a high learning rate, as each tree level costs a pass over the data."""
    return GBTClassifier(
        **CLASSIFIER_COLUMNS, maxIter=15, maxDepth=4, stepSize=0.3, seed=SEED
    )


def ablate_features(
    rows: DataFrame, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Compare each feature set's validation PR-AUC to the first. All forests use the same rows and no test data."""
    split = TimeSplit.of(rows).require_rows()
    train_df, validation_df, _ = split.slices(rows)
    training_set = TrainingSet.of(train_df)

    def evaluate_features(features: Sequence[str]) -> tuple[int, float | None]:
        scores = Trial.run(
            training_set, random_forest(), validation_df, split, features
        ).scores
        return scores.count(), pr_auc(scores)

    results = [evaluate_features(features) for features in feature_sets.values()]
    baseline_auc = results[0][1]
    return create_local_dataframe(
        rows.sparkSession,
        [
            (
                name,
                len(features),
                training_set.n_rows,
                n_validation,
                auc,
                None if auc is None else auc - baseline_auc,
            )
            for (name, features), (n_validation, auc) in zip(
                feature_sets.items(), results, strict=True
            )
        ],
        "feature_set string, n_features int, n_train bigint, n_validation bigint, val_pr_auc double, auc_change double",
    )


def ablate_training_history(rows: DataFrame, history_days: Sequence[int]) -> DataFrame:
    """Compare validation PR-AUC of forests fitted on the last N training days to the full history (null `history_days`)."""
    split = TimeSplit.of(rows).require_rows()
    train_df, validation_df, _ = split.slices(rows)

    def evaluate_history(n_days: int | None) -> tuple[int | None, int, float | None]:
        start = (
            None if n_days is None else split.validation_start - timedelta(days=n_days)
        )
        recent_df = (
            train_df
            if start is None
            else train_df.filter(F.col(TIME_COLUMN) >= timestamp_ntz_literal(start))
        )
        trial = Trial.run(
            TrainingSet.of(recent_df), random_forest(), validation_df, split
        )
        return n_days, trial.n_train, pr_auc(trial.scores)

    results = [evaluate_history(n_days) for n_days in (None, *history_days)]
    *_, baseline_auc = results[0]
    return create_local_dataframe(
        rows.sparkSession,
        [
            (*sizes, auc, None if auc is None else auc - baseline_auc)
            for *sizes, auc in results
        ],
        "history_days int, n_train bigint, val_pr_auc double, auc_change double",
    )


def walk_forward(rows: DataFrame, weeks: int = 3) -> DataFrame:
    """Backtest with cutoffs 0, 1, ... weeks before the data ends, also evaluating the oldest model on each later week."""
    spark = rows.sparkSession
    latest_split = TimeSplit.of(rows).require_rows()
    splits = [
        replace(latest_split, latest=latest_split.latest - timedelta(weeks=weeks_back))
        for weeks_back in range(weeks)
    ]

    def filter_to_cutoff(split: TimeSplit) -> DataFrame:
        return rows.filter(F.col(TIME_COLUMN) <= timestamp_ntz_literal(split.latest))

    def run_trial(split: TimeSplit) -> Trial:
        return Trial.run(
            TrainingSet.of(rows.filter(split.is_train())),
            random_forest(),
            filter_to_cutoff(split),
            split,
        )

    trials = [run_trial(split) for split in splits]

    def evaluate_cutoff(weeks_back: int) -> tuple:
        split = splits[weeks_back]
        trial = trials[weeks_back]
        oldest_trial = trials[-1]
        metrics = OperatingPoint.of(trial.scores, needs_fraud=False)
        test_auc = stale_auc = pr_auc(trial.scores, TEST)
        if trial is not oldest_trial:
            stale_auc = pr_auc(
                score_held_out(
                    oldest_trial.model,
                    filter_to_cutoff(split).filter(split.is_test()),
                    split,
                )
            )
        row_counts = (
            trial.n_train,
            metrics.n_validation,
            metrics.n_test,
            metrics.n_test_fraud,
        )
        return (
            weeks_back,
            split.latest,
            *row_counts,
            metrics.threshold,
            metrics.test_recall,
            metrics.test_fpr,
            test_auc,
            stale_auc,
        )

    return create_local_dataframe(
        spark,
        run_concurrently(
            spark, [partial(evaluate_cutoff, weeks_back) for weeks_back in range(weeks)]
        ),
        "weeks_back int, cutoff timestamp_ntz, n_train bigint, n_validation bigint, n_test bigint, n_test_fraud bigint,"
        " threshold double, test_recall double, test_fpr double, test_pr_auc double, stale_pr_auc double",
    )


def logistic_coefficients(
    train_df: DataFrame, penalty: float = 0.005, max_iterations: int = 500
) -> DataFrame:
    """Fit a class-balanced logistic regression on standardised features and return one row per term.

    The objective is the weighted mean log loss plus `penalty` times the sum of the squared coefficients.
    Raises `RuntimeError` if the fit does not converge within `max_iterations`.
    """
    training_set = TrainingSet.of(valid_rows(train_df.filter(is_labelled())))
    # Double the penalty because MLlib scales its L2 term by 1/2.
    ridge_params = {"regParam": 2 * penalty, "standardization": False}
    classifier = LogisticRegression(
        **CLASSIFIER_COLUMNS, **ridge_params, tol=1e-10, maxIter=max_iterations
    )
    model = training_set.fit(classifier.setWeightCol(WEIGHT_COLUMN)).stages[-1]
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the logistic model did not converge in {max_iterations} iterations"
        )
    terms = {
        **dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
        "intercept": model.intercept,
    }
    objective = model.summary.objectiveHistory[-1]
    return create_local_dataframe(
        train_df.sparkSession,
        [
            (term, training_set.n_rows, coefficient, objective)
            for term, coefficient in terms.items()
        ],
        "term string, n_train bigint, coefficient double, objective double",
    )
