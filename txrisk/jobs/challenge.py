"""Compare candidate model types with the random forest, logging each as a separate run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.training import TrainingJob, log_run_metadata, log_results, read_input
from txrisk.models.evaluation import OperatingPoint, pr_auc
from txrisk.models.experiments import Trial, boosted_trees, random_forest
from txrisk.models.fitting import TrainingSet
from txrisk.models.policy import DecisionPolicy
from txrisk.operators.splitting import TEST, VALIDATION
from txrisk.session import run_concurrently
from txrisk.sources.tables import create_local_dataframe
from txrisk.sources.tracking import TrackingStore

CANDIDATE_MODELS = {"random_forest": random_forest, "boosted_trees": boosted_trees}


def compare_model_types(
    spark: SparkSession,
    job: TrainingJob,
    store: TrackingStore,
    candidates: Mapping[str, Callable[[], Estimator]] = CANDIDATE_MODELS,
) -> DataFrame:
    """Fit each candidate on the same rows and weights. Select by highest validation PR-AUC; ties go to the first."""
    input_df, split = read_input(spark, job)
    training_set = TrainingSet.of(input_df.filter(split.is_train()))

    def train_and_evaluate(model_type: str) -> tuple[float | None, tuple]:
        with store.start_run(job.experiment, model_type) as run:
            log_run_metadata(spark, run, job, model_type)
            trial = Trial.run(training_set, candidates[model_type](), input_df, split)
            operating_point, val_pr_auc, test_pr_auc = run_concurrently(
                spark,
                [
                    partial(
                        OperatingPoint.of, trial.scores, job.max_fpr, needs_fraud=False
                    ),
                    partial(pr_auc, trial.scores, VALIDATION),
                    partial(pr_auc, trial.scores, TEST),
                ],
            )
            log_results(run, training_set, split, operating_point, test_pr_auc)
            run.log_metrics(val_pr_auc=val_pr_auc)
            if operating_point.threshold is not None:
                run.save_model(trial.model)
                run.save_policy(
                    DecisionPolicy(
                        operating_point.threshold, max_validation_fpr=job.max_fpr
                    ).to_json()
                )
        split_sizes = (
            training_set.n_rows,
            operating_point.n_validation,
            operating_point.n_test,
        )
        test_metrics = (
            operating_point.test_recall,
            operating_point.test_fpr,
            test_pr_auc,
        )
        return val_pr_auc, (
            model_type,
            *split_sizes,
            operating_point.threshold,
            operating_point.val_fpr,
            val_pr_auc,
            *test_metrics,
        )

    results = [train_and_evaluate(model_type) for model_type in candidates]
    _, best_metrics = max(results, key=lambda result: result[0] or 0.0)
    return create_local_dataframe(
        spark,
        [(*metrics, metrics is best_metrics) for _, metrics in results],
        "model_type string, n_train bigint, n_validation bigint, n_test bigint, threshold double, val_fpr double,"
        " val_pr_auc double, test_recall double, test_fpr double, test_pr_auc double, selected boolean",
    )
