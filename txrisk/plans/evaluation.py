"""Threshold selection, precision-recall curves and calibration for every model in the serving log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import MISSING, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.policy import DecisionPolicy
from txrisk.operators import calibration, curves, thresholds
from txrisk.operators.scores import get_labelled_scores
from txrisk.operators.splitting import VALIDATION, TimeSplit
from txrisk.sources.scratch import materialize, resolve_output_dir
from txrisk.sources.tables import read_table

_MODEL = ("run_id",)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation confusion matrix, recall and FPR at all 17 candidate thresholds."""
    return thresholds.sweep(_read_validation_scores(spark, data_dir), _MODEL)


def choose_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each model's lowest threshold within the FPR cap and write it as a JSON decision policy."""
    validation_df = _read_validation_scores(spark, data_dir).withColumn(
        "split_name", F.lit(VALIDATION)
    )
    is_chosen = F.col("outcome") == thresholds.CHOSEN
    policy_defaults = {
        field.name: field.default
        for field in fields(DecisionPolicy)
        if field.default is not MISSING
    }
    thresholds_df = materialize(
        thresholds.select_and_evaluate_thresholds(validation_df, _MODEL)
        .select(*_MODEL, "outcome", "threshold", "val_recall", "val_fpr")
        .withColumns(
            {
                name: F.when(is_chosen, F.lit(value))
                for name, value in policy_defaults.items()
            }
        )
    )
    policies_df = thresholds_df.filter(is_chosen).select(
        *_MODEL, "threshold", *policy_defaults
    )
    policies_df.write.partitionBy(*_MODEL).json(
        resolve_output_dir(spark, output_dir, "policies")
    )
    return thresholds_df


def test_metrics_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model on the test week at its validation-selected threshold. The test FPR may exceed the cap."""
    metrics_df = thresholds.select_and_evaluate_thresholds(
        _read_held_out_scores(spark, data_dir), _MODEL
    )
    over_cap = F.coalesce(F.col("test_fpr") > thresholds.MAX_FPR, F.lit(False)).alias(
        "over_cap"
    )
    return metrics_df.filter(F.col("outcome") == thresholds.CHOSEN).select(
        *_MODEL,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        "test_recall",
        "test_fpr",
        over_cap,
    )


def finest_threshold_under_caps(
    spark: SparkSession, data_dir: str, caps_per_mille: Sequence[int] = (1, 10, 50)
) -> DataFrame:
    """Select the best threshold per model and FPR cap, searching all validation scores instead of the coarse grid."""
    return thresholds.select_exact_thresholds(
        _read_validation_scores(spark, data_dir), _MODEL, caps_per_mille
    )


def cheapest_threshold(
    spark: SparkSession, data_dir: str, review_cost: float = 5.0
) -> DataFrame:
    """Select each model's threshold minimising missed-fraud and review cost, and compare it with the FPR-capped one."""
    return thresholds.select_min_cost_thresholds(
        _read_held_out_scores(spark, data_dir), _MODEL, review_cost
    )


def rolling_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether retuning the threshold daily on the trailing week meets the FPR cap without retraining."""
    return thresholds.backtest_rolling_thresholds(
        _read_labelled_scores(spark, data_dir), _MODEL
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and FPR at every distinct score."""
    points_df = curves.operating_points(_read_labelled_scores(spark, data_dir), _MODEL)
    return points_df.select(
        *_MODEL, "fraud_score", "tp", "fp", "alert_precision", "recall", "fpr"
    )


def pr_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the precision-recall curve for each model and time split."""
    log_df = read_table(spark, data_dir, "score_log")
    return curves.exact_pr_auc(
        TimeSplit.of(log_df).with_name(get_labelled_scores(log_df)),
        [*_MODEL, "split_name"],
    )


def pr_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's PR-AUC from a binned curve of about 1,000 points, without sorting its scores."""
    return curves.binned_pr_auc(_read_labelled_scores(spark, data_dir), _MODEL)


def pr_auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test PR-AUC with a 95% bootstrap interval to distinguish real gains from noise."""
    log_df = read_table(spark, data_dir, "score_log")
    return curves.pr_auc_interval(
        get_labelled_scores(log_df).filter(TimeSplit.of(log_df).is_test()), _MODEL
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's class-weighted scores with observed fraud rates in ten score bands."""
    return calibration.calibration_bands(_read_labelled_scores(spark, data_dir), _MODEL)


def isotonic_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic mapping from each model's scores to fraud probabilities on the validation split."""
    return calibration.fit_isotonic_calibration(
        _read_validation_scores(spark, data_dir), _MODEL
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(read_table(spark, data_dir, "score_log"))


def _read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labelled validation scores. Split boundaries are relative to the latest log row, even if it is invalid."""
    log_df = read_table(spark, data_dir, "score_log")
    return get_labelled_scores(log_df).filter(TimeSplit.of(log_df).is_validation())


def _read_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "score_log")
    return TimeSplit.of(log_df).held_out(get_labelled_scores(log_df))
