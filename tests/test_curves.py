"""Check thresholds, PR AUC, confidence intervals and calibration against MLlib and reference implementations."""

import json
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import (
    reference_pr_auc,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    session_settings,
)
from txrisk.functions.decisions import prediction
from txrisk.models.evaluation import OperatingPoint, pr_auc
from txrisk.models.policy import DecisionPolicy
from txrisk.operators import curves, thresholds
from txrisk.plans import evaluation
from txrisk.plans.shared_sql import SCORE_CTES
from txrisk.sources.tables import create_local_dataframe


def score_table(spark, **models):
    rows = [
        (name, int(label), float(score))
        for name, pairs in models.items()
        for label, score in zip(*pairs, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "run_id string, tx_fraud int, fraud_score double"
    )


def synthetic_predictions(n_rows, fraud_share=0.1, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.random(n_rows) < fraud_share
    return labels, np.where(labels, rng.beta(3, 2, n_rows), rng.beta(2, 5, n_rows))


def logged(data_dir, condition="true"):
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {SCORE_CTES} FROM labelled WHERE {condition}")
        .df()
        .groupby("run_id")
    )


def reference_pr_auc_by_run(runs):
    return [
        (
            run,
            len(rows),
            rows.tx_fraud.sum(),
            reference_pr_auc(rows.tx_fraud, rows.fraud_score),
        )
        for run, rows in runs
    ]


def test_threshold_grid_matches_numpy_arange():
    assert thresholds.THRESHOLD_GRID == tuple(np.arange(0.1, 0.91, 0.05))
    assert thresholds.THRESHOLD_GRID[1] > 0.15


def test_threshold_sweep_matches_mllib(spark):
    scores_df = score_table(spark, model=synthetic_predictions(500))
    for point in thresholds.sweep(scores_df, []).filter("step % 8 = 0").collect():
        predictions_df = scores_df.withColumn(
            "prediction", prediction(F.col("fraud_score"), F.lit(point.threshold))
        )
        evaluator = MulticlassClassificationEvaluator(
            labelCol="tx_fraud", metricLabel=1.0
        )
        assert point.recall == evaluator.setMetricName("recallByLabel").evaluate(
            predictions_df
        )
        assert point.fpr == evaluator.setMetricName(
            "falsePositiveRateByLabel"
        ).evaluate(predictions_df)


@pytest.mark.parametrize(
    ("labels", "scores", "outcome", "threshold"),
    [
        ([1] + [0] * 20, [0.9, 0.9] + [0.0] * 19, "chosen", 0.1),
        ([1] + [0] * 20, [0.9, 0.9, 0.15] + [0.0] * 18, "chosen", 0.15000000000000002),
        ([1, 0], [1.0, 0.95], "over_cap", None),
        ([0, 0], [0.0, 0.0], "one_class", None),
        ([1, 1], [1.0, 1.0], "one_class", None),
        ([], [], "one_class", None),
    ],
)
def test_selects_lowest_threshold_within_fpr_cap(
    spark, labels, scores, outcome, threshold
):
    point = OperatingPoint.of(
        score_table(spark, model=(labels, scores)).withColumn(
            "split_name", F.lit("validation")
        )
    )
    assert (point.outcome, point.threshold, point.n_validation, point.n_test) == (
        outcome,
        threshold,
        len(labels),
        0,
    )
    if threshold is None:
        with pytest.raises(ValueError):
            point.require_threshold()


@pytest.mark.parametrize(("label", "threshold"), [(0, 0.15000000000000002), (1, None)])
def test_selects_threshold_from_legit_rows_when_fraud_is_not_required(
    spark, label, threshold
):
    scores_df = score_table(spark, model=([label] * 2, [0.0, 0.12])).withColumn(
        "split_name", F.lit("validation")
    )
    assert OperatingPoint.of(scores_df, needs_fraud=False).threshold == threshold


def test_writes_one_policy_per_run_with_chosen_threshold(spark, data_dir, tmp_path):
    choices = evaluation.choose_threshold(
        spark, data_dir, f"{tmp_path}/policies"
    ).collect()
    written = [
        (path.parent.name, path.read_text())
        for path in Path(tmp_path).glob("policies/*/*.json")
    ]
    expected = {
        f"run_id={row.run_id}": DecisionPolicy(row.threshold)
        for row in choices
        if row.outcome == "chosen"
    }
    assert 0 < len(expected) < len(choices)
    assert sorted(name for name, _ in written) == sorted(expected)
    assert all(
        json.loads(text) == json.loads(expected[name].to_json())
        for name, text in written
    )


@pytest.mark.usefixtures("as_if_large")
def test_exact_pr_auc_matches_mllib_and_reference(spark):
    labels, scores = synthetic_predictions(3000)
    scores_df = score_table(spark, model=(labels, scores.round(3)))
    expected = pytest.approx(reference_pr_auc(labels, scores.round(3)), abs=1e-12)
    assert curves.exact_pr_auc(scores_df, ["run_id"]).first().pr_auc == expected
    assert pr_auc(scores_df) == expected


def test_binned_pr_auc_is_within_tolerance_across_score_distributions(spark):
    labels, scores = synthetic_predictions(30_000, fraud_share=0.2)
    models = {
        "smooth": (labels, scores),
        "squeezed": (labels, 0.5 + scores * 1e-9),
        "tied": (labels, np.where(scores > 0.4, 1.0, scores)),
        "backwards": (labels, 1 - scores),
        "rare": synthetic_predictions(30_000, fraud_share=0.0003),
        "no fraud": (labels[:50] & False, scores[:50]),
        "only fraud": (labels[:50] | True, scores[:50]),
    }
    scores_df = score_table(spark, **models)
    bin_counts_df = (
        curves.binned_score_counts(scores_df, ["run_id"]).groupBy("run_id").count()
    )
    assert max(n_bins for _, n_bins in collect_rows(bin_counts_df)) < 1024
    metrics_by_run = {
        name: metrics
        for name, *metrics in collect_rows(curves.binned_pr_auc(scores_df, ["run_id"]))
    }
    for name, model in models.items():
        assert metrics_by_run[name] == [
            len(model[0]),
            model[0].sum(),
            pytest.approx(reference_pr_auc(*model), abs=0.002),
        ]


def test_binned_pr_auc_matches_reference_on_score_log(spark, odd_dir):
    assert_same_rows(
        evaluation.pr_auc_binned(spark, odd_dir),
        reference_pr_auc_by_run(logged(odd_dir)),
    )


@pytest.mark.parametrize("n_rows", [700, 9000])
def test_confidence_interval_matches_row_level_bootstrap(spark, n_rows):
    labels, scores = synthetic_predictions(n_rows)
    resamples = np.random.default_rng(1).integers(n_rows, size=(1500, n_rows))
    low, high = np.quantile(
        [reference_pr_auc(labels[idx], scores[idx]) for idx in resamples],
        [0.025, 0.975],
    )
    interval = curves.pr_auc_interval(
        score_table(spark, model=(labels, scores)), ["run_id"]
    ).first()
    assert (interval.auc_low, interval.auc_high) == pytest.approx(
        (low, high), abs=(high - low) / 10
    )


def test_score_log_confidence_bounds_are_ordered_and_in_unit_interval(spark, odd_dir):
    intervals = collect_rows(evaluation.pr_auc_confidence_interval(spark, odd_dir))
    assert_same_rows(
        [row[:4] for row in intervals],
        reference_pr_auc_by_run(logged(odd_dir, "split_name = 'test'")),
    )
    assert all(0 <= low <= high <= 1 for *_, low, high in intervals)


def reference_isotonic_regression(n_rows, n_fraud):
    """Return the non-decreasing least-squares fit, ending each block where its cumulative fraud rate is lowest."""
    fitted = []
    while len(fitted) < len(n_rows):
        start = len(fitted)
        rates = [
            Fraction(int(f), int(n))
            for f, n in zip(
                n_fraud[start:].cumsum(), n_rows[start:].cumsum(), strict=True
            )
        ]
        fitted += [float(min(rates))] * (rates.index(min(rates)) + 1)
    return fitted


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_ranges", ["1", "40"])
def test_isotonic_calibration_matches_least_squares_fit(spark, odd_dir, n_ranges):
    expected = []
    for run, rows in logged(odd_dir, "split_name = 'validation'"):
        counts = rows.groupby("fraud_score").tx_fraud.agg(["size", "sum"])
        n_rows = counts["size"].to_numpy()
        n_fraud = counts["sum"].to_numpy()
        points = zip(
            counts.index,
            n_rows,
            n_fraud,
            reference_isotonic_regression(n_rows, n_fraud),
            strict=True,
        )
        expected += [(run, *point) for point in points]
    with session_settings(spark, {"spark.sql.shuffle.partitions": n_ranges}):
        assert_same_rows(
            evaluation.isotonic_score_calibration(spark, odd_dir), expected
        )
