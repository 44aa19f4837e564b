"""Tests for selecting which registered model version is promoted to production."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import reference_pr_auc, collect_rows, load_valid_labelled_rows
from txrisk.jobs.promotion import Gate, ModelMetrics, promote_latest
from txrisk.jobs.scoring import ServedModel
from txrisk.jobs.training import TrainingJob, train
from txrisk.models.forest import ForestSettings
from txrisk.operators.splitting import TimeSplit
from txrisk.plans.training import open_store, promote_model_version
from txrisk.sources.tables import read_table, table_path
from txrisk.streaming.scoring import StreamScorer

MODEL = "fraud_detection_model"
INCUMBENT = ModelMetrics(
    model_version=1, threshold=0.5, n_rows=100, recall=0.6, fpr=0.04, pr_auc=0.5
)


@pytest.mark.parametrize(
    ("changes", "admitted"),
    [
        ({}, True),
        ({"pr_auc": 0.49, "fpr": 0.05}, True),
        ({"pr_auc": 0.47}, False),
        ({"pr_auc": 0.9, "fpr": 0.07}, False),
        ({"recall": None}, False),
        ({"recall": None, "fpr": None, "pr_auc": None}, False),
    ],
)
def test_promotion_criteria_require_non_null_metrics_within_tolerance(
    changes, admitted
):
    assert Gate().admits(replace(INCUMBENT, **changes), INCUMBENT) == admitted


def test_promotion_criteria_reject_small_fpr_increase_that_exceeds_cap():
    assert Gate().admits(replace(INCUMBENT, fpr=0.1), replace(INCUMBENT, fpr=0.09))
    assert not Gate().admits(replace(INCUMBENT, fpr=0.11), replace(INCUMBENT, fpr=0.1))


def test_both_versions_are_evaluated_on_held_out_data(
    spark, data_dir, features, tmp_path
):
    incumbent, candidate = (
        promote_model_version(spark, data_dir, str(tmp_path))
        .orderBy("model_version")
        .collect()
    )
    store = open_store(spark, str(tmp_path))
    test_df = features.where(TimeSplit.of(features).is_test())
    for metrics in (incumbent, candidate):
        served_model = ServedModel.load(store, MODEL, metrics.model_version)
        scored_pdf = served_model.decide(test_df.where("tx_fraud IN (0, 1)")).toPandas()
        assert (metrics.n_rows, metrics.threshold) == (
            len(load_valid_labelled_rows(data_dir, "test")),
            served_model.policy.threshold,
        )
        assert [metrics.fpr, metrics.recall] == pytest.approx(
            scored_pdf.groupby("tx_fraud").prediction.mean().tolist()
        )
        assert metrics.pr_auc == pytest.approx(
            reference_pr_auc(scored_pdf.tx_fraud, scored_pdf.fraud_score)
        )
        assert metrics.in_service == (
            store.promoted_number(MODEL) == metrics.model_version
        )
    assert (
        candidate.in_service
        == Gate().admits(candidate, incumbent)
        != incumbent.in_service
    )


def test_version_trained_on_inverted_labels_is_not_promoted(
    spark, data_dir, odd_dir, features, tmp_path
):
    store = open_store(spark, str(tmp_path))
    forest = ForestSettings(depths=(3,), num_trees=5)
    job = TrainingJob(
        table_path(data_dir, "tx_features"), auto_register=True, forest=forest
    )
    train(spark, replace(job, run_date=date(2024, 11, 29)), store)
    # Simulate a corrupt export by inverting the labels.
    features.withColumn("tx_fraud", 1 - F.col("tx_fraud")).write.parquet(
        f"{tmp_path}/broken"
    )
    bad_version = train(
        spark, replace(job, input_path=f"{tmp_path}/broken", max_fpr=1.0), store
    ).version

    def run_promotion(df):
        return collect_rows(
            promote_latest(store, MODEL, df).select("model_version", "in_service")
        )

    def score_batch_and_get_versions(batch_id):
        scorer.update(read_table(spark, odd_dir, "tx_features"), batch_id)
        return collect_rows(
            scorer.decisions.last_written().select("model_version").distinct()
        )

    scorer = StreamScorer(spark, store, MODEL, f"{tmp_path}/output")
    assert score_batch_and_get_versions(0) == [(2,)]
    assert (
        run_promotion(features)
        == run_promotion(features.limit(0))
        == [(1, True), (2, False)]
    )
    assert score_batch_and_get_versions(1) == [(1,)]
    store.promote(bad_version)
    assert run_promotion(features) == [(2, True)] and score_batch_and_get_versions(
        2
    ) == [(2,)]
