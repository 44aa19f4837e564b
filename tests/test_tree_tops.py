"""Tests that truncating a deep forest is equivalent to fitting a shallow forest separately."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support import (
    synthetic_training_rows,
    physical_plan,
    collect_rows,
    session_settings,
)
from txrisk.models import forest
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.fitting import RAW_VECTOR, TrainingSet, fit_scaler
from txrisk.models.forest import ForestSettings, select_forest
from txrisk.models.tree_tops import with_truncated_forest_score


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(synthetic_training_rows(spark, 2000))


@pytest.fixture
def fitted_depths(monkeypatch):
    original_fit = RandomForestClassifier.fit
    depths = []

    def record_depth_and_fit(classifier, df):
        depths.append(classifier.getMaxDepth())
        return original_fit(classifier, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", record_depth_and_fit)
    return depths


def test_truncated_forest_scores_exactly_match_shallow_forest(training):
    df = fit_scaler(training.rows, RAW_VECTOR).transform(training.rows)
    settings = ForestSettings()
    deep_model = settings.classifier(7).fit(df)
    for depth in (0, 1, 3, 4):
        expected_df = with_fraud_score(settings.classifier(depth).fit(df), df).select(
            "fraud_score"
        )
        assert collect_rows(
            with_truncated_forest_score(deep_model, depth, df).select("fraud_score")
        ) == collect_rows(expected_df)
    with pytest.raises(ValueError, match="negative"):
        with_truncated_forest_score(deep_model, -1, df)


def test_truncated_scoring_uses_arrow_and_is_independent_of_batch_size(spark, training):
    df = fit_scaler(training.rows, RAW_VECTOR).transform(training.rows)
    shallow_model = ForestSettings(num_trees=5).classifier(3).fit(df)
    scores_df = with_truncated_forest_score(shallow_model, 3, df).select("fraud_score")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_rows(scores_df) == collect_rows(
            with_fraud_score(shallow_model, df).select("fraud_score")
        )
    assert "ArrowEvalPython" in physical_plan(
        scores_df
    ) and "lambdafunction" not in physical_plan(scores_df)
    assert (
        collect_rows(
            with_truncated_forest_score(shallow_model, 3, df.filter("draw < 0"))
        )
        == []
    )


def test_production_depths_are_compared_with_single_fit(
    training, fitted_depths, monkeypatch
):
    selection = select_forest(training)
    assert fitted_depths == [7, selection.depth]
    monkeypatch.setattr(forest, "is_small_top", lambda *args: False)
    assert select_forest(training).holdout_pr_auc == pytest.approx(
        selection.holdout_pr_auc, abs=1e-12
    )


def test_large_candidate_is_fitted_separately(training, fitted_depths):
    selection = select_forest(training, ForestSettings(depths=(2, 9, 10), num_trees=3))
    assert (sorted(fitted_depths[:-1]), list(selection.holdout_pr_auc)) == (
        [9, 10],
        [2, 9, 10],
    )
