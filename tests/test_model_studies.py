"""Tests for depth selection, feature importances, explanations, backtests and challenger models."""

import threading
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tests.support import (
    reference_pr_auc,
    assert_same_rows,
    load_reference_features,
    collect_rows,
    load_valid_labelled_rows,
)
from txrisk.functions.features import feature_array
from txrisk.models import experiments, inspection
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.fitting import TrainingSet
from txrisk.models.forest import ForestSettings, select_forest
from txrisk.operators.ratios import valid_rows
from txrisk.plans import model_studies
from txrisk.plans.training import open_store
from txrisk.schema import FEATURES
from txrisk.sources.tables import read_table


@pytest.fixture(scope="module")
def paths(spark, trained):
    return inspection.ForestPaths.of(spark, trained.model_path)


def test_best_depth_is_refitted_and_saved(spark, data_dir, tmp_path):
    candidates = model_studies.forest_depth_selection(
        spark, data_dir, str(tmp_path), depths=(5, 2)
    ).collect()
    train = load_valid_labelled_rows(data_dir, "train")
    (best,) = [row for row in candidates if row.selected]
    settings = [(row.max_depth, row.num_trees, row.n_train) for row in candidates]
    assert settings == [(2, 35, len(train)), (5, 35, len(train))]
    assert abs(best.n_holdout - 0.2 * len(train)) < 4 * np.sqrt(0.16 * len(train))
    assert best.holdout_pr_auc == max(row.holdout_pr_auc for row in candidates)
    assert min(row.holdout_pr_auc for row in candidates) >= 3 * train.tx_fraud.mean()
    *_, scaler, forest = PipelineModel.load(f"{tmp_path}/model").stages
    assert forest.getMaxDepth() == best.max_depth
    assert scaler.mean.toArray() == pytest.approx(
        train[list(FEATURES)].astype(float).mean().to_numpy()
    )


def test_depth_selection_breaks_ties_by_smallest_depth(features):
    separable_df = features.withColumns(
        {name: F.col("tx_fraud") for name in FEATURES[4:]}
    )
    selection = select_forest(
        TrainingSet.of(separable_df), ForestSettings(depths=(4, 2), num_trees=3)
    )
    assert (selection.holdout_pr_auc, selection.depth) == ({2: 1.0, 4: 1.0}, 2)


def test_only_best_depth_is_refitted_regardless_of_parallelism(features, monkeypatch):
    separable_df = features.withColumns(
        {name: F.col("tx_fraud") for name in FEATURES[4:]}
    )
    training = TrainingSet.of(separable_df)
    settings = ForestSettings(depths=(4, 2), num_trees=3)
    original_fit = TrainingSet.fit
    refitted_depths = []

    def spy_fit(training_set, classifier):
        refitted_depths.append(classifier.getMaxDepth())
        return original_fit(training_set, classifier)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    serial = select_forest(training, settings)
    parallel = select_forest(training, replace(settings, parallel_fits=2))
    assert (
        refitted_depths == [2, 2] and serial.holdout_pr_auc == parallel.holdout_pr_auc
    )
    assert serial.forest.featureImportances == parallel.forest.featureImportances


def test_depths_are_fitted_sequentially_by_default(features, monkeypatch):
    training = TrainingSet.of(features)
    settings = ForestSettings(depths=(1, 2), num_trees=2)
    original_fit = RandomForestClassifier.fit
    fit_lock = threading.Lock()

    def exclusive_fit(classifier, df):
        assert fit_lock.acquire(blocking=False)
        try:
            return original_fit(classifier, df)
        finally:
            fit_lock.release()

    monkeypatch.setattr(RandomForestClassifier, "fit", exclusive_fit)
    assert list(select_forest(training, settings).holdout_pr_auc) == [1, 2]
    with pytest.raises(ValueError, match="at least one depth"):
        select_forest(training, replace(settings, parallel_fits=0))


def test_model_is_independent_of_core_count_and_file_layout(
    spark, features, tmp_path, monkeypatch
):
    def get_holdout_and_scores(n_cores, n_files):
        features.repartition(n_files, "terminal_id").write.parquet(
            path := f"{tmp_path}/{n_files}"
        )
        with monkeypatch.context() as patch:
            patch.setattr(SparkContext, "defaultParallelism", n_cores)
            training = TrainingSet.of(spark.read.parquet(path))
            model = select_forest(training, settings).model
        scores_df = with_fraud_score(model, features).select("tx_id", "fraud_score")
        return training.rows.where(settings.is_held_out()).collect(), sorted(
            collect_rows(scores_df)
        )

    settings = ForestSettings(depths=(6,), num_trees=5)
    assert get_holdout_and_scores(n_cores=2, n_files=1) == get_holdout_and_scores(
        n_cores=4, n_files=7
    )


@pytest.mark.parametrize(
    "study",
    [
        experiments.walk_forward,
        lambda df: experiments.ablate_training_history(df, (7, 14)),
    ],
)
def test_study_prepares_training_sets_sequentially(features, monkeypatch, study):
    def record_thread_and_raise(df):
        threads.append(threading.current_thread())
        raise InterruptedError

    threads = []
    monkeypatch.setattr(TrainingSet, "of", record_thread_and_raise)
    with pytest.raises(InterruptedError):
        study(features)
    assert threads == [threading.current_thread()]


def test_logistic_fit_raises_when_not_converged(features):
    with pytest.raises(RuntimeError, match="did not converge"):
        experiments.logistic_coefficients(features, max_iterations=2)


def test_training_set_is_independent_of_row_order(features, tmp_path):
    features.orderBy(F.desc("tx_amount")).coalesce(1).write.parquet(
        f"{tmp_path}/reordered"
    )
    reordered_df = features.sparkSession.read.parquet(f"{tmp_path}/reordered")
    assert (
        TrainingSet.of(features).rows.collect()
        == TrainingSet.of(reordered_df).rows.collect()
    )


def test_impurity_importance_is_consistent_with_forest_splits(spark, trained, paths):
    ranking = inspection.impurity_importance(spark, trained.model, paths).collect()
    tree_dump = trained.model.stages[-1].toDebugString
    assert [row.n_splits for row in ranking] == [
        tree_dump.count(f"If (feature {row.feature_index} ") for row in ranking
    ]
    assert all(
        (row.importance == 0) == (row.n_splits == 0)
        and FEATURES[row.feature_index] == row.feature
        for row in ranking
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    ranking.sort(key=lambda row: (-row.importance, row.feature_index))
    assert [row.place for row in ranking] == list(range(1, 24))
    assert "tx_amount" in [row.feature for row in ranking if row.place <= 12]


def test_contributions_and_base_score_sum_to_fraud_score(
    spark, trained, paths, odd_dir
):
    df = read_table(spark, odd_dir, "tx_features").withColumn(
        "tx_id", F.monotonically_increasing_id()
    )
    explained = inspection.explain_flagged(
        trained.model, trained.policy, paths, df, reasons=23
    ).toPandas()
    flagged = (
        with_fraud_score(trained.model, df)
        .where(F.col("fraud_score") >= trained.policy.threshold)
        .toPandas()
    )
    flagged = flagged.set_index("tx_id").sort_index()
    assert len(flagged) > 0 and len(explained) == 23 * len(flagged)
    totals = paths.base_score + explained.groupby("tx_id").contribution.sum()
    assert totals.to_dict() == pytest.approx(flagged.fraud_score.to_dict(), abs=1e-12)
    assert (
        explained.sort_values("place")
        .groupby("tx_id")
        .contribution.is_monotonic_decreasing.all()
    )
    amounts = explained.query("feature == 'tx_amount'").set_index("tx_id").feature_value
    assert amounts.to_dict() == flagged.tx_amount.to_dict()


@pytest.mark.usefixtures("as_if_large")
def test_column_is_permuted_across_all_partitions(spark):
    original, permuted = np.array(
        collect_rows(
            inspection.with_permuted_column(spark.range(0, 4000, 1, 4), "id", seed=1)
        )
    ).T
    assert sorted(original) == sorted(permuted) == list(range(4000))
    assert abs(np.corrcoef(original, permuted)[0, 1]) < 0.06
    assert (original // 1000 == permuted // 1000).mean() == pytest.approx(
        0.25, abs=0.04
    )
    assert (original % 1000 == permuted % 1000).mean() < 0.004


def test_constant_feature_has_zero_permutation_importance(trained, features):
    validation_df = features.where(trained.split.is_validation()).withColumn(
        "hour_sin", F.lit(0.5)
    )
    importances = {
        row.feature: row
        for row in inspection.compute_permutation_importance(
            trained.model, validation_df
        ).collect()
    }
    scored = (
        with_fraud_score(trained.model, validation_df)
        .where("tx_fraud IN (0, 1)")
        .toPandas()
    )
    assert list(importances) == list(FEATURES) and importances["hour_sin"].auc_drop == 0
    assert max(row.auc_drop for row in importances.values()) > 0.02
    for row in importances.values():
        assert (row.n_validation, row.auc_drop) == (
            len(scored),
            row.base_pr_auc - row.shuffled_pr_auc,
        )
        assert row.base_pr_auc == pytest.approx(
            reference_pr_auc(scored.tx_fraud, scored.fraud_score)
        )


def test_shuffled_pr_auc_matches_full_rescoring(trained, features):
    validation_df = features.where(trained.split.is_validation()).where(
        "tx_fraud IN (0, 1)"
    )
    importances_df = inspection.compute_permutation_importance(
        trained.model, validation_df, seed=5
    )
    pr_auc_by_feature = dict(
        collect_rows(importances_df.select("feature", "shuffled_pr_auc"))
    )
    df = valid_rows(validation_df).select("tx_fraud", feature_array().alias("own"))
    paired_df = inspection.with_permuted_column(df, "own", seed=5)
    for feature in ("ratio_amount_to_avg_today", "customer_tx_count_1h"):
        columns = [
            f"{'donor' if name == feature else 'own'}[{i}] AS {name}"
            for i, name in enumerate(FEATURES)
        ]
        without_ratio_stage = PipelineModel(trained.model.stages[1:])
        scored = with_fraud_score(
            without_ratio_stage, paired_df.selectExpr("tx_fraud", *columns)
        ).toPandas()
        assert pr_auc_by_feature[feature] == pytest.approx(
            reference_pr_auc(scored.tx_fraud, scored.fraud_score), abs=1e-12
        )


def test_importance_studies_match_production_forest(
    spark, data_dir, trained, paths, features
):
    ranking_df = model_studies.forest_feature_importance(spark, data_dir)
    assert_same_rows(
        ranking_df, inspection.impurity_importance(spark, trained.model, paths)
    )
    validation_df = features.where(trained.split.is_validation())
    importances_df = model_studies.permutation_importance(spark, data_dir)
    assert_same_rows(
        importances_df,
        inspection.compute_permutation_importance(trained.model, validation_df),
    )


def test_every_flagged_transaction_gets_three_reasons(
    spark, data_dir, trained, features
):
    explained_df = model_studies.explain_flagged_transactions(spark, data_dir)
    flagged_df = with_fraud_score(trained.model, features).where(
        F.col("fraud_score") >= trained.policy.threshold
    )
    expected_df = flagged_df.selectExpr(
        "tx_id", "fraud_score", "explode(array(1, 2, 3))"
    )
    assert_same_rows(explained_df.select("tx_id", "fraud_score", "place"), expected_df)


def test_feature_ablation_uses_same_rows_for_every_feature_set(spark, data_dir):
    results = model_studies.feature_group_ablation(spark, data_dir).collect()
    train = load_valid_labelled_rows(data_dir, "train")
    validation = load_valid_labelled_rows(data_dir, "validation")
    assert [(row.feature_set, row.n_features) for row in results] == [
        ("all", 23),
        ("no_ratios", 19),
        ("no_time_counters", 21),
    ]
    assert len({row.val_pr_auc for row in results}) == 3
    for row in results:
        assert (row.n_train, row.n_validation) == (len(train), len(validation))
        assert row.val_pr_auc >= 3 * validation.tx_fraud.mean()
        assert row.auc_change == row.val_pr_auc - results[0].val_pr_auc


def test_truncated_training_history_uses_only_most_recent_days(
    spark, data_dir, trained, features
):
    baseline, *truncated = model_studies.training_history_study(
        spark, data_dir
    ).collect()
    train = load_valid_labelled_rows(data_dir, "train")
    scored = with_fraud_score(
        trained.model, features.where(trained.split.is_validation())
    ).toPandas()
    scored = scored[scored.tx_fraud.isin([0, 1])]
    assert (baseline.history_days, baseline.n_train, baseline.auc_change) == (
        None,
        len(train),
        0,
    )
    assert baseline.val_pr_auc == pytest.approx(
        reference_pr_auc(scored.tx_fraud, scored.fraud_score)
    )
    assert [row.history_days for row in truncated] == [7, 14]
    for row in truncated:
        assert (
            row.n_train
            == (
                train.tx_datetime
                >= trained.split.validation_start - timedelta(row.history_days)
            ).sum()
        )
        assert (
            row.val_pr_auc >= 3 * scored.tx_fraud.mean()
            and row.auc_change == row.val_pr_auc - baseline.val_pr_auc
        )


def test_backtest_folds_use_only_data_up_to_cutoff(spark, data_dir):
    results = model_studies.walk_forward_backtest(spark, data_dir).collect()
    rows = load_reference_features(data_dir)
    labelled = rows[rows.valid & rows.tx_fraud.isin([0, 1])]
    week = timedelta(days=7)
    assert [row.cutoff for row in results] == [
        rows.tx_datetime.max() - weeks_back * week for weeks_back in range(3)
    ]
    for row in results:
        test = labelled[labelled.tx_datetime.between(row.cutoff - week, row.cutoff)]
        assert row.n_train == (labelled.tx_datetime < row.cutoff - 2 * week).sum()
        assert (
            row.n_train + row.n_validation
            == (labelled.tx_datetime < row.cutoff - week).sum()
        )
        assert (row.n_test, row.n_test_fraud) == (len(test), test.tx_fraud.sum())
        assert min(row.test_pr_auc, row.stale_pr_auc) >= 3 * test.tx_fraud.mean()
        assert (row.stale_pr_auc == row.test_pr_auc) == (row.weeks_back == 2)


def test_challenger_study_logs_both_models_and_selects_by_validation_pr_auc(
    spark, data_dir, tmp_path
):
    results = model_studies.boosted_trees_challenger(
        spark, data_dir, str(tmp_path)
    ).collect()
    test = load_valid_labelled_rows(data_dir, "test")
    assert [row.selected for row in results] == [
        row is max(results, key=lambda row: row.val_pr_auc) for row in results
    ]
    assert all(row.val_fpr <= 0.05 and row.n_test == len(test) for row in results)
    assert all(row.test_pr_auc >= 3 * test.tx_fraud.mean() for row in results)
    store = open_store(spark, str(tmp_path))
    tagged_runs_df = store.runs().join(
        store.entries().where("entry_name = 'model_type'"), "run_id"
    )
    assert sorted(collect_rows(tagged_runs_df.select("entry_value", "status"))) == [
        ("boosted_trees", "FINISHED"),
        ("random_forest", "FINISHED"),
    ]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_logistic_baseline_matches_newtons_method(spark, request, folder):
    folder = request.getfixturevalue(folder)
    train = load_valid_labelled_rows(folder, "train")
    raw = train[list(FEATURES)].astype(float)
    labels = train.tx_fraud.to_numpy(float)
    scaled = ((raw - raw.mean()) / raw.std()).to_numpy()
    design = np.c_[np.where(raw.nunique() > 1, scaled, 0), np.ones(len(raw))]
    weights = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    ridge = np.r_[np.full(23, 0.01), 0]
    coefs = np.zeros(24)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T * (weights * probs * (1 - probs)) @ design + np.diag(ridge)
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge * coefs
        )
    min_loss = (
        weights @ (np.logaddexp(0, design @ coefs) - labels * (design @ coefs))
        + ridge @ coefs**2 / 2
    )

    terms = model_studies.logistic_baseline(spark, folder).collect()
    assert [(row.term, row.n_train) for row in terms] == [
        (term, len(train)) for term in (*FEATURES, "intercept")
    ]
    assert [row.coefficient for row in terms] == pytest.approx(coefs, abs=0.002)
    assert [row.objective for row in terms] == pytest.approx([min_loss] * 24, abs=1e-7)
