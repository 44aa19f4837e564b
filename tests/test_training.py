"""Tests for the training job and for scoring with saved models."""

import json
import os
from datetime import date, timedelta

import pytest

from tests.support import (
    reference_pr_auc,
    assert_same_rows,
    connect_duckdb,
    load_reference_features,
    collect_rows,
    session_settings,
    load_valid_labelled_rows,
)
from txrisk.jobs import daily
from txrisk.jobs.scoring import ServedModel, score_feed, score_table
from txrisk.jobs.training import TrainingJob, train, training_results
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.forest import ForestSettings
from txrisk.operators.registry import version_policies
from txrisk.operators.thresholds import THRESHOLD_GRID
from txrisk.plans import feeds_sql, streams, training
from txrisk.plans.shared_sql import VERDICTS_CTE
from txrisk.schema import INPUTS, SchemaError
from txrisk.sources.files import ATOMIC_SCHEMES_SETTING
from txrisk.sources.tables import read_table, table_path
from txrisk.sources.tracking import ActiveRunError, TrackingStore, UnsafeStoreError

FAST_FOREST_SETTINGS = ForestSettings(depths=(3,), num_trees=5)


@pytest.fixture(scope="module")
def served(trained, production_store):
    return ServedModel.load(production_store, "fraud_detection_model", 1)


@pytest.fixture
def store(spark, tmp_path):
    return TrackingStore(spark, f"{tmp_path}/tracking")


def assert_splits_and_weights(record, data_dir):
    train_pdf = load_reference_features(data_dir).query("split_name == 'train'")
    n_fraud = (train_pdf.tx_fraud == 1).sum()
    split_sizes = [
        len(load_valid_labelled_rows(data_dir, name))
        for name in ("train", "validation", "test")
    ]
    assert [record.n_train, record.n_validation, record.n_test] == split_sizes
    assert record.weight_for_fraud == len(train_pdf) / (2 * n_fraud)
    assert record.weight_for_legit == len(train_pdf) / (2 * (len(train_pdf) - n_fraud))


def test_run_is_recorded_and_registered(trained, production_store, data_dir):
    (record,) = training_results(production_store).collect()
    assert (record.run_id, record.status) == (trained.run_id, "FINISHED")
    assert (record.model_name, record.model_version) == ("fraud_detection_model", 1)
    assert record.best_max_depth in (3, 7)
    assert_splits_and_weights(record, data_dir)
    entries = dict(
        collect_rows(production_store.entries().select("entry_name", "entry_value"))
    )
    assert (
        entries.items()
        >= {"model_type": "random_forest", "num_trees": "35", "seed": "42"}.items()
    )
    assert (
        entries.items()
        >= {"max_fpr": "0.05", "selection_metric": "areaUnderPR"}.items()
    )
    assert entries.keys() >= {"spark_application_id", "spark_version", "input_path"}
    resolved_policy = version_policies(
        production_store.registry(), production_store.runs()
    ).first()
    assert (resolved_policy.policy_status, resolved_policy.threshold) == (
        "ok",
        record.threshold,
    )


def test_saved_model_reproduces_recorded_metrics(
    trained, served, production_store, features
):
    (record,) = training_results(production_store).collect()
    scored_pdf = (
        trained.split.with_name(served.decide(features))
        .where("tx_fraud IN (0, 1)")
        .toPandas()
    )
    val_pdf = scored_pdf.query("split_name == 'validation'")
    test_pdf = scored_pdf.query("split_name == 'test'")
    legit_scores = val_pdf.fraud_score[val_pdf.tx_fraud == 0]
    assert record.threshold == min(
        value for value in THRESHOLD_GRID if (legit_scores >= value).mean() <= 0.05
    )
    assert [record.val_fpr, record.val_recall_at_fpr] == pytest.approx(
        val_pdf.groupby("tx_fraud").prediction.mean().tolist()
    )
    assert [
        record.test_fpr_at_selected_threshold,
        record.test_recall_at_selected_threshold,
    ] == pytest.approx(test_pdf.groupby("tx_fraud").prediction.mean().tolist())
    assert record.test_pr_auc == pytest.approx(
        reference_pr_auc(test_pdf.tx_fraud, test_pdf.fraud_score)
    )
    assert record.test_pr_auc >= 3 * test_pdf.tx_fraud.mean()


def test_scores_are_unchanged_by_reloading_model_and_dropping_labels(
    trained, served, features
):
    expected_df = with_fraud_score(trained.model, features).select(
        "tx_id", "fraud_score"
    )
    actual_df = served.decide(features.select("tx_id", *INPUTS)).select(
        "tx_id", "fraud_score"
    )
    assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))


def test_model_path_is_absolute_and_model_loads_from_moved_store(
    spark, trained, features, tmp_path
):
    store = TrackingStore(spark, os.path.relpath(tmp_path / "first"))
    with store.start_run("cards", auto_register=True) as run:
        run.save_model(trained.model)
        run.save_policy(trained.policy.to_json())
    assert run.version.model_path.startswith(f"file:{tmp_path}/first/")
    moved_path = (tmp_path / "first").rename(tmp_path / "second")
    assert (
        not ServedModel.load(TrackingStore(spark, str(moved_path)), "cards_model")
        .decide(features)
        .isEmpty()
    )


def test_score_table_scores_valid_rows_and_reports_skipped_count(
    spark, served, odd_dir, tmp_path
):
    reference_pdf = load_reference_features(odd_dir)
    result = score_table(
        read_table(spark, odd_dir, "tx_features"), served, f"{tmp_path}/decisions"
    )
    assert sorted(row.tx_id for row in result.decisions.collect()) == sorted(
        reference_pdf.tx_id[reference_pdf.valid]
    )
    report = json.loads((tmp_path / "decisions" / "_report.json").read_text())
    assert (report["n_scored"], report["n_skipped"]) == (
        reference_pdf.valid.sum(),
        (~reference_pdf.valid).sum(),
    )


@pytest.mark.parametrize(
    "plan", [training.score_with_registered_model, streams.stream_score_with_model]
)
def test_retraining_reproduces_decisions(spark, served, data_dir, features, plan):
    assert_same_rows(
        plan(spark, data_dir),
        served.decide(features).select(*training.DECISION_COLUMNS),
    )


def test_scoring_validates_required_columns(served, features, tmp_path):
    with pytest.raises(SchemaError, match="hour_sin"):
        score_table(features.drop("hour_sin"), served, f"{tmp_path}/decisions")


def test_raw_transaction_with_zero_divisor_is_retained_but_not_scored(
    spark, served, odd_dir, tmp_path
):
    feed_df = read_table(spark, odd_dir, "card_transactions")
    history_df = read_table(spark, odd_dir, "tx_features")
    scored_pdf = score_feed(
        feed_df, history_df, served, f"{tmp_path}/decisions"
    ).toPandas()
    zero_divisor = (scored_pdf.customer_amount_sum_today == -1) | (
        scored_pdf.customer_avg_amount_today == -1
    )
    assert sorted(scored_pdf.tx_id) == sorted(
        connect_duckdb(odd_dir).sql(feeds_sql.BUILD_FEATURE_TABLE).df().tx_id
    )
    assert zero_divisor.any() and scored_pdf.skipped.equals(zero_divisor)
    assert scored_pdf.fraud_score.isna().equals(
        zero_divisor
    ) and scored_pdf.prediction.isna().equals(zero_divisor)
    assert set(scored_pdf.threshold) == {served.policy.threshold}


def test_model_generalizes_to_raw_feed(spark, served, data_dir, features, tmp_path):
    scored_df = score_feed(
        read_table(spark, data_dir, "card_transactions"),
        features,
        served,
        f"{tmp_path}/decisions",
    )
    labelled_pdf = scored_df.where("tx_fraud IN (0, 1) AND NOT skipped").toPandas()
    assert (
        reference_pr_auc(labelled_pdf.tx_fraud, labelled_pdf.fraud_score)
        >= 3 * labelled_pdf.tx_fraud.mean()
    )
    end_to_end_df = training.score_raw_transactions(spark, data_dir)
    assert_same_rows(end_to_end_df, scored_df.select(end_to_end_df.columns))


def test_training_accepts_dev_extract_with_different_column_types(
    spark, data_dir, tmp_path
):
    (record,) = training.retrain_dev_experiment(spark, data_dir).collect()
    assert (record.model_name, record.model_version, record.status) == (
        "fraud_detection_test_model",
        1,
        "FINISHED",
    )
    (tmp_path / "tx_features.parquet").symlink_to(
        table_path(data_dir, "tx_features_dev")
    )
    assert_splits_and_weights(record, tmp_path)
    assert (
        record.val_fpr <= 0.05
        and record.test_pr_auc
        >= 2 * load_valid_labelled_rows(tmp_path, "test").tx_fraud.mean()
    )


def test_training_from_raw_feed_uses_corrected_labels(spark, data_dir, tmp_path):
    (record,) = training.retrain_from_raw_transactions(spark, data_dir).collect()
    relabel_sql = f"""
        WITH {VERDICTS_CTE} SELECT built.* REPLACE (coalesce(is_fraud, tx_fraud) AS tx_fraud)
        FROM ({feeds_sql.BUILD_FEATURE_TABLE}) AS built LEFT JOIN verdicts USING (tx_id)"""
    connect_duckdb(data_dir).sql(relabel_sql).write_parquet(
        f"{tmp_path}/tx_features.parquet"
    )
    assert_splits_and_weights(record, tmp_path)
    assert (
        record.val_fpr <= 0.05
        and record.test_pr_auc
        >= 3 * load_valid_labelled_rows(tmp_path, "test").tx_fraud.mean()
    )


def test_invalid_input_records_failed_run_without_artifacts(spark, data_dir, tmp_path):
    (record,) = training.retrain_failure_record(
        spark, data_dir, str(tmp_path)
    ).collect()
    missing = [
        "customer_amount_sum_5m",
        "customer_tx_count_5m",
        "customer_unique_terminals_5m",
    ]
    assert (record.experiment, record.run_name, record.status) == (
        "fraud_detection",
        "fraud_detection_rf",
        "FAILED",
    )
    assert record.missing_ratio_inputs == ",".join(missing) and all(
        name in record.error_text for name in missing
    )
    assert record.tag_names == "model_type,spark_application_id,spark_version"
    assert (record.param_names, record.n_metrics, record.n_versions) == (
        "input_path,max_fpr,selection_metric",
        0,
        0,
    )
    assert not (tmp_path / "tracking" / "artifacts").exists()


@pytest.mark.parametrize(
    ("kept", "max_fpr", "message"),
    [
        ("tx_datetime IS NULL", 0.05, "no row has a tx_datetime"),
        ("tx_fraud = 0 OR tx_datetime > '2024-11-20'", 0.05, "no fraud transaction"),
        ("tx_fraud = 0 OR tx_datetime < '2024-11-10'", 0.05, "must hold both"),
        ("true", -1.0, "exceeds the cap"),
    ],
)
def test_run_without_usable_model_fails(
    spark, features, store, tmp_path, kept, max_fpr, message
):
    features.where(kept).write.parquet(f"{tmp_path}/input")
    with pytest.raises(ValueError, match=message):
        train(
            spark,
            TrainingJob(
                f"{tmp_path}/input",
                auto_register=True,
                max_fpr=max_fpr,
                forest=FAST_FOREST_SETTINGS,
            ),
            store,
        )
    assert collect_rows(store.runs().select("status", "model_path", "policy_json")) == [
        ("FAILED", None, None)
    ]
    assert (
        store.registry().isEmpty()
        and not (tmp_path / "tracking" / "artifacts").exists()
    )


@pytest.mark.parametrize("max_fpr", [-1.0, 0.05])
def test_model_is_saved_only_if_threshold_meets_fpr_cap(
    spark, data_dir, trained, features, max_fpr
):
    (record,) = training.retrain_with_unmet_fpr_cap(
        spark, data_dir, max_fpr=max_fpr
    ).collect()
    legit_df = with_fraud_score(
        trained.model, features.where(trained.split.is_validation())
    ).where("tx_fraud = 0")
    assert (
        record.lowest_val_fpr
        == (legit_df.toPandas().fraud_score >= THRESHOLD_GRID[-1]).mean()
    )
    assert [record.n_train, record.n_validation] == [
        len(load_valid_labelled_rows(data_dir, name))
        for name in ("train", "validation")
    ]
    counts = (record.n_metrics, record.n_policies, record.n_models, record.n_versions)
    if max_fpr < 0:
        assert (record.status, record.max_fpr, record.threshold, counts) == (
            "FAILED",
            max_fpr,
            None,
            (0, 0, 0, 0),
        )
        assert "cap of -1.0" in record.error_text
    else:
        assert (record.status, record.error_text, counts) == (
            "FINISHED",
            None,
            (5, 1, 1, 1),
        )
        assert record.threshold == trained.policy.threshold


def test_store_without_atomic_rename_requires_single_writer(
    spark, data_dir, tmp_path, caplog
):
    with session_settings(spark, {ATOMIC_SCHEMES_SETTING: "hdfs"}):
        with pytest.raises(UnsafeStoreError, match="no atomic rename"):
            training.retrain_on_object_store(spark, data_dir, str(tmp_path))
        assert list(tmp_path.iterdir()) == []
        for _ in range(2):
            result = training.retrain_on_object_store(
                spark, data_dir, str(tmp_path), single_writer=True
            )
            assert collect_rows(
                result.select("kept_apart_by", "status", "model_version")
            ) == [("scheduler", "FINISHED", 1)]
    assert "relying on the scheduler" in caplog.text


def test_versions_stay_consecutive_after_missed_day(spark, data_dir, tmp_path):
    earlier, later = (
        training.retrain_daily_with_restart(spark, data_dir, str(tmp_path))
        .orderBy("run_date")
        .collect()
    )
    reference_pdf = load_reference_features(data_dir).dropna(subset="tx_datetime")
    assert (
        later.run_date
        == reference_pdf.tx_datetime.max().date()
        == earlier.run_date + timedelta(days=2)
    )
    for version, run in enumerate((earlier, later), start=1):
        latest_ts = reference_pdf.tx_datetime[
            reference_pdf.tx_datetime.dt.date <= run.run_date
        ].max()
        train_pdf = reference_pdf[
            reference_pdf.tx_datetime < latest_ts - timedelta(days=14)
        ]
        assert (run.model_version, run.status, run.test_start) == (
            version,
            "FINISHED",
            latest_ts - timedelta(days=7),
        )
        assert run.n_train == (train_pdf.valid & train_pdf.tx_fraud.isin([0, 1])).sum()
        loaded_model = ServedModel.load(
            training.open_store(spark, str(tmp_path)), "fraud_detection_model", version
        )
        assert (loaded_model.version.run_id, loaded_model.policy.threshold) == (
            run.run_id,
            run.threshold,
        )


def test_daily_job_recovers_after_being_killed(spark, data_dir, store, monkeypatch):
    job = TrainingJob(table_path(data_dir, "tx_features"), forest=FAST_FOREST_SETTINGS)
    run_date = date(2024, 11, 28)
    original_end_run = store.end_run

    # Simulate two killed processes by suppressing their writes: one finished but unregistered, the other mid-fit.
    with monkeypatch.context() as patch:
        patch.setattr(store, "register", lambda record: None)
        unregistered_run = daily.train_for_date(spark, job, store, run_date)
        patch.setattr(store, "end_run", lambda *args: None)
        with store.start_run("fraud_detection", "daily_2024-11-29"):
            lease = store.exclusive("fraud_detection", daily.STALE_AFTER)
            lease.__enter__()
    assert store.end_run == original_end_run and store.registry().isEmpty()

    with pytest.raises(ActiveRunError):
        daily.train_for_date(spark, job, store, run_date)
    assert (
        daily.train_for_date(spark, job, store, run_date, stale_after=timedelta(0))
        is None
    )
    assert daily.train_for_date(spark, job, store, run_date - timedelta(days=1)) is None
    assert collect_rows(store.registry().select("model_version", "run_id")) == [
        (1, unregistered_run.run_id)
    ]
    assert_same_rows(
        store.runs().select("run_name", "status"),
        [("daily_2024-11-28", "FINISHED"), ("daily_2024-11-29", "FAILED")],
    )
