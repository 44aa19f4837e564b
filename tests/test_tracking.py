"""Tests for the tracking store, model registry and decision policies."""

import json
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.ml.linalg import Vectors

from tests.support import assert_same_rows, collect_rows
from txrisk.models.policy import DecisionPolicy
from txrisk.operators import run_history
from txrisk.sources.tracking import ActiveRunError, TrackingStore

HOUR = timedelta(hours=1)


@pytest.fixture
def store(spark, tmp_path):
    return TrackingStore(spark, f"{tmp_path}/tracking")


def finish_run(store, experiment, auto_register=True):
    with store.start_run(experiment, auto_register=auto_register) as run:
        run.record = replace(run.record, model_path="models/made-up")
    return run


def test_new_store_is_empty(store):
    tables = (store.experiments(), store.runs(), store.entries(), store.registry())
    assert [table.count() for table in tables] == [0] * 4
    with pytest.raises(LookupError):
        store.find_version("fraud_detection_model")


def test_store_rejects_server_url(spark):
    with pytest.raises(ValueError, match="folder"):
        TrackingStore(spark, "http://tracking.example")


def test_active_run_is_visible_and_summary_uses_latest_values(store):
    with store.start_run("cards") as run:
        run.log_tags(model_type='quoted "text"\non two lines')
        run.log_metrics(val_fpr=0.5, test_pr_auc=None)
        run.log_metrics(val_fpr=0.1 + 0.2)
        assert collect_rows(store.runs().select("status", "ended_at")) == [
            ("RUNNING", None)
        ]
    record = run_history.summarize_runs(
        run_history.join_latest_entries(store.runs(), store.entries())
    ).first()
    assert (record.status, record.run_name, record.n_metrics) == (
        "FINISHED",
        "fraud_detection_rf",
        2,
    )
    assert (record.model_type, record.val_fpr, record.test_pr_auc) == (
        'quoted "text"\non two lines',
        0.1 + 0.2,
        None,
    )
    assert record.duration_seconds > 0


@pytest.mark.parametrize("error", [ValueError("no data"), KeyboardInterrupt("no time")])
def test_exception_marks_run_failed_and_propagates(store, error):
    with pytest.raises(type(error)), store.start_run("cards", auto_register=True):
        raise error
    record = store.runs().first()
    assert (
        record.status == "FAILED"
        and str(error) in record.error_text
        and record.ended_at >= record.started_at
    )
    assert store.registry().isEmpty()


def test_failure_causes_groups_by_message_and_counts_recovered_runs(store):
    for experiment in ("cards", "prepaid"):
        with pytest.raises(ValueError), store.start_run(experiment):
            raise ValueError("no data")
    finish_run(store, "cards")
    causes_df = run_history.failure_causes(store.runs()).select(
        "cause", "n_runs", "n_experiments", "n_made_good"
    )
    assert collect_rows(causes_df) == [("ValueError: no data", 2, 2, 1)]


def test_registration_failure_marks_run_failed(store):
    with pytest.raises(ValueError, match="saved no model"), store.start_run(
        "cards", auto_register=True
    ):
        pass
    assert collect_rows(store.runs().select("status")) == [("FAILED",)]


def test_versions_increment_per_experiment_only_with_auto_register(store):
    special_chars_name = "_prepaid/EU: 50% [new]"
    runs = [
        finish_run(store, experiment)
        for experiment in ("cards", special_chars_name, "cards")
    ]
    finish_run(store, "cards", auto_register=False)
    version_keys = [
        ("cards_model", 1),
        (f"{special_chars_name}_model", 1),
        ("cards_model", 2),
    ]
    expected = [
        (*key, run.record.run_id) for key, run in zip(version_keys, runs, strict=True)
    ]
    assert_same_rows(
        store.registry().select("model_name", "model_version", "run_id"), expected
    )
    assert_same_rows(
        store.experiments().select("experiment"), [("cards",), (special_chars_name,)]
    )
    for read_records in (store.runs, store.registry):
        assert collect_rows(read_records(special_chars_name).select("run_id")) == [
            (runs[1].record.run_id,)
        ]
    assert store.find_version("cards_model") == runs[2].version
    assert store.find_version("cards_model", 1) == runs[0].version


def test_serving_version_defaults_to_latest_until_promotion(store):
    first, second = (finish_run(store, "cards").version for _ in range(2))
    assert store.serving_version("cards_model") == second
    store.promote(second)
    third = finish_run(store, "cards").version
    assert (
        store.serving_version("cards_model"),
        store.serving_version("cards_model", 3),
    ) == (second, third)
    store.promote(first)
    assert (
        store.serving_version("cards_model") == first
        and store.promoted_number("prepaid_model") is None
    )


def test_lease_is_exclusive_per_experiment(store):
    with store.exclusive("cards", HOUR), store.exclusive("prepaid", HOUR):
        with pytest.raises(ActiveRunError), store.exclusive("cards", HOUR):
            pass
    with store.exclusive("cards", HOUR):
        pass


def test_releasing_stale_lease_does_not_release_current_lease(store):
    stale_lease = store.exclusive("cards", HOUR)
    stale_lease.__enter__()
    with store.exclusive("cards", stale_after=timedelta(0)):
        stale_lease.__exit__(None, None, None)
        with pytest.raises(ActiveRunError), store.exclusive("cards", HOUR):
            pass


def test_run_marked_failed_by_another_job_is_not_registered(store):
    with pytest.raises(RuntimeError, match="another job"), store.start_run(
        "cards", auto_register=True
    ) as run:
        store.end_run(run.record, "FAILED", "taken for dead")
        run.record = replace(run.record, model_path="models/made-up")
    assert collect_rows(store.runs().select("status", "error_text")) == [
        ("FAILED", "taken for dead")
    ]
    assert store.registry().isEmpty()


def test_run_marked_failed_by_another_job_propagates_original_error(store):
    with pytest.raises(ValueError, match="no data"), store.start_run("cards") as run:
        store.end_run(run.record, "FAILED", "taken for dead")
        raise ValueError("no data")


def test_policy_round_trips_through_json():
    policy = DecisionPolicy(0.15000000000000002)
    document = json.loads(policy.to_json())
    assert document == {
        "threshold": 0.15000000000000002,
        "positive_class": 1,
        "score_column": "probability",
        "score_index": 1,
        "comparison": ">=",
        "max_validation_fpr": 0.05,
    }
    assert (
        DecisionPolicy.from_json(json.dumps(document | {"remark": "extra"})) == policy
    )


# Synthetic examples of invalid policy documents.
@pytest.mark.parametrize(
    "document",
    [
        "{}",
        "[]",
        '{"threshold": "auto"}',
        '{"threshold": true}',
        '{"threshold": NaN}',
        '{"threshold": 0.5, "comparison": "<"}',
        '{"thr',
    ],
)
def test_invalid_policy_json_is_rejected(document):
    with pytest.raises(ValueError):
        DecisionPolicy.from_json(document)


def test_policy_threshold_is_inclusive_and_overrides_model_prediction(spark):
    rows = [
        (Vectors.dense(1 - score, score), 0.0)
        for score in (0.15, 0.15000000000000002, 0.4)
    ]
    decisions_df = DecisionPolicy(0.15000000000000002).apply(
        spark.createDataFrame(rows, ["probability", "prediction"])
    )
    assert [row.prediction for row in decisions_df.collect()] == [0.0, 1.0, 1.0]
