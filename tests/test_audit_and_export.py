"""Tests for reproducing a registered run from its tracking metadata and exporting its random forest."""

import json
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.support import (
    load_reference_features,
    collect_rows,
    load_valid_labelled_rows,
)
from txrisk.jobs import export
from txrisk.jobs.audit import ChangedInputError, reproduce_run
from txrisk.jobs.scoring import ServedModel
from txrisk.jobs.training import TrainingJob, input_digest, job_from_params, train
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.forest import ForestSettings
from txrisk.plans.model_studies import export_forest_nodes
from txrisk.plans.training import open_store, reproduce_training_run


def test_reproduced_run_gives_same_predictions_and_is_not_registered(
    spark, data_dir, tmp_path
):
    original, rerun = (
        reproduce_training_run(spark, data_dir, str(tmp_path))
        .orderBy("attempt")
        .collect()
    )
    assert (original.attempt, rerun.attempt) == (
        "original",
        "repeat",
    ) and original.run_id != rerun.run_id
    assert rerun[2:] == pytest.approx(original[2:], abs=1e-12)
    assert (rerun.n_scored, rerun.n_changed) == (
        load_reference_features(data_dir).valid.sum(),
        0,
    ) and rerun.n_flagged > 0
    store = open_store(spark, str(tmp_path))
    assert collect_rows(store.registry().select("run_id")) == [(original.run_id,)]
    lineage_df = (
        store.entries()
        .where("entry_name = 'repeat_of'")
        .select("run_id", "entry_value")
    )
    assert collect_rows(lineage_df) == [(rerun.run_id, original.run_id)]


def test_run_logs_all_params_and_reproduction_rejects_changed_input(
    spark, features, tmp_path
):
    features.write.parquet(path := f"{tmp_path}/input")
    forest = ForestSettings(
        depths=(2, 1), num_trees=3, seed=5, holdout_share=0.3, n_partitions=2
    )
    job = TrainingJob(
        path,
        "cards",
        run_date=date(2024, 11, 28),
        max_fpr=0.5,
        validation_days=5,
        test_days=3,
        forest=forest,
    )
    store = open_store(spark, str(tmp_path))
    train(spark, replace(job, auto_register=True), store)
    assert (
        job_from_params(
            "cards",
            dict(collect_rows(store.entries().select("entry_name", "entry_value"))),
        )
        == job
    )

    features.where("tx_datetime < '2024-11-01'").limit(1).write.mode("append").parquet(
        path
    )
    with pytest.raises(ChangedInputError):
        reproduce_run(store, "cards_model", 1)
    assert store.runs().count() == 1


def test_input_digest_depends_on_values_not_row_order(features):
    def with_hour(sine, cosine):
        return features.withColumns(
            {
                "hour_sin": F.lit(sine).cast("double"),
                "hour_cos": F.lit(cosine).cast("double"),
            }
        )

    assert input_digest(features) == input_digest(
        features.repartition(5).sortWithinPartitions("tx_amount")
    )
    assert (
        len(
            {
                input_digest(df)
                for df in (features, with_hour(1, None), with_hour(None, 1))
            }
        )
        == 3
    )


def test_traversing_exported_trees_reproduces_model_scores_and_node_counts(
    spark, data_dir, trained, features, tmp_path
):
    nodes = {
        (node.tree_index, node.node_number): node
        for node in export_forest_nodes(spark, data_dir, str(tmp_path)).collect()
    }
    assert set(nodes) == {
        (tree, node_id) for tree in range(35) for node_id in range(1, 256)
    }
    visits, scores = Counter(), []
    for row in load_valid_labelled_rows(data_dir, "validation").to_dict("records"):
        leaf_scores = []
        for tree in range(35):
            node_id = 1
            while (node := nodes[tree, node_id]).node_kind == "split":
                visits[tree, node_id, row["tx_fraud"]] += 1
                node_id = 2 * node_id + (row[node.feature] > node.cut_value)
            visits[tree, node_id, row["tx_fraud"]] += 1
            leaf_scores.append(node.leaf_score)
        scores.append(sum(leaf_scores) / 35)

    scored_df = with_fraud_score(
        trained.model, features.where(trained.split.is_validation())
    ).where("tx_fraud IN (0, 1)")
    assert sorted(scores) == pytest.approx(
        sorted(scored_df.toPandas().fraud_score), abs=1e-12
    )
    for (tree, node_id), node in nodes.items():
        assert (node.n_fraud, node.n_legit) == (
            visits[tree, node_id, 1],
            visits[tree, node_id, 0],
        )
        assert (node.node_kind == "absent") == (
            node_id > 1 and nodes[tree, node_id // 2].node_kind != "split"
        )
        is_populated = [
            value is not None
            for value in (node.feature, node.cut_value, node.leaf_score)
        ]
        assert is_populated == [
            node.node_kind == kind for kind in ("split", "split", "leaf")
        ]
    assert (
        json.loads((tmp_path / "forest" / "decision_policy.json").read_text())[
            "threshold"
        ]
        == trained.policy.threshold
    )


def test_export_with_score_mismatch_fails_without_writing_policy(
    trained, production_store, features, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "_unscaled", lambda thresholds, mean, std: thresholds)
    served_model = ServedModel(trained.version, trained.model, trained.policy)
    with pytest.raises(RuntimeError, match="unlike the saved model"):
        export.export_forest(production_store, served_model, features, str(tmp_path))
    assert not (tmp_path / "decision_policy.json").exists()


def test_node_table_unpickles_without_txrisk_installed():
    load_script = "import pickle, sys; sys.modules['txrisk'] = None; pickle.load(sys.stdin.buffer)"
    pickled_table = cloudpickle.dumps(export.NodeTable.blank(1, 1))
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_table,
        check=True,
        timeout=120,
    )
