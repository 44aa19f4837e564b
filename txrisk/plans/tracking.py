"""Plans for training run history and the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features
from txrisk.jobs.registration import register_pending_runs
from txrisk.operators import run_history
from txrisk.operators.registry import version_policies
from txrisk.session import repartition_small_scan
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import read_table
from txrisk.sources.versioned import VersionedTable


def run_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's latest tags, parameters and metrics by `run_id` and return a summary per run."""
    table = VersionedTable(
        spark,
        resolve_output_dir(spark, output_dir, "runs"),
        F.trunc(time_features("started_at"), "month"),
    )
    table.upsert(
        run_history.join_latest_entries(*_read_runs_and_entries(spark, data_dir)),
        ["run_id"],
    )
    return run_history.summarize_runs(table.read())


def run_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PR-AUC changes, threshold changes and missed days between each experiment's consecutive finished runs."""
    return run_history.run_to_run_changes(*_read_runs_and_entries(spark, data_dir))


def best_runs_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top three runs by test PR-AUC, with their test false-positive rate and model version."""
    return run_history.rank_best_runs(
        *_read_runs_and_entries(spark, data_dir),
        read_table(spark, data_dir, "model_registry"),
    )


def experiment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise runs per experiment to detect failing, stuck or stopped daily training before models become stale."""
    return run_history.experiment_health(read_table(spark, data_dir, "training_runs"))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed runs by cause, with the cluster time lost and the number recovered by a same-day retry."""
    return run_history.failure_causes(read_table(spark, data_dir, "training_runs"))


def register_model_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a model version for each finished, unregistered `auto_register` run to a persisted copy of the registry."""
    registry = VersionedTable(spark, resolve_output_dir(spark, output_dir, "registry"))
    if not registry.exists():
        registry.replace(read_table(spark, data_dir, "model_registry"))
    existing_df = registry.read().withColumn("is_new", F.lit(False))
    added_df = register_pending_runs(
        registry, read_table(spark, data_dir, "training_runs")
    ).withColumn("is_new", F.lit(True))
    return existing_df.unionByName(added_df).drop("created_at")


def resolve_version_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate the decision policy of each registered model version before serving."""
    runs_df = repartition_small_scan(read_table(spark, data_dir, "training_runs"))
    return version_policies(read_table(spark, data_dir, "model_registry"), runs_df)


def _read_runs_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "run_entries"
    )
