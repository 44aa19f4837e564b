"""Model registry: assign versions to finished runs and resolve each version's decision policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.decisions import json_number, json_string, parse_policy
from txrisk.operators.joins import Lookup
from txrisk.operators.running import cumulative_sum, with_running_aggregates
from txrisk.runs import FINISHED, MODEL_NAME_SUFFIX


def get_unregistered_runs(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return finished runs that have `auto_register` set and are not yet in the registry."""
    eligible_runs = runs.filter((F.col("status") == FINISHED) & F.col("auto_register"))
    return eligible_runs.join(
        registry.select("run_id").distinct(), "run_id", "left_anti"
    )


def assign_next_versions(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign versions to unregistered runs in start order, after each model's latest version. Gaps are not filled."""
    model_name = F.concat("experiment", F.lit(MODEL_NAME_SUFFIX)).alias("model_name")
    unregistered = get_unregistered_runs(runs, registry).select(
        model_name, "run_id", "model_path", "started_at"
    )
    ranked = with_running_aggregates(
        unregistered,
        ["model_name"],
        ["started_at", "run_id"],
        place=cumulative_sum(F.lit(1)),
    )
    version = (F.zeroifnull("latest_version") + F.col("place")).alias("model_version")
    return (
        _latest_versions(registry)
        .join(ranked, "left")
        .select("model_name", version, "run_id", "model_path")
    )


def version_policies(registry: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model version with its run's policy, or the reason it cannot be served."""
    parsed = runs.select(
        "run_id", "policy_json", parse_policy(F.col("policy_json")).alias("policy")
    )
    threshold = json_number(F.col("policy.threshold"))
    status = (
        F.when(F.col("policy_json").isNull(), "no_policy")
        .when(F.col("policy").isNull(), "malformed")
        .when(threshold.isNull(), "no_threshold")
        .otherwise("ok")
    )
    policies = parsed.select(
        "run_id",
        status.alias("policy_status"),
        threshold.alias("threshold"),
        F.when(threshold.isNotNull(), json_string(F.col("policy.comparison"))).alias(
            "comparison"
        ),
        F.when(
            threshold.isNotNull(), json_number(F.col("policy.max_validation_fpr"))
        ).alias("max_validation_fpr"),
    )
    versions = _latest_versions(registry).join(
        registry.select("model_name", "model_version", "run_id")
    )
    resolved = (
        Lookup(policies, ["run_id"])
        .join(versions, "left")
        .fillna({"policy_status": "no_run"})
    )
    is_latest = (F.col("model_version") == F.col("latest_version")).alias("is_latest")
    return resolved.select(
        "model_name", "model_version", is_latest, *policies.columns[1:]
    )


def _latest_versions(registry: DataFrame) -> Lookup:
    return Lookup(
        registry.groupBy("model_name").agg(
            F.max("model_version").alias("latest_version")
        ),
        ["model_name"],
    )
