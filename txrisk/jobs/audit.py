"""Audit a registered model by retraining it from its logged run parameters."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.jobs.training import (
    TrainedModel,
    input_digest,
    read_input,
    job_from_params,
    train,
)
from txrisk.models.evaluation import with_fraud_score
from txrisk.models.policy import DecisionPolicy
from txrisk.runs import MODEL_NAME_SUFFIX, PARAM
from txrisk.schema import INPUTS
from txrisk.session import repartition_small_scan
from txrisk.sources.tracking import TrackingStore


class ChangedInputError(RuntimeError):
    """Raised when the input data has changed since the original training run."""


def reproduce_run(
    store: TrackingStore, model_name: str, version: int | None = None
) -> TrainedModel:
    """Retrain a model version from scratch as an unregistered run, with the original run ID in its `repeat_of` tag.

    Raise `ChangedInputError` before starting a run if any input row was added, removed or modified.
    """
    run_id = store.find_version(model_name, version).run_id
    experiment = model_name.removesuffix(MODEL_NAME_SUFFIX)
    params_df = store.entries(experiment).filter(
        (F.col("run_id") == run_id) & (F.col("entry_kind") == PARAM)
    )
    params = dict(params_df.select("entry_name", "entry_value").collect())
    if "input_digest" not in params:
        raise LookupError(f"run {run_id} did not record enough to be repeated")
    job = job_from_params(experiment, params)
    input_df, _ = read_input(store.spark, job)
    if input_digest(input_df) != params["input_digest"]:
        raise ChangedInputError(
            f"the rows of {job.input_path} have changed since run {run_id}"
        )
    return train(
        store.spark,
        replace(job, run_name=f"repeat_{run_id}", tags={"repeat_of": run_id}),
        store,
    )


def compare_decisions(
    store: TrackingStore,
    original_run_id: str,
    reproduced_run_id: str,
    df: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """For each run's saved model, count valid rows scored, flagged, and differing from the original in flag or score."""
    run_ids = {"original": original_run_id, "repeat": reproduced_run_id}
    scored_df = repartition_small_scan(df.select(*INPUTS))
    for attempt, run_id in run_ids.items():
        threshold = DecisionPolicy.from_json(store.policy_json(run_id)).threshold
        scored_df = with_fraud_score(store.model(run_id), scored_df).withColumnRenamed(
            "fraud_score", f"{attempt}_score"
        )
        scored_df = scored_df.withColumn(
            f"{attempt}_flag", F.col(f"{attempt}_score") >= threshold
        )
    metric_structs = [
        F.struct(
            F.lit(attempt).alias("attempt"),
            F.lit(run_id).alias("run_id"),
            F.count("*").alias("n_scored"),
            F.count_if(f"{attempt}_flag").alias("n_flagged"),
            F.count_if(
                F.expr(
                    f"{attempt}_flag <> original_flag OR abs({attempt}_score - original_score) > {tolerance!r}D"
                )
            ).alias("n_changed"),
        )
        for attempt, run_id in run_ids.items()
    ]
    return scored_df.agg(F.array(*metric_structs).alias("attempts")).select(
        F.inline("attempts")
    )
