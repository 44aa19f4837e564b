"""Prepare the serving log for evaluation and monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.decisions import (
    fraud_score,
    json_number,
    parse_policy,
    prediction,
)
from txrisk.functions.features import is_fraud, is_labelled, is_legit
from txrisk.operators.joins import Lookup


def get_valid_scores(log_df: DataFrame) -> DataFrame:
    """Return the log records that have a fraud probability, adding it as `fraud_score`."""
    return log_df.withColumn("fraud_score", fraud_score(F.col("probability"))).filter(
        F.col("fraud_score").isNotNull()
    )


def get_labelled_scores(log_df: DataFrame) -> DataFrame:
    """Return the valid scores of transactions labelled as fraud or legit."""
    return get_valid_scores(log_df.filter(is_labelled()))


def get_run_thresholds(log_df: DataFrame, runs_df: DataFrame) -> Lookup:
    """Return a lookup of each logged run's threshold, which is null if the run has no valid policy.

    Few runs are ever served, so the lookup stays small enough to broadcast and only their policies are parsed.
    """
    served_runs_df = runs_df.join(
        log_df.select("run_id").distinct(), "run_id", "left_semi"
    )
    policies_df = served_runs_df.select(
        "run_id", parse_policy(F.col("policy_json")).alias("policy")
    )
    return Lookup(
        policies_df.select(
            "run_id", json_number(F.col("policy.threshold")).alias("threshold")
        ),
        ["run_id"],
    )


def get_served_scores(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the valid scores of runs with a valid policy, setting `flagged` from the policy's threshold."""
    scores_df = (
        get_run_thresholds(log_df, runs_df)
        .join(get_valid_scores(log_df))
        .filter("threshold IS NOT NULL")
    )
    return scores_df.withColumn("flagged", F.expr("fraud_score >= threshold"))


def get_logged_decisions(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return one prediction per distinct score record, null if the score or the run's policy is invalid."""
    scores_df = log_df.select(
        "score_id",
        "run_id",
        "tx_id",
        fraud_score(F.col("probability")).alias("fraud_score"),
    )
    joined_df = get_run_thresholds(log_df, runs_df).join(scores_df.distinct(), "left")
    return joined_df.withColumn(
        "prediction", prediction(F.col("fraud_score"), F.col("threshold"))
    )


def confusion_conditions() -> dict[str, Column]:
    """Return a predicate for each confusion matrix cell, based on `flagged` and the label."""
    flagged = F.col("flagged")
    return {
        "tp": is_fraud() & flagged,
        "fp": is_legit() & flagged,
        "fn": is_fraud() & ~flagged,
        "tn": is_legit() & ~flagged,
    }


def flagged_rate(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows matching `condition` that are flagged, null if none match."""
    return F.try_divide(F.count_if(condition & F.col("flagged")), F.count_if(condition))
