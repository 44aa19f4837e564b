"""Analyst review queues, alert cases and detection delays built from scored transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, truncate_to_hour, seconds_between
from txrisk.functions.features import is_fraud
from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

QUEUE_LENGTH = 100

_CUSTOMER_KEYS = ("run_id", "customer_id")


def build_review_queue(
    scores: DataFrame, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the top-scoring customers per run and date, with precision at each rank.

    Filtering on the row number lets Spark keep only each task's top rows before the shuffle.
    """
    customer_scores = (
        _filter_with_customer_and_time(scores)
        .groupBy("run_id", time_features("tx_datetime").alias("tx_date"), "customer_id")
        .agg(
            F.max("fraud_score").alias("top_score"),
            (F.count_if(is_fraud()) > 0).alias("had_fraud"),
        )
    )
    daily_window = Window.partitionBy("run_id", "tx_date")
    ranked_df = customer_scores.withColumn(
        "place",
        F.row_number().over(daily_window.orderBy(F.desc("top_score"), "customer_id")),
    )
    precision_at_k = F.avg(F.col("had_fraud").cast("double")).over(
        daily_window.orderBy("place")
    )
    return ranked_df.filter(F.col("place") <= queue_length).select(
        "run_id",
        "tx_date",
        "place",
        "customer_id",
        "top_score",
        "had_fraud",
        precision_at_k.alias("precision_so_far"),
    )


def sessionize_alerts(served_scores: DataFrame) -> DataFrame:
    """Sessionize each customer's flagged transactions into cases, splitting on gaps longer than one hour.

    Alerts in the same clock hour always share a case, so boundaries are computed on hourly aggregates.
    This limits each window partition to one row per hour, regardless of the customer's alert volume.
    """
    flagged_df = (
        _filter_with_customer_and_time(served_scores)
        .filter("flagged")
        .withColumn("hour", truncate_to_hour("tx_datetime"))
    )
    alerts = materialize(
        flagged_df.select(
            *_CUSTOMER_KEYS, "hour", "tx_datetime", "tx_id", "tx_fraud", "fraud_score"
        )
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy("hour")
    is_same_case = F.col("first") <= F.lag("last").over(customer_window) + F.expr(
        "INTERVAL 1 HOUR"
    )
    case_by_hour = (
        alerts.groupBy(*_CUSTOMER_KEYS, "hour")
        .agg(F.min("tx_datetime").alias("first"), F.max("tx_datetime").alias("last"))
        .withColumn("opens", F.when(is_same_case, None).otherwise(F.col("first")))
        .select(
            *_CUSTOMER_KEYS,
            "hour",
            F.max("opens").over(customer_window).alias("opened_at"),
        )
    )
    case_alerts = Lookup(case_by_hour, [*_CUSTOMER_KEYS, "hour"]).join(alerts)
    transactions = case_alerts.groupBy(*_CUSTOMER_KEYS, "opened_at", "tx_id").agg(
        F.max("tx_datetime").alias("last"),
        F.bool_or(is_fraud()).alias("fraud"),
        F.max("fraud_score").alias("score"),
    )
    return transactions.groupBy(*_CUSTOMER_KEYS, "opened_at").agg(
        F.max("last").alias("closed_at"),
        F.count("*").alias("n_transactions"),
        F.count_if("fraud").alias("n_fraud"),
        F.max("score").alias("top_score"),
    )


def detection_delays(served_scores: DataFrame) -> DataFrame:
    """Compute time to detection and the number of frauds missed before it, per run and defrauded customer."""
    detected_at = F.when(F.col("flagged"), F.col("tx_datetime"))
    frauds = materialize(
        _filter_with_customer_and_time(served_scores)
        .filter(is_fraud())
        .groupBy(*_CUSTOMER_KEYS, "tx_id")
        .agg(F.min("tx_datetime").alias("at"), F.min(detected_at).alias("caught_at"))
    )
    first_timestamps = frauds.groupBy(*_CUSTOMER_KEYS).agg(
        F.min("at").alias("first_fraud_at"), F.min("caught_at").alias("first_caught_at")
    )
    is_missed = F.coalesce(F.col("at") < F.col("first_caught_at"), F.lit(True))
    return (
        Lookup(first_timestamps, _CUSTOMER_KEYS)
        .join(frauds)
        .groupBy(*_CUSTOMER_KEYS, "first_fraud_at", "first_caught_at")
        .agg(
            seconds_between(F.col("first_fraud_at"), F.col("first_caught_at")).alias(
                "delay_seconds"
            ),
            F.count("*").alias("n_fraud"),
            F.count_if(is_missed).alias("n_missed_before"),
        )
    )


def _filter_with_customer_and_time(scores: DataFrame) -> DataFrame:
    return scores.filter("customer_id IS NOT NULL AND tx_datetime IS NOT NULL")
