"""Production monitoring: model decisions, performance metrics and alerts for analyst review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import alerts, monitoring
from txrisk.operators.comparison import compare_runs
from txrisk.operators.rings import find_rings
from txrisk.operators.scores import (
    get_logged_decisions,
    get_valid_scores,
    get_served_scores,
)
from txrisk.operators.splitting import TimeSplit
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import read_table, write_parquet


def apply_decision_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a decision for each logged score, using the stored policy from the model's training run."""
    decisions_df = get_logged_decisions(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "training_runs"),
    )
    return write_parquet(
        decisions_df, resolve_output_dir(spark, output_dir, "decisions")
    )


def daily_policy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and amounts of detected fraud, missed fraud and false positives for each served model."""
    return monitoring.daily_performance(_served(spark, data_dir))


def fpr_cap_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of days on which a served model exceeded the FPR cap, indicating that it should be replaced."""
    return monitoring.breach_streaks(_served(spark, data_dir))


def segment_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall and FPR by amount band and time of day, with subtotals."""
    return monitoring.segment_errors(_served(spark, data_dir))


def metrics_after_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's recall and FPR before and after label corrections from late-arriving fraud reports."""
    return monitoring.rates_after_label_corrections(
        _served(spark, data_dir), read_table(spark, data_dir, "fraud_reports")
    )


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of models on the transactions that both scored, to decide whether to promote the challenger."""
    return compare_runs(_served(spark, data_dir))


def score_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's score drift (KS statistic) from the validation week to the test week, without labels."""
    log_df = read_table(spark, data_dir, "score_log")
    return monitoring.score_drift(
        TimeSplit.of(log_df).held_out(get_valid_scores(log_df))
    )


def daily_serving_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of transactions with a valid score; recall and alert rate do not reveal outages."""
    log_df = read_table(spark, data_dir, "score_log")
    transactions_df = read_table(spark, data_dir, "tx_features")
    return monitoring.serving_coverage(log_df, transactions_df)


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's 100 highest-risk customers per day, with precision@k at each rank."""
    return alerts.build_review_queue(
        get_valid_scores(read_table(spark, data_dir, "score_log"))
    )


def customer_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's flagged transactions into cases using a one-hour inactivity gap."""
    return alerts.sessionize_alerts(_served(spark, data_dir))


def fraud_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's time to first detection for each defrauded customer."""
    return alerts.detection_delays(_served(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers connected by fraud at shared terminals to detect coordinated attacks."""
    return find_rings(read_table(spark, data_dir, "tx_features"))


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_served_scores(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "training_runs"),
    )
