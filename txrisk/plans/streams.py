"""Streaming plans that process all available files and then stop.

Rerunning a plan with the same `output_dir` resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.daily import train_for_date
from txrisk.jobs.ingestion import TransactionTables
from txrisk.jobs.training import TrainingJob
from txrisk.operators.splitting import TimeSplit
from txrisk.plans.training import DECISION_COLUMNS, open_store, train_production_model
from txrisk.runs import MODEL_NAME_SUFFIX
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import DELIVERIES, read_table, table_path
from txrisk.streaming import monitoring, transactions
from txrisk.streaming.runner import Pace
from txrisk.streaming.scoring import FeedScorer, StreamScorer


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw feed into deduplicated clean and quarantine tables and return the clean table."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    transactions.start_ingestion(
        spark, table_path(data_dir, "card_transactions"), output_path
    ).awaitTermination()
    return TransactionTables(spark, output_path).accepted.read().drop("n_deliveries")


def stream_velocity_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain five-minute and one-hour velocity features per transaction, updating them for late-arriving rows."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    transactions.start_velocity(
        spark, table_path(data_dir, "card_transactions"), output_path
    ).awaitTermination()
    velocity_df = transactions.velocity_table(spark, output_path).read()
    return velocity_df.select("tx_id", "customer_id", *transactions.VELOCITY_FEATURES)


def stream_customer_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the per-customer state that online scoring needs to compute the next transaction's features."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    transactions.start_customer_state(
        spark, table_path(data_dir, "card_transactions"), output_path
    ).awaitTermination()
    return transactions.state_table(spark, output_path).read()


def stream_training_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily class counts, valid row counts and ratio means as files arrive to detect bad exports early."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    monitoring.start_training_statistics(
        spark, table_path(data_dir, "tx_features"), output_path
    ).awaitTermination()
    return monitoring.daily_statistics_table(spark, output_path).read()


def stream_hourly_alert_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each served model's hourly alert rate and false-positive rate from the score stream."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    score_log_path = table_path(data_dir, "score_log")
    runs_path = table_path(data_dir, "training_runs")
    monitoring.start_alert_rates(
        spark, score_log_path, runs_path, output_path
    ).awaitTermination()
    return (
        monitoring.hourly_rates_table(spark, output_path)
        .read()
        .drop("n_legit", "n_legit_flagged", "load")
    )


def stream_match_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join streamed scores to fraud reports filed within the next seven days to produce a labelled outcome stream."""
    matcher = monitoring.ReportMatcher(
        spark, resolve_output_dir(spark, output_dir, "stream")
    )
    matcher.start(
        table_path(data_dir, "score_log"), table_path(data_dir, "fraud_reports")
    ).awaitTermination()
    return matcher.pairs.read()


def stream_score_with_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register a model, then score the feature files as a stream with the saved model and its policy."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    store = open_store(spark, output_path)
    version = train_production_model(data_dir, store).version
    scorer = StreamScorer(
        spark, store, version.model_name, output_path, version.model_version
    )
    scorer.start(table_path(data_dir, "tx_features")).awaitTermination()
    return scorer.decisions.read().select(*DECISION_COLUMNS)


def stream_score_raw_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical data, then derive features from the streamed raw feed and score each transaction once."""
    output_path = resolve_output_dir(spark, output_dir, "stream")
    store = open_store(spark, output_path)
    model_name = train_production_model(data_dir, store).version.model_name
    scorer = FeedScorer(
        spark,
        store,
        model_name,
        output_path,
        history=read_table(spark, data_dir, "tx_features"),
    )
    scorer.start(table_path(data_dir, "card_transactions")).awaitTermination()
    return scorer.decisions.read().select(*DECISION_COLUMNS, "skipped", "model_version")


def stream_model_rollover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feature deliveries in one stream, switching from yesterday's model to today's without a restart.

    Scoring does not wait for the day's training, which runs once the first batch is committed. Each row
    records the version whose model and threshold produced its prediction.
    """
    output_path = resolve_output_dir(spark, output_dir, "stream")
    store = open_store(spark, output_path)
    job = TrainingJob(table_path(data_dir, "tx_features"))
    latest_date = (
        TimeSplit.of(read_table(spark, data_dir, "tx_features"))
        .require_rows()
        .latest.date()
    )
    train_for_date(spark, job, store, latest_date - timedelta(days=1))

    scorer = StreamScorer(spark, store, job.experiment + MODEL_NAME_SUFFIX, output_path)
    deliveries_glob = table_path(data_dir, "{" + ",".join(DELIVERIES) + "}")
    trigger = Pace(
        files_per_batch=len(
            spark.read.parquet(table_path(data_dir, DELIVERIES[0])).inputFiles()
        )
    )
    scorer.start(
        deliveries_glob,
        trigger,
        partial(train_for_date, spark, job, store, latest_date),
    ).awaitTermination()
    return scorer.decisions.read().select(
        *DECISION_COLUMNS, "model_version", "batch_id"
    )
