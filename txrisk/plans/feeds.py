"""Build training tables from the raw card feed, the legacy export and late-arriving fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, seconds_between
from txrisk.jobs.feature_table import (
    apply_incremental_load,
    open_feature_table,
    rebuild,
)
from txrisk.jobs.ingestion import TransactionTables
from txrisk.jobs.relabelling import merge_reports
from txrisk.operators import legacy
from txrisk.operators.audits import count_incomplete_on_arrival
from txrisk.operators.labels import (
    count_overturned_labels,
    report_delays,
    with_label_history,
)
from txrisk.operators.splitting import TimeSplit
from txrisk.operators.terminals import terminal_risk
from txrisk.operators.transactions import TRANSACTION_IDENTITY
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import read_table, write_parquet


def ingest_raw_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into the accepted and quarantine tables, and return each transaction's ingestion outcome."""
    tables = TransactionTables(
        spark, resolve_output_dir(spark, output_dir, "ingestion")
    )
    tables.load(read_table(spark, data_dir, "card_transactions"))
    ingested_df = (
        tables.accepted.read()
        .withColumn("reason", F.lit("accepted"))
        .unionByName(tables.quarantine.read())
    )
    return ingested_df.select(
        "tx_id",
        "n_deliveries",
        F.col("reason").alias("outcome"),
        time_features("tx_datetime").alias("tx_date"),
        seconds_between(F.col("tx_datetime"), F.col("received_at")).alias(
            "delay_seconds"
        ),
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training feature table from the feed. A rerun overwrites the table."""
    return rebuild(
        resolve_output_dir(spark, output_dir, "features"),
        read_table(spark, data_dir, "card_transactions"),
    )


def feature_table_late_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the feature table in three loads by arrival time: the backlog and each of the last two weeks.

    Late-arriving transactions update the existing rows whose windows include them. Completed loads are skipped,
    so a rerun resumes from the first incomplete load.
    """
    feed_df = read_table(spark, data_dir, "card_transactions")
    table = open_feature_table(spark, resolve_output_dir(spark, output_dir, "features"))
    for load_number, batch_df in enumerate(
        TimeSplit.of(feed_df, "received_at").slices(feed_df), start=1
    ):
        apply_incremental_load(table, batch_df, load_number)
    return table.read().select(
        "tx_id",
        "load_number",
        "count_today_when_loaded",
        "customer_tx_count_today",
        "customer_seconds_since_prev_tx",
        "customer_tx_count_5m",
        "customer_amount_sum_1h",
        "customer_unique_terminals_24h",
    )


def terminal_risk_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction's trailing 30-day terminal volume and fraud rate, using point-in-time labels."""
    history_df = read_table(spark, data_dir, "tx_features").select(
        "tx_id", "terminal_id", "tx_datetime"
    )
    feed_df = read_table(spark, data_dir, "card_transactions").select(
        history_df.columns
    )
    features_df = terminal_risk(
        history_df.union(feed_df), read_table(spark, data_dir, "fraud_reports")
    )
    return write_parquet(
        features_df, resolve_output_dir(spark, output_dir, "terminals")
    )


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day that would be scored on incomplete features because earlier ones arrived late."""
    return count_incomplete_on_arrival(read_table(spark, data_dir, "card_transactions"))


def legacy_export_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the legacy export to the training schema, quarantine invalid rows, and return the backfilled features."""
    legacy_df = read_table(spark, data_dir, "tx_features_legacy")
    backfill_dir = resolve_output_dir(spark, output_dir, "backfill")
    write_parquet(legacy.rejected_rows(legacy_df), f"{backfill_dir}/quarantine")
    migrated_df = write_parquet(legacy.migrate(legacy_df), f"{backfill_dir}/features")
    return migrated_df.select(
        *TRANSACTION_IDENTITY,
        *[name for name in migrated_df.columns if name.endswith("_5m")],
    )


def merge_late_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge chargebacks and analyst verdicts into a stored copy of the training table; return old and new labels."""
    table = open_feature_table(spark, resolve_output_dir(spark, output_dir, "labelled"))
    merge_reports(
        table,
        read_table(spark, data_dir, "fraud_reports"),
        read_table(spark, data_dir, "tx_features"),
    )
    is_changed = ~F.col("tx_fraud").eqNullSafe(F.col("old_label"))
    labelled_df = with_label_history(table.read())
    return labelled_df.select(
        "tx_id", "old_label", "tx_fraud", "report_id", is_changed.alias("changed")
    )


def label_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud reporting delay by channel to assess label maturity in the seven-day test split."""
    history_df = read_table(spark, data_dir, "tx_features").select(
        "tx_id", "tx_datetime"
    )
    feed_df = read_table(spark, data_dir, "card_transactions").select(
        history_df.columns
    )
    return report_delays(
        read_table(spark, data_dir, "fraud_reports"), history_df.union(feed_df)
    )


def daily_label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's overturned labels, and those still incorrect on entering the validation and training splits."""
    return count_overturned_labels(
        read_table(spark, data_dir, "tx_features"),
        read_table(spark, data_dir, "fraud_reports"),
    )
