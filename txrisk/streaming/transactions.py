"""Streaming jobs over the raw card feed: ingestion, velocity features and per-customer state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import time_features, days_interval, truncate_to_hour
from txrisk.functions.numbers import sum_money
from txrisk.jobs.ingestion import TransactionTables
from txrisk.operators.activity import with_activity_features
from txrisk.operators.joins import Lookup
from txrisk.operators.transactions import (
    TRANSACTION_IDENTITY,
    clean_transactions,
    is_usable,
)
from txrisk.sources.scratch import materialize
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming.runner import Pace, read_stream, start

VELOCITY_FEATURES = (
    "customer_tx_count_5m",
    "customer_tx_count_1h",
    "customer_amount_sum_5m",
    "customer_amount_sum_1h",
    "customer_unique_terminals_5m",
    "customer_unique_terminals_1h",
)


def start_ingestion(
    spark: SparkSession, source: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Load incoming transactions into the `TransactionTables` at `output_dir`."""
    transactions_df = read_stream(spark, source, "card_transactions", pace)
    return start(
        transactions_df, TransactionTables(spark, output_dir).load, output_dir, pace
    )


def velocity_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/velocity", time_features("tx_datetime"))


def start_velocity(
    spark: SparkSession, source: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain each transaction's five-minute and one-hour features in `velocity_table`, recomputing them for late data."""
    transactions_df = read_stream(spark, source, "card_transactions", pace)
    process_batch = partial(update_velocity, velocity_table(spark, output_dir))
    return start(transactions_df, process_batch, output_dir, pace)


def update_velocity(table: VersionedTable, batch: DataFrame, load: int) -> None:
    """Upsert a batch's new transactions and any existing transactions whose features change as a result."""
    if table.has_load(load):
        return
    incoming_df = batch.select(*TRANSACTION_IDENTITY).filter(is_usable())
    if not table.exists():
        table.upsert(
            with_activity_features(incoming_df, VELOCITY_FEATURES), ["tx_id"], load
        )
        return
    new_df = materialize(table.unseen(incoming_df.distinct(), ["tx_id"])).withColumn(
        "revised", F.lit(True)
    )
    combined_df = materialize(
        new_df.unionByName(
            _read_adjacent_hours(table, new_df), allowMissingColumns=True
        )
    )
    is_changed = F.col("revised") & ~F.struct(*VELOCITY_FEATURES).eqNullSafe(
        F.col("stored")
    )
    table.upsert(
        with_activity_features(combined_df, VELOCITY_FEATURES)
        .filter(is_changed)
        .drop("revised", "stored"),
        ["tx_id"],
        load,
    )


def state_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/state")


def start_customer_state(
    spark: SparkSession, source: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain `state_table` with the state needed to score each customer's next transaction online."""
    ledger = VersionedTable(
        spark, f"{output_dir}/transactions", time_features("tx_datetime")
    )
    process_batch = partial(
        update_customer_state, ledger, state_table(spark, output_dir)
    )
    transactions_df = read_stream(spark, source, "card_transactions", pace)
    return start(transactions_df, process_batch, output_dir, pace)


def update_customer_state(
    ledger: VersionedTable, state: VersionedTable, batch: DataFrame, load: int
) -> None:
    """Append a batch's new transactions to `ledger` and upsert the state of the affected customers.

    State rows have a fixed size. Metrics for a customer's last day are aggregated from the matching `ledger`
    partitions, so no single row or task holds all of a high-volume customer's terminals.
    """
    if state.has_load(load):
        return
    new_df = ledger.append_new(
        clean_transactions(batch.select(*TRANSACTION_IDENTITY)), ["tx_id"], load
    )
    partial_totals_df = new_df.selectExpr(
        "customer_id",
        "1L AS n_transactions",
        "tx_id AS last_tx_id",
        "tx_datetime AS last_tx_datetime",
    )
    if state.exists():
        customers_df = new_df.select("customer_id").distinct()
        existing_df = state.read(state.partitions_of(new_df)).join(
            customers_df, "customer_id", "left_semi"
        )
        partial_totals_df = partial_totals_df.union(
            existing_df.select(partial_totals_df.columns)
        )
    totals_df = partial_totals_df.groupBy("customer_id").agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.max_by("last_tx_id", F.struct("last_tx_datetime", "last_tx_id")).alias(
            "last_tx_id"
        ),
        F.max("last_tx_datetime").alias("last_tx_datetime"),
    )
    totals_lookup = Lookup(totals_df, ["customer_id"])

    window_start = F.col("last_tx_datetime") - days_interval(1)
    window_bounds_df = totals_lookup.rows.select(
        F.explode(F.array("last_tx_datetime", window_start)).alias("tx_datetime")
    )
    recent_df = totals_lookup.join(
        ledger.read(ledger.partitions_of(window_bounds_df))
    ).filter(F.col("tx_datetime") > window_start)
    is_today = time_features("tx_datetime") == time_features("last_tx_datetime")
    updates_df = recent_df.groupBy(*totals_df.columns).agg(
        F.count_if(is_today).alias("count_today"),
        sum_money(F.when(is_today, F.col("tx_amount"))).alias("amount_today"),
        F.count_distinct("terminal_id").alias("terminals_24h"),
    )
    state.upsert(updates_df, ["customer_id"], load)


def _read_adjacent_hours(table: VersionedTable, new_df: DataFrame) -> DataFrame:
    """Read each customer's stored rows in the same and adjacent clock hours as their new transactions.

    Rows from the preceding hour are lookback context only and are not updated.
    """
    hours_df = (
        new_df.select("customer_id", truncate_to_hour("tx_datetime").alias("hour"))
        .distinct()
        .withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy("customer_id", F.expr("hour + make_dt_interval(0, offset) AS hour"))
        .agg(F.bool_or(F.col("offset") >= 0).alias("revised"))
    )
    hours_lookup = Lookup(hours_df, ["customer_id", "hour"])
    existing_df = table.read(
        table.partitions_of(hours_lookup.rows.withColumnRenamed("hour", "tx_datetime"))
    )
    stored_features = F.struct(*VELOCITY_FEATURES).alias("stored")
    hour = truncate_to_hour("tx_datetime").alias("hour")
    return hours_lookup.join(
        existing_df.select(*TRANSACTION_IDENTITY, stored_features, hour)
    ).drop("hour")
