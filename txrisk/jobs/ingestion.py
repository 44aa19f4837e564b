"""Ingest the raw feed into a clean table and a quarantine table, writing each transaction exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.clock import time_features
from txrisk.operators.transactions import count_deliveries, is_usable, rejection_reason
from txrisk.session import run_concurrently
from txrisk.sources.versioned import VersionedTable


class TransactionTables:
    """Accepted transactions partitioned by event date, and rejected ones (with a `reason`) by received date.

    A redelivery is an exact duplicate, so it maps to the same partition as the original. However late it arrives,
    deduplication only checks the IDs in that partition and needs no state outside the tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.accepted = VersionedTable(
            spark, f"{root}/transactions", time_features("tx_datetime")
        )
        self.quarantine = VersionedTable(
            spark, f"{root}/quarantine", time_features("received_at")
        )

    def load(self, feed: DataFrame, load_number: int | None = None) -> None:
        """Append new transactions. `n_deliveries` counts a transaction's copies in the first load that contained it."""
        accepted_df = count_deliveries(feed.filter(is_usable()))
        rejected_df = count_deliveries(feed.filter(~is_usable())).withColumn(
            "reason", rejection_reason()
        )
        targets = ((self.accepted, accepted_df), (self.quarantine, rejected_df))
        run_concurrently(
            self.spark,
            [
                partial(table.append_new, df, ["tx_id"], load_number)
                for table, df in targets
            ],
        )
