"""Fraud ring detection: connected components of customers linked by fraud at shared terminals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import is_fraud
from txrisk.operators.components import connected_components
from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

# Number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_CHUNK = 100


def find_rings(df: DataFrame) -> DataFrame:
    """Return one row per defrauded customer with the ring's ID (its minimum customer ID) and size.

    Each terminal's customers form a star graph around its minimum customer ID, so the edge count stays
    linear even for high-degree terminals.
    """
    fraud_links = materialize(
        df.filter(is_fraud())
        .select("customer_id", "terminal_id", "tx_id")
        .dropna()
        .distinct()
    )
    hubs = Lookup(
        fraud_links.groupBy("terminal_id").agg(F.min("customer_id").alias("hub")),
        ["terminal_id"],
    )
    edges = hubs.join(fraud_links).selectExpr("customer_id AS a", "hub AS b")
    components = Lookup(
        connected_components(edges).withColumnRenamed("node", "customer_id"),
        ["customer_id"],
    )
    with_components = components.join(fraud_links, "left").withColumn(
        "component", F.coalesce("component", "customer_id")
    )
    rings = with_components.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("terminal_id").alias("n_terminals"),
        F.count_distinct("tx_id").alias("n_transactions"),
    )
    return (
        Lookup(rings, ["component"])
        .join(with_components.select("customer_id", "component").distinct())
        .drop("component")
    )
