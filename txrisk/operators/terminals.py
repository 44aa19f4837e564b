"""Point-in-time features for a terminal's recent transaction volume and known fraud, without label leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import DAY, days_interval, micros_since_origin
from txrisk.operators.joins import join_many_to_many
from txrisk.operators.labels import extract_verdicts
from txrisk.operators.running import (
    preceding_max,
    cumulative_sum,
    with_running_aggregates,
)
from txrisk.sources.scratch import materialize

# The minimum support that `freqItems` accepts.
_FINEST_SHARE = 0.0001


def terminal_risk(
    transactions: DataFrame, reports: DataFrame, window_days: int = 30
) -> DataFrame:
    """For each distinct transaction at time t, compute its terminal's volume and fraud rate over [t - window, t).

    A transaction counts as fraud if its latest verdict strictly before t is fraud. The features are cumulative sums
    of window entry and exit deltas, which avoids a self-join. Skewed terminals are aggregated across many tasks;
    every other terminal fits in one task, which needs only a single shuffle.
    """
    tx_df = transactions.select("tx_id", "terminal_id", "tx_datetime").dropna()
    is_skewed = _busy_terminals(tx_df)
    # Enough duplicates to overload a task mark a terminal as skewed. The rest can be deduplicated after the join.
    unskewed_df = tx_df.filter(~is_skewed)
    skewed_df = materialize(tx_df.filter(is_skewed).distinct())
    reported_df = join_many_to_many(
        unskewed_df.union(skewed_df), materialize(_verdict_deltas(reports)), ["tx_id"]
    ).distinct()
    verdicts_df = materialize(reported_df).selectExpr(
        *tx_df.columns,
        "greatest(tx_datetime, changed_at) AS enters",
        "0 AS traffic",
        "change AS fraud",
    )
    totals_df = _sum_with_terminal_window(
        unskewed_df, verdicts_df.filter(~is_skewed), window_days
    ).unionByName(
        _sum_with_range_partitions(
            skewed_df, verdicts_df.filter(is_skewed), window_days
        )
    )
    return totals_df.filter("tx_id IS NOT NULL").select(
        *tx_df.columns,
        F.zeroifnull("n_all").alias(f"terminal_tx_count_{window_days}d"),
        F.zeroifnull("n_fraud").alias(f"terminal_fraud_count_{window_days}d"),
        F.zeroifnull(F.try_divide("n_fraud", "n_all")).alias(
            f"terminal_risk_{window_days}d"
        ),
    )


def _busy_terminals(tx_df: DataFrame) -> Column:
    """Return a predicate matching every terminal whose rows would fill half a shuffle partition.

    The fixed-size sketch can yield a few false positives, which does not affect their features.
    """
    n_partitions = int(tx_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (hot_keys,) = tx_df.freqItems(
        ["terminal_id"], max(0.5 / n_partitions, _FINEST_SHARE)
    ).first()
    return F.col("terminal_id").isin(hot_keys)


def _sum_with_terminal_window(
    tx_df: DataFrame, verdicts_df: DataFrame, window_days: int
) -> DataFrame:
    """Deduplicate transactions and add `n_all` and `n_fraud`, processing each terminal in a single task.

    The transaction count needs no deltas here: it is the count of preceding transactions minus those before the window.
    """
    events_df = tx_df.unionByName(
        _sliding_window_deltas(verdicts_df, window_days).drop("traffic"),
        allowMissingColumns=True,
    )
    partitioned_df = events_df.repartition("terminal_id").withColumn(
        "at", micros_since_origin(F.col("tx_datetime"))
    )
    terminal_window = Window.partitionBy("terminal_id")
    dedup_window = terminal_window.orderBy("at", "tx_id")
    time_window = terminal_window.orderBy("at")
    is_duplicate = (F.lag("at").over(dedup_window) == F.col("at")) & (
        F.lag("tx_id").over(dedup_window) == F.col("tx_id")
    )
    preceding_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -max(window_days, 0) * DAY - 1
    )
    deduplicated_df = partitioned_df.withColumn("is_copy", is_duplicate).filter(
        "is_copy IS NOT TRUE"
    )
    return deduplicated_df.select(
        *tx_df.columns,
        (
            F.count("tx_id").over(preceding_window)
            - F.count("tx_id").over(expired_window)
        ).alias("n_all"),
        F.sum("fraud").over(preceding_window).alias("n_fraud"),
    )


def _sum_with_range_partitions(
    tx_df: DataFrame, verdicts_df: DataFrame, window_days: int
) -> DataFrame:
    """Add `n_all` and `n_fraud` to deduplicated transactions, range-partitioning each terminal's events across tasks."""
    tx_entries_df = tx_df.selectExpr(
        "*", "tx_datetime AS enters", "1 AS traffic", "0 AS fraud"
    )
    deltas_df = (
        _sliding_window_deltas(tx_entries_df.union(verdicts_df), window_days)
        .groupBy("terminal_id", "tx_datetime")
        .agg(F.sum("traffic").alias("traffic"), F.sum("fraud").alias("fraud"))
    )
    order_by = ["tx_datetime", F.asc_nulls_last("tx_id")]
    events_df = tx_df.unionByName(deltas_df, allowMissingColumns=True)
    totals_df = with_running_aggregates(
        events_df,
        ["terminal_id"],
        order_by,
        n_all=cumulative_sum("traffic"),
        n_fraud=cumulative_sum("fraud"),
    )
    return totals_df.select(*tx_df.columns, "n_all", "n_fraud")


def _sliding_window_deltas(entries_df: DataFrame, window_days: int) -> DataFrame:
    """Emit each entry's `traffic` and `fraud` deltas when it `enters` the window, and negate them when it expires.

    Delta rows have no tx_id and apply only to transactions strictly after them.
    """
    deltas_sql = """inline(array(
        struct(enters AS tx_datetime, traffic, fraud),
        struct(leaves AS tx_datetime, -traffic AS traffic, -fraud AS fraud)))"""
    intervals_df = entries_df.withColumn(
        "leaves", F.col("tx_datetime") + days_interval(window_days)
    )
    return intervals_df.filter("enters < leaves").selectExpr("terminal_id", deltas_sql)


def _verdict_deltas(reports: DataFrame) -> DataFrame:
    """Return each transaction's timestamped verdict changes: `change` is 1 when marked as fraud and -1 when cleared."""
    verdicts_df = with_running_aggregates(
        extract_verdicts(reports).distinct(),
        ["tx_id"],
        ["report"],
        earlier=preceding_max("report"),
    )
    delta = F.sum(F.col("report.verdict") - F.zeroifnull("earlier.verdict")).alias(
        "change"
    )
    return (
        verdicts_df.groupBy("tx_id", F.col("report.verdict_at").alias("changed_at"))
        .agg(delta)
        .filter("change <> 0")
    )
