"""Label corrections from late-arriving fraud reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import (
    DAY,
    SECOND,
    time_features,
    days_interval,
    seconds_between,
)
from txrisk.functions.features import is_fraud
from txrisk.functions.numbers import sum_if
from txrisk.operators.joins import Lookup, join_many_to_many
from txrisk.operators.running import group_sum, cumulative_sum, with_running_aggregates
from txrisk.operators.splitting import TEST_DAYS, VALIDATION_DAYS

_WEEK_SECONDS = 7 * DAY // SECOND


def extract_verdicts(reports: DataFrame) -> DataFrame:
    """Return resolved reports as `tx_id` and a `report` struct that sorts by report time, then ID."""
    report = F.expr(
        "struct(reported_at AS verdict_at, report_id AS verdict_id, is_fraud AS verdict)"
    )
    return reports.filter(F.col("is_fraud").isin(0, 1)).select(
        "tx_id", report.alias("report")
    )


def get_latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest `verdict`, `verdict_at` and `verdict_id` per `tx_id`, breaking ties by report ID."""
    return (
        extract_verdicts(reports)
        .groupBy("tx_id")
        .agg(F.max("report").alias("last"))
        .select("tx_id", "last.*")
    )


def with_corrected_label(
    df: DataFrame, reports: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the latest verdict, falling back to the stored label."""
    joined = Lookup(
        get_latest_verdicts(reports).select("tx_id", "verdict"), ["tx_id"]
    ).join(df, "left")
    return joined.withColumn(output_col, F.coalesce("verdict", "tx_fraud")).drop(
        "verdict"
    )


def with_label_history(df: DataFrame) -> DataFrame:
    """Add any missing history columns: the original label (`old_label`) and the current label's source report."""
    history_types = {
        "old_label": df.schema["tx_fraud"].dataType,
        "report_id": "bigint",
        "reported_at": "timestamp_ntz",
    }
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in history_types.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols).withColumn(
        "old_label", F.expr("if(report_id IS NULL, tx_fraud, old_label)")
    )


def has_newer_verdict() -> Column:
    """Check whether the joined verdict is newer than the current label's source report."""
    verdict_sort_key = F.struct(
        F.col("verdict_at").alias("reported_at"), F.col("verdict_id").alias("report_id")
    )
    return verdict_sort_key > F.struct("reported_at", "report_id")


def apply_verdicts(df: DataFrame, verdicts: Lookup) -> DataFrame:
    """Relabel rows that have a newer verdict. Already applied or older reports have no effect."""
    column_mapping = {
        "tx_fraud": "verdict",
        "report_id": "verdict_id",
        "reported_at": "verdict_at",
    }
    updates = {
        target: F.when(has_newer_verdict(), F.col(source)).otherwise(F.col(target))
        for target, source in column_mapping.items()
    }
    return verdicts.join(df, "left").withColumns(updates).select(df.columns)


def count_overturned_labels(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Count overturned labels per date, and how many of them were still incorrect when used in training.

    A row moves from the test split to validation (threshold selection) after `TEST_DAYS`, and to train
    `VALIDATION_DAYS` later. Its label at each point is the latest verdict as of then, or else the original label.
    """
    timestamped = df.dropna(subset="tx_datetime")
    label_counts = timestamped.groupBy("tx_id", "tx_datetime", "tx_fraud").agg(
        F.count("*").alias("n")
    )
    with_verdicts = join_many_to_many(
        label_counts, extract_verdicts(reports).distinct(), ["tx_id"]
    )

    def get_latest_label(report_filter: Column) -> Column:
        return F.coalesce(
            F.max(F.when(report_filter, F.col("report"))).verdict, F.col("tx_fraud")
        )

    def get_label_after_days(n_days: int) -> Column:
        return get_latest_label(
            F.col("report.verdict_at") <= F.col("tx_datetime") + days_interval(n_days)
        )

    def count_stale_labels(label_col: str) -> Column:
        return sum_if(
            F.expr(f"NOT tx_fraud <=> final AND NOT {label_col} <=> final"), "n"
        )

    labels_by_stage = (
        with_verdicts.unionByName(label_counts, allowMissingColumns=True)
        .groupBy(*label_counts.columns)
        .agg(
            get_latest_label(F.lit(True)).alias("final"),
            get_label_after_days(TEST_DAYS).alias("in_validation"),
            get_label_after_days(TEST_DAYS + VALIDATION_DAYS).alias("in_train"),
        )
    )
    return labels_by_stage.groupBy(time_features("tx_datetime").alias("tx_date")).agg(
        F.sum("n").alias("n_rows"),
        sum_if(is_fraud(), "n").alias("n_fraud_delivered"),
        sum_if(F.col("final") == 1, "n").alias("n_fraud_final"),
        count_stale_labels("tx_fraud").alias("n_overturned"),
        count_stale_labels("in_validation").alias("n_wrong_in_validation"),
        count_stale_labels("in_train").alias("n_wrong_in_train"),
    )


def report_delays(reports: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize the delay from transaction to fraud report per channel, with an exact median and 90th percentile."""
    channel = F.coalesce(
        F.nullif(F.lower(F.trim("channel")), F.lit("")), F.lit("unknown")
    )
    confirmed_reports = reports.filter("is_fraud = 1").select(
        "report_id", "tx_id", "reported_at", channel.alias("channel")
    )
    reported_ids = Lookup(confirmed_reports.select("tx_id").distinct(), ["tx_id"])
    timestamped = transactions.select("tx_id", "tx_datetime").dropna()
    tx_times = (
        reported_ids.join(timestamped, "left_semi")
        .groupBy("tx_id")
        .agg(F.min("tx_datetime").alias("tx_datetime"))
    )
    delay_counts = (
        Lookup(tx_times, ["tx_id"])
        .join(confirmed_reports.distinct())
        .groupBy(
            "channel",
            seconds_between(F.col("tx_datetime"), F.col("reported_at")).alias("delay"),
        )
        .agg(F.count("*").alias("n"))
    )
    ranked = with_running_aggregates(
        delay_counts,
        ["channel"],
        ["delay"],
        position=cumulative_sum("n"),
        total=group_sum("n"),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("position") >= percent * F.col("total"), F.col("delay"))
        )

    return ranked.groupBy("channel").agg(
        F.sum("n").alias("n_reports"),
        sum_if(F.col("delay") < 0, "n").alias("n_early"),
        sum_if(F.col("delay") > _WEEK_SECONDS, "n").alias("n_after_7_days"),
        percentile(50).alias("median_seconds"),
        percentile(90).alias("p90_seconds"),
    )
