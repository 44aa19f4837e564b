"""Performance monitoring for served models, over time and across segments.

Unless noted, inputs come from `get_served_scores`: logged predictions with `flagged` set by their run's policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, seconds_between
from txrisk.functions.decisions import fraud_score
from txrisk.functions.features import is_fraud, is_labelled, is_legit
from txrisk.functions.numbers import finite, is_finite, sum_money
from txrisk.operators.labels import with_corrected_label
from txrisk.operators.running import group_sum, cumulative_sum, with_running_aggregates
from txrisk.operators.scores import flagged_rate, confusion_conditions
from txrisk.operators.splitting import TEST, VALIDATION
from txrisk.operators.thresholds import MAX_FPR

# Six-hour time-of-day buckets, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

# Scoring latency above this limit is too high to block the payment.
SLOW_SECONDS = 60


def daily_performance(served_scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix, recall, FPR and the amounts caught, missed and wrongly blocked per run and date."""
    conditions = confusion_conditions()
    amount_outcomes = {
        "amount_caught": "tp",
        "amount_missed": "fn",
        "amount_blocked": "fp",
    }
    labelled = served_scores.filter(is_labelled()).dropna(subset="tx_datetime")
    return labelled.groupBy(
        "run_id", time_features("tx_datetime").alias("tx_date")
    ).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        flagged_rate(is_fraud()).alias("recall"),
        flagged_rate(is_legit()).alias("fpr"),
        *[
            sum_money(F.when(conditions[outcome], F.col("tx_amount"))).alias(name)
            for name, outcome in amount_outcomes.items()
        ],
    )


def breach_streaks(served_scores: DataFrame, max_fpr: float = MAX_FPR) -> DataFrame:
    """Find each run's streaks of consecutive dates with a false-positive rate above `max_fpr`."""
    breaches = (
        served_scores.filter(is_legit())
        .dropna(subset="tx_datetime")
        .groupBy("run_id", time_features("tx_datetime").alias("date"))
        .agg(F.count("*").alias("n_legit"), F.count_if("flagged").alias("n_flagged"))
        .withColumn("fpr", F.col("n_flagged") / F.col("n_legit"))
        .filter(F.col("fpr") > max_fpr)
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    streak_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("run_id").orderBy("date")
    )
    streaks = breaches.withColumn("streak", streak_id).groupBy("run_id", "streak")
    return streaks.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").cast("int").alias("n_days"),
        F.sum("n_legit").alias("n_legit"),
        F.sum("n_flagged").alias("n_flagged"),
        F.max("fpr").alias("worst_fpr"),
    ).drop("streak")


def segment_errors(served_scores: DataFrame) -> DataFrame:
    """Compute recall and false-positive rate by amount band and time of day, with subtotals labelled `all`.

    Subtotals use pre-aggregated counts so that the grouping sets do not replicate the raw log rows.
    """
    amount = F.col("tx_amount")
    amount_band = (
        F.when(~is_finite(amount), "unknown")
        .when(amount < 0, "refund")
        .when(amount < 10, "small")
        .when(amount < 100, "medium")
        .otherwise("large")
    )
    day_part = F.coalesce(
        F.get(F.lit(list(DAY_PARTS)), F.expr("int(hour(tx_datetime) div 6)")),
        F.lit("unknown"),
    )
    confusion_counts = (
        served_scores.filter(is_labelled())
        .groupBy("run_id", amount_band.alias("amount_band"), day_part.alias("day_part"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in confusion_conditions().items()
            ]
        )
    )
    grouping_sets = [
        ("run_id", "amount_band", "day_part"),
        ("run_id", "amount_band"),
        ("run_id", "day_part"),
        ("run_id",),
    ]
    rates = confusion_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr("sum(tp + fn) AS n_fraud"),
        F.expr("sum(fp + tn) AS n_legit"),
        F.expr("try_divide(sum(tp), sum(tp + fn)) AS recall"),
        F.expr("try_divide(sum(fp), sum(fp + tn)) AS fpr"),
    )
    return rates.fillna("all", ["amount_band", "day_part"])


def rates_after_label_corrections(
    served_scores: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute each run's recall and false-positive rate before and after label corrections from fraud reports."""
    corrected = with_corrected_label(
        served_scores.select("run_id", "tx_id", "tx_fraud", "flagged"),
        reports,
        "corrected",
    )
    return corrected.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("corrected").eqNullSafe(F.col("tx_fraud"))).alias(
            "n_relabelled"
        ),
        flagged_rate(is_fraud()).alias("recall_before"),
        flagged_rate(is_legit()).alias("fpr_before"),
        flagged_rate(F.col("corrected") == 1).alias("recall_after"),
        flagged_rate(F.col("corrected") == 0).alias("fpr_after"),
    )


def score_drift(holdout_scores: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each run's validation and test scores. Needs no labels."""
    splits = (VALIDATION, TEST)
    counts = holdout_scores.groupBy("run_id", "fraud_score").agg(
        *[F.count_if(F.col("split_name") == name).alias(name) for name in splits]
    )
    running_sums = {f"{name}_so_far": cumulative_sum(name) for name in splits}
    totals = {f"n_{name}": group_sum(name) for name in splits}
    cumulative_counts = with_running_aggregates(
        counts, ["run_id"], ["fraud_score"], **running_sums, **totals
    )
    return (
        cumulative_counts.filter("n_validation > 0 AND n_test > 0")
        .groupBy("run_id", *totals)
        .agg(
            *[
                F.expr(f"sum(fraud_score * {name}) / n_{name} AS mean_{name}")
                for name in splits
            ],
            F.expr(
                "max(abs(validation_so_far / n_validation - test_so_far / n_test)) AS ks"
            ),
        )
    )


def serving_coverage(
    score_log: DataFrame, transactions: DataFrame, slow_seconds: float = SLOW_SECONDS
) -> DataFrame:
    """Reconcile the full scoring log with the transactions, reporting coverage, slow scores and mismatches per date.

    The tables are unioned and aggregated by transaction, which avoids a join and collapses duplicates before
    the shuffle. Each transaction is assigned its earliest date in either table. Coverage outside the log's
    date range is unknown, so it is reported as null rather than as an outage.
    """
    common_cols = ["tx_id", "tx_datetime", finite(F.col("tx_amount")).alias("amount")]
    valid_scored_at = F.when(
        fraud_score(F.col("probability")).isNotNull(), F.col("scored_at")
    )
    predictions = score_log.select(
        *common_cols, F.lit(True).alias("logged"), valid_scored_at.alias("scored_at")
    )
    stored_transactions = transactions.select(
        *common_cols, F.lit(False).alias("logged")
    )
    per_transaction = (
        predictions.unionByName(stored_transactions, allowMissingColumns=True)
        .groupBy("tx_id")
        .agg(
            F.min("tx_datetime").alias("tx_datetime"),
            F.min("scored_at").alias("scored_at"),
            F.bool_or("logged").alias("logged"),
            F.bool_or(~F.col("logged")).alias("stored"),
            (F.min("amount") != F.max("amount")).alias("amounts_differ"),
        )
    )
    is_slow = seconds_between(F.col("tx_datetime"), F.col("scored_at")) > slow_seconds
    count_conditions = {
        "n_transactions": F.col("stored"),
        "n_scored": F.expr("stored AND scored_at IS NOT NULL"),
        "n_slow": F.col("stored") & is_slow,
        "n_unusable": F.expr("stored AND logged AND scored_at IS NULL"),
        "n_amounts_differ": F.expr("stored AND logged AND amounts_differ"),
        "n_unknown": ~F.col("stored"),
    }
    by_date = per_transaction.dropna(subset="tx_datetime").groupBy(
        time_features("tx_datetime").alias("tx_date")
    )
    counts = by_date.agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    first_date, last_date = map(
        F.lit,
        score_log.agg(
            F.min(time_features("tx_datetime")), F.max(time_features("tx_datetime"))
        ).first(),
    )
    in_log_range = F.col("tx_date").between(first_date, last_date)
    return counts.withColumn(
        "coverage", F.when(in_log_range, F.try_divide("n_scored", "n_transactions"))
    )
