"""Data quality checks for delivered features and the raw feed, beyond null and type validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import DAY, SECOND, time_features, micros_since_origin
from txrisk.functions.features import is_fraud
from txrisk.operators.activity import with_activity_features
from txrisk.operators.running import (
    preceding_max,
    cumulative_max,
    with_running_aggregates,
)
from txrisk.operators.transactions import clean_transactions

# Rule name -> (input columns, SQL condition). A rule is checked only where all its inputs are finite.
FEATURE_RULES = {
    "count_5m_positive": (("customer_tx_count_5m",), "{0} >= 1"),
    "count_today_positive": (("customer_tx_count_today",), "{0} >= 1"),
    "counts_nested": (("customer_tx_count_5m", "customer_tx_count_1h"), "{0} <= {1}"),
    "terminals_nested": (
        (
            "customer_unique_terminals_5m",
            "customer_unique_terminals_1h",
            "customer_unique_terminals_24h",
        ),
        "{1} BETWEEN {0} AND {2}",
    ),
    "diversity_in_range": (
        ("customer_terminal_diversity_5m", "customer_terminal_diversity_1h"),
        "{0} BETWEEN 0 AND 1 AND {1} BETWEEN 0 AND 1",
    ),
    "day_matches_seconds": (
        ("tx_time_days", "tx_time_seconds"),
        "{0} = floor({1} / 86400)",
    ),
    "hour_on_circle": (
        ("hour_sin", "hour_cos"),
        "abs({0} * {0} + {1} * {1} - 1) <= 0.0001D",
    ),
}

RECOUNTED_FEATURES = (
    "customer_tx_count_5m",
    "customer_tx_count_1h",
    "customer_unique_terminals_5m",
    "customer_unique_terminals_1h",
    "customer_unique_terminals_24h",
)

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
_SKETCH_PRECISION = 14
_WEEK_DAYS = 7


def count_rule_violations(df: DataFrame) -> DataFrame:
    """Count checked rows, violating rows and distinct violating transactions per rule.

    Rows without violations share one grouping key, so only violating transaction IDs are shuffled.
    """
    violation_flags = df.selectExpr(
        "tx_id",
        *[f"{_violation_sql(*rule)} AS {name}" for name, rule in FEATURE_RULES.items()],
    )
    violating_tx_id = F.when(F.expr(" OR ".join(FEATURE_RULES)), F.col("tx_id"))
    count_exprs = [
        count_expr
        for name in FEATURE_RULES
        for count_expr in (
            F.count(name).alias(f"{name}_checked"),
            F.count_if(name).alias(f"{name}_broken"),
        )
    ]
    rule_structs = ", ".join(
        f"struct('{name}' AS rule_name, zeroifnull(sum({name}_checked)) AS n_checked,"
        f" zeroifnull(sum({name}_broken)) AS n_broken, count_if({name}_broken > 0) AS n_transactions)"
        for name in FEATURE_RULES
    )
    totals = (
        violation_flags.groupBy(violating_tx_id)
        .agg(*count_exprs)
        .agg(F.expr(f"array({rule_structs})").alias("rules"))
    )
    return totals.select(F.inline("rules"))


def reconcile_window_counts(df: DataFrame) -> DataFrame:
    """Recompute window counts from the export's transactions and count mismatches with the stored values."""
    join_keys = ["customer_id", "tx_datetime"]
    valid_df = df.dropna(subset=join_keys)
    recomputed = with_activity_features(
        valid_df.select("tx_id", "terminal_id", *join_keys), RECOUNTED_FEATURES
    ).groupBy(*join_keys)
    expected_df = recomputed.agg(
        *[F.max(name).alias(f"expected_{name}") for name in RECOUNTED_FEATURES]
    )
    # Pre-aggregate identical rows so that hot keys contribute few rows to the join.
    comparison_df = (
        valid_df.groupBy(*join_keys, *RECOUNTED_FEATURES)
        .agg(F.count("*").alias("n"))
        .join(expected_df, join_keys)
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, zeroifnull(sum(n) FILTER (WHERE {name} IS NOT NULL)) AS n_compared,"
        f" zeroifnull(sum(n) FILTER (WHERE {name} < expected_{name})) AS n_stored_lower,"
        f" zeroifnull(sum(n) FILTER (WHERE {name} > expected_{name})) AS n_stored_higher,"
        f" max(abs({name} - expected_{name})) AS largest_gap)"
        for name in RECOUNTED_FEATURES
    )
    return comparison_df.agg(
        F.expr(f"array({feature_structs})").alias("features")
    ).select(F.inline("features"))


def daily_coverage(df: DataFrame) -> DataFrame:
    """Estimate distinct customers and terminals per date and trailing week. A drop indicates a partial export.

    Weekly counts merge seven daily HLL sketches, so the input is scanned once and only sketches are shuffled.
    """
    id_cols = {"customers": "customer_id", "terminals": "terminal_id"}
    sketches = [
        F.hll_sketch_agg(column, _SKETCH_PRECISION).alias(name)
        for name, column in id_cols.items()
    ]
    daily_df = (
        df.dropna(subset="tx_datetime")
        .groupBy(time_features("tx_datetime").alias("date"))
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    exploded_df = daily_df.withColumn("age", F.explode(F.lit(list(range(_WEEK_DAYS)))))
    is_same_day = F.col("age") == 0
    coverage = exploded_df.groupBy(F.date_add("date", "age").alias("tx_date")).agg(
        F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
        *[
            F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(f"{name}_day")
            for name in id_cols
        ],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_week")
            for name in id_cols
        ],
    )
    return coverage.dropna(subset="n_rows")


def count_incomplete_on_arrival(feed: DataFrame) -> DataFrame:
    """Count, per date, the transactions whose features depend on late-arriving data.

    Features depend on the customer's transactions in the last 24 hours, including timestamp ties, and on the
    previous transaction regardless of age. Scoring before they all arrive causes training-serving skew.
    The wait is the time from a transaction's arrival until its last dependency arrives.

    A forward pass covers the current day up to the event time. A backward pass covers the rest of the
    24-hour lookback, using copies of the previous day's transactions shifted forward by one day.
    """
    event_time = F.col("at")
    arrival_time = F.col("received")
    is_shifted = F.col("is_echo")
    time_cols = {
        "at": micros_since_origin(F.col("tx_datetime")),
        "received": micros_since_origin(F.col("received_at")),
    }
    arrivals = (
        clean_transactions(feed)
        .withColumns(time_cols)
        .withColumn("tx_date", time_features("tx_datetime"))
    )
    forward_df = with_running_aggregates(
        arrivals.select("customer_id", "tx_id", "tx_date", "tx_fraud", *time_cols),
        ["customer_id"],
        ["at", "tx_id"],
        today=cumulative_max(F.struct("tx_date", "received")),
        # Break ties on the previous event time by earliest arrival, which is enough to compute the correct gap.
        previous=preceding_max(
            F.struct(event_time, (-arrival_time).alias("promptness"))
        ),
    )
    shifted_df = arrivals.select(
        "customer_id",
        F.date_add("tx_date", 1).alias("tx_date"),
        (event_time + DAY).alias("at"),
        arrival_time,
    )
    backward_df = with_running_aggregates(
        forward_df.unionByName(shifted_df, allowMissingColumns=True).withColumn(
            "is_echo", F.col("today").isNull()
        ),
        ["customer_id", "tx_date"],
        [event_time.desc(), is_shifted, F.desc("tx_id")],
        yesterday=cumulative_max(F.when(is_shifted, arrival_time)),
        same_moment=cumulative_max(
            F.when(~is_shifted, F.struct((-event_time).alias("age"), arrival_time))
        ),
    )
    completed_at = F.greatest(
        "today.received",
        "yesterday",
        "same_moment.received",
        -F.col("previous.promptness"),
    )
    wait_seconds = (completed_at - arrival_time) / SECOND
    by_date = backward_df.filter(~is_shifted).groupBy("tx_date")
    return by_date.agg(
        F.count("*").alias("n_transactions"),
        F.count_if(wait_seconds > 0).alias("n_incomplete"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.count_if(is_fraud() & (wait_seconds > 0)).alias("n_fraud_incomplete"),
        F.max(wait_seconds).alias("longest_wait_seconds"),
    )


def _violation_sql(columns: tuple[str, ...], condition: str) -> str:
    all_finite = " AND ".join(
        f"abs(double({name})) < double('Infinity')" for name in columns
    )
    return f"CASE WHEN {all_finite} THEN NOT ({condition.format(*columns)}) END"
