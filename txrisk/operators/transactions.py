"""Transform the raw card feed into the feature table used for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import floor_to_period, days_interval, timestamp_ntz_literal
from txrisk.functions.numbers import is_finite
from txrisk.operators.activity import with_activity_features
from txrisk.operators.joins import Lookup
from txrisk.schema import FEATURE_TABLE_TYPES, INPUTS, TRANSACTION_TYPES
from txrisk.sources.scratch import materialize

# The columns that `with_features` derives.
DERIVED_COLUMNS = tuple(name for name in INPUTS if name != "tx_amount")

# The columns that the feature table copies from the feed.
FEED_COLUMNS = (*TRANSACTION_TYPES, "tx_amount")

# Composite key that identifies a transaction in an export, where IDs may not be unique.
TRANSACTION_IDENTITY = (
    "tx_id",
    "customer_id",
    "terminal_id",
    "tx_datetime",
    "tx_amount",
)


def rejection_reason() -> Column:
    """Return the reason a transaction is invalid for feature computation, or null if it is valid."""
    return (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("tx_datetime").isNull(), "no_time")
        .when(~is_finite(F.col("tx_amount")), "bad_amount")
    )


def is_usable() -> Column:
    """Check that `rejection_reason` is null, in a form that supports Parquet predicate pushdown."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("tx_datetime").isNotNull()
        & is_finite(F.col("tx_amount"))
    )


def count_deliveries(feed_df: DataFrame) -> DataFrame:
    """Return one row per tx_id with its delivery count. The feed redelivers rows unchanged."""
    first_values = [
        F.first(name).alias(name) for name in feed_df.columns if name != "tx_id"
    ]
    return feed_df.groupBy("tx_id").agg(
        *first_values, F.count("*").alias("n_deliveries")
    )


def clean_transactions(feed_df: DataFrame) -> DataFrame:
    """Filter the feed to valid transactions and deduplicate by tx_id."""
    return feed_df.filter(is_usable()).dropDuplicates(["tx_id"])


def terminal_diversity(window: str) -> Column:
    """Return the ratio of distinct terminals to transactions in the `5m` or `1h` window."""
    return F.col(f"customer_unique_terminals_{window}") / F.col(
        f"customer_tx_count_{window}"
    )


def with_features(transactions: DataFrame) -> DataFrame:
    """Derive every model input for valid transactions in the format `with_activity_features` expects.

    Columns outside the feature table schema are appended at the end.
    """
    activity_df = with_activity_features(transactions.drop(*DERIVED_COLUMNS))
    seconds_since_previous = F.col("seconds_since_previous")
    derived_cols = {
        **floor_to_period(F.col("tx_datetime")),
        "customer_avg_amount_today": F.col("customer_amount_sum_today")
        / F.col("customer_tx_count_today"),
        "customer_terminal_diversity_5m": terminal_diversity("5m"),
        "customer_terminal_diversity_1h": terminal_diversity("1h"),
        "customer_has_prev_tx": seconds_since_previous.isNotNull().cast("int"),
        "customer_seconds_since_prev_tx": F.coalesce(
            seconds_since_previous, F.lit(0.0)
        ),
    }
    extra_cols = [
        name for name in transactions.columns if name not in FEATURE_TABLE_TYPES
    ]
    return activity_df.withColumns(derived_cols).select(
        *FEATURE_TABLE_TYPES, *extra_cols
    )


def derive_features_with_history(history: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Derive model inputs for a feed's valid transactions, using an earlier export to fill their lookback windows.

    If a tx_id appears in both, the feed's row takes precedence, even if invalid. History more than a day older
    than every new transaction is outside all windows and is only needed to find the previous transaction, so it
    is aggregated to one row per customer on read.
    """
    new_df = feed_df.filter(is_usable())
    (lookback_start,) = new_df.agg(F.min("tx_datetime") - days_interval(1)).first()
    feed_ids = Lookup(feed_df.select("tx_id").distinct(), ["tx_id"])
    valid_history_df = history.select(*TRANSACTION_IDENTITY).filter(is_usable())
    in_lookback = F.col("tx_datetime") >= timestamp_ntz_literal(lookback_start)
    last_seen_df = (
        feed_ids.join(valid_history_df.filter(~in_lookback), "left_anti")
        .groupBy("customer_id")
        .agg(F.max("tx_datetime").alias("tx_datetime"), F.lit(0.0).alias("tx_amount"))
    )
    context_df = feed_ids.join(
        valid_history_df.filter(in_lookback), "left_anti"
    ).unionByName(last_seen_df, allowMissingColumns=True)
    combined_df = new_df.withColumn("_is_new", F.lit(True)).unionByName(
        materialize(context_df), allowMissingColumns=True
    )
    return with_features(combined_df).filter("_is_new").drop("_is_new")
