"""Subsets and samples of the feature table for development and trial runs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, timestamp_ntz_literal
from txrisk.functions.features import is_fraud
from txrisk.functions.numbers import sum_money
from txrisk.schema import DATE_COLUMN, TIME_COLUMN

_HASH_BUCKETS = 1_000_000


def filter_through_date(df: DataFrame, end_date: date) -> DataFrame:
    """Return rows dated on or before `end_date`."""
    if DATE_COLUMN in df.columns:
        df = df.filter(F.col(DATE_COLUMN) <= F.lit(end_date))
    return df.filter(
        F.col(TIME_COLUMN)
        < timestamp_ntz_literal(
            datetime.combine(end_date + timedelta(days=1), time.min)
        )
    )


def date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return rows dated between `start_date` and `end_date`, inclusive."""
    return filter_through_date(df, end_date).filter(
        F.col(TIME_COLUMN)
        >= timestamp_ntz_literal(datetime.combine(start_date, time.min))
    )


def sample_customers(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for about `fraction` of customers. Hashing the customer ID makes the sample deterministic."""
    bucket = F.pmod(
        F.xxhash64(F.col("customer_id").cast("bigint"), F.lit(seed)),
        F.lit(_HASH_BUCKETS),
    )
    return df.filter(
        F.col("customer_id").isNotNull() & (bucket < fraction * _HASH_BUCKETS)
    )


def daily_totals(df: DataFrame) -> DataFrame:
    """Compute row, transaction, customer and fraud counts and the total amount per date."""
    return df.groupBy(time_features(TIME_COLUMN).alias("tx_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("tx_id").alias("n_transactions"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(is_fraud()).alias("n_fraud"),
        sum_money(F.col("tx_amount")).alias("amount"),
    )


def sample_coverage(source_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Count source rows, source fraud rows and sampled rows per customer."""
    tagged_df = source_df.select(
        "customer_id", is_fraud().alias("fraud"), F.lit(False).alias("written")
    )
    combined_df = tagged_df.union(
        sample_df.select("customer_id", F.lit(False), F.lit(True))
    ).dropna(subset="customer_id")
    return combined_df.groupBy("customer_id").agg(
        F.count_if(~F.col("written")).alias("n_rows"),
        F.count_if("fraud").alias("n_fraud"),
        F.count_if("written").alias("n_written"),
    )
