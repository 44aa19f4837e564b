"""Data preparation steps from feature export to model fitting, each exposed as a separate plan."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import extracts
from txrisk.operators.ratios import invalid_rows, valid_rows, with_ratios
from txrisk.operators.scaling import Scaler, feature_statistics
from txrisk.operators.splitting import (
    TEST_DAYS,
    VALIDATION_DAYS,
    TimeSplit,
    daily_split_plan,
    overlap_with_train,
    summarize_slices,
    train_slice,
)
from txrisk.operators.weights import WEIGHT_COLUMN, with_class_weight
from txrisk.schema import (
    FEATURES,
    RATIO_INPUTS,
    RATIOS,
    TIME_COLUMN,
    get_column_statuses,
)
from txrisk.session import run_concurrently
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import (
    FEATURE_EXPORTS,
    read_table,
    create_local_dataframe,
    write_parquet,
)


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the required training columns in each feature export, reporting all schema problems at once."""
    column_statuses = [
        (table, column, status, column in RATIO_INPUTS)
        for table in FEATURE_EXPORTS
        for column, status in get_column_statuses(
            read_table(spark, data_dir, table).schema
        ).items()
    ]
    schema = "table_name string, column_name string, verdict string, needed_for_ratios boolean"
    return create_local_dataframe(spark, column_statuses, schema)


def relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four ratio features comparing each transaction with the customer's recent activity."""
    return with_ratios(read_table(spark, data_dir, "tx_features")).select(
        "tx_id", *RATIOS
    )


def invalid_row_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid rows separately and return the invalid rows, which a model would silently skip."""
    features_df = read_table(spark, data_dir, "tx_features")
    output_path = resolve_output_dir(spark, output_dir, "quarantine")
    outputs = {
        "valid": valid_rows(features_df),
        "quarantine": invalid_rows(features_df),
    }
    write_tasks = [
        partial(write_parquet, df, f"{output_path}/{name}")
        for name, df in outputs.items()
    ]
    _, quarantined_df = run_concurrently(spark, write_tasks)
    return quarantined_df.select(
        "tx_id", "tx_datetime", "tx_fraud", "n_bad", "bad_features"
    )


def time_split_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_column: str = TIME_COLUMN,
    validation_days: int = VALIDATION_DAYS,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Write timestamped rows partitioned by split (train, validation, test) and return each row's assignment."""
    features_df = read_table(spark, data_dir, "tx_features")
    split = TimeSplit.of(
        features_df, time_column, validation_days, test_days
    ).require_rows()
    splits_df = write_parquet(
        split.with_name(features_df),
        resolve_output_dir(spark, output_dir, "slices"),
        ["split_name"],
    )
    return splits_df.select("tx_id", time_column, "tx_fraud", "split_name")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's time range, size, class balance and skipped rows as a cheap check before training."""
    features_df = read_table(spark, data_dir, "tx_features")
    return summarize_slices(features_df, TimeSplit.of(features_df))


def held_out_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the validation and test splits overlap with train by transaction, customer and terminal."""
    features_df = read_table(spark, data_dir, "tx_features")
    return overlap_with_train(features_df, TimeSplit.of(features_df))


def rolling_split_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the splits and class weights a daily training run would have used on each historical date."""
    return daily_split_plan(read_table(spark, data_dir, "tx_features"))


def class_weighted_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with class weights that balance fraudulent and legitimate transactions."""
    train_df = train_slice(read_table(spark, data_dir, "tx_features"))
    return with_class_weight(train_df).select("tx_id", "tx_fraud", WEIGHT_COLUMN)


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model feature over the valid training rows."""
    return feature_statistics(
        valid_rows(train_slice(read_table(spark, data_dir, "tx_features")))
    )


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all three splits as vectors standardised with training statistics and return one column per feature."""
    features_df = read_table(spark, data_dir, "tx_features")
    split = TimeSplit.of(features_df)
    valid_df = valid_rows(features_df)
    vector_col = array_to_vector(
        Scaler.fit(valid_df.filter(split.is_train())).values()
    ).alias("features")
    vectors_df = split.with_name(valid_df).select(
        "tx_id", "split_name", "tx_fraud", vector_col
    )
    written_df = write_parquet(
        vectors_df, resolve_output_dir(spark, output_dir, "vectors")
    )
    feature_exprs = [
        f"features[{index}] AS {name}" for index, name in enumerate(FEATURES)
    ]
    arrays_df = written_df.withColumn("features", vector_to_array(F.col("features")))
    return arrays_df.selectExpr("tx_id", "split_name", *feature_exprs)


def extract_date_range_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2024, 11, 20),
    last_date: date = date(2024, 11, 24),
) -> DataFrame:
    """Write the rows in a date range as a sample dataset for trial runs and return its daily totals."""
    sample_df = extracts.date_range(
        read_table(spark, data_dir, "tx_features"), first_date, last_date
    )
    return extracts.daily_totals(
        write_parquet(sample_df, resolve_output_dir(spark, output_dir, "date-range"))
    )


def extract_customer_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write sampled customers' full history as a development dataset and report sample coverage for all customers."""
    features_df = read_table(spark, data_dir, "tx_features")
    sample_df = write_parquet(
        extracts.sample_customers(features_df, share, seed),
        resolve_output_dir(spark, output_dir, "customers"),
    )
    return extracts.sample_coverage(features_df, sample_df)
