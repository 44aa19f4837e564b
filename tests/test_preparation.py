"""Tests for schema validation, ratio features, row validation, time splits, class weights and scaling."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, physical_plan, collect_rows
from txrisk.operators.ratios import invalid_rows, valid_rows, with_ratios
from txrisk.operators.scaling import Scaler
from txrisk.operators.splitting import TimeSplit
from txrisk.operators.weights import ClassWeights, with_class_weight
from txrisk.plans import preparation
from txrisk.schema import (
    FEATURES,
    INPUTS,
    RATIO_INPUTS,
    RATIOS,
    SchemaError,
    require_columns,
)
from txrisk.sources.tables import read_table, create_local_dataframe

LATEST_TIMESTAMP = datetime(2024, 3, 17, 2, 30)
WEEK = timedelta(days=7)
TICK = timedelta(microseconds=1)


def make_input_rows(spark, *overrides):
    """Build a DataFrame with one row per override dict; unspecified input columns default to 2.0."""
    rows = [[override.get(name, 2.0) for name in INPUTS] for override in overrides]
    return create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in INPUTS)
    )


def labels(spark, *values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "tx_fraud double"
    )


def test_schema_error_lists_all_missing_and_mistyped_columns(features):
    invalid_df = features.drop("tx_amount", "hour_cos").withColumn(
        "tx_datetime", F.lit("yesterday")
    )
    with pytest.raises(
        SchemaError, match="tx_amount, hour_cos.*tx_datetime"
    ) as exc_info:
        require_columns(invalid_df)
    assert (exc_info.value.missing, exc_info.value.wrong_type) == (
        ("tx_amount", "hour_cos"),
        ("tx_datetime",),
    )


def test_column_names_are_case_insensitive(features):
    uppercase_df = features.toDF(*[name.upper() for name in features.columns])
    require_columns(uppercase_df)
    assert valid_rows(uppercase_df).count() == valid_rows(features).count()


def test_schema_check_flags_only_legacy_table(spark, data_dir):
    results = collect_rows(preparation.input_schema_check(spark, data_dir))
    missing_columns = [name for name in INPUTS if name.endswith("_5m")]
    expected = [
        ("tx_features_legacy", name, "missing", name in RATIO_INPUTS)
        for name in missing_columns
    ]
    assert len(results) == 63
    assert sum(is_ratio_input for *_, is_ratio_input in results) == 3 * 8
    assert_same_rows(
        [row for row in results if row[2] != "ok"],
        [*expected, ("tx_features_legacy", "tx_datetime", "wrong_type", False)],
    )


def test_with_ratios_reports_all_missing_input_columns(features):
    with pytest.raises(SchemaError) as exc_info:
        with_ratios(features.drop("customer_tx_count_5m", "tx_amount", "hour_sin"))
    assert exc_info.value.missing == ("customer_tx_count_5m", "tx_amount")


def test_ratios_handle_null_nan_and_zero_divisor_without_raising(spark):
    pairs = [
        (6.0, 2.0),
        (6.0, 0.0),
        (6.0, -1.0),
        (None, 2.0),
        (math.nan, 2.0),
        (math.nan, -1.0),
    ]
    df = make_input_rows(
        spark,
        *[
            {"tx_amount": amount, "customer_avg_amount_today": mean}
            for amount, mean in pairs
        ],
    )
    ratios = [
        ratio
        for (ratio,) in collect_rows(
            with_ratios(df).select("ratio_amount_to_avg_today")
        )
    ]
    assert ratios == pytest.approx([2.0, 6.0, None, None, math.nan, None], nan_ok=True)


def test_ratios_of_integers_are_doubles(spark, data_dir):
    assert set(
        dict(
            with_ratios(read_table(spark, data_dir, "tx_features_dev"))
            .select(*RATIOS)
            .dtypes
        ).values()
    ) == {"double"}


def test_validation_accepts_infinity_and_rejects_null_nan_and_zero_divisor(spark):
    df = make_input_rows(
        spark,
        {},
        {"hour_sin": math.inf},
        {"hour_cos": math.nan},
        {"tx_amount": None},
        {"customer_tx_count_5m": -1.0},
    )
    assert valid_rows(df).count() == 2
    assert collect_rows(invalid_rows(df).select("n_bad", "bad_features")) == [
        (1, "hour_cos"),
        (2, "ratio_amount_to_avg_today,tx_amount"),
        (1, "ratio_terminals_per_tx_5m"),
    ]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_dir, tmp_path):
    preparation.invalid_row_quarantine(spark, odd_dir, str(tmp_path))
    source_df = read_table(spark, odd_dir, "tx_features")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        source_df.columns
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/valid").union(quarantined_df), source_df
    )


def test_boundary_row_belongs_to_later_split(spark):
    """The test split starts in a daylight saving time gap in the session time zone."""
    expected = {
        LATEST_TIMESTAMP: "test",
        LATEST_TIMESTAMP - WEEK: "test",
        LATEST_TIMESTAMP - WEEK - TICK: "validation",
        LATEST_TIMESTAMP - 2 * WEEK: "validation",
        LATEST_TIMESTAMP - 2 * WEEK - TICK: "train",
    }
    df = create_local_dataframe(
        spark,
        [(timestamp,) for timestamp in (*expected, None)],
        "tx_datetime timestamp_ntz",
    )
    split = TimeSplit.of(df)
    assert dict(collect_rows(split.with_name(df))) == expected
    assert [split_df.count() for split_df in split.slices(df)] == [1, 2, 2]


@pytest.mark.parametrize("time_type", ["date", "timestamp", "timestamp_ntz"])
def test_time_column_and_split_lengths_are_configurable(spark, time_type):
    dates_df = create_local_dataframe(
        spark, [(date(2024, 3, day),) for day in range(1, 13)], "booked date"
    )
    df = dates_df.select(F.col("booked").cast(time_type))
    split = TimeSplit.of(df, "booked", validation_days=4, test_days=2)
    assert [split_df.count() for split_df in split.slices(df)] == [5, 4, 3]


def test_time_split_raises_without_timestamped_rows(spark, empty_dir):
    with pytest.raises(ValueError, match="no row has a tx_datetime"):
        preparation.time_split_rows(spark, empty_dir)


def test_splits_are_written_with_all_columns(spark, odd_dir, tmp_path):
    preparation.time_split_rows(spark, odd_dir, f"{tmp_path}/slices")
    source_df = read_table(spark, odd_dir, "tx_features")
    for name, expected_df in zip(
        ("train", "validation", "test"),
        TimeSplit.of(source_df).slices(source_df),
        strict=True,
    ):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/slices/split_name={name}"), expected_df
        )


def test_split_scan_prunes_columns_and_pushes_down_filter(features):
    plan = physical_plan(
        with_ratios(features).filter(TimeSplit.of(features).is_train()).select("tx_id")
    )
    assert "ReadSchema: struct<tx_id:bigint,tx_datetime:timestamp_ntz>" in plan
    assert "LessThan(tx_datetime" in plan


def test_class_weights_are_balanced(spark):
    weighted_df = with_class_weight(labels(spark, 1.0, 0.0, 0.0, None, 2.0))
    assert collect_rows(weighted_df) == [
        (1.0, 2.5),
        (0.0, 0.625),
        (0.0, 0.625),
        (None, 0.625),
        (2.0, 0.625),
    ]


def test_fraud_label_is_configurable(spark):
    weighted_df = with_class_weight(labels(spark, 7.0, 1.0, 1.0), fraud_label=7)
    assert collect_rows(weighted_df) == [(7.0, 1.5), (1.0, 0.75), (1.0, 0.75)]


@pytest.mark.parametrize(("label", "absent"), [(0.0, "fraud"), (1.0, "legit")])
def test_class_weights_error_reports_missing_class(spark, label, absent):
    with pytest.raises(ValueError, match=f"no {absent} transaction"):
        ClassWeights.of(labels(spark, label, label))


def test_scaler_matches_mllib_standard_scaler(spark, odd_dir):
    df = read_table(spark, odd_dir, "tx_features")
    assembler = VectorAssembler(
        inputCols=list(FEATURES), outputCol="raw", handleInvalid="skip"
    )
    assembled_df = assembler.transform(with_ratios(df))
    mllib_scaler = StandardScaler(inputCol="raw", withMean=True).fit(assembled_df)
    scaler = Scaler.fit(valid_rows(df))
    assert scaler.n_rows == assembled_df.count()
    assert [scaler.means[name] for name in FEATURES] == pytest.approx(
        mllib_scaler.mean.toArray()
    )
    assert [scaler.deviations[name] for name in FEATURES] == pytest.approx(
        mllib_scaler.std.toArray()
    )
    assert scaler.is_constant("customer_terminal_diversity_1h")


def test_scaler_fitted_on_single_row_outputs_zeros(spark):
    scaler = Scaler.fit(make_input_rows(spark, {}))
    assert (
        make_input_rows(spark, {"tx_amount": 9.0}).select(scaler.values()).first()[0]
        == [0.0] * 23
    )


def test_scaled_rows_are_written_as_vectors(spark, odd_dir, tmp_path):
    result_df = preparation.scaled_feature_vectors(
        spark, odd_dir, f"{tmp_path}/vectors"
    )
    written_df = spark.read.parquet(f"{tmp_path}/vectors")
    assert written_df.schema["features"].dataType == VectorUDT()
    assert_same_rows(
        [
            (row.tx_id, row.split_name, *row.features.toArray().tolist())
            for row in written_df.collect()
        ],
        result_df,
    )


def test_date_range_sample_preserves_schema_and_rows(spark, odd_dir, tmp_path):
    preparation.extract_date_range_sample(
        spark, odd_dir, f"{tmp_path}/cut", date(2024, 11, 16), date(2024, 11, 19)
    )
    source_df = read_table(spark, odd_dir, "tx_features")
    written_df = spark.read.parquet(f"{tmp_path}/cut")
    assert written_df.schema == source_df.schema
    assert_same_rows(
        written_df,
        source_df.filter("date(tx_datetime) BETWEEN '2024-11-16' AND '2024-11-19'"),
    )


def test_customer_sample_contains_complete_histories(
    spark, data_dir, features, tmp_path
):
    coverage = collect_rows(
        preparation.extract_customer_sample(spark, data_dir, f"{tmp_path}/sample")
    )
    query = "SELECT customer_id, count(*), count(*) FILTER (tx_fraud = 1) FROM tx_features WHERE customer_id NOT NULL"
    assert_same_rows(
        [row[:3] for row in coverage],
        connect_duckdb(data_dir).sql(f"{query} GROUP BY 1").fetchall(),
    )
    assert all(n_written in (0, n_rows) for _, n_rows, _, n_written in coverage)
    sampled_ids = [customer_id for customer_id, *_, n_written in coverage if n_written]
    assert abs(len(sampled_ids) - 0.1 * len(coverage)) <= 1 + 1.2 * math.sqrt(
        len(coverage)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sample"),
        features.filter(F.col("customer_id").isin(sampled_ids)),
    )
    assert_same_rows(preparation.extract_customer_sample(spark, data_dir), coverage)
