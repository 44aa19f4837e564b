"""Tests for model input profiling: shuffle size and handling of edge-case values."""

import math

from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    synthetic_training_rows,
    measure_single_shuffle_bytes,
    collect_rows,
)
from txrisk.operators.feature_values import feature_values
from txrisk.operators.profiling import profile_inputs
from txrisk.schema import INPUTS
from txrisk.sources.tables import create_local_dataframe


def profile_slices(spark, values_by_split):
    """Fill every input column with the given values for each split and return the profile of `tx_amount`."""
    pairs = [
        (name, value) for name, values in values_by_split.items() for value in values
    ]
    df = create_local_dataframe(
        spark, pairs, "split_name string, x double"
    ).withColumns(dict.fromkeys(INPUTS, F.col("x")))
    return profile_inputs(df).filter("feature = 'tx_amount'").drop("feature")


def test_distinct_values_are_shuffled_without_other_aggregates(spark):
    df = synthetic_training_rows(spark, 5000).withColumn("split_name", F.lit("train"))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(profile_inputs(df))
    )
    assert (
        0
        < shuffle_bytes
        < 1.5 * measure_single_shuffle_bytes(feature_values(df, INPUTS, "split_name"))
    )


def test_profile_handles_missing_duplicate_and_constant_values(spark):
    values_by_split = {
        "mixed": [1.0, 1.0, 4.0, None, None, math.nan, math.inf],
        "unusable": [None, math.nan, -math.inf],
        "constant": [0.1, 0.1, 0.1],
        "zeros": [0.0, -0.0],
        None: [7.0],
    }
    assert_same_rows(
        profile_slices(spark, values_by_split),
        [
            ("mixed", 2, 2, 3, 2, 1.0, 4.0, 2.0, math.sqrt(3)),
            ("unusable", 1, 2, 0, 0, None, None, None, None),
            ("constant", 0, 0, 3, 1, 0.1, 0.1, 0.1, 0.0),
            ("zeros", 0, 0, 2, 1, 0.0, 0.0, 0.0, 0.0),
            (None, 0, 0, 1, 1, 7.0, 7.0, 7.0, None),
        ],
    )


def test_empty_input_returns_empty_profile(spark):
    assert collect_rows(profile_slices(spark, {})) == []
