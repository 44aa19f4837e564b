"""Ratio features and row-level validation of model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import bad_features, feature_sql, is_valid
from txrisk.schema import INPUTS, RATIO_INPUTS, RATIOS, require_columns


def with_ratios(df: DataFrame) -> DataFrame:
    """Add the four ratio features that compare a transaction with the customer's recent activity."""
    require_columns(df, RATIO_INPUTS)
    return df.withColumns({name: F.expr(feature_sql(name)) for name in RATIOS})


def valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows used for training and scoring: those with no null or NaN features."""
    require_columns(df, INPUTS)
    return df.filter(is_valid())


def invalid_rows(df: DataFrame) -> DataFrame:
    """Return the rows excluded from training and scoring, with the count and names of their invalid features."""
    require_columns(df, INPUTS)
    invalid_df = df.filter(~is_valid()).withColumn("_bad", bad_features())
    return invalid_df.withColumns(
        {"n_bad": F.size("_bad"), "bad_features": F.array_join("_bad", ",")}
    ).drop("_bad")
