"""Unpivot a feature table to long format so that one small aggregation covers every feature.

Repeating each statistic for 23 columns generates code too large for the JVM to compile efficiently. Until
the result is small, `feature` holds an index into the name list, which is cheaper to group by than a string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import feature_array
from txrisk.sources.tables import create_local_dataframe


def feature_values(
    df: DataFrame, feature_names: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and feature, with `feature`, `value` and the `passthrough_cols`."""
    return df.select(
        *passthrough_cols,
        F.posexplode(feature_array(feature_names)).alias("feature", "value"),
    )


def reindex_by_feature(stats_df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Replace indices with names in a per-feature result, adding a row of nulls for each missing feature.

    Apply this after aggregating, so the scan, unpivot and aggregation stay in one whole-stage codegen loop.
    """
    all_features = create_local_dataframe(
        stats_df.sparkSession,
        [(index,) for index in range(len(feature_names))],
        "feature int",
    )
    return with_feature_name(
        all_features.join(F.broadcast(stats_df), "feature", "left"), feature_names
    )


def with_feature_name(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", F.get(name_array(feature_names), F.col("feature")))


def name_array(names: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(map(repr, names))})")
