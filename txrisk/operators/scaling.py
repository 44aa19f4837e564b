"""Feature standardisation using statistics fitted on the training split."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import feature_sql
from txrisk.operators.feature_values import (
    feature_values,
    reindex_by_feature,
    name_array,
)
from txrisk.schema import FEATURES


def feature_statistics(valid_df: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of every feature over valid rows in one pass.

    A constant feature's standard deviation is set to exactly 0, as merging partial sums can add floating-point error.
    """
    stats_df = (
        feature_values(valid_df, FEATURES)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.when(F.min("value") == F.max("value"), 0.0)
            .otherwise(F.stddev_samp("value"))
            .alias("std_value"),
        )
    )
    feature_index = (
        (F.array_position(name_array(FEATURES), F.col("feature")) - 1)
        .cast("int")
        .alias("feature_index")
    )
    reindexed_df = reindex_by_feature(stats_df, FEATURES).fillna(0, "n_rows")
    return reindexed_df.select(
        "feature", feature_index, "n_rows", "mean_value", "std_value"
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, applied with native column expressions."""

    n_rows: int
    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, valid_df: DataFrame) -> Scaler:
        stats = feature_statistics(valid_df).collect()
        means = {row.feature: row.mean_value for row in stats}
        return cls(
            stats[0].n_rows, means, {row.feature: row.std_value for row in stats}
        )

    def is_constant(self, feature: str) -> bool:
        return not self.deviations[feature]

    def values(self) -> Column:
        """Return a valid row's standardised features as an array in vector order. Constant features map to 0."""
        return F.expr(
            f"array({', '.join(self._standardised(name) for name in FEATURES)})"
        )

    def columns(self) -> list[Column]:
        """Return one standardised column per feature."""
        return [F.expr(f"{self._standardised(name)} AS {name}") for name in FEATURES]

    def _standardised(self, name: str) -> str:
        if self.is_constant(name):
            return "0.0D"
        return f"({feature_sql(name)} - double('{self.means[name]!r}')) / double('{self.deviations[name]!r}')"
