"""Feature profiling: summary statistics, drift, correlation and predictive power."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import is_fraud, is_labelled, is_legit
from txrisk.functions.numbers import double_array_literal, finite, is_finite
from txrisk.operators.feature_values import (
    feature_values,
    reindex_by_feature,
    name_array,
    with_feature_name,
)
from txrisk.operators.running import group_sum, cumulative_sum, with_running_aggregates
from txrisk.operators.scaling import Scaler
from txrisk.operators.splitting import TEST, TRAIN, VALIDATION
from txrisk.schema import FEATURES, INPUTS, LABEL_COLUMN

DRIFT_BINS = 10
SMALLEST_BIN_SHARE = 0.0001
FOREST_BINS = 32
QUANTILE_ACCURACY = 10_000


def profile_inputs(split_df: DataFrame) -> DataFrame:
    """Compute missing-value counts, exact distinct counts and summary statistics per `split_name` and input column.

    Distinct values are computed in a separate pass. In a single aggregation, Spark would keep and shuffle
    the partial aggregation state of all the other statistics for every distinct value.
    """
    keys = ["split_name", "feature"]
    values = feature_values(split_df, INPUTS, "split_name").withColumn(
        "finite", finite(F.col("value"))
    )
    is_constant = (F.count("finite") > 1) & (F.min("finite") == F.max("finite"))
    stats = values.groupBy(*keys).agg(
        F.count_if(F.col("value").isNull()).alias("n_null"),
        (F.count("value") - F.count("finite")).alias("n_not_finite"),
        F.count("finite").alias("n_finite"),
        F.min("finite").alias("min_value"),
        F.max("finite").alias("max_value"),
        F.avg("finite").alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.stddev_samp("finite")).alias("std_value"),
    )
    # Each group has one row of statistics, plus one row per distinct value.
    combined = stats.unionByName(
        values.select(*keys, "finite").distinct(), allowMissingColumns=True
    )
    profile = combined.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in ("n_null", "n_not_finite", "n_finite")],
        F.count("finite").alias("n_distinct"),
        *[
            F.max(name).alias(name)
            for name in ("min_value", "max_value", "mean_value", "std_value")
        ],
    )
    return with_feature_name(profile, INPUTS)


def population_stability(split_df: DataFrame) -> DataFrame:
    """Compute each input's population stability index (PSI) for validation and test, using exact training deciles.

    A value is above the k-th decile exactly when at least k tenths of the training values are smaller, so a
    single cumulative count assigns the bins without joining the decile boundaries back.
    """
    splits = (TRAIN, VALIDATION, TEST)
    counts = (
        feature_values(split_df, INPUTS, "split_name")
        .filter(is_finite(F.col("value")))
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("split_name") == name).alias(name) for name in splits])
    )
    totals = {f"n_{name}": group_sum(name) for name in splits}
    ranked = with_running_aggregates(
        counts, ["feature"], ["value"], train_so_far=cumulative_sum(TRAIN), **totals
    )
    decile = F.expr(
        f"least({DRIFT_BINS} * (train_so_far - train) div greatest(n_train, 1), {DRIFT_BINS - 1})"
    )
    bin_counts = ranked.groupBy("feature", decile, *totals).agg(
        *[F.sum(name).alias(name) for name in splits]
    )

    def compute_bin_fraction(name: str) -> Column:
        return F.when(
            F.col(f"n_{name}") > 0,
            F.greatest(F.try_divide(name, f"n_{name}"), F.lit(SMALLEST_BIN_SHARE)),
        )

    def compute_psi(name: str) -> Column:
        expected = compute_bin_fraction(TRAIN)
        actual = compute_bin_fraction(name)
        return F.sum((actual - expected) * F.ln(actual / expected)).alias(f"psi_{name}")

    holdout_splits = (VALIDATION, TEST)
    psi_df = bin_counts.groupBy("feature").agg(
        *[F.sum(name).alias(f"n_{name}") for name in splits],
        *map(compute_psi, holdout_splits),
    )
    split_structs = [
        F.expr(
            f"struct('{name}' AS split_name, n_{name} AS n_slice, psi_{name} AS psi)"
        )
        for name in holdout_splits
    ]
    unpivoted = (
        reindex_by_feature(psi_df, INPUTS)
        .fillna(0, list(totals))
        .select("*", F.inline(F.array(*split_structs)))
    )
    return unpivoted.select("split_name", "feature", "n_train", "n_slice", "psi")


def univariate_roc_auc(valid_df: DataFrame) -> DataFrame:
    """Compute each feature's class means and exact univariate ROC AUC, using ranks to avoid pairwise comparisons."""
    counts = (
        feature_values(valid_df.filter(is_labelled()), FEATURES, LABEL_COLUMN)
        .groupBy("feature", "value")
        .agg(
            F.count_if(is_fraud()).alias("fraud"), F.count_if(is_legit()).alias("legit")
        )
    )
    ranked = with_running_aggregates(
        counts, ["feature"], ["value"], legit_so_far=cumulative_sum("legit")
    )
    mann_whitney_u = F.sum(
        F.col("fraud") * (F.col("legit_so_far") - F.col("legit") / 2)
    )

    def compute_class_mean(name: str) -> Column:
        return F.try_divide(
            F.sum(F.when(F.col(name) > 0, F.col(name) * F.col("value"))), F.sum(name)
        )

    feature_stats = ranked.groupBy("feature").agg(
        F.sum("fraud").alias("n_fraud"),
        F.sum("legit").alias("n_legit"),
        compute_class_mean("fraud").alias("mean_fraud"),
        compute_class_mean("legit").alias("mean_legit"),
        F.try_divide(
            mann_whitney_u, F.sum("fraud").cast("double") * F.sum("legit")
        ).alias("roc_auc"),
    )
    return reindex_by_feature(feature_stats, FEATURES).fillna(0, ["n_fraud", "n_legit"])


def quantile_cuts(valid_df: DataFrame, n_bins: int = FOREST_BINS) -> DataFrame:
    """Compute each feature's approximate equal-frequency cut points using mergeable quantile sketches."""
    quantiles = double_array_literal(i / n_bins for i in range(1, n_bins))
    sketches = (
        feature_values(valid_df, FEATURES)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("value", quantiles, QUANTILE_ACCURACY).alias("cuts"),
        )
    )
    cuts = with_feature_name(sketches, FEATURES).select(
        "*", F.posexplode("cuts").alias("position", "cut_value")
    )
    return cuts.select(
        "feature", (F.col("position") + 1).alias("cut_number"), "n_rows", "cut_value"
    )


def pairwise_correlations(valid_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of features, or null if either is constant.

    The coefficient is the mean product of the standardised values. Standardising first avoids catastrophic
    cancellation for features with large offsets, such as seconds since an epoch.
    """
    scaler = Scaler.fit(valid_df)
    standardised = valid_df.select(*scaler.columns())
    # A constant feature standardises to 0, so its sum of squares is 0 and the division returns null.
    correlation_exprs = [
        (
            "double(NULL)"
            if scaler.is_constant(name)
            else f"try_divide(sum(value * {name}), sum(value * value))"
        )
        for name in FEATURES
    ]
    matrix = (
        standardised.select(
            "*", F.posexplode(F.array(*FEATURES)).alias("feature", "value")
        )
        .groupBy("feature")
        .agg(F.expr(f"array({', '.join(correlation_exprs)}) AS with_each"))
    )
    feature_names = name_array(FEATURES)
    coefficient = F.expr("with_each[other]")
    feature_pairs = reindex_by_feature(matrix, FEATURES).select(
        "*", F.posexplode(feature_names).alias("other", "feature_b")
    )
    return feature_pairs.filter(
        F.col("other") >= F.array_position(feature_names, F.col("feature"))
    ).select(
        F.col("feature").alias("feature_a"),
        "feature_b",
        F.lit(scaler.n_rows).cast("bigint").alias("n_rows"),
        F.when(F.abs(coefficient) > 1, F.signum(coefficient))
        .otherwise(coefficient)
        .alias("correlation"),
    )
