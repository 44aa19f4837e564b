"""Data quality reports on the feature export: completeness, consistency, drift and predictive power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.operators import audits, profiling
from txrisk.operators.ratios import valid_rows
from txrisk.operators.splitting import TimeSplit, train_slice
from txrisk.session import repartition_small_scan
from txrisk.sources.tables import read_table


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality, range and spread of every model input in each split."""
    return profiling.profile_inputs(_read_features_with_split(spark, data_dir))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's population stability index in the validation and test splits, relative to train."""
    return profiling.population_stability(_read_features_with_split(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations on the training split to identify redundant features."""
    return profiling.pairwise_correlations(_read_valid_train_rows(spark, data_dir))


def feature_label_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC against the fraud label on the training split."""
    return profiling.univariate_roc_auc(
        repartition_small_scan(_read_valid_train_rows(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 31 quantiles that divide each feature into the random forest's 32 equal-frequency bins."""
    return profiling.quantile_cuts(
        repartition_small_scan(_read_valid_train_rows(spark, data_dir))
    )


def feature_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose exported features violate consistency rules, which a null check would miss."""
    return audits.count_rule_violations(read_table(spark, data_dir, "tx_features"))


def stored_feature_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the export's window counts differ from counts recomputed from its own rows."""
    return audits.reconcile_window_counts(read_table(spark, data_dir, "tx_features"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and terminals per day and trailing week to detect an incomplete export."""
    return audits.daily_coverage(read_table(spark, data_dir, "tx_features"))


def _read_features_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_table(spark, data_dir, "tx_features")
    return repartition_small_scan(TimeSplit.of(features_df).with_name(features_df))


def _read_valid_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(train_slice(read_table(spark, data_dir, "tx_features")))
