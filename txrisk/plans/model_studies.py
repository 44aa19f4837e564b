"""Model analysis: feature importance, ablation studies and comparisons with alternative models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs.challenge import compare_model_types
from txrisk.jobs.export import export_forest
from txrisk.jobs.scoring import ServedModel
from txrisk.jobs.training import TrainingJob
from txrisk.models import experiments, inspection
from txrisk.models.fitting import TrainingSet
from txrisk.models.forest import ForestSettings, select_forest
from txrisk.operators.splitting import TimeSplit, train_slice
from txrisk.plans.training import open_store, train_production_model
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import read_table, create_local_dataframe, table_path


def forest_depth_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = ForestSettings.depths,
) -> DataFrame:
    """Tune forest depth on a random holdout of the training split, then refit on the full split and save the model."""
    settings = ForestSettings(depths=tuple(depths))
    training_set = TrainingSet.of(
        train_slice(read_table(spark, data_dir, "tx_features"))
    )
    n_holdout = training_set.rows.filter(settings.is_held_out()).count()
    selection = select_forest(training_set, settings)
    selection.model.save(f"{resolve_output_dir(spark, output_dir, 'selection')}/model")
    return create_local_dataframe(
        spark,
        [
            (
                depth,
                settings.num_trees,
                training_set.n_rows,
                n_holdout,
                pr_auc,
                depth == selection.depth,
            )
            for depth, pr_auc in selection.holdout_pr_auc.items()
        ],
        "max_depth int, num_trees int, n_train bigint, n_holdout bigint, holdout_pr_auc double, selected boolean",
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the production forest and rank the 23 features by impurity-based importance."""
    model = select_forest(
        TrainingSet.of(train_slice(read_table(spark, data_dir, "tx_features")))
    ).model
    model_path = f"{resolve_output_dir(spark, output_dir, 'selection')}/model"
    model.save(model_path)
    return inspection.impurity_importance(
        spark, model, inspection.ForestPaths.of(spark, model_path)
    )


def export_forest_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the production forest and export its nodes in unscaled units, with validation row counts per node."""
    export_dir = resolve_output_dir(spark, output_dir, "export")
    store = open_store(spark, export_dir)
    trained = train_production_model(data_dir, store)
    served_model = ServedModel.load(
        store, trained.version.model_name, trained.version.model_version
    )
    validation_df = read_table(spark, data_dir, "tx_features").filter(
        trained.split.is_validation()
    )
    return export_forest(store, served_model, validation_df, f"{export_dir}/forest")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the production forest and measure the drop in validation PR-AUC when each feature is permuted."""
    features_df = read_table(spark, data_dir, "tx_features")
    train_df, validation_df, _ = (
        TimeSplit.of(features_df).require_rows().slices(features_df)
    )
    return inspection.compute_permutation_importance(
        select_forest(TrainingSet.of(train_df)).model, validation_df
    )


def explain_flagged_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the production model and return the three features that most increased each flagged transaction's score."""
    trained = train_production_model(
        data_dir, open_store(spark, resolve_output_dir(spark, output_dir, "study"))
    )
    paths = inspection.ForestPaths.of(spark, trained.model_path)
    return inspection.explain_flagged(
        trained.model, trained.policy, paths, read_table(spark, data_dir, "tx_features")
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of the ratio features and monotonic time counters by training without them."""
    return experiments.ablate_features(read_table(spark, data_dir, "tx_features"))


def training_history_study(
    spark: SparkSession, data_dir: str, history_days: Sequence[int] = (7, 14)
) -> DataFrame:
    """Measure the impact of fitting a forest on only the latest training days, which is far cheaper on large tables."""
    return experiments.ablate_training_history(
        read_table(spark, data_dir, "tx_features"), history_days
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest training at three weekly cut-offs, comparing each retrained model with the oldest one."""
    return experiments.walk_forward(read_table(spark, data_dir, "tx_features"))


def boosted_trees_challenger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare gradient-boosted trees with the forest using the same splits, weights and FPR cap."""
    store = open_store(spark, resolve_output_dir(spark, output_dir, "study"))
    return compare_model_types(
        spark, TrainingJob(table_path(data_dir, "tx_features")), store
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a class-balanced logistic regression, an interpretable baseline for the forest."""
    return experiments.logistic_coefficients(
        train_slice(read_table(spark, data_dir, "tx_features"))
    )
