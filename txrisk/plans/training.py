"""Plans that train, register and score with the fraud model. Each plan tracks its runs in `<output_dir>/tracking`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.audit import compare_decisions, reproduce_run
from txrisk.jobs.daily import train_for_date
from txrisk.jobs.feature_table import rebuild
from txrisk.jobs.promotion import promote_latest
from txrisk.jobs.scoring import ServedModel, score_feed, score_table
from txrisk.jobs.training import (
    TrainedModel,
    TrainingJob,
    FprCapExceededError,
    train,
    training_results,
)
from txrisk.operators.run_history import pivot_entries
from txrisk.operators.splitting import TimeSplit
from txrisk.runs import (
    DEFAULT_EXPERIMENT,
    DEVELOPMENT_EXPERIMENT,
    METRIC,
    MODEL_NAME_SUFFIX,
    PARAM,
    RUN_METRICS,
    TAG,
)
from txrisk.schema import RATIO_INPUTS, SchemaError
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import read_table, table_path
from txrisk.sources.tracking import MODEL_FOLDER, POLICY_FILE, TrackingStore

DECISION_COLUMNS = (
    "tx_id",
    "tx_datetime",
    "tx_fraud",
    "fraud_score",
    "threshold",
    "prediction",
)


def retrain_fraud_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the production job: train and select a random forest, tune its threshold, evaluate, save and register it."""
    return _retrain(
        spark,
        table_path(data_dir, "tx_features"),
        resolve_output_dir(spark, output_dir, "training"),
    )


def retrain_dev_experiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the production job on the development extract, tracking and registering it under a separate experiment."""
    folder = resolve_output_dir(spark, output_dir, "training")
    return _retrain(
        spark, table_path(data_dir, "tx_features_dev"), folder, DEVELOPMENT_EXPERIMENT
    )


def retrain_from_raw_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from raw transactions, correct its labels using the fraud reports, and train on it."""
    folder = resolve_output_dir(spark, output_dir, "training")
    features_path = f"{folder}/features"
    rebuild(
        features_path,
        read_table(spark, data_dir, "card_transactions"),
        read_table(spark, data_dir, "fraud_reports"),
    )
    return _retrain(spark, features_path, folder)


def retrain_daily_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a one-day outage by running the daily job two days before the table's last date, then on that date.

    The second run relies only on persisted state. It registers the next version and does not backfill the missed day.
    """
    folder = resolve_output_dir(spark, output_dir, "training")
    last_date = (
        TimeSplit.of(read_table(spark, data_dir, "tx_features"))
        .require_rows()
        .latest.date()
    )
    for run_date in (last_date - timedelta(days=2), last_date):
        train_for_date(
            spark,
            TrainingJob(table_path(data_dir, "tx_features")),
            open_store(spark, folder),
            run_date,
        )
    results_df = training_results(open_store(spark, folder)).dropna(subset="run_date")
    split_cols = ("validation_start", "test_start", "n_train", "weight_for_fraud")
    result_cols = ("threshold", "val_fpr", "test_pr_auc")
    return results_df.select(
        "run_date", "run_id", "status", "model_version", *split_cols, *result_cols
    )


def promote_model_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train as of the last date and a week earlier, promoting the newer version only if it passes on new data."""
    store = open_store(spark, resolve_output_dir(spark, output_dir, "promotion"))
    features_df = read_table(spark, data_dir, "tx_features")
    last_date = TimeSplit.of(features_df).require_rows().latest.date()
    for run_date in (last_date - timedelta(weeks=1), last_date):
        train_for_date(
            spark, TrainingJob(table_path(data_dir, "tx_features")), store, run_date
        )
    return promote_latest(store, DEFAULT_EXPERIMENT + MODEL_NAME_SUFFIX, features_df)


def retrain_failure_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on the legacy export, which is missing columns, and return the failed run's tracking record."""
    store = open_store(spark, resolve_output_dir(spark, output_dir, "training"))
    missing_cols: tuple[str, ...] = ()
    try:
        train(
            spark,
            TrainingJob(table_path(data_dir, "tx_features_legacy"), auto_register=True),
            store,
        )
    except SchemaError as error:
        missing_cols = error.missing

    def concat_entry_names(kind: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_set(F.when(F.col("entry_kind") == kind, F.col("entry_name")))
            ),
            ",",
        )

    entry_summary_df = (
        store.entries()
        .groupBy("run_id")
        .agg(
            concat_entry_names(TAG).alias("tag_names"),
            concat_entry_names(PARAM).alias("param_names"),
            F.count_if(F.col("entry_kind") == METRIC).alias("n_metrics"),
        )
    )
    version_counts_df = (
        store.registry().groupBy("run_id").agg(F.count("*").alias("n_versions"))
    )
    run_df = (
        store.runs()
        .orderBy(F.desc("started_at"))
        .limit(1)
        .join(entry_summary_df, "run_id")
        .join(version_counts_df, "run_id", "left")
    )
    return run_df.select(
        "experiment",
        "run_id",
        "run_name",
        "status",
        F.lit(",".join(name for name in RATIO_INPUTS if name in missing_cols)).alias(
            "missing_ratio_inputs"
        ),
        "error_text",
        "tag_names",
        "param_names",
        "n_metrics",
        F.zeroifnull("n_versions").alias("n_versions"),
    )


def retrain_with_unmet_fpr_cap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fpr: float = 0.0,
) -> DataFrame:
    """Train under a false positive rate cap (zero by default) to show that a run exceeding it saves no model."""
    store = open_store(spark, resolve_output_dir(spark, output_dir, "training"))
    job = TrainingJob(
        table_path(data_dir, "tx_features"), auto_register=True, max_fpr=max_fpr
    )
    try:
        outcome: TrainedModel | FprCapExceededError = train(spark, job, store)
    except FprCapExceededError as error:
        outcome = error
    run_df = store.runs(job.experiment).orderBy(F.desc("started_at")).limit(1)
    run_id = run_df.first().run_id
    artifacts = store.root / f"artifacts/{run_id}"
    entries_df = store.entries().filter(F.col("run_id") == run_id)
    stored_counts = {
        "n_metrics": entries_df.filter(F.col("entry_kind") == METRIC).count(),
        "n_policies": artifacts.has(POLICY_FILE),
        "n_models": artifacts.has(MODEL_FOLDER),
        "n_versions": store.registry().filter(F.col("run_id") == run_id).count(),
    }
    params_df = pivot_entries(
        entries_df, dict.fromkeys(["max_fpr", "threshold"], (PARAM, "double"))
    )
    return run_df.join(params_df, "run_id").select(
        "experiment",
        "run_id",
        "status",
        "max_fpr",
        F.lit(outcome.n_train).cast("bigint").alias("n_train"),
        F.lit(outcome.point.n_validation).cast("bigint").alias("n_validation"),
        F.lit(outcome.point.lowest_val_fpr).alias("lowest_val_fpr"),
        "threshold",
        "error_text",
        *[
            F.lit(count).cast("bigint").alias(name)
            for name, count in stored_counts.items()
        ],
    )


def retrain_on_object_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_writer: bool = False,
) -> DataFrame:
    """Run the daily job only if a lease or the scheduler prevents concurrent runs, and return each run's version.

    An object store is rejected unless `single_writer` is set, in which case a warning is logged. The job is
    idempotent: rerunning it for a completed date registers no new version.
    """
    store = TrackingStore(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'training')}/tracking",
        single_writer,
    )
    last_date = (
        TimeSplit.of(read_table(spark, data_dir, "tx_features"))
        .require_rows()
        .latest.date()
    )
    train_for_date(
        spark, TrainingJob(table_path(data_dir, "tx_features")), store, last_date
    )
    return training_results(store, DEFAULT_EXPERIMENT).select(
        F.lit(store.root.scheme()).alias("file_system"),
        F.lit("lease" if store.root.renames_atomically() else "scheduler").alias(
            "kept_apart_by"
        ),
        *("run_date", "run_id", "status", "model_version", "threshold", "test_pr_auc"),
    )


def reproduce_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register a model, reproduce it using only its run record, and count the decisions on which the two differ."""
    store = open_store(spark, resolve_output_dir(spark, output_dir, "audit"))
    version = train_production_model(data_dir, store).version
    reproduced = reproduce_run(store, version.model_name, version.model_version)
    comparison_df = compare_decisions(
        store,
        version.run_id,
        reproduced.run_id,
        read_table(spark, data_dir, "tx_features"),
    )
    result_cols = (
        "n_train",
        "weight_for_fraud",
        "best_max_depth",
        "threshold",
        "val_fpr",
        "test_pr_auc",
    )
    count_cols = ("n_scored", "n_flagged", "n_changed")
    return comparison_df.join(training_results(store), "run_id").select(
        "attempt", "run_id", *result_cols, *count_cols
    )


def score_with_registered_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and register a model, then score every valid transaction using only the stored version and policy."""
    folder = resolve_output_dir(spark, output_dir, "scoring")
    served_model = _train_and_load(spark, data_dir, folder)
    result = score_table(
        read_table(spark, data_dir, "tx_features"), served_model, f"{folder}/decisions"
    )
    return result.decisions.select(*DECISION_COLUMNS)


def score_raw_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on historical data and score the raw feed, using that history as lookback for its earliest windows."""
    folder = resolve_output_dir(spark, output_dir, "scoring")
    feed_df = read_table(spark, data_dir, "card_transactions")
    history_df = read_table(spark, data_dir, "tx_features")
    decisions_df = score_feed(
        feed_df,
        history_df,
        _train_and_load(spark, data_dir, folder),
        f"{folder}/decisions",
    )
    feature_cols = ("customer_unique_terminals_24h", "customer_seconds_since_prev_tx")
    return decisions_df.select(
        "tx_id", *feature_cols, "skipped", "fraud_score", "threshold", "prediction"
    )


def open_store(spark: SparkSession, output_dir: str) -> TrackingStore:
    return TrackingStore(spark, f"{output_dir}/tracking")


def train_production_model(data_dir: str, store: TrackingStore) -> TrainedModel:
    """Run the production job on the feature table in `data_dir`."""
    return train(
        store.spark,
        TrainingJob(table_path(data_dir, "tx_features"), auto_register=True),
        store,
    )


def _train_and_load(spark: SparkSession, data_dir: str, folder: str) -> ServedModel:
    store = open_store(spark, folder)
    version = train_production_model(data_dir, store).version
    return ServedModel.load(store, version.model_name, version.model_version)


def _retrain(
    spark: SparkSession,
    input_path: str,
    folder: str,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train and register a model, then read the run's results from the tracking store."""
    store = open_store(spark, folder)
    trained_model = train(
        spark, TrainingJob(input_path, experiment, auto_register=True), store
    )
    run_df = training_results(store, experiment).filter(
        F.col("run_id") == trained_model.run_id
    )
    split_cols = (
        "n_train",
        "n_validation",
        "n_test",
        "weight_for_legit",
        "weight_for_fraud",
    )
    result_cols = ("best_max_depth", "threshold", *RUN_METRICS)
    return run_df.select(
        "model_name", "model_version", "run_id", "status", *split_cols, *result_cols
    )
