"""Train a model on a feature table, track the run, and save and register the model."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.models.evaluation import OperatingPoint, pr_auc, score_held_out
from txrisk.models.fitting import TrainingSet, count_classes
from txrisk.models.forest import ForestSettings, select_forest
from txrisk.models.policy import DecisionPolicy
from txrisk.operators.extracts import filter_through_date
from txrisk.operators.run_history import pivot_entries
from txrisk.operators.splitting import TEST, TEST_DAYS, VALIDATION_DAYS, TimeSplit
from txrisk.operators.thresholds import MAX_FPR, OVER_CAP
from txrisk.runs import DEFAULT_EXPERIMENT, METRIC, PARAM, RUN_METRICS
from txrisk.schema import TRAINING_COLUMNS, require_columns
from txrisk.session import run_concurrently
from txrisk.sources.tables import read_parquet
from txrisk.sources.tracking import ModelVersion, Run, TrackingStore

# Logged parameters returned by `training_results`, mapped to their Spark SQL types.
_RESULT_PARAMS = {
    "run_date": "date",
    "validation_start": "timestamp_ntz",
    "test_start": "timestamp_ntz",
    "n_train": "bigint",
    "n_validation": "bigint",
    "n_test": "bigint",
    "weight_for_legit": "double",
    "weight_for_fraud": "double",
    "best_max_depth": "int",
    "threshold": "double",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingJob:
    """Training and tracking configuration. If `run_date` is set, rows with later dates are excluded."""

    input_path: str
    experiment: str = DEFAULT_EXPERIMENT
    run_name: str | None = None
    auto_register: bool = False
    run_date: date | None = None
    max_fpr: float = MAX_FPR
    validation_days: int = VALIDATION_DAYS
    test_days: int = TEST_DAYS
    forest: ForestSettings = field(default_factory=ForestSettings)
    tags: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TrainedModel:
    """Outputs of a completed training run. `version` is None unless registration was requested."""

    run_id: str
    model: PipelineModel
    model_path: str
    policy: DecisionPolicy
    split: TimeSplit
    n_train: int
    point: OperatingPoint
    version: ModelVersion | None


class FprCapExceededError(ValueError):
    """Raised when every candidate threshold exceeds the cap on the validation false-positive rate."""

    def __init__(self, max_fpr: float, n_train: int, point: OperatingPoint):
        self.n_train, self.point = n_train, point
        super().__init__(
            f"every candidate threshold exceeds the cap of {max_fpr} on the validation false-positive rate;"
            f" the lowest rate is {point.lowest_val_fpr}"
        )


def train(spark: SparkSession, job: TrainingJob, store: TrackingStore) -> TrainedModel:
    """Fit and select a random forest, tune its threshold on the validation split and evaluate it on the test split.

    The run starts before the input is read, so invalid input is also recorded as a FAILED run.
    Nothing else is persisted until a threshold is found, so a run without one leaves no model artifact.
    """
    with store.start_run(job.experiment, job.run_name, job.auto_register) as run:
        log.info(
            "Run %s of %s reads %s", run.record.run_id, job.experiment, job.input_path
        )
        log_run_metadata(spark, run, job, "random_forest")
        df, split = read_input(spark, job)
        counts = count_classes(df, split.is_train(), _digest_totals().alias("digest"))
        digest = _format_digest(*counts.digest)
        train_set = TrainingSet.of(
            df.filter(split.is_train()),
            job.forest.seed,
            job.forest.n_partitions,
            counts,
        )
        log.info(
            "Fitting on %d rows; %d are invalid or unlabelled",
            train_set.n_rows,
            train_set.n_skipped,
        )
        selection = select_forest(train_set, job.forest)

        scores = score_held_out(selection.model, df, split)
        point = OperatingPoint.of(scores, job.max_fpr)
        if point.outcome == OVER_CAP:
            raise FprCapExceededError(job.max_fpr, train_set.n_rows, point)
        policy = DecisionPolicy(
            point.require_threshold(), max_validation_fpr=job.max_fpr
        )
        test_pr_auc, _ = run_concurrently(
            spark,
            [partial(pr_auc, scores, TEST), partial(run.save_model, selection.model)],
        )
        log.info(
            "Depth %d reached a test PR-AUC of %s at %s",
            selection.depth,
            test_pr_auc,
            point,
        )
        run.log_params(
            best_max_depth=selection.depth,
            input_digest=digest,
            **_reproducibility_params(job, train_set),
        )
        log_results(run, train_set, split, point, test_pr_auc)
        run.save_policy(policy.to_json())
    record = run.record
    return TrainedModel(
        record.run_id,
        selection.model,
        record.model_path,
        policy,
        split,
        train_set.n_rows,
        point,
        run.version,
    )


def job_from_params(experiment: str, params: Mapping[str, str]) -> TrainingJob:
    """Reconstruct a job from a completed run's logged parameters, with registration disabled."""
    return TrainingJob(
        params["input_path"],
        experiment,
        run_date=(
            date.fromisoformat(params["run_date"]) if "run_date" in params else None
        ),
        max_fpr=float(params["max_fpr"]),
        validation_days=int(params["validation_days"]),
        test_days=int(params["test_days"]),
        forest=ForestSettings(
            depths=tuple(map(int, params["candidate_depths"].split(","))),
            num_trees=int(params["num_trees"]),
            seed=int(params["seed"]),
            holdout_share=float(params["holdout_share"]),
            n_partitions=int(params["training_partitions"]),
        ),
    )


def input_digest(df: DataFrame) -> str:
    """Return the row count and a checksum of the training columns, independent of row order and file layout."""
    return _format_digest(*df.agg(_digest_totals()).first()[0])


def read_input(spark: SparkSession, job: TrainingJob) -> tuple[DataFrame, TimeSplit]:
    """Return the input through `run_date`, if set, and its split. Raises on an invalid schema or no dated rows."""
    df = read_parquet(spark, job.input_path)
    require_columns(df)
    if job.run_date is not None:
        df = filter_through_date(df, job.run_date)
    return (
        df,
        TimeSplit.of(
            df, validation_days=job.validation_days, test_days=job.test_days
        ).require_rows(),
    )


def log_run_metadata(
    spark: SparkSession, run: Run, job: TrainingJob, model_type: str
) -> None:
    """Log the tags and parameters known before reading data. The application ID links the run to the cluster logs."""
    spark_tags = {
        "spark_application_id": spark.sparkContext.applicationId,
        "spark_version": spark.version,
    }
    run.log_tags(model_type=model_type, **spark_tags, **job.tags)
    date_params = {} if job.run_date is None else {"run_date": job.run_date}
    run.log_params(
        input_path=job.input_path,
        max_fpr=job.max_fpr,
        selection_metric="areaUnderPR",
        **date_params,
    )


def log_results(
    run: Run,
    train_set: TrainingSet,
    split: TimeSplit,
    point: OperatingPoint,
    test_pr_auc: float | None,
) -> None:
    run.log_params(
        threshold=point.threshold,
        weight_for_legit=train_set.weights.legit,
        weight_for_fraud=train_set.weights.fraud,
        validation_start=split.validation_start,
        test_start=split.test_start,
        n_train=train_set.n_rows,
        n_train_skipped=train_set.n_skipped,
        n_validation=point.n_validation,
        n_test=point.n_test,
    )
    metrics = (
        point.val_recall,
        point.val_fpr,
        point.test_recall,
        point.test_fpr,
        test_pr_auc,
    )
    run.log_metrics(**dict(zip(RUN_METRICS, metrics, strict=True)))


def training_results(store: TrackingStore, experiment: str | None = None) -> DataFrame:
    """Return all runs, or one experiment's, with version, splits, weights, threshold and metrics as typed columns."""
    params = {name: (PARAM, data_type) for name, data_type in _RESULT_PARAMS.items()}
    entries = pivot_entries(
        store.entries(experiment),
        params | dict.fromkeys(RUN_METRICS, (METRIC, "double")),
    )
    versions = store.registry(experiment).select(
        "run_id", "model_name", "model_version"
    )
    runs = store.runs(experiment).select(
        "run_id", "experiment", "run_name", "status", "started_at"
    )
    return runs.join(versions, "run_id", "left").join(entries, "run_id", "left")


def _digest_totals() -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in TRAINING_COLUMNS)
    return F.expr(
        f"struct(count(*), sum(CAST(xxhash64({hash_args}) AS decimal(20, 0))))"
    )


def _format_digest(n_rows: int, total: Decimal | None) -> str:
    return f"{n_rows}:{int(total or 0) % 2**64:016x}"


def _reproducibility_params(
    job: TrainingJob, train_set: TrainingSet
) -> dict[str, object]:
    """Return the remaining parameters needed to reproduce the model, in the format `job_from_params` expects."""
    return {
        "validation_days": job.validation_days,
        "test_days": job.test_days,
        "candidate_depths": ",".join(map(str, job.forest.depths)),
        "num_trees": job.forest.num_trees,
        "seed": job.forest.seed,
        "holdout_share": job.forest.holdout_share,
        "training_partitions": train_set.n_partitions,
    }
