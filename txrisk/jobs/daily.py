"""Idempotent daily training job that any scheduler can safely run, retry or interrupt."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from txrisk.jobs.training import TrainedModel, TrainingJob, train
from txrisk.operators.registry import get_unregistered_runs
from txrisk.runs import FAILED, FINISHED, RUNNING, STALE_AFTER
from txrisk.sources.tracking import RunEndedError, RunRecord, TrackingStore

_RUN_NAME_PREFIX = "daily_"

log = logging.getLogger(__name__)


def train_for_date(
    spark: SparkSession,
    job: TrainingJob,
    store: TrackingStore,
    run_date: date,
    stale_after: timedelta = STALE_AFTER,
) -> TrainedModel | None:
    """Train and register a model on data up to `run_date`, unless one already exists for that date or later.

    Only one daily run per experiment is active at a time. All state is kept in the tracking store. Missed
    days are not backfilled because their models would already be stale.
    """
    run_name = f"{_RUN_NAME_PREFIX}{run_date.isoformat()}"
    with store.exclusive(job.experiment, stale_after):
        last_run = _recover_last_run(store, job.experiment)
        if last_run is not None and last_run.run_name >= run_name:
            log.info(
                "Nothing to do for %s: %s has finished", run_date, last_run.run_name
            )
            return None
        return train(
            spark,
            replace(job, run_name=run_name, run_date=run_date, auto_register=True),
            store,
        )


def _recover_last_run(store: TrackingStore, experiment: str) -> RunRecord | None:
    """Recover from any interrupted job and return the latest finished daily run.

    The caller holds the lease, so any run still marked as running is orphaned and is marked as failed. A run
    that finished just before the interruption may still need its model version registered.
    """
    is_daily = F.col("run_name").rlike(rf"^{_RUN_NAME_PREFIX}[0-9-]{{10}}$")
    while True:
        non_failed_runs_df = store.runs(experiment).filter(
            is_daily & (F.col("status") != FAILED)
        )
        latest_run_df = non_failed_runs_df.orderBy(F.desc("started_at")).limit(1)
        row = latest_run_df.first()
        if row is None:
            return None
        record = RunRecord(**row.asDict())
        if record.status == FINISHED:
            if not get_unregistered_runs(
                latest_run_df, store.registry(experiment)
            ).isEmpty():
                store.register(record)
            return record
        with suppress(RunEndedError):
            store.end_run(
                record,
                FAILED,
                f"The job was stopped while {RUNNING} and never ended this run.",
            )
