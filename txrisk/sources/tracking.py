"""Persistent experiment tracking: runs, their entries and artifacts, and registered model versions.

    <root>/experiments/<experiment>.json
    <root>/training_runs/<experiment>/<run id>-<n>.json     run state; the latest record is current
    <root>/run_entries/<experiment>/<run id>-<n>.json       tags, parameters and metrics
    <root>/model_registry/<model>/<version>.json
    <root>/promotions/<model>/<n>.json                      promotion history; the latest is served
    <root>/artifacts/<run id>/                              decision_policy.json and model/

Records are write-once JSON Lines files that are read as Spark tables. They are written without a Spark
job, so a run is still marked as failed when the cluster can no longer run tasks. Reading one
experiment does not scan other experiments' files.
"""

from __future__ import annotations

import json
import logging
import time
import traceback
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.runs import (
    DEFAULT_RUN_NAME,
    FAILED,
    FINISHED,
    METRIC,
    MODEL_NAME_SUFFIX,
    PARAM,
    RUNNING,
    TAG,
)
from txrisk.sources.files import DocumentStore, format_sequence_name
from txrisk.sources.tables import COLUMN_TYPES, get_schema_ddl, table_path
from txrisk.sources.versioned import VersionedTable

POLICY_FILE = "decision_policy.json"
MODEL_FOLDER = "model"

# Run record stages in write order. _REVOKED overrides a finished run whose model registration failed.
_STARTED, _ENDED, _REVOKED = range(3)

log = logging.getLogger(__name__)


class ActiveRunError(RuntimeError):
    """Raised when another scheduled run of the experiment is still active."""


class UnsafeStoreError(RuntimeError):
    """Raised when the file system cannot prevent concurrent jobs from acquiring the same lease or version number."""


class RunEndedError(RuntimeError):
    """Raised when another job has already ended the run, e.g. the next scheduled job cleaning up a stale run."""


@dataclass(frozen=True)
class RunRecord:
    """A row of the `training_runs` table."""

    run_id: str
    experiment: str
    run_name: str
    status: str
    started_at: datetime
    ended_at: datetime | None = None
    auto_register: bool = False
    model_path: str | None = None
    policy_json: str | None = None
    error_text: str | None = None


@dataclass(frozen=True)
class ModelVersion:
    """A row of the `model_registry` table."""

    model_name: str
    model_version: int
    run_id: str
    model_path: str
    created_at: str


class TrackingStore:
    """Stores runs and model versions under one directory, on any file system that Spark can access.

    Leases, registration and promotion rely on atomic rename. Without it, as on an object store, they are
    rejected unless the caller sets `single_writer` to confirm that its scheduler never runs jobs concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, single_writer: bool = False):
        if root.startswith(("http://", "https://")):
            raise ValueError(
                f"runs are kept in a folder, not on a tracking server such as {root}"
            )
        self.spark = spark
        self.root = DocumentStore(spark, root)
        self.single_writer = single_writer

    @contextmanager
    def start_run(
        self, experiment: str, run_name: str | None = None, auto_register: bool = False
    ) -> Iterator[Run]:
        """Start a run and mark it FINISHED on success. On error, mark it FAILED with the traceback and re-raise.

        Registration happens last, so an interrupted run leaves no model version. A failed run records no model
        path, even if it saved a model. A run that another job has already ended cannot be marked FINISHED.
        """
        if auto_register:
            self._require_one_writer()
        with suppress(FileExistsError):
            metadata = {"experiment": experiment, "created_at": _utc_now()}
            (self.root / "experiments").create(
                f"{_to_path_segment(experiment)}.json", _to_json_line(metadata)
            )
        name = run_name or DEFAULT_RUN_NAME
        record = RunRecord(
            uuid.uuid4().hex,
            experiment,
            name,
            RUNNING,
            _utc_now(),
            auto_register=auto_register,
        )
        self._save(record, _STARTED)
        run, stage = Run(self.root, record), _ENDED
        try:
            yield run
            self.end_run(run.record, FINISHED)
            stage = _REVOKED
            if auto_register:
                run.version = self.register(run.record)
        except BaseException:
            with suppress(RunEndedError):
                self.end_run(
                    replace(run.record, model_path=None),
                    FAILED,
                    traceback.format_exc(),
                    stage,
                )
            raise

    def end_run(
        self,
        record: RunRecord,
        status: str,
        error_text: str | None = None,
        stage: int = _ENDED,
    ) -> None:
        """Record a run's final status. Raise `RunEndedError` if another job has already ended it."""
        try:
            self._save(
                replace(
                    record, status=status, ended_at=_utc_now(), error_text=error_text
                ),
                stage,
            )
        except FileExistsError as error:
            raise RunEndedError(f"another job has ended run {record.run_id}") from error

    def register(self, record: RunRecord) -> ModelVersion:
        """Register the run's model as the next version for its experiment, regardless of its metrics."""
        if record.model_path is None:
            raise ValueError(f"run {record.run_id} saved no model to register")
        self._require_one_writer()
        model_name = record.experiment + MODEL_NAME_SUFFIX
        versions = self._versions(model_name)
        while True:
            next_number = versions.last_number() + 1
            version = ModelVersion(
                model_name,
                next_number,
                record.run_id,
                record.model_path,
                _utc_now().isoformat(),
            )
            with suppress(FileExistsError):
                versions.create(
                    format_sequence_name(next_number), _to_json_line(asdict(version))
                )
                return version

    def find_version(self, model_name: str, version: int | None = None) -> ModelVersion:
        """Return a registered version, defaulting to the latest. Raise `LookupError` if it does not exist."""
        versions = self._versions(model_name)
        file_name = format_sequence_name(
            versions.last_number() if version is None else version
        )
        if not versions.has(file_name):
            raise LookupError(f"{model_name} has no version {version or 'yet'}")
        return ModelVersion(**json.loads(versions.read(file_name)))

    def promote(self, version: ModelVersion) -> None:
        """Make `version` the serving version until the next promotion. Promote an older version to roll back."""
        self._require_one_writer()
        promotions = self._promotions(version.model_name)
        promotions.create(
            format_sequence_name(promotions.last_number() + 1),
            _to_json_line({**asdict(version), "created_at": _utc_now()}),
        )

    def promoted_number(self, model_name: str) -> int | None:
        """Return the most recently promoted version number, or None if no version has been promoted."""
        promotions = self._promotions(model_name)
        last_number = promotions.last_number()
        return (
            json.loads(promotions.read(format_sequence_name(last_number)))[
                "model_version"
            ]
            if last_number
            else None
        )

    def serving_version(
        self, model_name: str, version: int | None = None
    ) -> ModelVersion:
        """Return the version to score with: `version` if given, otherwise the promoted one, otherwise the latest."""
        return self.find_version(
            model_name, self.promoted_number(model_name) if version is None else version
        )

    def policy_json(self, run_id: str) -> str:
        return (self.root / f"artifacts/{run_id}").read(POLICY_FILE)

    def model(self, run_id: str) -> PipelineModel:
        """Load a run's model relative to this store's root, so a copied store uses its own artifacts."""
        return PipelineModel.load(self.model_folder(run_id))

    def model_folder(self, run_id: str) -> str:
        return f"{self.root.path}/artifacts/{run_id}/{MODEL_FOLDER}"

    @contextmanager
    def exclusive(self, experiment: str, stale_after: timedelta) -> Iterator[None]:
        """Hold the experiment's lease. A lease held for `stale_after` or longer is considered stale and taken over."""
        self._require_one_writer()
        leases = self.root / f"leases/{_to_path_segment(experiment)}"
        last_number = leases.last_number()
        held_since = (
            json.loads(leases.read(format_sequence_name(last_number)))["held_since"]
            if last_number
            else None
        )
        if held_since and _utc_now() - datetime.fromisoformat(held_since) < stale_after:
            raise ActiveRunError(
                f"a run of {experiment} has been active since {held_since} UTC"
            )
        try:
            leases.create(
                format_sequence_name(last_number + 1),
                _to_json_line({"held_since": _utc_now()}),
            )
        except FileExistsError as error:
            raise ActiveRunError(
                f"another run of {experiment} has just started"
            ) from error
        try:
            yield
        finally:
            with suppress(FileExistsError):
                leases.create(
                    format_sequence_name(last_number + 2),
                    _to_json_line({"held_since": None}),
                )

    def experiments(self) -> DataFrame:
        return self._table("experiments", "experiment string, created_at timestamp_ntz")

    def runs(self, experiment: str | None = None) -> DataFrame:
        """Return the `training_runs` table with the latest state of each run, optionally for one experiment."""
        records_df = self._table(
            _subfolder("training_runs", experiment),
            f"{get_schema_ddl('training_runs')}, stage int",
        )
        latest_record = F.max_by(F.struct(*COLUMN_TYPES["training_runs"]), "stage")
        return (
            records_df.groupBy("run_id")
            .agg(latest_record.alias("current"))
            .select("current.*")
        )

    def entries(self, experiment: str | None = None) -> DataFrame:
        return self._table(
            _subfolder("run_entries", experiment), get_schema_ddl("run_entries")
        )

    def registry(self, experiment: str | None = None) -> DataFrame:
        model_name = None if experiment is None else experiment + MODEL_NAME_SUFFIX
        return self._table(
            _subfolder("model_registry", model_name), get_schema_ddl("model_registry")
        )

    def export(self, data_dir: str) -> None:
        """Export the current runs, entries and model versions to `data_dir` for the run reports to read."""
        tables = {
            "training_runs": self.runs(),
            "run_entries": self.entries(),
            "model_registry": self.registry(),
        }
        for name, df in tables.items():
            VersionedTable(self.spark, table_path(data_dir, name)).replace(
                df.hint("rebalance")
            )

    def _require_one_writer(self) -> None:
        if self.root.renames_atomically():
            return
        message = f"{self.root.uri()} has no atomic rename, so overlapping jobs could lose or double a version"
        if not self.single_writer:
            raise UnsafeStoreError(
                f"{message}; if your scheduler runs one at a time, say so with --single-writer"
            )
        log.warning("%s; relying on the scheduler to run one at a time", message)

    def _save(self, record: RunRecord, stage: int) -> None:
        line = _to_json_line({**asdict(record), "stage": stage})
        (self.root / _subfolder("training_runs", record.experiment)).create(
            f"{record.run_id}-{stage}.json", line
        )

    def _versions(self, model_name: str) -> DocumentStore:
        return self.root / _subfolder("model_registry", model_name)

    def _promotions(self, model_name: str) -> DocumentStore:
        return self.root / _subfolder("promotions", model_name)

    def _table(self, name: str, schema_ddl: str) -> DataFrame:
        table_store = self.root / name
        reader = self.spark.read.schema(schema_ddl).options(
            recursiveFileLookup=True, mode="FAILFAST"
        )
        return reader.json([table_store.path] if table_store.exists() else [])


class Run:
    """An active run. Logged entries are persisted immediately and retained if the run later fails."""

    def __init__(self, root: DocumentStore, record: RunRecord):
        self.record = record
        self.version: ModelVersion | None = None
        self._entries = root / _subfolder("run_entries", record.experiment)
        self._artifacts = root / f"artifacts/{record.run_id}"

    def log_tags(self, **tags: object) -> None:
        self._log(TAG, tags)

    def log_params(self, **params: object) -> None:
        self._log(PARAM, params)

    def log_metrics(self, **metrics: float | None) -> None:
        self._log(METRIC, metrics)

    def save_policy(self, policy_json: str) -> None:
        self._artifacts.create(POLICY_FILE, policy_json)
        self.record = replace(self.record, policy_json=policy_json)

    def save_model(self, model: PipelineModel) -> None:
        path = f"{self._artifacts.uri()}/{MODEL_FOLDER}"
        model.save(path)
        self.record = replace(self.record, model_path=path)

    def _log(self, kind: str, values: Mapping[str, object]) -> None:
        first_id = time.time_ns()
        common_fields = {
            "run_id": self.record.run_id,
            "entry_kind": kind,
            "logged_at": _utc_now(),
        }
        lines = [
            _to_json_line(
                {
                    **common_fields,
                    "entry_id": entry_id,
                    "entry_name": name,
                    "entry_value": _text(value),
                }
            )
            for entry_id, (name, value) in enumerate(values.items(), start=first_id)
        ]
        self._entries.create(f"{self.record.run_id}-{first_id}.json", "".join(lines))


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _text(value: object) -> str | None:
    return None if value is None else str(value)


def _to_json_line(record: Mapping[str, object]) -> str:
    return json.dumps(record, default=datetime.isoformat) + "\n"


def _subfolder(table: str, name: str | None) -> str:
    return table if name is None else f"{table}/{_to_path_segment(name)}"


def _to_path_segment(name: str) -> str:
    """URL-encode a name as one path segment. The prefix stops a leading dot or underscore from hiding the path."""
    return f"name-{quote(name, safe='')}"
