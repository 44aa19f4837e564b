"""Versioned Parquet tables that support reads during writes and recovery after a job restart."""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.operators.joins import Lookup
from txrisk.sources.files import DocumentStore, format_sequence_name

# A partition is compacted once it has this many uncompacted folders.
CHANGES_PER_MERGE = 32
STREAM_WRITER = "stream"

# The leading underscore hides the data from a plain Parquet read, which would mix table versions.
_DATA_DIR = "_data"
_CHANGE, _PART = "table_change", "table_part"
_UNPARTITIONED = ""
_NULL_PARTITION = "none"
_MERGED_SUFFIX = "-merged"

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This write was not applied and can be retried."""


class SkippedLoadError(ValueError):
    """A load was never applied, but its writer has committed a later one. Retry with a number above the latest."""


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version: its active data `folders` and those `written` by the latest write.

    Rows in `patches` supersede older rows with the same `keys`. `loads` maps each writer to the inclusive
    [first, last] ranges of load numbers it has committed.
    """

    version: int = 0
    schema: dict | None = None
    date_column: str | None = None
    keys: list[str] = field(default_factory=list)
    loads: dict[str, list[list[int]]] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)

    def folders_of(self, partitions: Collection[object] | None) -> list[str]:
        values = None if partitions is None else {str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if values is None or _parse_partition_value(folder) in values
        ]

    def exchanging(self, removed: Collection[str], added: Collection[str]) -> _Commit:
        folders = sorted({*self.folders, *added} - {*removed})
        patches = sorted({*self.patches} - {*removed})
        return replace(self, version=self.version + 1, folders=folders, patches=patches)

    def with_load(self, writer: str, load: int) -> _Commit:
        ranges = self.loads.get(writer, [])
        ranges = (
            [*ranges[:-1], [ranges[-1][0], load]]
            if ranges and ranges[-1][1] == load - 1
            else [*ranges, [load, load]]
        )
        return replace(self, loads={**self.loads, writer: ranges})


class VersionedTable:
    """A table of immutable Parquet folders, with a commit log that tracks the active ones.

    An in-place overwrite loses data if the job fails midway, and cannot read the rows it replaces. Instead,
    each write goes to a new folder and becomes visible when its commit is published. Nothing is deleted.
    Only one job may write at a time.

    `partition` is a low-cardinality expression, such as a date or a hash bucket, that never changes for
    a given key. If it is a date, `date_column` is the name exposed to readers. A write may carry a `load` number
    that increases per `writer`, such as a streaming batch ID; replaying a committed load is a no-op.
    """

    PARTITION_COLUMN = _PART

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        writer: str = STREAM_WRITER,
        date_column: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writer = writer
        self._partition = (
            None
            if partition is None
            else F.coalesce(partition.cast("string"), F.lit(_NULL_PARTITION))
        )
        self._date_column = date_column
        self._commits = DocumentStore(spark, f"{self.path}/_commits")
        self._pinned: _Commit | None = None

    def exists(self) -> bool:
        return self._commits.has(format_sequence_name(1))

    def version(self) -> int:
        return self._head().version

    def last_load(self) -> int | None:
        ranges = self._head().loads.get(self.writer)
        return ranges[-1][1] if ranges else None

    def has_load(self, load: int | None) -> bool:
        """Return whether this writer has committed `load`. Raise `SkippedLoadError` if it was skipped."""
        ranges = [] if load is None else self._head().loads.get(self.writer, [])
        is_committed = any(first <= load <= last for first, last in ranges)
        if ranges and not is_committed and load < ranges[-1][1]:
            raise SkippedLoadError(
                f"{self.path} never got load {load}, but already holds load {ranges[-1][1]}"
            )
        return is_committed

    def read(
        self, partitions: Collection[object] | None = None, with_date: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Filters on `date_column` prune partitions."""
        head = self._head()
        df = self._current(head, head.folders_of(partitions))
        if with_date and head.date_column:
            df = df.withColumn(head.date_column, F.col(_PART).try_cast("date"))
        return df.drop(_CHANGE, _PART)

    def last_written(self) -> DataFrame:
        """Return the rows from the latest write."""
        head = self._head()
        return self._scan(head, head.written).drop(_CHANGE, _PART)

    def written_after(self, version: int) -> DataFrame:
        """Return all rows inserted or updated after `version`. The result may include other rows too."""
        head = self._head()
        newer_folders = [
            folder for folder in head.folders if folder >= _version_prefix(version + 1)
        ]
        return self._scan(head, newer_folders).drop(_CHANGE, _PART)

    def folders_in_use(self) -> list[str]:
        """List the folders a retention job must keep. The rest of `_data` is obsolete or uncommitted."""
        head = self._head()
        return sorted(
            {self._commits.path, *map(self._location, (*head.folders, *head.written))}
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`."""
        if self._partition is None:
            return [_UNPARTITIONED]
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add each row's partition value as `PARTITION_COLUMN`, if the table is partitioned.

        A DataFrame that already has this column is written without a shuffle, so the caller must repartition by it.
        """
        return df if self._partition is None else df.withColumn(_PART, self._partition)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table yet. `df` must be unique on `keys`.

        Only the key columns of matching partitions are read, and for a small batch they are not shuffled.
        """
        if not self.exists():
            return df
        incoming, head = Lookup(df, keys), self._head()
        existing_df = self._scan(
            head, head.folders_of(self.partitions_of(incoming.rows))
        )
        matched_keys_df = incoming.join(existing_df.select(*keys), "left_semi")
        return incoming.rows.join(matched_keys_df, list(keys), "left_anti").select(
            df.columns
        )

    @contextmanager
    def revising(self) -> Iterator[None]:
        """Pin a snapshot for a read-modify-write. A concurrent commit fails the write, preventing a lost update."""
        is_outermost, self._pinned = self._pinned is None, self._head()
        try:
            yield
        finally:
            if is_outermost:
                self._pinned = None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        with self.revising():
            self._change(df, replaced=self._head().folders)

    def append(self, df: DataFrame, load: int | None = None) -> None:
        self._change(df, load=load)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], load: int | None = None
    ) -> DataFrame:
        """Append and return the rows whose keys are not in the table yet.

        Replaying the latest load returns the same rows, so a job that failed after writing this
        table can still update its downstream tables.
        """
        if not self.has_load(load):
            self.append(self.unseen(df, keys), load)
        return self.last_written()

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load: int | None = None
    ) -> None:
        """Upsert `df` on `keys`. Only the incoming rows are written (merge-on-read)."""
        self._change(df, load=load, keys=keys)

    def _change(
        self,
        df: DataFrame,
        load: int | None = None,
        keys: Sequence[str] = (),
        replaced: Sequence[str] = (),
    ) -> None:
        with self.revising():
            if self.has_load(load):
                return
            head = self._head()
            if keys and head.keys not in ([], list(keys)):
                raise ValueError(f"the keys of {self.path} are {head.keys}")
            new_folders = self._write(df, _version_prefix(head.version + 1))
            commit = replace(
                head.exchanging(replaced, new_folders),
                schema=df.drop(_PART).schema.jsonValue(),
                date_column=self._date_column,
                written=new_folders,
            )
            if keys and head.folders:
                # Merge schemas to preserve existing columns that are missing from the incoming data.
                merged_df = df.unionByName(
                    self._scan(head, []), allowMissingColumns=True
                ).drop(_CHANGE, _PART)
                existing_partitions = set(map(_parse_partition_value, head.folders))
                patches = [
                    *head.patches,
                    *[
                        folder
                        for folder in new_folders
                        if _parse_partition_value(folder) in existing_partitions
                    ],
                ]
                commit = replace(
                    commit,
                    schema=merged_df.schema.jsonValue(),
                    keys=list(keys),
                    patches=patches,
                )
            self._publish(
                commit if load is None else commit.with_load(self.writer, load)
            )
            self._merge_changes()

    def _merge_changes(self) -> None:
        """Compact small writes to keep reads fast. Rows in append-only partitions are rewritten at most once."""
        head = self._head()
        uncompacted_counts = Counter(
            _parse_partition_value(folder)
            for folder in head.folders
            if _MERGED_SUFFIX not in folder
        )
        patched_partitions = set(map(_parse_partition_value, head.patches))
        candidates = head.folders_of(
            [
                partition
                for partition, count in uncompacted_counts.items()
                if count >= CHANGES_PER_MERGE
            ]
        )
        if to_compact := [
            folder
            for folder in candidates
            if _MERGED_SUFFIX not in folder
            or _parse_partition_value(folder) in patched_partitions
        ]:
            df = self._current(head, to_compact).drop(_CHANGE, _PART)
            self._publish(
                head.exchanging(
                    to_compact,
                    self._write(df, _version_prefix(head.version + 1) + _MERGED_SUFFIX),
                )
            )

    def _head(self) -> _Commit:
        if self._pinned is not None:
            return self._pinned
        version = self._commits.last_number()
        return (
            _Commit(**json.loads(self._commits.read(format_sequence_name(version))))
            if version
            else _Commit()
        )

    def _publish(self, commit: _Commit) -> None:
        if not self._commits.renames_atomically():
            log.warning(
                "%s has no atomic rename: a second job writing it now would go unnoticed",
                self.path,
            )
        try:
            self._commits.create(
                format_sequence_name(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job wrote version {commit.version} of {self.path}"
            ) from error
        self._pinned = self._pinned and commit

    def _current(self, head: _Commit, folders: Sequence[str]) -> DataFrame:
        """Read whole partitions, dropping rows superseded by a later patch. Unpatched partitions skip the anti join."""
        patches = sorted({*folders} & {*head.patches})
        patched_folders = head.folders_of(list(map(_parse_partition_value, patches)))
        unpatched_df = self._scan(head, sorted({*folders} - {*patched_folders}))
        if not patches:
            return unpatched_df
        patch_keys_df = self._scan(head, patches).select(
            F.struct(_CHANGE, _PART, *head.keys).alias("_later")
        )
        keys_match = [
            F.col(name).eqNullSafe(F.col("_later")[name])
            for name in (_PART, *head.keys)
        ]
        is_superseded = [*keys_match, F.col(_CHANGE) < F.col("_later")[_CHANGE]]
        return unpatched_df.union(
            self._scan(head, patched_folders).join(
                patch_keys_df, is_superseded, "left_anti"
            )
        )

    def _scan(self, head: _Commit, folders: Sequence[str]) -> DataFrame:
        """Read all rows in `folders`, with the change and partition columns derived from their paths."""
        if head.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = (
            StructType.fromJson(head.schema).add(_CHANGE, "string").add(_PART, "string")
        )
        reader = self.spark.read.schema(schema).options(
            **{"basePath": self._location("")} if folders else {}
        )
        return reader.parquet(*map(self._location, folders)).select(*schema.names)

    def _write(self, df: DataFrame, prefix: str) -> list[str]:
        """Write a new folder and return it, or its partition subfolders. Rebalancing splits large partitions."""
        folder = f"{prefix}-{uuid.uuid4().hex[:12]}"
        target_path = self._location(folder)
        if self._partition is None:
            df.write.parquet(target_path)
            return [folder]
        partitioned_df = (
            df
            if _PART in df.columns
            else self.with_partition(df).hint("rebalance", _PART)
        )
        partitioned_df.write.partitionBy(_PART).parquet(target_path)
        return [
            f"{folder}/{name}"
            for name in DocumentStore(self.spark, target_path).names()
            if name.startswith(f"{_PART}=")
        ]

    def _location(self, folder: str) -> str:
        return f"{self.path}/{_DATA_DIR}/{folder}"


def _version_prefix(version: int) -> str:
    """Return the folder prefix for `version`, zero-padded so that folders sort in version order."""
    return f"{_CHANGE}={version:010d}"


def _parse_partition_value(folder: str) -> str:
    return folder.partition(f"/{_PART}=")[2]
