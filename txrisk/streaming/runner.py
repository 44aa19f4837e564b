"""Helpers for reading file sources and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.sources.files import DocumentStore
from txrisk.sources.tables import COLUMN_TYPES, get_schema_ddl, require_declared_columns
from txrisk.sources.versioned import VersionedTable

_CHECKPOINT_SUBDIR = "progress"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size. Without an `interval`, the query processes available files and stops."""

    interval: str | None = None
    files_per_batch: int = 1000


def read_stream(
    spark: SparkSession, source: str, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet folder or single file as a stream with the declared schema of `table_name`.

    Any existing files must contain the table's columns.
    """
    if VersionedTable(spark, source).exists():
        raise ValueError(
            f"{source} cannot be streamed: an updatable table also holds the files of earlier versions"
        )
    try:
        require_declared_columns(spark.read.parquet(source), table_name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(get_schema_ddl(table_name)).option(
        "maxFilesPerTrigger", trigger_config.files_per_batch
    )
    # By default, Spark ignores files modified over a week before the newest one, which can happen after a copy.
    reader = reader.option("maxFileAge", "36500d")
    if DocumentStore(spark, source).is_file():
        # The file source only accepts folders and glob patterns.
        parent, _, filename = source.rpartition("/")
        source = f"{parent or '.'}/{{{filename}}}"
    return reader.parquet(source).select(*COLUMN_TYPES[table_name])


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Start or resume an update-mode query that calls `process_batch` with each micro-batch and its batch ID."""
    _require_checkpoint(DocumentStore(stream_df.sparkSession, output_dir))
    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option(
        "checkpointLocation", f"{output_dir}/{_CHECKPOINT_SUBDIR}"
    ).start()


def _require_checkpoint(output: DocumentStore) -> None:
    """Raise if stream output has no checkpoint: batch IDs would restart at 0 and be skipped as replays."""
    if output.exists() and not output.has(_CHECKPOINT_SUBDIR):
        for name in output.names():
            if (
                VersionedTable(output.spark, f"{output.path}/{name}").last_load()
                is not None
            ):
                raise FileNotFoundError(
                    f"{output.path} holds a stream's table {name}, but not its {_CHECKPOINT_SUBDIR} folder"
                )
