"""Checkpoints and intermediate output, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may fall back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the checkpoint directory."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/txrisk/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that every subsequent action sees the same rows."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()
