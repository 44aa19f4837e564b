"""SparkSession configuration and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_APP_NAME = "FraudDetectionModel"

_SETTINGS = {
    # Clean up checkpoints of intermediate results once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates query planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run or micro-batch generates more classes than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_MAX_CONCURRENT_JOBS = 4


def session_builder(app_name: str = DEFAULT_APP_NAME) -> SparkSession.Builder:
    """Return a builder with this library's defaults. Master, resources and credentials come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before CPU-heavy work. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
