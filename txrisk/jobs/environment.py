"""Report the Python environment on each machine to validate a new cluster before use."""

from __future__ import annotations

import platform
import sys
from collections.abc import Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIBRARIES = ("txrisk", "pyspark", "pyarrow", "pandas", "numpy")
NOT_INSTALLED = "not installed"

_VERSION_RECORD_SCHEMA = (
    "struct<host: string, interpreter: string, library: string, version: string>"
)
_TASKS_PER_CORE = 2


def installed_versions(
    spark: SparkSession, libraries: Sequence[str] = LIBRARIES
) -> DataFrame:
    """Return the Python and library versions of the submitting process and every executor that receives a task.

    Uses a plain Python UDF because Arrow and pandas are among the dependencies being checked.
    """

    def get_versions() -> list[tuple[str, str, str, str]]:
        versions = {"python": platform.python_version()}
        for library in libraries:
            try:
                versions[library] = str(
                    getattr(import_module(library), "__version__", "installed")
                )
            except ImportError:
                versions[library] = NOT_INSTALLED
        return [(platform.node(), sys.executable, *entry) for entry in versions.items()]

    n_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    versions_udf = F.udf(
        get_versions, f"array<{_VERSION_RECORD_SCHEMA}>", useArrow=False
    ).asNondeterministic()
    tasks_df = spark.range(n_tasks, numPartitions=n_tasks)
    executors_df = tasks_df.select(
        F.lit("executor").alias("role"), F.inline(versions_udf())
    )
    application_df = spark.createDataFrame(
        get_versions(), _VERSION_RECORD_SCHEMA
    ).select(F.lit("application").alias("role"), "*")
    return application_df.union(executors_df).distinct()


def write_environment_report(
    spark: SparkSession, reports_dir: str, libraries: Sequence[str] = LIBRARIES
) -> str:
    """Write the report as a single text file in a new timestamped directory and return the directory path."""
    path = f"{reports_dir.rstrip('/')}/environment_{datetime.now(UTC):%Y%m%d_%H%M%S}"
    line = F.format_string(
        "%s %s (%s) %s: %s", "role", "host", "interpreter", "library", "version"
    )
    lines_df = installed_versions(spark, libraries).select(line.alias("line"))
    lines_df.coalesce(1).sortWithinPartitions("line").write.text(path)
    return path
