"""Register pending runs as new versions in the model registry."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from txrisk.functions.clock import timestamp_ntz_literal
from txrisk.operators.registry import assign_next_versions
from txrisk.sources.versioned import VersionedTable


def register_pending_runs(registry: VersionedTable, runs: DataFrame) -> DataFrame:
    """Append a version for each run awaiting registration and return the new rows. The write is idempotent."""
    now = timestamp_ntz_literal(datetime.now(UTC).replace(tzinfo=None))
    with registry.revising():
        registry.append(
            assign_next_versions(runs, registry.read()).withColumn("created_at", now)
        )
        return registry.last_written()
