"""Update the labels of an existing training table from late-arriving fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txrisk.jobs.feature_table import open_feature_table
from txrisk.operators.joins import PartitionedWriteLookup, Lookup
from txrisk.operators.labels import (
    apply_verdicts,
    get_latest_verdicts,
    has_newer_verdict,
    with_label_history,
)
from txrisk.operators.transactions import TRANSACTION_IDENTITY
from txrisk.schema import DATE_COLUMN
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import replace_parquet
from txrisk.sources.versioned import VersionedTable


def relabel(path: str, reports: DataFrame) -> None:
    """Merge reports into the feature table at `path`: upsert if it is versioned, rewrite if it is plain Parquet."""
    spark = reports.sparkSession
    if VersionedTable(spark, path).exists():
        merge_reports(open_feature_table(spark, path), reports)
    else:
        verdicts = Lookup(get_latest_verdicts(reports), ["tx_id"])
        replace_parquet(
            apply_verdicts(with_label_history(spark.read.parquet(path)), verdicts),
            path,
            [DATE_COLUMN],
        )


def merge_reports(
    table: VersionedTable, reports: DataFrame, initial_df: DataFrame | None = None
) -> None:
    """Relabel and upsert only the existing rows that have a newer verdict.

    Each row records the report its label came from, so merges are idempotent and order-independent.
    If the table does not exist yet, it is initialized from `initial_df`.
    """
    verdicts = PartitionedWriteLookup(
        get_latest_verdicts(reports), ["tx_id"], table.PARTITION_COLUMN
    )
    if initial_df is not None and not table.exists():
        df = table.with_partition(initial_df) if verdicts.shuffles() else initial_df
        table.replace(apply_verdicts(with_label_history(df), verdicts))
        return
    with table.revising():
        existing_df = with_label_history(table.read())
        stale_df = materialize(
            verdicts.join(existing_df)
            .filter(has_newer_verdict())
            .select(existing_df.columns)
        )
        if not stale_df.isEmpty():
            table.upsert(apply_verdicts(stale_df, verdicts), TRANSACTION_IDENTITY)
