"""Build the feature table from the raw feed, as a full Parquet rebuild or incrementally as a versioned table.

Both formats are partitioned by date, and either path can be used as input to the training job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features
from txrisk.operators.joins import Lookup
from txrisk.operators.labels import (
    apply_verdicts,
    get_latest_verdicts,
    with_label_history,
)
from txrisk.operators.transactions import (
    DERIVED_COLUMNS,
    FEED_COLUMNS,
    TRANSACTION_IDENTITY,
    is_usable,
    with_features,
)
from txrisk.schema import DATE_COLUMN
from txrisk.sources.files import DocumentStore
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import CURRENT_BUILD, replace_parquet
from txrisk.sources.versioned import VersionedTable

BATCH_WRITER = "batch"

log = logging.getLogger(__name__)


def rebuild(path: str, feed: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Overwrite the Parquet table at `path` with features for the full feed, correcting labels from any `reports`.

    Each corrected row records its source report, so merging older reports later does not overwrite the label.
    """
    transactions = feed.select(*FEED_COLUMNS).filter(is_usable())
    if reports is not None:
        verdicts = Lookup(get_latest_verdicts(reports), ["tx_id"])
        transactions = materialize(
            apply_verdicts(with_label_history(transactions), verdicts)
        )
    features_df = with_features(transactions).withColumn(
        DATE_COLUMN, time_features("tx_datetime")
    )
    return replace_parquet(features_df, path, [DATE_COLUMN]).drop(DATE_COLUMN)


def open_feature_table(
    spark: SparkSession, path: str, writer: str = BATCH_WRITER
) -> VersionedTable:
    """Open the versioned feature table at `path`. Load numbers are tracked per `writer`."""
    if DocumentStore(spark, path).has(CURRENT_BUILD):
        raise FileExistsError(
            f"{path} holds a plain build, which takes no loads; give them a folder of their own"
        )
    return VersionedTable(
        spark, path, time_features("tx_datetime"), writer, DATE_COLUMN
    )


def bootstrap_from_export(table: VersionedTable, export_df: DataFrame) -> None:
    """Initialize a new table from a previous feature export, providing lookback history for later loads."""
    if table.exists():
        raise FileExistsError(f"{table.path} has begun already")
    label = F.max("tx_fraud").cast("int").alias("tx_fraud")
    table.replace(
        with_features(
            materialize(
                export_df.filter(is_usable()).groupBy(*TRANSACTION_IDENTITY).agg(label)
            )
        )
    )
    refresh_active_dates(table)


def apply_incremental_load(
    table: VersionedTable, feed: DataFrame, load_number: int
) -> None:
    """Insert new transactions and update only the existing rows whose features change as a result.

    The result is equivalent to a full rebuild. Each row also records its `load_number`, its writer
    (`loaded_by`) and the point-in-time daily count that a model would have seen when the row arrived
    (`count_today_when_loaded`).
    """
    with table.revising():
        if table.has_load(load_number):
            log.info("Skipping load %d: %s already holds it", load_number, table.path)
            return
        table.upsert(
            _compute_upserts(table, feed, load_number),
            TRANSACTION_IDENTITY,
            load_number,
        )
        refresh_active_dates(table)


def refresh_active_dates(table: VersionedTable) -> VersionedTable:
    """Incrementally refresh and return the small index of each customer's transaction `dates` in `table`."""
    index = VersionedTable(table.spark, f"{table.path}/_active_dates")
    last_indexed = index.last_load() or 0
    version = table.version()
    if last_indexed < version:
        dates = (
            table.written_after(last_indexed)
            .select("customer_id", time_features("tx_datetime").alias("date"))
            .dropna()
        )
        if index.exists():
            existing_df = index.read().join(
                dates.select("customer_id").distinct(), "customer_id", "left_semi"
            )
            dates = dates.union(existing_df.select("customer_id", F.explode("dates")))
        index.upsert(
            dates.groupBy("customer_id").agg(F.collect_set("date").alias("dates")),
            ["customer_id"],
            version,
        )
    return index


def _compute_upserts(
    table: VersionedTable, feed: DataFrame, load_number: int
) -> DataFrame:
    audit_columns = {
        "load_number": F.lit(load_number),
        "loaded_by": F.lit(table.writer),
    }
    incoming_df = (
        feed.select(*FEED_COLUMNS).filter(is_usable()).withColumns(audit_columns)
    )
    if not table.exists():
        return with_features(incoming_df).withColumn(
            "count_today_when_loaded", F.col("customer_tx_count_today")
        )

    new_row_defaults = {
        "count_today_when_loaded": F.lit(None).cast("bigint"),
        "revised": F.lit(True),
    }
    new_df = materialize(table.unseen(incoming_df.distinct(), ["tx_id"])).withColumns(
        new_row_defaults
    )
    features = F.struct(*DERIVED_COLUMNS)
    stored_features = F.col("stored")
    existing_df = (
        _read_affected_and_lookback_rows(table, new_df)
        .withColumn("stored", features)
        .drop(*DERIVED_COLUMNS)
    )
    recomputed_df = with_features(
        materialize(new_df.unionByName(existing_df, allowMissingColumns=True))
    )
    count_at_load = F.when(
        stored_features.isNull(), F.col("customer_tx_count_today")
    ).otherwise(F.col("count_today_when_loaded"))
    changed_df = recomputed_df.filter(
        F.col("revised") & ~features.eqNullSafe(stored_features)
    )
    return changed_df.withColumn("count_today_when_loaded", count_at_load).drop(
        "revised", "stored"
    )


def _read_affected_and_lookback_rows(
    table: VersionedTable, new_df: DataFrame
) -> DataFrame:
    """Read the existing rows that new transactions may affect (`revised`), plus the lookback rows they depend on.

    A transaction affects later rows on the same date and, through the time since the previous transaction,
    the customer's next active date, regardless of the gap. Only the required date partitions are read.
    """
    customers = Lookup(new_df.select("customer_id").distinct(), ["customer_id"])
    existing_dates = customers.join(
        refresh_active_dates(table).read(), "left_semi"
    ).select(
        "customer_id", F.explode("dates").alias("date"), F.lit(False).alias("touched")
    )
    date_window = Window.partitionBy("customer_id").orderBy("date")
    active_dates = (
        existing_dates.union(
            new_df.select("customer_id", time_features("tx_datetime"), F.lit(True))
        )
        .groupBy("customer_id", "date")
        .agg(F.bool_or("touched").alias("touched"))
        .withColumn(
            "revised",
            F.col("touched") | F.lag("touched", default=False).over(date_window),
        )
        .withColumn(
            "needed",
            F.col("revised") | F.lead("touched", default=False).over(date_window),
        )
    )
    date_lookup = Lookup(
        active_dates.filter("needed").select("customer_id", "date", "revised"),
        ["customer_id", "date"],
    )
    partitions = table.partitions_of(
        date_lookup.rows.withColumnRenamed("date", "tx_datetime")
    )
    return date_lookup.join(
        table.read(partitions).withColumn("date", time_features("tx_datetime"))
    ).drop("date")
