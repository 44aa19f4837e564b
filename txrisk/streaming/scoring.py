"""Streaming model scoring for feature files and the raw transaction feed."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.jobs.feature_table import (
    apply_incremental_load,
    open_feature_table,
    bootstrap_from_export,
)
from txrisk.jobs.scoring import ServedModel
from txrisk.operators.joins import Lookup
from txrisk.session import repartition_small_scan
from txrisk.sources.tracking import TrackingStore
from txrisk.sources.versioned import STREAM_WRITER, VersionedTable
from txrisk.streaming.runner import Pace, read_stream, start

log = logging.getLogger(__name__)


class StreamScorer:
    """Scores every valid incoming row and appends the result to the `decisions` table.

    Passing `version` pins the model version. Otherwise, the promoted version (or the latest, if none is promoted)
    is resolved before each batch and loaded without a restart. Each batch uses a single model and that model's
    decision policy, and every row records the model version.
    """

    _source_table = "tx_features"

    def __init__(
        self,
        spark: SparkSession,
        store: TrackingStore,
        model_name: str,
        output_dir: str,
        version: int | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.decisions = VersionedTable(spark, f"{output_dir}/decisions")
        self._store = store
        self._pinned_version = version
        self._served = ServedModel.load(store, model_name, version)

    def start(
        self,
        source: str,
        trigger_config: Pace = Pace(),
        after_batch: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. `after_batch` runs after each batch is committed and must be idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.update(batch_df, batch_id)
            if after_batch is not None:
                after_batch()

        return start(
            read_stream(self.spark, source, self._source_table, trigger_config),
            process_batch,
            self.output_dir,
            trigger_config,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.decisions.has_load(batch_id):
            decisions_df = self._decide(batch_df, batch_id)
            self.decisions.append(
                decisions_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id,
            )

    def _decide(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._current().decide(repartition_small_scan(batch_df))

    def _current(self) -> ServedModel:
        target_version = self._store.serving_version(
            self._served.version.model_name, self._pinned_version
        )
        if target_version != self._served.version:
            log.info(
                "Moving to version %d of %s",
                target_version.model_version,
                target_version.model_name,
            )
            self._served = ServedModel.load(
                self._store, target_version.model_name, target_version.model_version
            )
        return self._served


class FeedScorer(StreamScorer):
    """Scores each usable transaction in the raw feed once and keeps the `features` table up to date for training.

    Each decision is stored with its feature values as of scoring time. A late-arriving transaction updates the
    features of subsequent transactions, but not their decisions.

    `history` is the feature export that precedes the feed. It bootstraps the table, excluding transactions that
    are also in the first batch, so that existing customers do not appear new to the model.
    """

    _source_table = "card_transactions"

    def __init__(
        self,
        spark: SparkSession,
        store: TrackingStore,
        model_name: str,
        output_dir: str,
        version: int | None = None,
        history: DataFrame | None = None,
    ):
        super().__init__(spark, store, model_name, output_dir, version)
        self.features = open_feature_table(
            spark, f"{output_dir}/features", STREAM_WRITER
        )
        self._history = history

    def _decide(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        table = self.features
        if self._history is not None and not table.exists():
            batch_tx_ids = Lookup(batch_df.select("tx_id").distinct(), ["tx_id"])
            bootstrap_from_export(table, batch_tx_ids.join(self._history, "left_anti"))
        apply_incremental_load(table, batch_df, batch_id)
        is_current_batch = (F.col("loaded_by") == table.writer) & (
            F.col("load_number") == batch_id
        )
        return self._current().decide_or_skip(
            table.read(table.partitions_of(batch_df)).filter(is_current_batch)
        )
