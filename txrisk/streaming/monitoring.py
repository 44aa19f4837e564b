"""Streaming jobs that monitor served models and incoming training data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import (
    DAY,
    time_features,
    days_interval,
    floor_to,
    truncate_to_hour,
    micros_since_origin,
    seconds_between,
)
from txrisk.functions.features import is_fraud, is_legit, is_valid
from txrisk.operators.joins import Lookup, join_many_to_many
from txrisk.operators.ratios import with_ratios
from txrisk.operators.scores import get_run_thresholds, get_valid_scores
from txrisk.operators.thresholds import MAX_FPR
from txrisk.schema import RATIOS
from txrisk.session import run_concurrently
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import read_with_declared_schema
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming.runner import Pace, read_stream, start

MATCH_DAYS = 7

# Columns that ReportMatcher stores for each side of the join. The first is the deduplication key.
_SCORE_COLUMNS = ("score_id", "run_id", "tx_id", "fraud_score", "scored_at")
_REPORT_COLUMNS = ("report_id", "tx_id", "is_fraud", "reported_at")


def daily_statistics_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/daily_statistics")


def start_training_statistics(
    spark: SparkSession, source: str, output_dir: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain class counts, valid row counts and ratio means in `daily_statistics_table`. State is one row per date."""
    features_df = with_ratios(
        read_stream(spark, source, "tx_features", pace)
    ).withColumn("valid", is_valid())
    daily_stats_df = (
        features_df.filter(F.col("tx_datetime").isNotNull())
        .groupBy(time_features("tx_datetime").alias("tx_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_fraud()).alias("n_fraud"),
            F.count_if(is_legit()).alias("n_legit"),
            F.count_if("valid").alias("n_valid"),
            *[
                F.avg(F.when(F.col("valid"), F.col(name))).alias(f"mean_{name}")
                for name in RATIOS
            ],
        )
    )
    table = daily_statistics_table(spark, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits its state when the batch is evaluated, so materialize replayed batches too.
        table.upsert(materialize(batch_df), ["tx_date"], batch_id)

    return start(daily_stats_df, upsert_batch, output_dir, pace)


def hourly_rates_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{output_dir}/hourly_rates",
        F.trunc(time_features("hour_start"), "month"),
    )


def start_alert_rates(
    spark: SparkSession,
    source: str,
    runs_path: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain each served run's hourly alert rate and false-positive rate in `hourly_rates_table`.

    Runs are reloaded for every batch to pick up newly served models. Scores that arrive before
    their run has a threshold stay pending and are counted in the first batch after it becomes available.
    """
    counter = _AlertCounter(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counter.update(
            batch_df,
            read_with_declared_schema(spark, runs_path, "training_runs"),
            batch_id,
        )

    return start(
        read_stream(spark, source, "score_log", pace), process_batch, output_dir, pace
    )


class _AlertCounter:
    """Counts hourly alerts. `ledger` stores deduplicated scores, and `waiting` indexes those pending a threshold."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.ledger = VersionedTable(
            spark, f"{output_dir}/answers", time_features("tx_datetime")
        )
        self.waiting = VersionedTable(spark, f"{output_dir}/waiting")
        self.rates = hourly_rates_table(spark, output_dir)

    def update(self, batch_df: DataFrame, runs_df: DataFrame, batch_id: int) -> None:
        if self.rates.has_load(batch_id):
            return
        scores_df = get_valid_scores(batch_df).select(
            "score_id", "run_id", "tx_datetime", "tx_fraud", "fraud_score"
        )
        deduplicated_df = (
            scores_df.dropna(subset="tx_datetime")
            .distinct()
            .withColumn("load", F.lit(batch_id).cast("bigint"))
        )
        new_df = self.ledger.append_new(deduplicated_df, ["score_id"], batch_id)
        index_df = new_df.select(
            "run_id", "load", time_features("tx_datetime").alias("tx_datetime")
        ).distinct()
        thresholds = get_run_thresholds(
            index_df.union(self.waiting.read()) if self.waiting.exists() else index_df,
            runs_df,
        )

        candidates_df = (
            new_df.unionByName(self._released(thresholds, batch_id))
            if self.waiting.exists()
            else new_df
        )
        if not (
            pending_df := thresholds.join(index_df, "left").filter("threshold IS NULL")
        ).isEmpty():
            self.waiting.append(pending_df.drop("threshold"))
        ready_df = thresholds.join(candidates_df).filter("threshold IS NOT NULL")
        self._count(
            ready_df.withColumn("flagged", F.expr("fraud_score >= threshold")), batch_id
        )

    def _released(self, thresholds: Lookup, batch_id: int) -> DataFrame:
        """Return pending scores that have not been counted yet and whose run now has a threshold."""
        ready_df = thresholds.join(self.waiting.read()).filter(
            f"threshold IS NOT NULL AND load < {batch_id}"
        )
        if self.rates.exists():
            last_counted_df = (
                self.rates.read().groupBy("run_id").agg(F.max("load").alias("counted"))
            )
            ready_df = ready_df.join(last_counted_df, "run_id", "left").filter(
                "counted IS NULL OR load > counted"
            )
        ready_df = materialize(ready_df)
        ready_loads = Lookup(
            ready_df.select("run_id", "load").distinct(), ["run_id", "load"]
        )
        return ready_loads.join(
            self.ledger.read(self.ledger.partitions_of(ready_df)), "left_semi"
        )

    def _count(self, scores_df: DataFrame, batch_id: int) -> None:
        """Add scores to the hourly counts and upsert the recomputed rates."""
        keys = ["run_id", "hour_start"]
        is_flagged = F.col("flagged")
        count_conditions = {
            "n_scored": F.lit(True),
            "n_flagged": is_flagged,
            "n_legit": is_legit(),
            "n_legit_flagged": is_legit() & is_flagged,
        }
        hourly_df = scores_df.groupBy(
            "run_id", truncate_to_hour("tx_datetime").alias("hour_start")
        ).agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        if self.rates.exists():
            hourly_df = materialize(hourly_df)
            existing_df = self.rates.read(self.rates.partitions_of(hourly_df)).join(
                hourly_df, keys, "left_semi"
            )
            combined_df = hourly_df.union(existing_df.select(hourly_df.columns))
            hourly_df = combined_df.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in count_conditions]
            )
        fpr = F.try_divide("n_legit_flagged", "n_legit")
        derived_columns = {
            "alert_rate": F.expr("n_flagged / n_scored"),
            "fpr": fpr,
            "over_cap": F.coalesce(fpr > MAX_FPR, F.lit(False)),
            "load": F.lit(batch_id).cast("bigint"),
        }
        self.rates.upsert(hourly_df.withColumns(derived_columns), keys, batch_id)


class ReportMatcher:
    """Joins scores to fraud reports on the same transaction within the following week, regardless of arrival order.

    Both sides are stored in date-partitioned tables. Each batch joins its new scores to all reports and its
    new reports to earlier batches' scores, reading only the partitions within a week of its own dates.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self.scores = VersionedTable(
            spark, f"{output_dir}/scores", time_features("scored_at")
        )
        self.reports = VersionedTable(
            spark,
            f"{output_dir}/reports",
            F.trunc(time_features("reported_at"), "week"),
        )
        self.pairs = VersionedTable(spark, f"{output_dir}/pairs")

    def start(
        self, score_source: str, report_source: str, pace: Pace = Pace()
    ) -> StreamingQuery:
        """Start a single query over both streams so that they share one checkpoint."""
        scores_df = get_valid_scores(
            read_stream(self.spark, score_source, "score_log", pace)
        ).select(*_SCORE_COLUMNS)
        reports_df = read_stream(
            self.spark, report_source, "fraud_reports", pace
        ).filter("is_fraud IN (0, 1)")
        combined_df = scores_df.unionByName(
            reports_df.select(*_REPORT_COLUMNS), allowMissingColumns=True
        )
        return start(combined_df, self.update, self.output_dir, pace)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.pairs.has_load(batch_id):
            return

        def append_new_records(
            table: VersionedTable, columns: Sequence[str]
        ) -> DataFrame:
            key = columns[0]
            records_df = (
                batch_df.filter(F.col(key).isNotNull()).select(*columns).distinct()
            )
            return table.append_new(
                records_df.withColumn("load", F.lit(batch_id).cast("bigint")),
                [key],
                batch_id,
            )

        join_sides = ((self.scores, _SCORE_COLUMNS), (self.reports, _REPORT_COLUMNS))
        new_scores_df, new_reports_df = run_concurrently(
            self.spark, [partial(append_new_records, *side) for side in join_sides]
        )
        reports_df = _read_nearby_partitions(
            self.reports, "reported_at", new_scores_df, "scored_at", MATCH_DAYS
        )
        pairs_df = _join_scores_to_reports(new_scores_df, reports_df)
        if self.pairs.exists():
            scores_df = _read_nearby_partitions(
                self.scores, "scored_at", new_reports_df, "reported_at", -MATCH_DAYS
            )
            pairs_df = pairs_df.union(
                _join_scores_to_reports(
                    scores_df.filter(F.col("load") < batch_id), new_reports_df
                )
            )
        self.pairs.append(pairs_df, batch_id)


def _read_nearby_partitions(
    table: VersionedTable,
    table_time_column: str,
    df: DataFrame,
    time_column: str,
    offset_days: int,
) -> DataFrame:
    """Read the partitions of `table` covering each date in `df` through that date plus the signed `offset_days`."""
    dates_df = df.select(time_features(time_column).alias("date")).distinct()
    date_range_df = dates_df.select(
        F.explode(F.sequence("date", F.date_add("date", offset_days))).alias(
            table_time_column
        )
    )
    return table.read(table.partitions_of(date_range_df))


def _join_scores_to_reports(scores_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Range join using time buckets of `MATCH_DAYS`. A report can only match scores in its own or the previous bucket."""
    scored_at = F.col("scored_at")
    reported_at = F.col("reported_at")
    bucket_width = MATCH_DAYS * DAY
    report_bucket = floor_to(micros_since_origin(reported_at), bucket_width)
    joined_df = join_many_to_many(
        scores_df.select(
            *_SCORE_COLUMNS,
            floor_to(micros_since_origin(scored_at), bucket_width).alias("period"),
        ),
        reports_df.select(
            *_REPORT_COLUMNS,
            F.explode(F.array(report_bucket - bucket_width, report_bucket)).alias(
                "period"
            ),
        ),
        ["tx_id", "period"],
    )
    matched_df = joined_df.filter(
        reported_at.between(scored_at, scored_at + days_interval(MATCH_DAYS))
    )
    wait_seconds = seconds_between(scored_at, reported_at).alias("wait_seconds")
    return matched_df.select(
        "score_id",
        "report_id",
        "run_id",
        "tx_id",
        "fraud_score",
        "is_fraud",
        wait_seconds,
    )
