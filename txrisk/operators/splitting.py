"""Time-based train, validation and test splits, defined relative to a table's latest timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, days_interval, timestamp_ntz_literal
from txrisk.functions.features import is_fraud, is_labelled, is_valid
from txrisk.functions.numbers import sum_if
from txrisk.operators.joins import Lookup
from txrisk.operators.running import cumulative_sum, with_running_aggregates
from txrisk.schema import DATE_COLUMN, TIME_COLUMN
from txrisk.sources.tables import create_local_dataframe

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
VALIDATION_DAYS = 7
TEST_DAYS = 7


@dataclass(frozen=True)
class TimeSplit:
    """Boundaries of the three splits. Start bounds are inclusive; rows with a null timestamp are excluded.

    The bounds are literals in the query plan, so their filters are pushed down to the Parquet scan.
    For a table partitioned `by_date`, they also enable partition pruning.
    """

    latest: datetime | None
    validation_days: int = VALIDATION_DAYS
    test_days: int = TEST_DAYS
    time_column: str = TIME_COLUMN
    time_type: str = "timestamp_ntz"
    by_date: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        time_column: str = TIME_COLUMN,
        validation_days: int = VALIDATION_DAYS,
        test_days: int = TEST_DAYS,
    ) -> TimeSplit:
        """Compute the bounds in one scan of the time column. All splits are empty if no row has a timestamp."""
        if validation_days < 0 or test_days < 0:
            raise ValueError("slice lengths must not be negative")
        latest_df = df.agg(F.max(time_column).alias("latest"))
        (latest,) = latest_df.select(F.col("latest").cast("timestamp_ntz")).first()
        by_date = time_column == TIME_COLUMN and DATE_COLUMN in df.columns
        return cls(
            latest,
            validation_days,
            test_days,
            time_column,
            latest_df.schema[0].dataType.simpleString(),
            by_date,
        )

    def require_rows(self) -> TimeSplit:
        if self.latest is None:
            raise ValueError(f"no row has a {self.time_column}")
        return self

    @property
    def test_start(self) -> datetime | None:
        return self.latest and self.latest - timedelta(days=self.test_days)

    @property
    def validation_start(self) -> datetime | None:
        return self.latest and self.test_start - timedelta(days=self.validation_days)

    def is_train(self) -> Column:
        return self._before(self.validation_start)

    def is_validation(self) -> Column:
        return self._from(self.validation_start) & self._before(self.test_start)

    def is_test(self) -> Column:
        return self._from(self.test_start)

    def with_name(self, df: DataFrame) -> DataFrame:
        """Add `split_name`, dropping rows with a null timestamp."""
        split_name = (
            F.when(self.is_test(), TEST)
            .when(self.is_train(), TRAIN)
            .otherwise(VALIDATION)
        )
        return df.filter(F.col(self.time_column).isNotNull()).withColumn(
            "split_name", split_name
        )

    def held_out(self, df: DataFrame) -> DataFrame:
        """Return the validation and test rows with a `split_name` column."""
        return self.with_name(df.filter(self._from(self.validation_start)))

    def slices(self, df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (
            df.filter(self.is_train()),
            df.filter(self.is_validation()),
            df.filter(self.is_test()),
        )

    def _from(self, bound: datetime | None) -> Column:
        time_filter = F.col(self.time_column) >= timestamp_ntz_literal(bound).cast(
            self.time_type
        )
        return (
            time_filter
            & (F.col(DATE_COLUMN) >= timestamp_ntz_literal(bound).cast("date"))
            if self.by_date
            else time_filter
        )

    def _before(self, bound: datetime | None) -> Column:
        time_filter = F.col(self.time_column) < timestamp_ntz_literal(bound).cast(
            self.time_type
        )
        return (
            time_filter
            & (F.col(DATE_COLUMN) <= timestamp_ntz_literal(bound).cast("date"))
            if self.by_date
            else time_filter
        )


def train_slice(df: DataFrame) -> DataFrame:
    """Return the rows before the table's validation and test weeks."""
    return df.filter(TimeSplit.of(df).is_train())


def summarize_slices(df: DataFrame, split: TimeSplit) -> DataFrame:
    """Return the bounds, size, class balance and skipped row count of each split, including empty splits."""
    counts = {
        "n_rows": F.count("*"),
        "n_fraud": F.count_if(is_fraud()),
        "n_unlabelled": F.count("*") - F.count_if(is_labelled()),
        "n_skipped": F.count_if(~is_valid()),
        "n_customers": F.count_distinct("customer_id"),
    }
    counts_df = (
        split.with_name(df)
        .groupBy("split_name")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    bounds_df = create_local_dataframe(
        df.sparkSession,
        [
            (TRAIN, None, split.validation_start),
            (VALIDATION, split.validation_start, split.test_start),
            (TEST, split.test_start, None),
        ],
        "split_name string, starts_at timestamp_ntz, ends_before timestamp_ntz",
    )
    summary_df = bounds_df.join(counts_df, "split_name", "left").fillna(0, list(counts))
    return summary_df.withColumn("fraud_share", F.try_divide("n_fraud", "n_rows"))


def overlap_with_train(df: DataFrame, split: TimeSplit) -> DataFrame:
    """Measure ID overlap with the training split, per held-out split and ID column.

    A shared tx_id indicates data leakage. `n_known_fraud` counts fraud on IDs that also have fraud in train: these
    cards or terminals may already be blocked, so detecting them inflates recall. Splits are compared in one
    aggregation to avoid a join.
    """
    id_columns = ["tx_id", "customer_id", "terminal_id"]
    ids_df = split.with_name(df).unpivot(
        ["split_name", "tx_fraud"], id_columns, "id_column", "id"
    )

    def count_split(name: str) -> Column:
        in_split = F.col("split_name") == name
        counts = F.count_if(in_split).alias("n_rows"), F.count_if(
            in_split & is_fraud()
        ).alias("n_fraud")
        return F.struct(F.lit(name).alias("split_name"), *counts)

    held_out_df = (
        ids_df.dropna(subset="id")
        .groupBy("id_column", "id")
        .agg(
            count_split(TRAIN).alias("train"),
            F.array(count_split(VALIDATION), count_split(TEST)).alias("later"),
        )
        .select("id_column", "train", F.inline("later"))
        .filter("n_rows > 0")
    )
    in_train = F.col("train.n_rows") > 0
    return held_out_df.groupBy("split_name", "id_column").agg(
        F.count("*").alias("n_ids"),
        F.count_if(in_train).alias("n_known_ids"),
        F.sum("n_rows").alias("n_rows"),
        sum_if(in_train, "n_rows").alias("n_known_rows"),
        F.sum("n_fraud").alias("n_fraud"),
        sum_if(F.col("train.n_fraud") > 0, "n_fraud").alias("n_known_fraud"),
    )


def daily_split_plan(
    df: DataFrame, validation_days: int = VALIDATION_DAYS, test_days: int = TEST_DAYS
) -> DataFrame:
    """Compute the split sizes and class weights for a training run on each date in the table.

    A run's split boundary falls within an earlier date, at the time of day of the run date's last row.
    Each date's rows are therefore counted once on either side of its two boundaries, and the split sizes
    are cumulative sums of those counts. This avoids joining each row to every run that would include it.
    """
    lookback_days = {"test": test_days, "validation": test_days + validation_days}
    dated_df = df.filter(F.col(TIME_COLUMN).isNotNull()).select(
        time_features(TIME_COLUMN).alias("date"),
        F.col(TIME_COLUMN).alias("time"),
        is_fraud().alias("fraud"),
    )
    with_cutoffs_df = Lookup(
        _split_boundaries_by_date(dated_df, lookback_days), ["date"]
    ).join(dated_df, "left")

    # Map each running total to (split whose start is the cutoff, filter for the rows to count).
    total_specs = {
        "before_test": ("test", F.lit(True)),
        "n_train": ("validation", F.lit(True)),
        "n_train_fraud": ("validation", F.col("fraud")),
    }
    increments = [_increment("seen", 0, F.count("*"), F.max("time"))]
    for total_name, (split_name, condition) in total_specs.items():
        n_before_cutoff = F.count_if(
            condition & (F.col("time") < F.col(f"{split_name}_cut"))
        )
        increments.append(
            _increment(total_name, lookback_days[split_name], n_before_cutoff)
        )
        increments.append(
            _increment(
                total_name,
                lookback_days[split_name] + 1,
                F.count_if(condition) - n_before_cutoff,
            )
        )
    total_names = ("seen", *total_specs)
    increments_df = (
        with_cutoffs_df.groupBy("date")
        .agg(F.array(*increments).alias("increments"))
        .select(F.inline("increments"))
        .groupBy("run_date")
        .agg(
            F.max("latest").alias("latest"),
            *[
                F.expr(f"sum(if(total = '{name}', n, 0)) AS {name}")
                for name in total_names
            ],
        )
    )
    plan_df = with_running_aggregates(
        increments_df,
        [],
        ["run_date"],
        **{name: cumulative_sum(name) for name in total_names},
    )
    n_train = F.col("n_train")
    n_fraud = F.col("n_train_fraud")
    has_both_classes = (n_fraud > 0) & (n_fraud < n_train)
    return plan_df.filter(F.col("latest").isNotNull()).select(
        "run_date",
        (F.col("latest") - days_interval(lookback_days["validation"])).alias(
            "validation_start"
        ),
        (F.col("latest") - days_interval(lookback_days["test"])).alias("test_start"),
        "n_train",
        (F.col("before_test") - n_train).alias("n_validation"),
        (F.col("seen") - F.col("before_test")).alias("n_test"),
        "n_train_fraud",
        F.when(has_both_classes, n_train / (2 * (n_train - n_fraud))).alias(
            "weight_for_legit"
        ),
        F.when(has_both_classes, n_train / (2 * n_fraud)).alias("weight_for_fraud"),
    )


def _split_boundaries_by_date(
    dated_df: DataFrame, lookback_days: dict[str, int]
) -> DataFrame:
    """Return the timestamps within each date at which later runs start their test and validation splits."""
    split_starts = [
        F.struct(
            F.lit(name).alias("slice"),
            (F.col("latest") - days_interval(days)).alias("cut"),
        )
        for name, days in lookback_days.items()
    ]
    cutoffs_df = (
        dated_df.groupBy("date")
        .agg(F.max("time").alias("latest"))
        .select(F.inline(F.array(*split_starts)))
    )
    return cutoffs_df.groupBy(time_features("cut").alias("date")).agg(
        *[
            F.max(F.when(F.col("slice") == name, F.col("cut"))).alias(f"{name}_cut")
            for name in lookback_days
        ]
    )


def _increment(
    total_name: str, offset_days: int, count: Column, latest: Column | None = None
) -> Column:
    """Build a date's increment to a running total, applied to runs at least `offset_days` days later."""
    return F.struct(
        F.date_add("date", offset_days).alias("run_date"),
        F.lit(total_name).alias("total"),
        count.alias("n"),
        (timestamp_ntz_literal(None) if latest is None else latest).alias("latest"),
    )
