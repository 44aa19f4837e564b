"""Skew-tolerant running sums and maxima within groups.

A window partitioned by a key sends all of that key's rows to one task. This module instead range-partitions
rows by (keys, order) into partitions of roughly equal size, so a large group spans many tasks. Each partition
is aggregated independently and then offset by the group's aggregate over the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.sources.scratch import materialize

RANGE_ID = "_range"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function that merges its results across range partitions."""

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]


def cumulative_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the group's rows up to and including the current row."""
    return RunningAggregate(F.sum, value, _CUMULATIVE_FRAME, _null_safe_add)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the entire group."""
    return RunningAggregate(
        F.sum,
        value,
        _UNBOUNDED_FRAME,
        lambda within, across: F.coalesce(across, within),
    )


def cumulative_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the group's rows up to and including the current row."""
    return RunningAggregate(F.max, value, _CUMULATIVE_FRAME, F.greatest)


def preceding_max(value: Column | str) -> RunningAggregate:
    """Define a maximum over the group's preceding rows. Equivalent to `lag` if values increase in sort order."""
    return RunningAggregate(F.max, value, _PRECEDING_FRAME, F.greatest)


class RangePartitions:
    """A DataFrame range-partitioned by (keys, order), with the partition ID in the `RANGE_ID` column.

    Spark picks partition boundaries from a random sample, so the result is checkpointed: every pass,
    and every retry after a lost executor, must see the same partitions.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ):
        self.keys = list(keys)
        self.order = list(order_by)
        self.rows = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                RANGE_ID, F.spark_partition_id()
            )
        )
        self.count = max(self.rows.rdd.getNumPartitions(), 1)

    def accumulate(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate to `df`, which must be `self.rows`, optionally with extra columns."""
        range_window = Window.partitionBy(RANGE_ID, *self.keys).orderBy(*self.order)
        partial_cols = {
            name: spec.aggregate(spec.value).over(range_window.rowsBetween(*spec.frame))
            for name, spec in aggregates.items()
        }
        partial_df = df.repartitionById(self.count, F.col(RANGE_ID)).withColumns(
            partial_cols
        )
        if self.count == 1:
            return partial_df.drop(RANGE_ID)
        join_condition = [
            F.col(name).eqNullSafe(F.col("_across")[name])
            for name in (RANGE_ID, *self.keys)
        ]
        merged_cols = {
            name: spec.combine(F.col(name), F.col("_across")[name])
            for name, spec in aggregates.items()
        }
        offsets_df = F.broadcast(self._offsets(df, aggregates))
        return (
            partial_df.join(offsets_df, join_condition, "left")
            .withColumns(merged_cols)
            .drop(RANGE_ID, "_across")
        )

    def _offsets(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Compute offsets for groups that span multiple partitions, returning at most two rows per partition."""
        subtotals_df = df.groupBy(RANGE_ID, *self.keys).agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy(RANGE_ID)
        preceding = window.rowsBetween(*_PRECEDING_FRAME)
        unbounded = window.rowsBetween(*_UNBOUNDED_FRAME)
        offset_cols = [
            spec.aggregate(name)
            .over(unbounded if spec.frame == _UNBOUNDED_FRAME else preceding)
            .alias(name)
            for name, spec in aggregates.items()
        ]
        offsets_df = subtotals_df.select(
            RANGE_ID,
            *self.keys,
            *offset_cols,
            F.count("*").over(unbounded).alias("_span"),
        ).filter("_span > 1")
        return offsets_df.select(
            F.struct(RANGE_ID, *self.keys, *aggregates).alias("_across")
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed per `keys` and sorted by `order_by`. Tie order is nondeterministic."""
    partitions = RangePartitions(df, keys, order_by)
    return partitions.accumulate(partitions.rows, **aggregates)


def _null_safe_add(within: Column, across: Column) -> Column:
    return F.coalesce(within + across, within, across)
