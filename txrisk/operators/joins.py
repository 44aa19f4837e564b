"""Skew-resistant joins."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from txrisk.sources.scratch import materialize

# A key is hot if it exceeds this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001

# Target number of rows per key that a task receives from each side of a many-to-many join.
ROWS_PER_SHARD = 10_000

# Hash buckets per output partition. Assigning buckets to tasks keeps the layout table small at any row count.
_BUCKETS_PER_PART = 64

_PROBES_PER_SHARD = 100
_SALT = "_salt"
_BUCKET, _TASK = "_bucket", "_task"
_MARKER_TYPES = (LongType(), TimestampNTZType(), TimestampType())
_MAX_MARKERS = 3
_WORD_BYTES = 8
_VARIABLE_LENGTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class Lookup:
    """A lookup table with one row per join key, materialized and sized to choose a join strategy.

    If it fits within `spark.sql.autoBroadcastJoinThreshold`, it is broadcast to avoid shuffling the large side.
    Otherwise both sides are shuffled, and hot keys are salted across all shuffle partitions.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = materialize(df)
        size_aggs = [
            F.sum(_row_bytes(schema)) for schema in (df.schema, df.select(*keys).schema)
        ]
        self.n_rows, self._n_bytes, self._n_key_bytes = self.rows.agg(
            F.count("*"), *size_aggs
        ).first()

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the lookup table. Supports inner, left, left_semi and left_anti joins."""
        lookup_df, n_bytes = self.rows, self._n_bytes
        if how in ("left_semi", "left_anti"):
            lookup_df = self.rows.select(*self.keys)
            n_bytes = self._n_key_bytes
        if (n_bytes or 0) <= _get_broadcast_threshold(facts.sparkSession):
            joined = facts.join(F.broadcast(lookup_df), self.keys, how)
        else:
            joined = self._salted_join(facts, lookup_df, how)
        added_cols = [name for name in joined.columns if name not in facts.columns]
        return joined.select(*map(_quoted_col, [*facts.columns, *added_cols]))

    def _salted_join(
        self, facts: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = self._hot_keys(facts)
        # A few ID and timestamp columns distinguish rows within an input split without blocking column pruning.
        # The partition ID also separates duplicate rows across partitions and is stable across task retries.
        salt_cols = [
            field.name
            for field in facts.schema
            if field.name not in self.keys and field.dataType in _MARKER_TYPES
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *salt_cols[:_MAX_MARKERS])
        salted = facts.withColumn(
            _SALT,
            F.when(is_hot, F.pmod(row_hash, F.lit(n_salts)).cast("int")).otherwise(0),
        )
        salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
        return salted.join(
            lookup_df.withColumn(_SALT, F.explode(salts)), [*self.keys, _SALT], how
        ).drop(_SALT)

    def _hot_keys(self, facts: DataFrame) -> Column:
        """Build a predicate matching every hot key, using a fixed-size sketch. False positives are harmless."""
        key_hash = F.xxhash64(
            *[F.col(key).cast(self.rows.schema[key].dataType) for key in self.keys]
        )
        (frequent_hashes,) = (
            facts.select(key_hash.alias("hash"))
            .freqItems(["hash"], HOT_KEY_FRACTION)
            .first()
        )
        return key_hash.isin(frequent_hashes)


class PartitionedWriteLookup(Lookup):
    """A lookup for wide fact tables written partitioned by `partition_col`, a non-null, low-cardinality column.

    A shuffle join leaves the facts clustered by that column, so the write needs no second shuffle. A key-only
    join first determines which tasks need each lookup row; both sides are then repartitioned to those tasks.
    The fact table is scanned several times, so it must be deterministic.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], partition_col: str):
        super().__init__(df, keys)
        self.part = partition_col

    def shuffles(self) -> bool:
        """Return whether both the measured size and Spark's size estimate exceed the broadcast threshold."""
        estimated_bytes = (
            self.rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return min(self._n_bytes or 0, estimated_bytes) > _get_broadcast_threshold(
            self.rows.sparkSession
        )

    def _salted_join(
        self, facts: DataFrame, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        if self.part not in facts.columns:
            return super()._salted_join(facts, lookup_df, how)
        n_tasks = max(
            int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            facts.rdd.getNumPartitions(),
        )
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(_BUCKETS_PER_PART))
        layout = F.broadcast(self._lay_out(facts, bucket, n_tasks))

        def get_task_id(offset: Column) -> Column:
            return F.floor(
                (F.col("_start") + F.pmod(offset, "_size")) / F.col("_task_size")
            ).cast("int")

        def repartition_by_task(task_id: Column, df: DataFrame) -> DataFrame:
            bucketed = df.withColumn(_BUCKET, bucket).join(
                layout, [self.part, _BUCKET], "left"
            )
            return bucketed.select(
                *map(_quoted_col, df.columns), task_id.alias(_TASK)
            ).repartitionById(n_tasks, _TASK)

        # To spread hot keys, hash each fact row to one of its bucket's tasks and replicate lookup rows to all of them.
        salt_cols = [
            _quoted_col(field.name)
            for field in facts.schema
            if field.dataType in _MARKER_TYPES
        ]
        fact_task = get_task_id(F.xxhash64(F.spark_partition_id(), *salt_cols))
        lookup_tasks = F.explode(
            F.sequence(get_task_id(F.lit(0)), get_task_id(F.col("_size") - 1))
        )
        matched = super()._salted_join(
            facts.select(*self.keys, self.part), lookup_df.hint("shuffle_hash"), "inner"
        )
        # Put the partition column first so the write can reuse the join's sort order.
        join_keys = [self.part, _TASK, *self.keys]
        return (
            repartition_by_task(fact_task, facts)
            .join(repartition_by_task(lookup_tasks, matched.distinct()), join_keys, how)
            .drop(_TASK)
        )

    def _lay_out(self, facts: DataFrame, bucket: Column, n_tasks: int) -> DataFrame:
        """Compute each bucket's row offset (`_start`) and `_size` in partition order, plus rows per task (`_task_size`)."""
        bucket_sizes = facts.groupBy(self.part, bucket.alias(_BUCKET)).agg(
            F.count("*").alias("_size")
        )
        start_offset = F.sum("_size").over(Window.orderBy(self.part, _BUCKET)) - F.col(
            "_size"
        )
        task_size = F.ceil(F.sum("_size").over(Window.partitionBy()) / n_tasks)
        return materialize(
            bucket_sizes.withColumns({"_start": start_offset, "_task_size": task_size})
        )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """The inner join of two tables of distinct rows, in either or both of which a key may be frequent.

    Each side of a frequent key is hashed into shards, and every shard of one side meets every shard of the
    other under a join key of its own. All other rows are shuffled once, as in a plain join. The result is
    the same for any numbers of shards, so these are only estimated.
    """
    sample_fraction = min(_PROBES_PER_SHARD / rows_per_shard, 1.0)
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )

    def estimate_shards(side_filter: Column) -> Column:
        return F.floor(F.count_if(side_filter) / (sample_fraction * rows_per_shard)) + 1

    shard_counts = (
        tagged_keys.sample(sample_fraction, seed=0)
        .groupBy(*keys)
        .agg(
            estimate_shards(F.col("is_left")).alias("_left_shards"),
            estimate_shards(~F.col("is_left")).alias("_right_shards"),
        )
    )
    hot_keys = Lookup(
        shard_counts.filter("_left_shards > 1 OR _right_shards > 1"), keys
    )
    if hot_keys.n_rows == 0:
        return left.join(right, list(keys))

    def with_shards(df: DataFrame, shard_col: str, other_shard_col: str) -> DataFrame:
        return hot_keys.join(df, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.expr(f"coalesce({shard_col}s, 1)")).alias(
                shard_col
            ),
            F.explode(
                F.expr(f"sequence(0L, coalesce({other_shard_col}s, 1) - 1)")
            ).alias(other_shard_col),
        )

    shard_cols = ["_left_shard", "_right_shard"]
    return (
        with_shards(left, *shard_cols)
        .join(with_shards(right, *reversed(shard_cols)), [*keys, *shard_cols])
        .drop(*shard_cols)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold`, a number with a unit such as 10m or 10MB, in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: one word per field, two words of overhead, and any variable-length data."""
    return _record_bytes(
        [(_quoted_col(field.name), field.dataType) for field in schema]
    )


def _record_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    variable_sizes = [
        F.zeroifnull(_variable_length_bytes(value, dtype))
        for value, dtype in fields
        if isinstance(dtype, _VARIABLE_LENGTH_TYPES)
    ]
    return sum(variable_sizes, F.lit(_WORD_BYTES * (len(fields) + 2)).cast("bigint"))


def _variable_length_bytes(value: Column, dtype: DataType) -> Column:
    """Recursively estimate the size of a `_VARIABLE_LENGTH_TYPES` value, excluding its fixed-width word."""
    if isinstance(dtype, StructType):
        return _record_bytes([(value[field.name], field.dataType) for field in dtype])
    if isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        return _record_bytes(
            [(F.map_keys(value), keys_type), (F.map_values(value), values_type)]
        )
    if not isinstance(dtype, ArrayType):
        return F.octet_length(value)
    fixed_bytes = F.array_size(value).cast("bigint") * _WORD_BYTES
    if not isinstance(dtype.elementType, _VARIABLE_LENGTH_TYPES):
        return fixed_bytes
    return F.aggregate(
        value,
        fixed_bytes,
        lambda acc, x: acc
        + F.coalesce(_variable_length_bytes(x, dtype.elementType), F.lit(0)),
    )
