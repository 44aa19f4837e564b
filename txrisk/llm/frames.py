"""DataFrame utilities shared by several operators. All are safe to use on heavily skewed groups."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

# Id tables up to this many rows (16 MB of ids) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000
MAX_LABELS = 1_000

_HASH_RANGE = 1 << 31
_BANDS_PER_PARTITION = 4
_MIN_TILE_FRACTION = 1 / 32


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def literal_table(
    spark: SparkSession,
    name: str,
    records: Sequence[Mapping[str, int]],
    fields: Sequence[str],
) -> DataFrame:
    """Build a broadcast table of integer records in one struct column, `name`. The caller must bound its size."""
    schema = "array<struct<" + ", ".join(f"{field}: bigint" for field in fields) + ">>"
    record = F.explode(F.from_json(F.lit(json.dumps(records)), schema))
    return F.broadcast(spark.range(0, 1, 1, 1).select(record.alias(name)))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its shuffle files, which Spark would otherwise keep until garbage collection."""
    # A new DataFrame runs its own shuffles, so `df` stays usable after the cleanup.
    df_copy = df.select("*")
    checkpointed = materialize(df_copy)
    # Traverse the lineage first, because the cleaner only follows dependencies that have already been visited.
    df_copy.rdd.toDebugString()
    df_copy.rdd.cleanShuffleDependencies()
    return checkpointed


def filter_by_ids(df: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a left_semi or left_anti join against the single-column table `ids`.

    `ids` is counted before the join, so it should be materialized.
    """
    join_key = unique_column_name(df, "id")
    keys_df = ids.toDF(join_key)
    if keys_df.count() <= MAX_BROADCAST_IDS:
        keys_df = F.broadcast(keys_df)
    return df.join(keys_df, column(id_col) == F.col(join_key), how)


def rank_within_groups(
    df: DataFrame,
    group: Column,
    group_sizes: Mapping[int, int],
    order_cols: Sequence[Column],
    rank_col: str,
) -> DataFrame:
    """Add `rank_col`, a zero-based row number per group, in a deterministic pseudo-random order of `order_cols`.

    `group_sizes` maps a bounded number of integer group keys to their row counts. Large groups are split into
    hash-range bands that are ranked by separate tasks; the ranks do not depend on the split. `df` is
    read twice, so it should be materialized.
    """
    spark = df.sparkSession
    split_col, band_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("cut", "band", "before")
    )
    n_bands = _BANDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_band = sum(group_sizes.values()) // n_bands + 1
    splits = [
        {"key": key, "bands": size // rows_per_band + 1}
        for key, size in group_sizes.items()
    ]
    sort_hash = F.pmod(F.xxhash64(F.lit("rank"), *order_cols), F.lit(_HASH_RANGE))
    banded = df.join(
        literal_table(spark, split_col, splits, ["key", "bands"]),
        group == F.col(split_col).key,
    ).withColumn(
        band_col,
        F.struct(
            F.col(split_col).key.alias("key"),
            F.floor(sort_hash * F.col(split_col).bands / _HASH_RANGE).alias("number"),
        ),
    )
    # At most one row per group plus `n_bands`, regardless of table size.
    band_counts = banded.groupBy(F.col(band_col).alias("band")).count()
    band_offset = F.sum("count").over(
        Window.partitionBy("band.key").orderBy("band.number")
    ) - F.col("count")
    offsets = F.broadcast(
        band_counts.select(
            F.struct("band", band_offset.alias("n_rows")).alias(offset_col)
        )
    )
    rank_in_band = (
        F.row_number().over(
            Window.partitionBy(band_col).orderBy(sort_hash, *order_cols)
        )
        - 1
    )
    ranked = banded.join(offsets, F.col(band_col) == F.col(offset_col).band).withColumn(
        rank_col, F.col(offset_col).n_rows + rank_in_band
    )
    return ranked.drop(split_col, band_col, offset_col)


def tiles(
    members: DataFrame, weight: Column, is_query: Column, block_weight: int
) -> DataFrame:
    """Replicate rows into bounded-size tiles so each query row can be compared with every row in its group.

    `members` must have `group` and `id` columns and should be materialized. A group's queries are hash-partitioned
    into blocks of at most about `block_weight`, and all its rows into blocks of the same size, so a large group
    is spread over many tasks even with few queries. Each row appears once per tile (`group`, `query_block`,
    `index_block`) and side (`is_query`) that it belongs to. Groups without queries are dropped.
    """
    query_weight = F.sum(F.when(is_query, weight))
    side_weight = F.least(
        F.greatest(query_weight, F.lit(block_weight * _MIN_TILE_FRACTION)),
        F.lit(block_weight),
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(query_weight / side_weight).alias("query_blocks"),
        F.ceil(F.sum(weight) / side_weight).alias("index_blocks"),
    )
    with_block_counts = Lookup(block_counts.filter("query_blocks > 0"), ["group"]).join(
        members
    )

    def replicate_side(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return df.select(
            *members.columns,
            F.lit(block_col == "query_block").alias("is_query"),
            F.pmod(F.xxhash64("id"), F.col(f"{block_col}s")).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_col}s") - 1)).alias(
                other_block_col
            ),
        )

    queries = replicate_side(
        with_block_counts.filter(is_query), "query_block", "index_block"
    )
    return queries.unionByName(
        replicate_side(with_block_counts, "index_block", "query_block")
    )


def stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    max_per_label: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_per_label` documents per label as (`id`, `label`, `text`), independent of file layout.

    Rows with a null id or label are excluded, and ids are deduplicated per label. Ids are sampled first, so only
    the sampled texts are shuffled. Raises `ValueError` if there are more than `MAX_LABELS` distinct labels.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), label.alias("label")
    ).dropna()
    counts = (
        valid_labels.groupBy("label")
        .agg(F.approx_count_distinct("id"))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct labels")
    # Downsample each label to about twice its quota so that no task has to sort all of a label's rows.
    sample_rate = F.lit(1.0)
    if rate_entries := [
        F.lit(value)
        for name, n in counts
        if n > 2 * max_per_label
        for value in (name, 2 * max_per_label / n)
    ]:
        sample_rate = F.coalesce(
            F.try_element_at(F.create_map(*rate_entries), F.col("label")), sample_rate
        )
    id_hash = F.pmod(F.xxhash64("id"), F.lit(_HASH_RANGE))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(id_hash, "id"))
    sampled_ids = (
        valid_labels.filter(id_hash < sample_rate * _HASH_RANGE)
        .distinct()
        .withColumn("turn", rank)
        .filter(F.col("turn") <= max_per_label)
    )
    texts = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    return (
        texts.join(F.broadcast(sampled_ids), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
