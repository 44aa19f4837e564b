"""Test consistent hashing against a sequential reference, and check shard balance and key movement."""

from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_texts, documents
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)
from txrisk.llm.sharding import assign_shards, build_hash_ring, write_shards


def assert_balanced_and_contiguous(sharded_df, n_shards):
    assignments = collect_rows(sharded_df.select("shard", "slot"))
    shard_sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


def test_keys_overflow_clockwise_from_full_shards(spark):
    keys_df = spark.range(1_003).selectExpr(
        "id AS doc_id", f"pmod(xxhash64(id), {2**48}) AS position"
    )
    positions, owners = zip(*build_hash_ring(spark, 5, 4), strict=True)

    def find_arc(position):
        return bisect_left(positions, position) % len(positions)

    unassigned = sorted(find_arc(row.position) for row in keys_df.collect())
    capacity = [201] * 3 + [200] * 2
    expected = Counter()
    for hops in range(len(owners)):
        for arc in list(unassigned):
            if capacity[shard := owners[(arc + hops) % len(owners)]]:
                capacity[shard] -= 1
                unassigned.remove(arc)
                expected[arc, owners[arc], shard] += 1
    sharded_df = assign_shards(keys_df, 5, virtual_nodes=4)
    assert (
        Counter(
            (find_arc(row.position), row.home_shard, row.shard)
            for row in sharded_df.collect()
        )
        == expected
    )
    assert_balanced_and_contiguous(sharded_df, 5)


def test_adding_a_shard_moves_few_keys_and_with_slack_only_to_the_new_shard(spark):
    keys_df = spark.range(20_000).withColumnRenamed("id", "doc_id")

    def get_move_destinations(slack):
        before, after = (
            dict(
                collect_rows(
                    assign_shards(keys_df, n, slack=slack).select("doc_id", "shard")
                )
            )
            for n in (8, 9)
        )
        return [shard for key, shard in after.items() if shard != before[key]]

    assert len(get_move_destinations(slack=0)) < 1.5 * 20_000 / 9
    assert set(get_move_destinations(slack=0.25)) == {8}


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_split_across_tasks_and_result_is_independent_of_partitioning(
    spark,
):
    df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN string(id) WHEN 1 THEN 'hot' END AS source"
    )
    sharded_df = assign_shards(df, 8, "source", ["id"])
    assert_balanced_and_contiguous(sharded_df, 8)
    assert (
        max(
            n
            for _, n in collect_rows(sharded_df.groupBy(F.spark_partition_id()).count())
        )
        < 2_500
    )
    assert not any(
        operator in physical_plan(sharded_df)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            assign_shards(df.repartition(2), 8, "source", ["id"]), sharded_df
        )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, edge_case_texts()).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "'x' AS Shard", "1 AS _arc"
    )
    sharded_df = assign_shards(docs.union(docs), 3)
    assert_balanced_and_contiguous(sharded_df, 3)
    write_shards(sharded_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        written_df.select("doc_id", "text", "_arc"), docs.union(docs).drop("shard")
    )
    by_file = (
        written_df.select(F.input_file_name().alias("file"), "slot")
        .toPandas()
        .groupby("file")
    )
    assert by_file.slot.is_monotonic_increasing.all()


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    sharded_df = assign_shards(documents(spark, ["text"] * n_rows), 8)
    assert sorted(collect_rows(sharded_df.select("shard", "slot"))) == [
        (shard, 0) for shard in range(n_rows)
    ]
