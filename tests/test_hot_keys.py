"""Tests for the operators that mitigate data skew by spreading a hot key across tasks."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
    session_settings,
)
from txrisk.operators.comparison import compare_runs
from txrisk.operators.joins import Lookup, join_many_to_many
from txrisk.operators.running import (
    preceding_max,
    cumulative_max,
    group_sum,
    cumulative_sum,
    with_running_aggregates,
)
from txrisk.operators.scores import get_served_scores
from txrisk.plans import evaluation, monitoring, monitoring_sql, tracking
from txrisk.sources.tables import read_table, create_local_dataframe


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_match_sequential_reference(spark):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randint(0, 40)}"]),
            i,
            rng.randint(-9, 9),
        )
        for i in range(600)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), -row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for *_, value in group]
        running_max = list(accumulate(values, max))
        aggregates = zip(
            accumulate(values), running_max, [None, *running_max[:-1]], strict=True
        )
        expected += [
            (*row, *row_aggs, sum(values))
            for row, row_aggs in zip(group, aggregates, strict=True)
        ]
    result_df = with_running_aggregates(
        create_local_dataframe(spark, rows, "key string, at int, value int"),
        ["key"],
        [F.desc("at")],
        so_far=cumulative_sum("value"),
        highest=cumulative_max("value"),
        highest_before=preceding_max("value"),
        total=group_sum("value"),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_spread_single_group_across_tasks(spark):
    numbered_df = with_running_aggregates(
        spark.range(40_000).withColumn("key", F.lit("hot")),
        ["key"],
        ["id"],
        n=cumulative_sum(F.lit(1)),
    )
    assert numbered_df.filter("n <> id + 1").isEmpty()
    assert largest_task_share(numbered_df.filter("n > 0")) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lookup_join_matches_plain_join(spark, how, broadcast_limit):
    facts_df = spark.range(0, 6000, 1, 8).selectExpr(
        "int(CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 8 END) AS key", "id"
    )
    lookup_df = spark.range(0, 3000, 8).selectExpr("id AS key", "string(id) AS name")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            Lookup(lookup_df, ["key"]).join(facts_df, how),
            facts_df.join(lookup_df, "key", how),
        )


def test_lookup_broadcast_depends_on_measured_size(spark):
    facts_df = spark.range(100_000).withColumnRenamed("id", "key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        narrow_df, wide_df = (
            Lookup(
                facts_df.filter("key % 1000 = 0").withColumn(
                    "text", F.repeat(F.lit("x"), length)
                ),
                ["key"],
            ).join(facts_df)
            for length in (10, 1000)
        )
        assert "BroadcastHashJoin" in physical_plan(narrow_df)
        assert "Broadcast" not in physical_plan(wide_df)


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_duplicate_rows_across_tasks(spark):
    facts_df = spark.range(0, 64_000, 1, 16).selectExpr("if(id % 4 = 0, id, 7) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = Lookup(
            spark.range(64_000).withColumnRenamed("id", "key"), ["key"]
        ).join(facts_df)
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_spreads_hot_key_from_single_partition_across_tasks(spark):
    facts_df = spark.range(0, 16_000, 1, 1).selectExpr("7L AS key", "id")
    joined_df = Lookup(spark.range(100).withColumnRenamed("id", "key"), ["key"]).join(
        facts_df
    )
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("n_left", "n_right"), [(400, 2), (2, 400), (120, 120)])
def test_many_to_many_join_spreads_hot_key_on_either_side_across_tasks(
    spark, n_left, n_right
):
    left_df, right_df = (
        spark.range(-20, size).selectExpr(
            "CASE WHEN id >= 0 THEN 0 WHEN id < -3 THEN id END AS key", f"id AS {name}"
        )
        for name, size in (("a", n_left), ("b", n_right))
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = join_many_to_many(left_df, right_df, ["key"], rows_per_shard=15)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("as_if_large")
def test_compare_runs_is_exact_for_transactions_scored_by_many_runs(spark, odd_dir):
    served_df = get_served_scores(
        read_table(spark, odd_dir, "score_log"),
        read_table(spark, odd_dir, "training_runs"),
    )
    run_counts_df = (
        served_df.filter("tx_fraud = 0")
        .groupBy("tx_id")
        .agg(F.count_distinct("run_id").alias("n"))
    )
    assert {n for _, n in collect_rows(run_counts_df)} >= {2, 3}
    assert_matches_sql(
        compare_runs(served_df, runs_per_pattern=2),
        monitoring_sql.CHAMPION_CHALLENGER,
        odd_dir,
    )


@pytest.mark.parametrize(
    "plan", [monitoring.daily_review_queue, tracking.best_runs_per_experiment]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in physical_plan(plan(spark, data_dir)).splitlines()
    )


def test_threshold_sweep_uses_single_scan(spark, data_dir):
    plan = physical_plan(evaluation.threshold_sweep(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Join" not in plan and "Python" not in plan
