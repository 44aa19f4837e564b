"""Tests for merging fraud reports into a new copy of a table when the reports are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    physical_plan,
    session_settings,
)
from tests.test_hot_keys import largest_task_share
from tests.test_terminals import make_fraud_reports
from txrisk.jobs.feature_table import open_feature_table
from txrisk.jobs.relabelling import merge_reports
from txrisk.operators.joins import PartitionedWriteLookup, Lookup
from txrisk.operators.labels import (
    apply_verdicts,
    get_latest_verdicts,
    with_label_history,
)
from txrisk.schema import INPUTS
from txrisk.sources.tables import read_table
from txrisk.sources.versioned import VersionedTable

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def wide_rows(spark):
    """Return synthetic rows with pseudorandom features, with all 20 dates present in every input partition."""
    datetime_expr = (
        "timestampadd(DAY, id % 20, timestamp_ntz'2024-06-01') AS tx_datetime"
    )
    feature_exprs = [f"double(xxhash64(id, '{name}')) AS {name}" for name in INPUTS]
    return spark.range(0, 20_000, 1, 4).selectExpr(
        "id AS tx_id", datetime_expr, "0 AS tx_fraud", *feature_exprs
    )


def test_merge_shuffles_full_rows_once(spark, wide_rows, tmp_path):
    table = open_feature_table(spark, str(tmp_path))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge_reports(table, make_fraud_reports(wide_rows), wide_rows)
    )
    assert 0 < shuffle_bytes < 1.3 * measure_single_shuffle_bytes(wide_rows)
    assert_same_rows(
        table.read().filter("tx_fraud = 1").select("tx_id"),
        make_fraud_reports(wide_rows).select("tx_id"),
    )


def test_date_partitions_split_into_multiple_files_only_at_task_boundaries(
    spark, wide_rows, tmp_path
):
    table = open_feature_table(spark, str(tmp_path))
    merge_reports(table, make_fraud_reports(wide_rows), wide_rows)
    assert len(table.read().inputFiles()) < 20 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


@pytest.mark.parametrize("open_table", [open_feature_table, VersionedTable])
@pytest.mark.parametrize("kept", ["true", "false"])
def test_merge_preserves_all_columns_for_edge_case_and_empty_input(
    spark, odd_dir, tmp_path, open_table, kept
):
    tx_id_with_nulls = F.expr("if(tx_id % 9 = 0, NULL, tx_id)")
    features_df = (
        read_table(spark, odd_dir, "tx_features")
        .withColumn("tx_id", tx_id_with_nulls)
        .filter(kept)
    )
    reports_df = read_table(spark, odd_dir, "fraud_reports").withColumn(
        "tx_id", tx_id_with_nulls
    )
    actual, expected = (
        open_table(spark, f"{tmp_path}/{name}") for name in ("merged", "plain")
    )
    expected.replace(
        apply_verdicts(
            with_label_history(features_df),
            Lookup(get_latest_verdicts(reports_df), ["tx_id"]),
        )
    )
    for _ in range(2):
        merge_reports(actual, reports_df, features_df)
    assert (actual.version(), actual.read().schema) == (1, expected.read().schema)
    assert_same_rows(actual.read(with_date=True), expected.read(with_date=True))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_partitioned_write_lookup_matches_plain_join(spark, how):
    key_expr = (
        "int(CASE id % 4 WHEN 0 THEN id % 1000 WHEN 1 THEN NULL ELSE 8 END) AS key"
    )
    facts_df = spark.range(0, 6000, 1, 8).selectExpr(
        key_expr, "id", "string(id % 3) AS part"
    )
    lookup_df = spark.range(0, 3000, 8).selectExpr("id AS key", "string(id) AS name")
    assert_same_rows(
        PartitionedWriteLookup(lookup_df, ["key"], "part").join(facts_df, how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "key", ["id", "if(id % 4 = 0, id, 7)"], ids=["distinct rows", "copies of one row"]
)
def test_large_output_partition_is_distributed_across_tasks(spark, key):
    facts_df = spark.range(0, 64_000, 1, 32).selectExpr(
        f"{key} AS key", "'only' AS part"
    )
    lookup_df = spark.range(64_000).withColumnRenamed("id", "key")
    assert (
        largest_task_share(
            PartitionedWriteLookup(lookup_df, ["key"], "part").join(facts_df)
        )
        < 0.25
    )


@pytest.mark.parametrize(
    ("limit", "shuffles"), [("5k", True), ("20k", False), ("1m", False)]
)
def test_partitioned_write_lookup_shuffles_only_above_broadcast_threshold(
    spark, wide_rows, limit, shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup = PartitionedWriteLookup(
            spark.range(1000).withColumnRenamed("id", "tx_id"), ["tx_id"], "part"
        )
        assert (
            lookup.shuffles()
            == shuffles
            == ("Broadcast" not in physical_plan(lookup.join(wide_rows, "left")))
        )
