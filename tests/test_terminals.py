"""Tests that terminal features give the same results with or without skew handling and limit shuffle volume."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    measure_shuffle_bytes,
    measure_single_shuffle_bytes,
    collect_rows,
)
from tests.test_hot_keys import largest_task_share
from txrisk.operators import terminals
from txrisk.operators.terminals import terminal_risk
from txrisk.plans import feeds, feeds_sql


def make_transactions(spark, terminal_expr):
    """Generate synthetic transactions two minutes apart, with terminal IDs computed by a SQL expression."""
    time_expr = "timestampadd(MINUTE, 2 * id, timestamp_ntz'2024-06-01') AS tx_datetime"
    return spark.range(0, 40_000, 1, 4).selectExpr(
        "id AS tx_id", f"{terminal_expr} AS terminal_id", time_expr
    )


def make_fraud_reports(tx_df):
    report_exprs = [
        "tx_id AS report_id",
        "tx_id",
        "tx_datetime + INTERVAL 1 DAY AS reported_at",
        "1 AS is_fraud",
    ]
    return tx_df.filter("tx_id % 50 = 0").selectExpr(*report_exprs)


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_volume_is_bounded(spark):
    tx_df = make_transactions(spark, "pmod(xxhash64(id), 2000)")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: collect_rows(terminal_risk(tx_df, make_fraud_reports(tx_df)))
    )
    assert 0 < shuffle_bytes < 3 * measure_single_shuffle_bytes(tx_df)


@pytest.mark.usefixtures("as_if_large")
def test_hot_terminal_is_aggregated_across_tasks(spark):
    tx_df = make_transactions(spark, "if(id % 2 = 0, -1, id % 2000)")
    features_df = terminal_risk(tx_df, make_fraud_reports(tx_df))
    assert largest_task_share(features_df.filter("terminal_tx_count_30d > 0")) < 0.25


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("is_busy", ["false", "true", "terminal_id % 2 = 0"])
def test_nulls_ties_and_duplicates_match_sql_regardless_of_hot_keys(
    spark, odd_dir, monkeypatch, is_busy
):
    monkeypatch.setattr(terminals, "_busy_terminals", lambda df: F.expr(is_busy))
    assert_matches_sql(
        feeds.terminal_risk_features(spark, odd_dir),
        feeds_sql.TERMINAL_RISK_FEATURES,
        odd_dir,
    )


@pytest.mark.parametrize("is_busy", [False, True])
def test_window_includes_start_and_excludes_end(spark, monkeypatch, is_busy):
    monkeypatch.setattr(terminals, "_busy_terminals", lambda df: F.lit(is_busy))
    timestamps = [
        "2024-10-20",
        "2024-10-20",
        "2024-10-20 00:00:00.000001",
        "2024-11-19",
        "2024-11-19 00:00:00.000001",
    ]
    tx_df = spark.createDataFrame(
        list(enumerate(timestamps)) * 2, "tx_id bigint, time string"
    ).selectExpr(
        "tx_id", "9L AS terminal_id", "cast(time AS timestamp_ntz) AS tx_datetime"
    )
    features_df = terminal_risk(tx_df, make_fraud_reports(tx_df)).drop(
        "terminal_id", "tx_datetime"
    )
    assert sorted(collect_rows(features_df)) == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 2, 0, 0),
        (3, 3, 1, 1 / 3),
        (4, 2, 0, 0),
    ]


def test_empty_input_returns_no_features(spark, empty_dir):
    assert_matches_sql(
        feeds.terminal_risk_features(spark, empty_dir),
        feeds_sql.TERMINAL_RISK_FEATURES,
        empty_dir,
    )
