"""Check that results stay correct after executor loss."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_matches_sql
from txrisk.plans import (
    evaluation,
    evaluation_sql,
    feeds,
    feeds_sql,
    monitoring,
    monitoring_sql,
)


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in java_context.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (evaluation.precision_recall_curve, evaluation_sql.PRECISION_RECALL_CURVE),
        (feeds.build_feature_table, feeds_sql.BUILD_FEATURE_TABLE),
        (monitoring.customer_alert_cases, monitoring_sql.CUSTOMER_ALERT_CASES),
    ],
    ids=["running totals", "customer windows", "salted joins"],
)
def test_recovers_from_executor_loss_after_every_checkpoint(
    spark, odd_dir, monkeypatch, plan, statement
):
    original_checkpoint = DataFrame.checkpoint
    executor_losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        executor_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = plan(spark, odd_dir)
    assert_matches_sql(result_df, statement, odd_dir)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, statement, odd_dir)
    assert executor_losses
