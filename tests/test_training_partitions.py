"""Tests that training partitions are capped at about `ROWS_PER_PARTITION` rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import synthetic_training_rows, collect_rows
from txrisk.models import fitting
from txrisk.models.fitting import TrainingSet


@pytest.mark.parametrize(
    ("n_rows", "n_partitions"), [(800, 8), (8_000, 8), (10_000, 10), (25_000, 25)]
)
def test_partition_count_scales_with_rows_and_size_stays_bounded(
    spark, monkeypatch, n_rows, n_partitions
):
    monkeypatch.setattr(fitting, "ROWS_PER_PARTITION", 1000)
    training_set = TrainingSet.of(synthetic_training_rows(spark, n_rows))
    partition_sizes = [
        size
        for _, size in collect_rows(
            training_set.rows.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        n_partitions,
        n_rows,
    ) and max(partition_sizes) <= 1100
