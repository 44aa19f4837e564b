"""Check that a lookup is broadcast only if its size, including nested values, fits the broadcast threshold."""

import pytest
from pyspark.sql import functions as F

from tests.support import session_settings
from txrisk.operators.joins import Lookup

NESTED_TYPE_TEMPLATES = [
    "{}",
    "binary({})",
    "array({}, NULL)",
    "map('note', {})",
    "struct(array(struct({} AS note)) AS notes)",
]


@pytest.mark.parametrize("wrapping", NESTED_TYPE_TEMPLATES)
@pytest.mark.parametrize(("n_bytes", "is_broadcast"), [(10, True), (20_000, False)])
def test_size_estimate_includes_nested_values(
    spark, monkeypatch, wrapping, n_bytes, is_broadcast
):
    broadcast_calls = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcast_calls.append(df) or df)
    value = F.when(F.col("id") > 0, F.expr(wrapping.format(f"repeat('x', {n_bytes})")))
    keys_df = spark.range(0, 10, 1, 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = Lookup(
            keys_df.select("id", value.alias("report.full note")), ["id"]
        ).join(keys_df)
    assert bool(broadcast_calls) == is_broadcast
    assert joined_df.columns == ["id", "report.full note"] and joined_df.count() == 10
