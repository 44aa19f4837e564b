"""Migrate the legacy export, which has string timestamps and no five-minute features, to the training schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.activity import with_activity_features
from txrisk.operators.transactions import (
    TRANSACTION_IDENTITY,
    is_usable,
    rejection_reason,
    terminal_diversity,
)
from txrisk.schema import FEATURE_TABLE_TYPES
from txrisk.sources.scratch import materialize

# YYYY-MM-DD, a space or T, and a time from 00:00:00 to 23:59:59. A cast alone is too permissive.
_EXPORT_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_MISSING_MEASURES = (
    "customer_tx_count_5m",
    "customer_amount_sum_5m",
    "customer_unique_terminals_5m",
)


def parse_export_time(raw_timestamp: Column) -> Column:
    """Parse an export timestamp string, returning null if the format or date is invalid."""
    trimmed = F.trim(raw_timestamp)
    return F.when(
        trimmed.rlike(_EXPORT_TIME_PATTERN), trimmed.try_cast("timestamp_ntz")
    )


def migrate(export: DataFrame) -> DataFrame:
    """Deduplicate the export's valid transactions and convert them to the feature table schema.

    When duplicates have conflicting labels or stored features, the maximum row in struct order is kept.
    This preserves fraud labels and makes the result independent of row order.
    """
    valid_df = export.withColumn(
        "tx_datetime", parse_export_time(F.col("tx_datetime"))
    ).filter(is_usable())
    value_cols = [
        name
        for name in FEATURE_TABLE_TYPES
        if name in export.columns and name not in TRANSACTION_IDENTITY
    ]
    deduplicated = valid_df.groupBy(*TRANSACTION_IDENTITY).agg(
        F.max(F.struct(*value_cols)).alias("stored")
    )
    backfilled = with_activity_features(
        materialize(deduplicated.select(*TRANSACTION_IDENTITY, "stored.*")),
        _MISSING_MEASURES,
    )
    features_df = backfilled.withColumn(
        "customer_terminal_diversity_5m", terminal_diversity("5m")
    )
    return features_df.selectExpr(
        *[
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in FEATURE_TABLE_TYPES.items()
        ]
    )


def rejected_rows(export: DataFrame) -> DataFrame:
    """Return the rows that `migrate` rejects, with their original timestamp string and a `reason`."""
    parsed = export.withColumns(
        {
            "_text": F.col("tx_datetime"),
            "tx_datetime": parse_export_time(F.col("tx_datetime")),
        }
    )
    rejected = parsed.filter(~is_usable()).withColumns(
        {"reason": rejection_reason(), "tx_datetime": F.col("_text")}
    )
    return rejected.drop("_text")
