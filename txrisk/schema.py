"""Training table schema, schema validation and derived feature definitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TIME_COLUMN = "tx_datetime"
LABEL_COLUMN = "tx_fraud"
# Partition column for stored feature tables: the date part of the time column.
DATE_COLUMN = "tx_datetime_date"

# Transaction identifier and label columns, with their storage types.
TRANSACTION_TYPES = {
    "tx_id": "bigint",
    "customer_id": "bigint",
    "terminal_id": "bigint",
    "tx_datetime": "timestamp_ntz",
    "tx_fraud": "int",
}

# Stored model inputs in feature vector order, with their storage types.
INPUT_TYPES = {
    "tx_amount": "double",
    "tx_time_seconds": "double",
    "tx_time_days": "bigint",
    "customer_amount_sum_today": "double",
    "customer_tx_count_today": "bigint",
    "customer_avg_amount_today": "double",
    "customer_tx_count_5m": "bigint",
    "customer_tx_count_1h": "bigint",
    "customer_amount_sum_5m": "double",
    "customer_amount_sum_1h": "double",
    "customer_unique_terminals_5m": "bigint",
    "customer_unique_terminals_1h": "bigint",
    "customer_unique_terminals_24h": "bigint",
    "customer_terminal_diversity_5m": "double",
    "customer_terminal_diversity_1h": "double",
    "customer_has_prev_tx": "int",
    "customer_seconds_since_prev_tx": "double",
    "hour_sin": "double",
    "hour_cos": "double",
}

# Derived features in feature vector order. Each is computed from its pair as numerator / (denominator + 1).
RATIOS = {
    "ratio_amount_to_avg_today": ("tx_amount", "customer_avg_amount_today"),
    "ratio_amount_5m_to_today": ("customer_amount_sum_5m", "customer_amount_sum_today"),
    "ratio_count_1h_to_today": ("customer_tx_count_1h", "customer_tx_count_today"),
    "ratio_terminals_per_tx_5m": (
        "customer_unique_terminals_5m",
        "customer_tx_count_5m",
    ),
}

FEATURE_TABLE_TYPES = TRANSACTION_TYPES | INPUT_TYPES
INPUTS = tuple(INPUT_TYPES)
FEATURES = (*RATIOS, *INPUTS)
RATIO_INPUTS = tuple(
    sorted({name for operands in RATIOS.values() for name in operands})
)
TRAINING_COLUMNS = (TIME_COLUMN, LABEL_COLUMN, *INPUTS)

OK = "ok"
MISSING = "missing"
WRONG_TYPE = "wrong_type"

_ACCEPTED_TYPES = {
    TIME_COLUMN: (DateType, TimestampType, TimestampNTZType),
    "customer_has_prev_tx": (NumericType, BooleanType),
}


class SchemaError(ValueError):
    """Raised when input columns are missing or have unsupported types. Lists every affected column."""

    def __init__(self, missing: Sequence[str], wrong_type: Sequence[str] = ()):
        self.missing = tuple(missing)
        self.wrong_type = tuple(wrong_type)
        problems = {
            "missing columns": self.missing,
            "columns of the wrong type": self.wrong_type,
        }
        super().__init__(
            "; ".join(
                f"{kind}: {', '.join(names)}"
                for kind, names in problems.items()
                if names
            )
        )


def get_column_statuses(
    schema: StructType, required_cols: Sequence[str] = TRAINING_COLUMNS
) -> dict[str, str]:
    """Classify each required column as ok, missing or wrong_type. Field names are case-insensitive, as in Spark."""
    actual_types = {field.name.lower(): field.dataType for field in schema}

    def get_status(name: str) -> str:
        if name not in actual_types:
            return MISSING
        return (
            OK
            if isinstance(actual_types[name], _ACCEPTED_TYPES.get(name, NumericType))
            else WRONG_TYPE
        )

    return {name: get_status(name) for name in required_cols}


def require_columns(
    df: DataFrame, required_cols: Sequence[str] = TRAINING_COLUMNS
) -> None:
    """Raise `SchemaError` if any required column is missing or has the wrong type. Reads no data."""
    statuses = get_column_statuses(df.schema, required_cols)
    missing_cols = [name for name, status in statuses.items() if status == MISSING]
    wrong_type_cols = [
        name for name, status in statuses.items() if status == WRONG_TYPE
    ]
    if missing_cols or wrong_type_cols:
        raise SchemaError(missing_cols, wrong_type_cols)
