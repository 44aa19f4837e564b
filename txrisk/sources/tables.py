"""Input table schemas and helpers for reading and writing Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.schema import FEATURE_TABLE_TYPES, TRANSACTION_TYPES, SchemaError
from txrisk.sources.files import DocumentStore
from txrisk.sources.versioned import VersionedTable

FEATURE_EXPORTS = ("tx_features", "tx_features_dev", "tx_features_legacy")
# Exports delivered after tx_features with the same columns, in arrival order.
DELIVERIES = ("tx_delivery_1", "tx_delivery_2")
# Subdirectory where `replace_parquet` stores the build visible to readers.
CURRENT_BUILD = "current"

COLUMN_TYPES: Mapping[str, Mapping[str, str]] = {
    "tx_features": FEATURE_TABLE_TYPES,
    "card_transactions": {
        **TRANSACTION_TYPES,
        "tx_amount": "double",
        "received_at": "timestamp_ntz",
    },
    "score_log": {
        "score_id": "bigint",
        "run_id": "string",
        **TRANSACTION_TYPES,
        "tx_amount": "double",
        "probability": "array<double>",
        "scored_at": "timestamp_ntz",
    },
    "fraud_reports": {
        "report_id": "bigint",
        "tx_id": "bigint",
        "reported_at": "timestamp_ntz",
        "is_fraud": "int",
        "channel": "string",
        "note": "string",
    },
    "training_runs": {
        "run_id": "string",
        "experiment": "string",
        "run_name": "string",
        "status": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "auto_register": "boolean",
        "model_path": "string",
        "policy_json": "string",
        "error_text": "string",
    },
    "run_entries": {
        "entry_id": "bigint",
        "run_id": "string",
        "entry_kind": "string",
        "entry_name": "string",
        "entry_value": "string",
        "logged_at": "timestamp_ntz",
    },
    "model_registry": {
        "model_name": "string",
        "model_version": "bigint",
        "run_id": "string",
        "model_path": "string",
        "created_at": "timestamp_ntz",
    },
}


def get_schema_ddl(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES[table].items()
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, Parquet directory or `VersionedTable` with its stored schema and partition columns."""
    versioned_table = VersionedTable(spark, path)
    return (
        versioned_table.read(with_date=True)
        if versioned_table.exists()
        else spark.read.parquet(path)
    )


def require_declared_columns(df: DataFrame, table: str) -> None:
    """Raise `SchemaError` for missing columns, which reading with the declared schema would fill with nulls."""
    missing_cols = [
        name for name in COLUMN_TYPES[table] if name not in map(str.lower, df.columns)
    ]
    if missing_cols:
        raise SchemaError(missing_cols)


def read_with_declared_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table with its declared schema, after validating that no columns are missing."""
    stored_df = read_parquet(spark, path)
    require_declared_columns(stored_df, table)
    if VersionedTable(spark, path).exists():
        return stored_df.to(StructType.fromDDL(get_schema_ddl(table)))
    return (
        spark.read.schema(get_schema_ddl(table))
        .parquet(path)
        .select(*COLUMN_TYPES[table])
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir`. Column types vary between feature exports, so jobs validate those themselves."""
    path = table_path(data_dir, table)
    return (
        read_parquet(spark, path)
        if table in FEATURE_EXPORTS
        else read_with_declared_schema(spark, path, table)
    )


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back. Fail if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return _read_back(rows, path)


def replace_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet dataset at `path` with `rows` and read them back.

    The rows are written to a hidden staging directory that is then renamed into place, so a failed write leaves
    the current data intact. The previous build is kept in an `_earlier-*` subdirectory, which readers ignore.
    """
    store = DocumentStore(rows.sparkSession, path)
    build_id = uuid.uuid4().hex[:12]
    visible_names = (
        [name for name in store.names() if name[0] not in "_."]
        if store.exists()
        else []
    )
    if (
        visible_names not in ([], [CURRENT_BUILD])
        or VersionedTable(rows.sparkSession, path).exists()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier build")
    rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(
        f"{store.path}/_next-{build_id}"
    )
    if visible_names:
        store.rename(CURRENT_BUILD, f"_earlier-{build_id}")
    store.rename(f"_next-{build_id}", CURRENT_BUILD)
    return _read_back(rows, f"{store.path}/{CURRENT_BUILD}")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a local relation from a small set of driver-side rows, such as one per model or feature."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )
