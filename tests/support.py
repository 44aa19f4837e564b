"""Test helpers for comparing Spark results against DuckDB and NumPy references."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.plans.shared_sql import FEATURE_CTES
from txrisk.schema import INPUTS
from txrisk.sources.tables import write_parquet


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS FROM '{files}'")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run in DuckDB on `data_dir`."""
    expected = pa.table(connect_duckdb(data_dir).sql(sql))
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def load_reference_features(data_dir: str | Path) -> pd.DataFrame:
    """Load the feature export with its ratio columns, `valid` and `split_name` computed in DuckDB."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {FEATURE_CTES} SELECT * EXCLUDE (cells, bad) FROM featured")
        .df()
    )


def load_valid_labelled_rows(data_dir: str | Path, split_name: str) -> pd.DataFrame:
    features = load_reference_features(data_dir)
    return features[
        features.valid
        & features.tx_fraud.isin([0, 1])
        & (features.split_name == split_name)
    ]


def synthetic_training_rows(spark: SparkSession, n_rows: int) -> DataFrame:
    """Generate random input features and a noisy label derived from two of them."""
    input_exprs = [f"rand({seed}) AS {name}" for seed, name in enumerate(INPUTS)]
    label_expr = "int(tx_amount * hour_sin + 0.5 * rand(99) > 0.7) AS tx_fraud"
    return (
        spark.range(n_rows, numPartitions=2)
        .selectExpr(*input_exprs)
        .selectExpr("*", label_expr)
    )


def synthetic_history(spark: SparkSession, n_rows: int, path: str) -> DataFrame:
    """Write five weeks of `synthetic_training_rows` to Parquet, with some timestamps, labels and inputs missing."""
    missing_value_exprs = {
        "tx_datetime": "if(rand(40) < 0.05, NULL, timestampadd(HOUR, int(840 * rand(50)), timestamp_ntz'2024-10-01'))",
        "tx_fraud": "if(rand(60) < 0.05, NULL, tx_fraud)",
        "hour_cos": "if(rand(70) < 0.05, double('NaN'), hour_cos)",
    }
    df = synthetic_training_rows(spark, n_rows).withColumns(
        {name: F.expr(sql) for name, sql in missing_value_exprs.items()}
    )
    return write_parquet(df, path)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts the rows read across all scans."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def reference_pr_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Compute the exact PR AUC with the trapezoidal rule, using every distinct score as a threshold."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    if not labels.any():
        return 0.0
    order = np.argsort(-scores)
    threshold_indices = np.flatnonzero(np.r_[np.diff(scores[order]) != 0, True])
    true_positives = labels[order].cumsum()[threshold_indices]
    recall = np.r_[0, true_positives / labels.sum()]
    precision = true_positives / (threshold_indices + 1)
    return float(
        (np.diff(recall) * (precision + np.r_[precision[0], precision[:-1]]) / 2).sum()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Execute the query with AQE disabled and return the number of files scanned."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        leaves.apply(index).metrics().get("numFiles") for index in range(leaves.size())
    ]
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job in the local session and return its shuffle write bytes, including shuffles upstream of checkpoints."""
    executor_source = (
        spark.sparkContext._jsc.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    bytes_written = executor_source.metricRegistry().counter("shuffleBytesWritten")
    initial_bytes = bytes_written.getCount()
    job()
    return bytes_written.getCount() - initial_bytes


def measure_single_shuffle_bytes(df: DataFrame) -> int:
    """Return the bytes written by one full shuffle of `df`."""
    return measure_shuffle_bytes(df.sparkSession, df.repartition(*df.columns).toArrow)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact = [str(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{round(value, 6) + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
    return exact, rounded, [value is None for value in row]
