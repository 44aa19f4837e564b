"""Predefined jobs and reports over a data directory that stores each table as `<name>.parquet`.

Every plan takes `(spark, data_dir)` and returns a DataFrame. Plans that write also take `output_dir`,
which defaults to a new directory under `spark.checkpoint.dir`. Each `*_sql` module provides DuckDB SQL
reference implementations of the corresponding plans, which the tests compare against.
"""
