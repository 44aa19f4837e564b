"""Reports on training runs and their logged tags, parameters and metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features, seconds_between, timestamp_ntz_literal
from txrisk.functions.numbers import parse_number
from txrisk.operators.joins import Lookup
from txrisk.operators.running import preceding_max, with_running_aggregates
from txrisk.runs import (
    DEFAULT_RUN_NAME,
    FAILED,
    FINISHED,
    METRIC,
    PARAM,
    RUN_METRICS,
    RUNNING,
    STALE_AFTER,
    TAG,
)

_RUN_HEADER = ("run_id", "experiment", "run_name", "status", "started_at", "ended_at")

# Matches a stack trace's header line and indented frames.
_STACK_TRACE_PATTERN = r"(?dm)^(Traceback |[ \t]).*"


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest logged value for each run, entry kind and name, breaking ties by entry ID."""
    latest_value = F.max_by("entry_value", F.struct("logged_at", "entry_id"))
    return entries.groupBy("run_id", "entry_kind", "entry_name").agg(
        latest_value.alias("entry_value")
    )


def pivot_entries(
    entries: DataFrame, entry_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot the latest entries to one row per run. `entry_specs` maps each entry name to its kind and SQL type."""
    latest_entries = get_latest_entries(
        entries.filter(F.col("entry_name").isin(*entry_specs))
    )
    return latest_entries.groupBy("run_id").agg(
        *[
            _latest_entry_value(kind, name, sql_type)
            for name, (kind, sql_type) in entry_specs.items()
        ]
    )


def join_latest_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Join runs to their latest entries in long format, so a run can log any number of entries."""
    named_runs = runs.withColumn(
        "run_name", F.coalesce(F.nullif("run_name", F.lit("")), F.lit(DEFAULT_RUN_NAME))
    )
    # Add a placeholder row per run so the inner join keeps runs with no entries.
    run_entries = get_latest_entries(entries).unionByName(
        runs.select("run_id"), allowMissingColumns=True
    )
    return Lookup(named_runs.select(*_RUN_HEADER), ["run_id"]).join(run_entries)


def summarize_runs(run_entries: DataFrame) -> DataFrame:
    """Aggregate `join_latest_entries` output to one row per run with duration, entry counts, main settings and metrics."""
    summary = run_entries.groupBy(*_RUN_HEADER).agg(
        seconds_between(F.col("started_at"), F.col("ended_at")).alias(
            "duration_seconds"
        ),
        *[
            F.count_if(F.col("entry_kind") == kind).alias(f"n_{kind}s")
            for kind in (TAG, PARAM, METRIC)
        ],
        _latest_entry_value(TAG, "model_type", "string"),
        _latest_entry_value(PARAM, "input_path", "string"),
        _latest_entry_value(PARAM, "threshold"),
        *[_latest_entry_value(METRIC, name) for name in RUN_METRICS],
    )
    return summary.drop("started_at", "ended_at")


def rank_best_runs(
    runs: DataFrame, entries: DataFrame, registry: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each experiment's `top_n` finished runs by test PR-AUC, ranking newer runs first on ties."""
    entry_specs = dict.fromkeys(
        ("test_pr_auc", "test_fpr_at_selected_threshold"), (METRIC, "double")
    )
    metrics = pivot_entries(entries, entry_specs)
    candidates = runs.filter(F.col("status") == FINISHED).join(
        metrics.dropna(subset="test_pr_auc"), "run_id"
    )
    rank_window = Window.partitionBy("experiment").orderBy(
        F.desc("test_pr_auc"), F.desc("started_at"), "run_id"
    )
    top_runs = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    versions = registry.groupBy("run_id").agg(
        F.max("model_version").alias("model_version")
    )
    test_fpr = F.col("test_fpr_at_selected_threshold").alias("test_fpr")
    return top_runs.join(versions, "run_id", "left").select(
        "experiment", "place", "run_id", "test_pr_auc", test_fpr, "model_version"
    )


def run_to_run_changes(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare each experiment's consecutive finished runs: PR-AUC change, threshold change and days missed."""
    run_stats = pivot_entries(
        entries, {"test_pr_auc": (METRIC, "double"), "threshold": (PARAM, "double")}
    )
    finished_runs = runs.filter(F.col("status") == FINISHED).select(
        "run_id", "experiment", "started_at"
    )
    order_cols = ["started_at", "run_id"]
    previous_run = preceding_max(F.struct(*order_cols, "test_pr_auc", "threshold"))
    with_previous = with_running_aggregates(
        finished_runs.join(run_stats, "run_id", "left"),
        ["experiment"],
        order_cols,
        previous=previous_run,
    )
    days_since_previous = F.datediff(
        time_features("started_at"), time_features("previous.started_at")
    )
    return with_previous.select(
        "run_id",
        "experiment",
        F.col("previous.run_id").alias("previous_run_id"),
        "test_pr_auc",
        F.expr("test_pr_auc - previous.test_pr_auc AS pr_auc_change"),
        "threshold",
        F.expr("threshold - previous.threshold AS threshold_change"),
        F.when(days_since_previous == 0, 0)
        .otherwise(days_since_previous - 1)
        .alias("days_missed"),
    )


def experiment_health(runs: DataFrame) -> DataFrame:
    """Summarize run outcomes and the time since the last successful run for each experiment.

    Ages are relative to the latest start time in the table, so the report does not depend on when it runs.
    """
    started_at = F.col("started_at")
    status = F.col("status")
    by_experiment = runs.groupBy("experiment").agg(
        F.max(F.when(status == FINISHED, started_at)).alias("last_success_at"),
        F.max(started_at).alias("last_start"),
    )
    latest_times = Lookup(by_experiment, ["experiment"])
    as_of = timestamp_ntz_literal(latest_times.rows.agg(F.max("last_start")).first()[0])
    is_after_last_success = F.coalesce(
        started_at > F.col("last_success_at"), F.lit(True)
    )
    health = (
        latest_times.join(runs.select("experiment", "status", "started_at", "ended_at"))
        .groupBy("experiment")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(status == FINISHED).alias("n_finished"),
            F.count_if(status == FAILED).alias("n_failed"),
            F.count_if(
                (status == RUNNING) & (started_at < as_of - F.lit(STALE_AFTER))
            ).alias("n_stuck"),
            F.avg(
                F.when(
                    status == FINISHED, seconds_between(started_at, F.col("ended_at"))
                )
            ).alias("mean_seconds"),
            F.max("last_success_at").alias("last_success_at"),
            F.count_if((status == FAILED) & is_after_last_success).alias(
                "n_failed_since"
            ),
        )
    )
    return health.withColumn(
        "days_since_success",
        F.datediff(as_of.cast("date"), time_features("last_success_at")),
    )


def failure_causes(runs: DataFrame) -> DataFrame:
    """Summarize failure counts, time lost and recoveries by error message, with stack traces removed.

    A failure counts as recovered if a run of the same experiment started later that day and succeeded.
    """
    join_keys = ["experiment", "date"]
    dated_runs = runs.withColumn("date", time_features("started_at"))
    successes = (
        dated_runs.filter(F.col("status") == FINISHED)
        .groupBy(*join_keys)
        .agg(F.max("started_at").alias("succeeded_at"))
    )
    message = F.trim(
        F.regexp_replace(
            F.regexp_replace("error_text", _STACK_TRACE_PATTERN, ""), r"[ \r\n]+", " "
        )
    )
    cause = F.coalesce(F.nullif(message, F.lit("")), F.lit("unknown")).alias("cause")
    failures = dated_runs.filter(F.col("status") == FAILED).select(
        *join_keys, "started_at", "ended_at", cause
    )
    by_cause = Lookup(successes, join_keys).join(failures, "left").groupBy("cause")
    return by_cause.agg(
        F.count("*").alias("n_runs"),
        F.count_distinct("experiment").alias("n_experiments"),
        F.count_if(F.col("succeeded_at") > F.col("started_at")).alias("n_made_good"),
        F.sum(seconds_between(F.col("started_at"), F.col("ended_at"))).alias(
            "seconds_lost"
        ),
        F.max("started_at").alias("last_seen_at"),
    )


def _latest_entry_value(kind: str, name: str, sql_type: str = "double") -> Column:
    """Build an aggregate that extracts one of a run's latest entries as `sql_type`, or null if missing or invalid."""
    raw_value = F.expr(
        f"max(entry_value) FILTER (WHERE entry_kind = '{kind}' AND entry_name = '{name}')"
    )
    return (
        parse_number(raw_value)
        if sql_type == "double"
        else raw_value.try_cast(sql_type)
    ).alias(name)
