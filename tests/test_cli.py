"""End-to-end CLI tests, from raw data ingestion to scoring."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from tests.support import assert_matches_sql, collect_rows
from txrisk.cli import build_parser, plans
from txrisk.jobs.environment import installed_versions
from txrisk.plans import evaluation_sql, streams_sql
from txrisk.sources.tables import read_parquet, table_path
from txrisk.sources.tracking import TrackingStore


@pytest.fixture
def run(spark):
    def run_command(command_line):
        args = build_parser().parse_args(command_line.split())
        args.command(spark, args)

    return run_command


def test_end_to_end_from_ingestion_to_scoring(spark, run, data_dir, tmp_path, capsys):
    features_path = f"{tmp_path}/features"
    tracking_args = f"--tracking-uri {tmp_path}/tracking"
    run(
        f"ingest --input {table_path(data_dir, 'card_transactions')} --output {tmp_path}/clean"
    )
    run(
        f"build-features --input {tmp_path}/clean/transactions --output {features_path}"
    )
    run(
        f"merge-labels --input {table_path(data_dir, 'fraud_reports')} --table {features_path}"
    )
    experiment_args = "--experiment-name cards --run-name trial --auto-register"
    run(
        f"train --input {features_path} {tracking_args} {experiment_args} --depths 3 --num-trees 5"
    )
    run(f"promote --input {features_path} {tracking_args} --model-name cards_model")
    run(f"promote --model-version 1 {tracking_args} --model-name cards_model")
    run(
        f"score --input {features_path} {tracking_args} --model-name cards_model --output {tmp_path}/decisions"
    )
    run(
        f"export-forest --input {features_path} {tracking_args} --model-name cards_model --output {tmp_path}/forest"
    )
    assert spark.read.parquet(f"{tmp_path}/forest/nodes").count() == 5 * 255
    run(f"runs {tracking_args}")
    run(f"export-runs {tracking_args} --output {tmp_path}/exported")
    run(
        f"plan resolve_version_policies --data-dir {tmp_path}/exported --save-to {tmp_path}/policies"
    )
    policies = spark.read.parquet(f"{tmp_path}/policies")
    assert collect_rows(policies.select("model_name", "policy_status")) == [
        ("cards_model", "ok")
    ]
    stdout = capsys.readouterr().out
    assert "registered as cards_model version 1" in stdout and "FINISHED" in stdout
    assert stdout.count("Version 1 of cards_model is in service") == 2
    runs = TrackingStore(spark, f"{tmp_path}/tracking").runs()
    decisions = spark.read.parquet(f"{tmp_path}/decisions")
    assert collect_rows(runs.select("experiment", "run_name")) == [("cards", "trial")]
    assert sorted(collect_rows(decisions.select("prediction").distinct())) == [
        (0.0,),
        (1.0,),
    ]


def test_plan_command_saves_result(spark, run, odd_dir, tmp_path):
    run(f"plan score_calibration --data-dir {odd_dir} --save-to {tmp_path}/result")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        evaluation_sql.SCORE_CALIBRATION,
        odd_dir,
    )


def test_stream_processes_available_data_and_stops(spark, run, odd_dir, tmp_path):
    run(
        f"stream-statistics --input {table_path(odd_dir, 'tx_features')} --output {tmp_path}"
    )
    assert_matches_sql(
        read_parquet(spark, f"{tmp_path}/daily_statistics"),
        streams_sql.STREAM_TRAINING_STATISTICS,
        odd_dir,
    )


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["plan", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in plans())


def test_readme_documents_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    expected_rows = [
        f"| `{name}` | {plan.__doc__.splitlines()[0]} |"
        for name, plan in plans().items()
    ]
    assert [row for row in expected_rows if row not in readme] == []


def test_failed_job_exits_with_nonzero_status(spark, data_dir, tmp_path):
    args = [
        "train",
        "--input",
        table_path(data_dir, "tx_features_legacy"),
        "--tracking-uri",
        str(tmp_path),
    ]
    command = [sys.executable, "-m", "txrisk", *args]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode != 0 and "customer_tx_count_5m" in process.stderr
    assert collect_rows(
        TrackingStore(spark, str(tmp_path)).runs().select("status")
    ) == [("FAILED",)]


def test_environment_report_includes_executors(spark, run, tmp_path):
    versions_df = installed_versions(spark, ["numpy", "no_such_library"]).filter(
        "library <> 'python'"
    )
    assert sorted(
        set(collect_rows(versions_df.select("role", "library", "version")))
    ) == [
        (role, *library)
        for role in ("application", "executor")
        for library in (("no_such_library", "not installed"), ("numpy", np.__version__))
    ]
    run(f"environment --output {tmp_path} --libraries numpy")
    (report,) = tmp_path.glob("environment_*/*.txt")
    assert f"numpy: {np.__version__}" in report.read_text()
