"""Test that streaming results match batch results regardless of arrival order, micro-batching or restarts."""

import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables, write_table
from tests.support import (
    reference_pr_auc,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from txrisk.jobs.feature_table import apply_incremental_load, open_feature_table
from txrisk.jobs.scoring import ServedModel, score_feed
from txrisk.jobs.training import TrainingJob, train
from txrisk.models.forest import ForestSettings
from txrisk.plans import feeds_sql, streams, streams_sql
from txrisk.plans.training import open_store
from txrisk.schema import FEATURE_TABLE_TYPES, SchemaError
from txrisk.sources.tables import (
    DELIVERIES,
    get_schema_ddl,
    read_table,
    create_local_dataframe,
    table_path,
)
from txrisk.sources.tracking import TrackingStore
from txrisk.sources.versioned import VersionedTable
from txrisk.streaming import transactions
from txrisk.streaming.runner import Pace
from txrisk.streaming.scoring import FeedScorer, StreamScorer
from txrisk.streaming.transactions import start_ingestion

# (stream name, streaming source tables, table whose commit triggers the injected failure)
STREAMS = [
    ("stream_ingest_transactions", ["card_transactions"], "quarantine"),
    ("stream_velocity_features", ["card_transactions"], "velocity"),
    ("stream_customer_state", ["card_transactions"], "transactions"),
    ("stream_training_statistics", ["tx_features"], "daily_statistics"),
    ("stream_hourly_alert_rates", ["score_log"], "answers"),
    ("stream_match_reports", ["score_log", "fraud_reports"], "scores"),
]


def write_input_batch(data_dir, table_name, batch_index):
    """Write one third of a shuffled table so that duplicates, late rows and matching join rows span batches."""
    write_table(
        data_dir / f"{table_name}.parquet",
        table_name,
        generate_edge_case_tables()[table_name][batch_index::3],
        f"part-{batch_index}.parquet",
    )


def inject_failure_after_commit(monkeypatch, table_name):
    original_commit = VersionedTable._change

    def commit_then_fail(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path.endswith(table_name):
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(VersionedTable, "_change", commit_then_fail)


@pytest.mark.parametrize(
    ("name", "tables", "fatal_table"), STREAMS, ids=[name for name, *_ in STREAMS]
)
def test_stream_matches_reference_sql_after_mid_batch_failure(
    spark, tmp_path, monkeypatch, name, tables, fatal_table
):
    data_dir = tmp_path / "data"
    write_table(data_dir, "training_runs", generate_edge_case_tables()["training_runs"])

    def write_batch_and_run(batch_index):
        for table_name in tables:
            write_input_batch(data_dir, table_name, batch_index)
        return getattr(streams, name)(spark, str(data_dir), f"{tmp_path}/output")

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_after_commit(patch, fatal_table)
        write_batch_and_run(1)
    assert_matches_sql(
        write_batch_and_run(2), getattr(streams_sql, name.upper()), data_dir
    )


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    start_ingestion(
        spark, f"{tmp_path}/landing", f"{tmp_path}/output"
    ).awaitTermination()
    assert [path.name for path in (tmp_path / "output").iterdir()] == ["progress"]


def test_stream_rejects_files_missing_required_columns(spark, odd_dir, tmp_path):
    with pytest.raises(SchemaError, match="received_at"):
        start_ingestion(spark, table_path(odd_dir, "tx_features"), str(tmp_path))


def test_stream_rejects_versioned_table_as_source(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/feed")
    table.replace(spark.read.parquet(table_path(odd_dir, "card_transactions")))
    with pytest.raises(ValueError, match="cannot be streamed"):
        start_ingestion(spark, table.path, f"{tmp_path}/output").awaitTermination()


def test_stream_rejects_existing_output_without_checkpoint(spark, odd_dir, tmp_path):
    streams.stream_ingest_transactions(spark, odd_dir, f"{tmp_path}/output")
    shutil.copytree(
        tmp_path / "output",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    with pytest.raises(FileNotFoundError, match="progress"):
        streams.stream_ingest_transactions(spark, odd_dir, f"{tmp_path}/restored")


def test_restarted_scorer_matches_batch_scoring(
    spark, trained, production_store, tmp_path, monkeypatch
):
    source_path = table_path(str(tmp_path), "tx_features")
    for batch_index in range(3):
        write_input_batch(tmp_path, "tx_features", batch_index)

    def run_scorer():
        scorer = StreamScorer(
            spark,
            production_store,
            trained.version.model_name,
            f"{tmp_path}/output",
            version=1,
        )
        scorer.start(source_path, Pace(files_per_batch=1)).awaitTermination()
        return scorer.decisions.read()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch, "decisions")
        run_scorer()
    served_model = ServedModel(trained.version, trained.model, trained.policy)
    assert_same_rows(
        run_scorer().drop("batch_id"),
        served_model.decide(spark.read.parquet(source_path)),
    )


def test_running_scorer_switches_model_and_policy_atomically(spark, data_dir, tmp_path):
    store = TrackingStore(spark, f"{tmp_path}/tracking")
    source_path = tmp_path / "tx_features.parquet"

    def train_and_register(depth, max_fpr):
        forest = ForestSettings(depths=(depth,), num_trees=5)
        job = TrainingJob(
            table_path(data_dir, "tx_features"),
            auto_register=True,
            max_fpr=max_fpr,
            forest=forest,
        )
        result = train(spark, job, store)
        return ServedModel(result.version, result.model, result.policy)

    first_model = train_and_register(2, 0.3)
    write_input_batch(tmp_path, "tx_features", 0)
    scorer = StreamScorer(
        spark, store, first_model.version.model_name, f"{tmp_path}/output"
    )
    query = scorer.start(str(source_path), Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        second_model = train_and_register(4, 0.05)
        write_input_batch(tmp_path / "outbox", "tx_features", 1)
        (source_path / "part-1.parquet").hardlink_to(
            tmp_path / "outbox" / source_path.name / "part-1.parquet"
        )
        while not scorer.decisions.has_load(1):
            query.processAllAvailable()
    finally:
        query.stop()
    before_df, after_df = (
        served_model.decide(
            spark.read.parquet(f"{source_path}/part-{batch_index}.parquet")
        )
        for batch_index, served_model in enumerate((first_model, second_model))
    )
    assert first_model.policy.threshold != second_model.policy.threshold
    assert_same_rows(
        scorer.decisions.read().drop("batch_id"), before_df.union(after_df)
    )


def test_raw_feed_is_scored_exactly_once_with_features_as_of_arrival(
    spark, trained, production_store, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    scorer = FeedScorer(
        spark, production_store, trained.version.model_name, f"{tmp_path}/output"
    )

    def write_batch_and_build_features(batch_index):
        write_input_batch(data_dir, "card_transactions", batch_index)
        return {
            row[0]: row
            for row in connect_duckdb(data_dir)
            .sql(feeds_sql.BUILD_FEATURE_TABLE)
            .fetchall()
        }

    def run_scorer():
        scorer.start(table_path(str(data_dir), "card_transactions")).awaitTermination()

    historical_features = write_batch_and_build_features(0)
    apply_incremental_load(
        open_feature_table(spark, scorer.features.path),
        read_table(spark, str(data_dir), "card_transactions"),
        0,
    )
    first_batch_features = write_batch_and_build_features(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        inject_failure_after_commit(patch, "features")
        run_scorer()
    features_at_arrival = write_batch_and_build_features(2) | first_batch_features
    run_scorer()

    decisions_df = scorer.decisions.read()
    inputs_df = decisions_df.select(*FEATURE_TABLE_TYPES)
    assert_same_rows(
        inputs_df,
        [
            row
            for tx_id, row in features_at_arrival.items()
            if tx_id not in historical_features
        ],
    )
    expected_df = ServedModel(trained.version, trained.model, trained.policy).decide(
        inputs_df
    )
    assert_same_rows(
        decisions_df.where("NOT skipped").select(expected_df.columns), expected_df
    )
    assert_matches_sql(
        scorer.features.read().select(*FEATURE_TABLE_TYPES),
        feeds_sql.BUILD_FEATURE_TABLE,
        data_dir,
    )


def test_single_micro_batch_matches_batch_scoring(
    spark, data_dir, features, trained, tmp_path
):
    streamed_df = streams.stream_score_raw_transactions(spark, data_dir)
    served_model = ServedModel(trained.version, trained.model, trained.policy)
    expected_df = score_feed(
        read_table(spark, data_dir, "card_transactions"),
        features,
        served_model,
        f"{tmp_path}/batch",
    )
    assert_same_rows(streamed_df, expected_df.select(streamed_df.columns))
    scored_pdf = streamed_df.toPandas()
    assert sorted(scored_pdf.tx_id) == sorted(
        connect_duckdb(data_dir).sql(streams_sql.STREAM_INGEST_TRANSACTIONS).df().tx_id
    )
    labelled_pdf = scored_pdf[scored_pdf.tx_fraud.isin([0, 1]) & ~scored_pdf.skipped]
    assert (
        reference_pr_auc(labelled_pdf.tx_fraud, labelled_pdf.fraud_score)
        >= 3 * labelled_pdf.tx_fraud.mean()
    )


def test_features_match_batch_when_history_has_duplicate_and_overlapping_ids(
    spark, odd_dir, trained, production_store, tmp_path
):
    feed_df = read_table(spark, odd_dir, "card_transactions")
    history_df = read_table(spark, odd_dir, "tx_features")
    scorer = FeedScorer(
        spark,
        production_store,
        trained.version.model_name,
        f"{tmp_path}/output",
        history=history_df,
    )
    scorer.start(table_path(odd_dir, "card_transactions")).awaitTermination()
    expected_df = score_feed(
        feed_df,
        history_df,
        ServedModel(trained.version, trained.model, trained.policy),
        f"{tmp_path}/batch",
    )
    assert_same_rows(scorer.decisions.read().select(expected_df.columns), expected_df)


def make_transactions(spark, *rows):
    """Build a card transactions DataFrame from (tx_id, customer_id, minutes since 2024-06-01) tuples."""
    timestamps = [
        datetime(2024, 6, 1) + timedelta(minutes=minutes) for *_, minutes in rows
    ]
    records = [
        (tx_id, customer_id, 1, ts, 0, 5.0, ts)
        for (tx_id, customer_id, _), ts in zip(rows, timestamps, strict=True)
    ]
    return create_local_dataframe(spark, records, get_schema_ddl("card_transactions"))


def test_backfill_with_load_id_between_micro_batches_loses_no_rows(
    spark, trained, production_store, tmp_path
):
    scorer = FeedScorer(
        spark, production_store, trained.version.model_name, str(tmp_path)
    )
    scorer.update(make_transactions(spark, (1, 7, 10)), 0)
    apply_incremental_load(
        open_feature_table(spark, scorer.features.path),
        make_transactions(spark, (2, 7, 0)),
        1,
    )
    scorer.update(make_transactions(spark, (3, 7, 20)), 1)
    assert_same_rows(
        scorer.decisions.read().select("tx_id", "customer_tx_count_today"),
        [(1, 1), (3, 3)],
    )
    assert_same_rows(
        scorer.features.read().select("tx_id", "customer_tx_count_today"),
        [(2, 1), (1, 2), (3, 3)],
    )


def test_small_batch_writes_only_changed_rows(spark, tmp_path):
    velocity = transactions.velocity_table(spark, str(tmp_path))
    state = transactions.state_table(spark, str(tmp_path))
    ledger = VersionedTable(spark, f"{tmp_path}/ledger")
    first_batch_df = make_transactions(
        spark,
        (1, 7, 0),
        (2, 7, 40),
        (3, 7, 100),
        *[(customer_id, customer_id, 30) for customer_id in range(10, 60)],
    )
    for batch_id, batch_df in enumerate(
        [first_batch_df, make_transactions(spark, (4, 7, 30))]
    ):
        transactions.update_velocity(velocity, batch_df, batch_id)
        transactions.update_customer_state(ledger, state, batch_df, batch_id)
    assert_same_rows(
        velocity.last_written().select("tx_id", "customer_tx_count_1h"),
        [(4, 2), (2, 3)],
    )
    assert collect_rows(
        state.last_written().select("customer_id", "n_transactions", "last_tx_id")
    ) == [(7, 4, 3)]
    assert (velocity.read().count(), state.read().count()) == (54, 51)


def test_alert_rates_include_scores_with_late_arriving_policy(spark, tmp_path):
    data_dir = tmp_path / "data"
    runs = generate_edge_case_tables()["training_runs"]
    for batch_index, known_runs in enumerate([[], runs[::2], runs]):
        write_table(data_dir, "training_runs", known_runs)
        write_input_batch(data_dir, "score_log", batch_index)
        rates_df = streams.stream_hourly_alert_rates(
            spark, str(data_dir), f"{tmp_path}/output"
        )
    assert_matches_sql(rates_df, streams_sql.STREAM_HOURLY_ALERT_RATES, data_dir)


def test_each_micro_batch_is_scored_by_model_version_active_at_read_time(
    spark, data_dir, tmp_path
):
    decisions_df = streams.stream_model_rollover(spark, data_dir, str(tmp_path))
    assert sorted(
        collect_rows(decisions_df.select("batch_id", "model_version").distinct())
    ) == [(0, 1), (1, 2)]
    inputs_df = spark.read.parquet(*[table_path(data_dir, name) for name in DELIVERIES])
    for version in (1, 2):
        expected_df = ServedModel.load(
            open_store(spark, str(tmp_path)), "fraud_detection_model", version
        ).decide(inputs_df)
        version_decisions_df = decisions_df.where(f"model_version = {version}").drop(
            "batch_id"
        )
        assert version_decisions_df.exceptAll(
            expected_df.select(version_decisions_df.columns)
        ).isEmpty()
    assert_same_rows(decisions_df.select("tx_id"), expected_df.select("tx_id"))
