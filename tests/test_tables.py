"""Tests for table storage and the idempotency of jobs that are rerun or resumed."""

import shutil
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables, write_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    count_files_read,
    collect_rows,
)
from txrisk.jobs import feature_table
from txrisk.jobs.feature_table import (
    apply_incremental_load,
    open_feature_table,
    rebuild,
)
from txrisk.jobs.ingestion import TransactionTables
from txrisk.jobs.relabelling import merge_reports, relabel
from txrisk.operators.splitting import TimeSplit
from txrisk.plans import feeds, feeds_sql, tracking, tracking_sql
from txrisk.schema import DATE_COLUMN, FEATURE_TABLE_TYPES, SchemaError, require_columns
from txrisk.sources.files import DocumentStore, format_sequence_name
from txrisk.sources.scratch import get_checkpoint_dir
from txrisk.sources.tables import (
    get_schema_ddl,
    read_parquet,
    read_table,
    replace_parquet,
    create_local_dataframe,
    write_parquet,
)
from txrisk.sources.versioned import (
    ConcurrentWriteError,
    SkippedLoadError,
    VersionedTable,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/table", F.col("key") % 2)


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key int, value string")


def test_upsert_writes_only_incoming_rows(spark, table):
    table.append(pairs(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    even_partition_files = table.read([0]).inputFiles()
    table.upsert(pairs(spark, (3, "new"), (5, "e")), ["key"])
    assert_same_rows(
        table.read(), [(1, "a"), (2, "b"), (3, "new"), (5, "e"), (None, "d")]
    )
    assert_same_rows(table.last_written(), [(3, "new"), (5, "e")])
    assert table.read([0]).inputFiles() == even_partition_files


def test_compaction_merges_upserts_into_base_rows(spark, table, monkeypatch):
    monkeypatch.setattr("txrisk.sources.versioned.CHANGES_PER_MERGE", 3)
    table.append(pairs(spark, (1, "first"), (3, "kept"), (None, "first")))
    for revision in range(5):
        table.upsert(pairs(spark, (1, str(revision)), (None, str(revision))), ["key"])
        assert_same_rows(
            table.read(), [(1, str(revision)), (3, "kept"), (None, str(revision))]
        )
    assert len(table.read([1]).inputFiles()) == 1


def test_load_ids_are_tracked_per_writer_and_skipped_loads_raise(spark, table):
    backfill = VersionedTable(spark, table.path, F.col("key") % 2, writer="backfill")
    for writer, load_id in [
        (table, 0),
        (backfill, 1),
        (backfill, 3),
        (table, 1),
        (backfill, 1),
    ]:
        writer.append(pairs(spark, (load_id, writer.writer)), load_id)
    with pytest.raises(SkippedLoadError):
        backfill.append(pairs(spark, (2, "late")), 2)
    assert_same_rows(
        table.read(), [(0, "stream"), (1, "stream"), (1, "backfill"), (3, "backfill")]
    )


def test_replayed_load_is_idempotent_and_returns_same_rows(spark, table):
    table.append(pairs(spark, (1, "a")), load=0)
    for _ in range(2):
        assert collect_rows(
            table.append_new(pairs(spark, (1, "a"), (2, "b")), ["key"], load=1)
        ) == [(2, "b")]
    assert (table.version(), table.read().count()) == (2, 2)


def test_small_appends_are_compacted_once_and_last_load_stays_replayable(
    spark, table, monkeypatch
):
    monkeypatch.setattr("txrisk.sources.versioned.CHANGES_PER_MERGE", 3)
    table.append(pairs(spark, (0, "even")))
    odd_key_rows = [(2 * load_id + 1, "odd") for load_id in range(6)]
    for load_id in range(3):
        table.append(pairs(spark, odd_key_rows[load_id]), load_id)
    base_files = set(table.read().inputFiles())
    for load_id in range(3, 6):
        table.append(pairs(spark, odd_key_rows[load_id]), load_id)
    assert collect_rows(
        table.append_new(pairs(spark, odd_key_rows[5]), ["key"], load=5)
    ) == [odd_key_rows[5]]
    assert_same_rows(table.read(), [(0, "even"), *odd_key_rows])
    assert (len(base_files), len(table.read().inputFiles())) == (
        2,
        3,
    ) and base_files < set(table.read().inputFiles())


def test_folders_in_use_contain_complete_current_snapshot(spark, table, tmp_path):
    table.append(pairs(spark, (1, "replaced")))
    table.replace(pairs(spark, (1, "old"), (2, "kept")))
    table.upsert(pairs(spark, (1, "new")), ["key"])
    for folder in table.folders_in_use():
        shutil.copytree(folder, folder.replace(table.path, f"{tmp_path}/copy"))
    assert_same_rows(read_parquet(spark, f"{tmp_path}/copy"), [(1, "new"), (2, "kept")])
    assert (
        len(list(tmp_path.glob("copy/**/*.parquet")))
        == len(list(tmp_path.glob("table/**/*.parquet"))) - 1
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(pairs(spark, (1, "a")))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id = 8, raise_error('lost'), 'x') AS value"
            )
        )
    assert collect_rows(table.read()) == [(1, "a")]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.replace(pairs(spark, (1, "old")))
    snapshot_df = table.read()
    table.replace(pairs(spark, (2, "new")))
    assert (
        collect_rows(snapshot_df),
        collect_rows(read_parquet(spark, table.path)),
    ) == ([(1, "old")], [(2, "new")])


def test_documents_are_write_once_and_sequentially_numbered(spark, tmp_path):
    store = DocumentStore(spark, f"{tmp_path}/documents")
    for number in range(1, 12):
        assert (
            store.last_number()
            == DocumentStore(spark, store.path).last_number()
            == number - 1
        )
        store.create(format_sequence_name(number), f"réseau {number}")
    with pytest.raises(FileExistsError):
        store.create(format_sequence_name(3), "again")
    assert (store.read(format_sequence_name(3)), len(store.names())) == ("réseau 3", 11)


def test_write_parquet_does_not_overwrite_existing_directory(spark, tmp_path):
    write_parquet(pairs(spark, (1, "a")), f"{tmp_path}/out")
    with pytest.raises(AnalysisException):
        write_parquet(pairs(spark, (2, "b")), f"{tmp_path}/out")


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_ingestion_rejects_feed_with_missing_column(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "card_transactions").drop("tx_amount").write.parquet(
        f"{tmp_path}/card_transactions.parquet"
    )
    with pytest.raises(SchemaError, match="tx_amount"):
        feeds.ingest_raw_transactions(spark, str(tmp_path))


def test_ingestion_is_idempotent_for_accepted_and_quarantine_tables(
    spark, odd_dir, tmp_path
):
    tables = TransactionTables(spark, str(tmp_path))
    tables.load(read_table(spark, odd_dir, "card_transactions"))
    rerun_df = feeds.ingest_raw_transactions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, feeds_sql.INGEST_RAW_TRANSACTIONS, odd_dir)
    assert (
        tables.accepted.last_written().isEmpty()
        and tables.quarantine.last_written().isEmpty()
    )


def test_rebuild_overwrites_feature_table(spark, data_dir, odd_dir, tmp_path):
    feeds.build_feature_table(spark, data_dir, str(tmp_path))
    feeds.build_feature_table(spark, odd_dir, str(tmp_path))
    require_columns(read_parquet(spark, str(tmp_path)))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).drop(DATE_COLUMN),
        feeds_sql.BUILD_FEATURE_TABLE,
        odd_dir,
    )
    recursive_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    assert_matches_sql(recursive_df, feeds_sql.BUILD_FEATURE_TABLE, odd_dir)


def test_replace_parquet_overwrites_only_its_own_output_and_only_on_success(
    spark, tmp_path
):
    replace_parquet(pairs(spark, (1, "a")), f"{tmp_path}/built", ["key"])
    with pytest.raises(Exception, match="lost"):
        replace_parquet(
            spark.range(1).selectExpr("id", "string(raise_error('lost')) AS value"),
            f"{tmp_path}/built",
        )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/built")) == [("a", 1)]
    with pytest.raises(FileExistsError):
        replace_parquet(pairs(spark, (1, "a")), str(tmp_path))
    with pytest.raises(FileExistsError):
        open_feature_table(spark, f"{tmp_path}/built")


@pytest.mark.parametrize("in_loads", [False, True])
def test_time_split_prunes_feature_table_date_partitions(
    spark, data_dir, tmp_path, in_loads
):
    feed_df = read_table(spark, data_dir, "card_transactions")
    if in_loads:
        apply_incremental_load(open_feature_table(spark, str(tmp_path)), feed_df, 1)
    else:
        rebuild(str(tmp_path), feed_df)
    features_df = read_parquet(spark, str(tmp_path))
    split = TimeSplit.of(features_df)
    train_df, val_df, test_df = split.slices(features_df)
    assert [count_files_read(df) for df in (train_df, val_df, test_df)] == [
        len(features_df.inputFiles()) - 14,
        8,
        8,
    ]
    assert count_files_read(split.held_out(features_df)) == 15
    assert train_df.count() + val_df.count() + test_df.count() == features_df.count()


def test_incremental_loads_resume_and_match_full_build(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "card_transactions")
    target_table = open_feature_table(spark, str(tmp_path))
    apply_incremental_load(
        target_table, TimeSplit.of(feed_df, "received_at").slices(feed_df)[0], 1
    )
    resumed_df = feeds.feature_table_late_upsert(spark, odd_dir, str(tmp_path))
    assert target_table.version() == 3
    assert_matches_sql(resumed_df, feeds_sql.FEATURE_TABLE_LATE_UPSERT, odd_dir)
    apply_incremental_load(target_table, feed_df, 4)
    assert target_table.last_written().isEmpty()
    assert_matches_sql(
        target_table.read().select(*FEATURE_TABLE_TYPES),
        feeds_sql.BUILD_FEATURE_TABLE,
        odd_dir,
    )


def test_late_transaction_updates_distant_successor_and_scans_only_needed_partitions(
    spark, tmp_path, monkeypatch
):
    def make_batch(*days):
        timestamps = {day: datetime(2024, 6, 1) + timedelta(days=day) for day in days}
        return create_local_dataframe(
            spark,
            [(day, 1, 1, ts, 0, 1.0, ts) for day, ts in timestamps.items()],
            get_schema_ddl("card_transactions"),
        )

    target_table = open_feature_table(spark, str(tmp_path))
    apply_incremental_load(target_table, make_batch(0, 50, 90), 1)
    scan, scanned_paths = target_table._scan, []
    with monkeypatch.context() as patch:
        patch.setattr(
            target_table,
            "_scan",
            lambda head, folders: scanned_paths.extend(folders) or scan(head, folders),
        )
        apply_incremental_load(target_table, make_batch(20), 2)
    assert {path[-10:] for path in scanned_paths} == {
        "2024-06-01",
        "2024-06-21",
        "2024-07-21",
    }
    gaps_df = target_table.read().select(
        "tx_id", F.col("customer_seconds_since_prev_tx") / 86400
    )
    assert sorted(collect_rows(gaps_df)) == [(0, 0), (20, 20), (50, 30), (90, 40)]
    assert sorted(collect_rows(target_table.last_written().select("tx_id"))) == [
        (20,),
        (50,),
    ]


def test_legacy_export_rows_are_migrated_or_quarantined_with_raw_values(
    spark, odd_dir, tmp_path
):
    feeds.legacy_export_backfill(spark, odd_dir, str(tmp_path))
    export_df = read_table(spark, odd_dir, "tx_features_legacy")
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        spark.read.parquet(f"{tmp_path}/features").schema
        == read_table(spark, odd_dir, "tx_features").schema
    )
    assert rejected_df.drop("reason").exceptAll(export_df).isEmpty()
    assert {"n/a", "2024-09-31 10:00:00"} <= {
        row.tx_datetime for row in rejected_df.filter("reason = 'no_time'").collect()
    }
    valid_df = (
        export_df.exceptAll(rejected_df.drop("reason")).select("tx_id").distinct()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/features").select("tx_id").distinct(), valid_df
    )


def test_merge_reports_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "tx_features")
    reports_df = read_table(spark, odd_dir, "fraud_reports")
    target_table = open_feature_table(spark, str(tmp_path))
    target_table.replace(source_df)
    merge_reports(target_table, reports_df.filter("report_id % 2 = 0"))
    merge_reports(target_table, reports_df.filter("report_id % 2 = 1"))
    version = target_table.version()
    assert_matches_sql(
        feeds.merge_late_labels(spark, odd_dir, str(tmp_path)),
        feeds_sql.MERGE_LATE_LABELS,
        odd_dir,
    )
    assert target_table.version() == version
    assert_same_rows(
        target_table.read().select(source_df.columns).drop("tx_fraud"),
        source_df.drop("tx_fraud"),
    )


def test_stale_reports_do_not_overwrite_rebuilt_labels(spark, odd_dir, tmp_path):
    feed_df = read_table(spark, odd_dir, "card_transactions")
    reports_df = read_table(spark, odd_dir, "fraud_reports")
    expected_labels = collect_rows(
        rebuild(str(tmp_path), feed_df, reports_df).select("tx_id", "tx_fraud")
    )
    stale_overrides = {
        "reported_at": F.expr("reported_at - INTERVAL 1 DAY"),
        "is_fraud": F.expr("1 - is_fraud"),
    }
    relabel(str(tmp_path), reports_df.withColumns(stale_overrides))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("tx_id", "tx_fraud"), expected_labels
    )


def test_incremental_load_preserves_concurrently_merged_labels(
    spark, tmp_path, monkeypatch
):
    def make_batch(tx_id):
        ts = datetime(2024, 12, 1, 10, tx_id)
        return create_local_dataframe(
            spark, [(tx_id, 1, 1, ts, 0, 5.0, ts)], get_schema_ddl("card_transactions")
        )

    def inject_concurrent_merge(df):
        report_df = create_local_dataframe(
            spark,
            [(1, 1, datetime(2024, 12, 2), 1, None, None)],
            get_schema_ddl("fraud_reports"),
        )
        merge_reports(open_feature_table(spark, str(tmp_path)), report_df)
        return original_with_features(df)

    target_table = open_feature_table(spark, str(tmp_path))
    original_with_features = feature_table.with_features
    apply_incremental_load(target_table, make_batch(1), 1)
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(feature_table, "with_features", inject_concurrent_merge)
        apply_incremental_load(target_table, make_batch(2), 2)
    apply_incremental_load(target_table, make_batch(2), 2)
    assert_same_rows(target_table.read().select("tx_id", "tx_fraud"), [(1, 1), (2, 0)])


def test_model_registration_is_idempotent(spark, odd_dir, tmp_path):
    first_df = tracking.register_model_versions(spark, odd_dir, str(tmp_path))
    second_df = tracking.register_model_versions(spark, odd_dir, str(tmp_path))
    assert first_df.filter("is_new").count() > 0
    assert_same_rows(second_df, first_df.withColumn("is_new", F.lit(False)))
    assert read_parquet(spark, str(tmp_path)).filter("created_at IS NULL").isEmpty()


def test_rerun_upserts_run_records(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    write_table(
        tmp_path / "earlier",
        "training_runs",
        [run | {"status": "RUNNING"} for run in tables["training_runs"][:40]],
    )
    write_table(tmp_path / "earlier", "run_entries", tables["run_entries"][:500])
    tracking.run_records(spark, f"{tmp_path}/earlier", f"{tmp_path}/runs")
    assert_matches_sql(
        tracking.run_records(spark, odd_dir, f"{tmp_path}/runs"),
        tracking_sql.RUN_RECORDS,
        odd_dir,
    )
