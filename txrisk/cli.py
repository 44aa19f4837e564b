"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txrisk.jobs import (
    audit,
    daily,
    environment,
    export,
    feature_table,
    relabelling,
    scoring,
)
from txrisk.jobs.ingestion import TransactionTables
from txrisk.jobs.promotion import Gate, promote_latest
from txrisk.jobs.training import TrainedModel, TrainingJob, train, training_results
from txrisk.models.forest import ForestSettings
from txrisk.operators.splitting import TimeSplit
from txrisk.plans import (
    data_quality,
    evaluation,
    feeds,
    model_studies,
    monitoring,
    preparation,
    streams,
    tracking,
    training,
)
from txrisk.runs import DEFAULT_EXPERIMENT, MODEL_NAME_SUFFIX
from txrisk.session import DEFAULT_APP_NAME, session_builder
from txrisk.sources.tables import read_with_declared_schema, read_parquet
from txrisk.sources.tracking import TrackingStore
from txrisk.streaming import monitoring as stream_monitoring
from txrisk.streaming import transactions as stream_transactions
from txrisk.streaming.runner import Pace
from txrisk.streaming.scoring import FeedScorer, StreamScorer

Command = Callable[[SparkSession, Namespace], None]

_PLAN_MODULES = (
    training,
    preparation,
    feeds,
    data_quality,
    evaluation,
    monitoring,
    tracking,
    model_studies,
    streams,
)

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in its own Spark session."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    builder = session_builder(arguments.app_name)
    if arguments.s3_endpoint_url:
        builder = builder.config(
            "spark.hadoop.fs.s3a.endpoint", arguments.s3_endpoint_url
        )
    spark = builder.getOrCreate()
    try:
        spark.sparkContext.setLogLevel("WARN")
        arguments.command(spark, arguments)
    finally:
        try:
            spark.stop()
        except Exception:
            log.warning("The session did not stop cleanly", exc_info=True)


def plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in plans, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="txrisk",
        description="Card-fraud model training, scoring and monitoring on Spark.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *option_groups: Callable[[ArgumentParser], None],
        help_text: str = "",
    ) -> ArgumentParser:
        summary = help_text or command.__doc__
        subparser = subcommands.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in (*option_groups, _session_options):
            add_options(subparser)
        return subparser

    options = add_command(
        "train", _train, _input_option, _tracking_option, _training_options
    )
    options.add_argument("--run-name")
    options.add_argument(
        "--auto-register",
        action="store_true",
        help="register the model as the next version",
    )

    options = add_command(
        "daily", _daily, _input_option, _tracking_option, _training_options
    )
    options.add_argument(
        "--date", type=date.fromisoformat, help="last date to see (default: today, UTC)"
    )
    options.add_argument(
        "--stale-after-hours",
        type=float,
        default=daily.STALE_AFTER / timedelta(hours=1),
    )

    options = add_command("promote", _promote, _tracking_option, _model_name_option)
    modes = options.add_mutually_exclusive_group(required=True)
    modes.add_argument(
        "--input",
        help="feature table to compare the latest version and the one in service on",
    )
    modes.add_argument(
        "--model-version",
        type=int,
        help="put this version into service unchecked, as for a rollback",
    )
    options.add_argument("--max-pr-auc-drop", type=float, default=Gate.max_pr_auc_drop)
    options.add_argument("--max-fpr-rise", type=float, default=Gate.max_fpr_rise)
    options.add_argument(
        "--max-fpr",
        type=float,
        default=Gate.max_fpr,
        help="ceiling on the false-positive rate",
    )

    add_command("audit", _audit, _input_option, _tracking_option, _model_options)
    add_command(
        "export-forest",
        _export_forest,
        _input_option,
        _output_option,
        _tracking_option,
        _model_options,
    )

    add_command("runs", _runs, _tracking_option)
    add_command("export-runs", _export_runs, _tracking_option, _output_option)

    options = add_command(
        "score", _score, _input_option, _output_option, _tracking_option, _model_options
    )
    options.add_argument(
        "--history",
        help="feature table that the input continues, if the input is a raw feed",
    )

    add_command("ingest", _ingest, _input_option, _output_option)

    modes = add_command(
        "build-features", _build_features, _input_option, _output_option
    ).add_mutually_exclusive_group()
    modes.add_argument("--reports", help="fraud reports that correct the labels")
    modes.add_argument(
        "--load-number",
        type=int,
        help="upsert the input as this load of an updatable table",
    )

    options = add_command("merge-labels", _merge_labels, _input_option)
    options.add_argument(
        "--table", required=True, help="table written by build-features"
    )

    simple_streams = {
        "stream-ingest": (
            stream_transactions.start_ingestion,
            "Stream the raw feed into a clean table.",
        ),
        "stream-velocity": (
            stream_transactions.start_velocity,
            "Maintain velocity features from the raw feed.",
        ),
        "stream-customer-state": (
            stream_transactions.start_customer_state,
            "Maintain each customer's latest state.",
        ),
        "stream-statistics": (
            stream_monitoring.start_training_statistics,
            "Maintain daily feature statistics.",
        ),
    }
    for name, (start_stream, help_text) in simple_streams.items():
        add_command(name, _stream, _stream_options, help_text=help_text).set_defaults(
            start=start_stream
        )
    add_command(
        "stream-alert-rates", _stream_alert_rates, _stream_options
    ).add_argument("--runs", required=True)
    add_command(
        "stream-match-reports", _stream_match_reports, _stream_options
    ).add_argument("--reports", required=True)

    options = add_command(
        "stream-score", _stream_score, _stream_options, _tracking_option, _model_options
    )
    options.add_argument(
        "--raw",
        action="store_true",
        help="the input is a raw feed; also maintain its feature table",
    )
    options.add_argument(
        "--history", help="feature table that the raw feed continues; implies --raw"
    )

    options = add_command("plan", _plan)
    options.epilog = "\n".join(
        f"{name}\n    {plan.__doc__.splitlines()[0]}" for name, plan in plans().items()
    )
    options.add_argument("name", choices=plans(), metavar="NAME")
    options.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds each table as <name>.parquet",
    )
    options.add_argument(
        "--output",
        help="folder for what the plan writes (default: a new one in spark.checkpoint.dir)",
    )
    options.add_argument(
        "--save-to",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    options = add_command("environment", _environment, _output_option)
    options.add_argument("--libraries", nargs="+", default=environment.LIBRARIES)
    return parser


def _session_options(parser: ArgumentParser) -> None:
    parser.add_argument("--app-name", default=DEFAULT_APP_NAME)
    parser.add_argument(
        "--s3-endpoint-url",
        help="endpoint for s3a:// paths; keys come from Hadoop's credential providers",
    )


def _input_option(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="Parquet file or folder")


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def _tracking_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tracking-uri",
        required=True,
        help="folder that holds runs, models and versions",
    )
    parser.add_argument(
        "--single-writer",
        action="store_true",
        help="jobs on this folder never overlap, so it may be an object store",
    )


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument("--experiment-name", default=DEFAULT_EXPERIMENT)
    parser.add_argument(
        "--max-fpr",
        type=float,
        default=TrainingJob.max_fpr,
        help="cap on validation false positives",
    )
    parser.add_argument(
        "--validation-days", type=int, default=TrainingJob.validation_days
    )
    parser.add_argument("--test-days", type=int, default=TrainingJob.test_days)
    parser.add_argument(
        "--depths",
        type=int,
        nargs="+",
        default=ForestSettings.depths,
        help="candidate tree depths",
    )
    parser.add_argument("--num-trees", type=int, default=ForestSettings.num_trees)
    parser.add_argument(
        "--partitions",
        type=int,
        help="of the training rows; part of the model's identity",
    )
    parser.add_argument(
        "--parallel-fits",
        type=int,
        default=ForestSettings.parallel_fits,
        help="depths fitted at once",
    )


def _model_name_option(parser: ArgumentParser) -> None:
    parser.add_argument("--model-name", default=DEFAULT_EXPERIMENT + MODEL_NAME_SUFFIX)


def _model_options(parser: ArgumentParser) -> None:
    _model_name_option(parser)
    parser.add_argument(
        "--model-version",
        type=int,
        help="default: the promoted version, or else the latest",
    )


def _stream_options(parser: ArgumentParser) -> None:
    _input_option(parser)
    _output_option(parser)
    parser.add_argument(
        "--interval",
        help="keep polling at this interval, such as '1 minute' (default: catch up and stop)",
    )
    parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)


def _train(spark: SparkSession, arguments: Namespace) -> None:
    """Train, evaluate and save a model, and log the run."""
    job = _build_training_job(
        arguments, run_name=arguments.run_name, auto_register=arguments.auto_register
    )
    _print_training_summary(train(spark, job, _store(spark, arguments)))


def _daily(spark: SparkSession, arguments: Namespace) -> None:
    """Train and register the daily model unless it already exists."""
    store = _store(spark, arguments)
    run_date = arguments.date or datetime.now(UTC).date()
    stale_after = timedelta(hours=arguments.stale_after_hours)
    trained_model = daily.train_for_date(
        spark, _build_training_job(arguments), store, run_date, stale_after
    )
    if trained_model is not None:
        _print_training_summary(trained_model)


def _promote(spark: SparkSession, arguments: Namespace) -> None:
    """Promote the latest model version if it meets the promotion criteria, or force-promote a specific version."""
    store = _store(spark, arguments)
    if arguments.input is None:
        store.promote(store.find_version(arguments.model_name, arguments.model_version))
    else:
        criteria = Gate(
            arguments.max_pr_auc_drop, arguments.max_fpr_rise, arguments.max_fpr
        )
        promote_latest(
            store, arguments.model_name, read_parquet(spark, arguments.input), criteria
        ).show(truncate=False)
    print(
        f"Version {store.promoted_number(arguments.model_name)} of {arguments.model_name} is in service"
    )


def _audit(spark: SparkSession, arguments: Namespace) -> None:
    """Retrain a model version from its logged parameters and compare both models' decisions on the input."""
    store = _store(spark, arguments)
    version = store.serving_version(arguments.model_name, arguments.model_version)
    reproduced_model = audit.reproduce_run(
        store, version.model_name, version.model_version
    )
    input_df = read_parquet(spark, arguments.input)
    audit.compare_decisions(
        store, version.run_id, reproduced_model.run_id, input_df
    ).show(truncate=False)


def _export_forest(spark: SparkSession, arguments: Namespace) -> None:
    """Export a model version's tree nodes and policy, verifying the export on the input's validation split."""
    store = _store(spark, arguments)
    input_df = read_parquet(spark, arguments.input)
    served_model = scoring.ServedModel.load(
        store, arguments.model_name, arguments.model_version
    )
    export.export_forest(
        store,
        served_model,
        input_df.filter(TimeSplit.of(input_df).is_validation()),
        arguments.output,
    )


def _runs(spark: SparkSession, arguments: Namespace) -> None:
    """Show the latest training runs."""
    results_df = training_results(_store(spark, arguments))
    columns = (
        "started_at",
        "experiment",
        "run_id",
        "status",
        "model_version",
        "threshold",
        "val_fpr",
        "test_pr_auc",
    )
    results_df.select(*columns).orderBy("started_at", ascending=False).show(
        truncate=False
    )


def _export_runs(spark: SparkSession, arguments: Namespace) -> None:
    """Export runs, run entries and model versions as tables in a data directory."""
    _store(spark, arguments).export(arguments.output)


def _score(spark: SparkSession, arguments: Namespace) -> None:
    """Score transactions with a registered model."""
    store = _store(spark, arguments)
    served_model = scoring.ServedModel.load(
        store, arguments.model_name, arguments.model_version
    )
    if arguments.history is None:
        scoring.score_table(
            read_parquet(spark, arguments.input), served_model, arguments.output
        )
    else:
        scoring.score_feed(
            _read_feed(spark, arguments),
            read_parquet(spark, arguments.history),
            served_model,
            arguments.output,
        )


def _ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Load a raw feed into clean and quarantine tables."""
    TransactionTables(spark, arguments.output).load(_read_feed(spark, arguments))


def _build_features(spark: SparkSession, arguments: Namespace) -> None:
    """Build or update the feature table from a raw feed."""
    if arguments.load_number is None:
        reports_df = arguments.reports and read_with_declared_schema(
            spark, arguments.reports, "fraud_reports"
        )
        feature_table.rebuild(
            arguments.output, _read_feed(spark, arguments), reports_df
        )
    else:
        table = feature_table.open_feature_table(spark, arguments.output)
        feature_table.apply_incremental_load(
            table, _read_feed(spark, arguments), arguments.load_number
        )


def _merge_labels(spark: SparkSession, arguments: Namespace) -> None:
    """Merge fraud reports into a feature table's labels."""
    relabelling.relabel(
        arguments.table,
        read_with_declared_schema(spark, arguments.input, "fraud_reports"),
    )


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    arguments.start(
        spark, arguments.input, arguments.output, _build_trigger_settings(arguments)
    ).awaitTermination()


def _stream_alert_rates(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain hourly alert rates from the serving log."""
    query = stream_monitoring.start_alert_rates(
        spark,
        arguments.input,
        arguments.runs,
        arguments.output,
        _build_trigger_settings(arguments),
    )
    query.awaitTermination()


def _stream_match_reports(spark: SparkSession, arguments: Namespace) -> None:
    """Join the serving log with subsequent fraud reports."""
    matcher = stream_monitoring.ReportMatcher(spark, arguments.output)
    matcher.start(
        arguments.input, arguments.reports, _build_trigger_settings(arguments)
    ).awaitTermination()


def _stream_score(spark: SparkSession, arguments: Namespace) -> None:
    """Score incoming files with the current serving version, unless a model version is pinned."""
    store = _store(spark, arguments)
    history_df = arguments.history and read_parquet(spark, arguments.history)
    scorer_factory = (
        partial(FeedScorer, history=history_df)
        if arguments.raw or arguments.history
        else StreamScorer
    )
    scorer = scorer_factory(
        spark, store, arguments.model_name, arguments.output, arguments.model_version
    )
    scorer.start(arguments.input, _build_trigger_settings(arguments)).awaitTermination()


def _plan(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in job or report on a data directory."""
    plan = plans()[arguments.name]
    output_kwargs = (
        {"output_dir": arguments.output}
        if "output_dir" in inspect.signature(plan).parameters
        else {}
    )
    result_df = plan(spark, arguments.data_dir, **output_kwargs)
    if arguments.save_to:
        result_df.write.parquet(arguments.save_to)
    else:
        result_df.show(truncate=False)


def _environment(spark: SparkSession, arguments: Namespace) -> None:
    """Report the Python libraries on every machine."""
    print(
        environment.write_environment_report(
            spark, arguments.output, arguments.libraries
        )
    )


def _build_training_job(
    arguments: Namespace, **tracking_options: object
) -> TrainingJob:
    return TrainingJob(
        arguments.input,
        arguments.experiment_name,
        max_fpr=arguments.max_fpr,
        validation_days=arguments.validation_days,
        test_days=arguments.test_days,
        forest=ForestSettings(
            tuple(arguments.depths),
            arguments.num_trees,
            n_partitions=arguments.partitions,
            parallel_fits=arguments.parallel_fits,
        ),
        **tracking_options,
    )


def _print_training_summary(trained_model: TrainedModel) -> None:
    version = trained_model.version
    registration_suffix = (
        f", registered as {version.model_name} version {version.model_version}"
        if version
        else ""
    )
    print(
        f"Run {trained_model.run_id} saved its model to {trained_model.model_path}{registration_suffix}"
    )


def _store(spark: SparkSession, arguments: Namespace) -> TrackingStore:
    return TrackingStore(spark, arguments.tracking_uri, arguments.single_writer)


def _read_feed(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return read_with_declared_schema(spark, arguments.input, "card_transactions")


def _build_trigger_settings(arguments: Namespace) -> Pace:
    return Pace(arguments.interval, arguments.files_per_batch)
