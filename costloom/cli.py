"""The command line: one subcommand per job, each with explicit input and output paths."""

from __future__ import annotations

import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costloom.billing import jobs as billing
from costloom.billing.audit import ExpectedShape
from costloom.catalogue import QUERIES
from costloom.forecasting import jobs as forecasting
from costloom.forecasting.splits import (
    TRAIN,
    in_split,
    summarize_split_periods,
    assign_splits,
)
from costloom.forecasting.validation import read_hourly
from costloom.models import jobs as models
from costloom.models.saved import load_model
from costloom.monitoring import jobs as monitoring
from costloom.monitoring.checks import DEFAULT_INTERVAL
from costloom.plans.experiment import run_experiment
from costloom.plans.lifecycle import run_lifecycle
from costloom.plans.registration import register_retrained, pivot_challengers
from costloom.registry import bundles
from costloom.registry.gate import DEFAULT_GATE, PromotionGate
from costloom.registry.jobs import Registry
from costloom.retraining import jobs as retraining
from costloom.retraining.attempts import DEFAULT_POLICY, RetrainingPolicy
from costloom.retraining.schedule import record_due_attempts
from costloom.schemas import SERIES
from costloom.serving import jobs as serving
from costloom.serving import next_hour
from costloom.serving.log import prediction_log_table
from costloom.session import build_session
from costloom.sources.store import StoredTable
from costloom.sources.tables import (
    has_table,
    read_optional_table,
    read_table,
    read_tables,
)
from costloom.streaming import costs, monitors, predictions, service, usage
from costloom.streaming.runner import StreamRun
from costloom.telemetry import jobs as telemetry
from costloom.telemetry import machines

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = {
    "provider-days": costs.track_provider_days,
    "daily-spikes": costs.track_daily_spikes,
    "fleet-hours": usage.track_fleet_hours,
    "score-requests": predictions.score_arriving_requests,
    "serving-monitor": service.serve_and_monitor,
    "match-actuals": predictions.match_arriving_actuals,
    "sliding-error": monitors.track_sliding_error,
    "daily-drift": monitors.track_daily_drift,
}


def ticks(interval: int | None) -> Iterator[None]:
    """Yield now, and then at every multiple of ``interval`` seconds if one is given."""
    yield
    while interval:
        time.sleep(interval - time.time() % interval)
        yield


def _hourly(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.hourly_csv:
        return read_table(spark, args.data, "hourly_metrics")
    # The path may also be that of a stored table, such as the telemetry job's clean series.
    stored = StoredTable(spark, args.hourly_csv).folders()
    return read_hourly(
        spark, stored[-1] if stored else args.hourly_csv, args.series_column or None
    )


def _build_promotion_gate(args: Namespace) -> PromotionGate:
    return PromotionGate(args.minimum_improvement, args.minimum_samples)


def _build_retraining_policy(args: Namespace) -> RetrainingPolicy:
    return RetrainingPolicy(args.minimum_rows, _build_promotion_gate(args))


def _init_prediction_log(spark: SparkSession, args: Namespace) -> None:
    """The stored log starts as a copy of the data folder's, if that has one."""
    name = "prediction_log"
    if not prediction_log_table(spark, args.output).exists() and has_table(
        spark, args.data, name
    ):
        serving.import_log(read_table(spark, args.data, name), args.output)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query, and store its result if an output folder is given."""
    result = QUERIES[args.name](spark, args.data)
    if not args.output:
        return result
    return StoredTable(
        spark, f"{args.output}/{args.name}", file_format=args.format
    ).replace(result)


def _billing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit and ingest a billing export, then publish its daily cost."""
    expected = ExpectedShape(args.rows, args.columns, args.first_date, args.last_date)
    charges = billing.ingest_export(
        spark, args.input, args.output, expected, args.multi_line
    )
    return billing.publish_daily_cost(charges, args.output)


def _cost_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load provider cost history from CSV files."""
    return billing.load_cost_history(spark, args.input, args.output, args.multi_line)


def _telemetry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a folder of per-VM files into five-minute and hourly cost series."""
    return telemetry.archive_to_hourly_cost(spark, args.input, args.output)


def _vm_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each VM's workload features, from its samples or from a ready summary."""
    if args.summary_csv:
        summary = machines.read_vm_summary(spark, args.summary_csv)
    else:
        summary = machines.summarise_vms(read_table(spark, args.data, "vm_samples"))
    return telemetry.publish_vm_features(summary, args.output)


def _split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate hourly series and publish their training, validation and test rows."""
    return summarize_split_periods(
        forecasting.publish_splits(_hourly(spark, args), args.output)
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the boosted tree forecaster."""
    return models.train_forecaster(_hourly(spark, args), args.output)


def _experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, track and rank the models against persistence."""
    return run_experiment(_hourly(spark, args), args.output)


def _profiles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each series' training profile, under the name of its deployed model."""
    deployments = read_optional_table(spark, args.data, "deployments")
    return monitoring.export_profiles(
        _hourly(spark, args), args.output, deployments, args.as_files
    )


def _anomalies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score and flag the unusual hours of each series."""
    return monitoring.detect_anomalies(_hourly(spark, args), args.output)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score forecast requests and add the predictions to the stored log."""
    _init_prediction_log(spark, args)
    inputs = read_tables(spark, args.data, "score_requests", "deployments")
    return serving.score_and_log(*inputs, args.output)


def _score_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score CSV files of any size, setting the bad records aside."""
    deployments = read_table(spark, args.data, "deployments")
    return serving.score_csv_files(args.input, deployments, args.output, args.series)


def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast each series' coming hour with its deployed 22-feature model, or a saved one."""
    hourly = _hourly(spark, args)
    if args.model:
        coming = next_hour.forecast_with_model(hourly, load_model(spark, args.model))
    else:
        coming = next_hour.forecast_next_hour(
            hourly, read_table(spark, args.data, "deployments")
        )
    return StoredTable(spark, f"{args.output}/next_hour").replace(coming)


def _record_actuals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record actual costs in the stored log."""
    _init_prediction_log(spark, args)
    return serving.record_actuals(
        read_table(spark, args.data, "actual_reports"), args.output
    )


def _check(spark: SparkSession, args: Namespace) -> None:
    """Record whether each model needs retraining, at every check that is due, and act if asked."""

    def retrain(deployments: DataFrame) -> None:
        record_due_attempts(
            deployments,
            partial(_hourly, spark, args),
            args.output,
            _build_retraining_policy(args),
        )

    interval = args.interval_seconds
    follow_up = retrain if args.retrain else None
    for _ in ticks(None if args.run_once else interval):
        passed = monitoring.try_run_due_checks(
            spark, args.data, args.output, interval, follow_up
        )
    if not passed:
        raise ValueError(
            f"The check failed, and is recorded in {args.output}/failed_checks"
        )


def _datasets(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the retraining datasets and the reasons for rejecting documents."""
    inputs = read_tables(spark, args.data, "prediction_log", "deployments")
    return retraining.publish_datasets(*inputs, args.output)


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make one audited retraining attempt per deployment, without changing any champion."""
    log, deployments = read_tables(spark, args.data, "prediction_log", "deployments")
    hourly = partial(_hourly, spark, args)
    policy = _build_retraining_policy(args)
    attempts = retraining.run_retraining(
        log, deployments, hourly, args.output, policy, args.job_id
    )
    if not args.register:
        return attempts.report.select(SERIES, "job_id", "job_status", "model_path")
    registry = Registry(deployments, args.output, policy.gate)
    tracked = read_optional_table(spark, args.data, "model_runs")
    challengers = register_retrained(attempts, registry, tracked)
    registry.promote(challengers.to(tracked.schema))
    return pivot_challengers(challengers)


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give approved runs a version, decide on all that have one, and move the aliases."""
    runs, deployments = read_tables(spark, args.data, "model_runs", "deployments")
    registry = Registry(deployments, args.output, _build_promotion_gate(args))
    registry.register(runs)
    registry.promote(registry.with_versions(runs))
    return registry.aliases.read()


def _approve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply operators' approvals to the registry, promoting the versions that they name."""
    approvals, deployments = read_tables(
        spark, args.data, "promotion_approvals", "deployments"
    )
    return Registry(deployments, args.output).approve(approvals)


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export each champion as a bundle with a fresh profile, and prove that it loads."""
    training = assign_splits(_hourly(spark, args)).filter(in_split(TRAIN))
    champions = bundles.with_rebuilt_profiles(
        read_table(spark, args.data, "deployments"), training
    )
    return bundles.export_and_verify(champions, f"{args.output}/bundles")


def _deploy(spark: SparkSession, args: Namespace) -> DataFrame:
    """Make the table of deployments from a folder of exported model bundles."""
    deployments = bundles.read_latest_bundles(spark, args.input)
    return StoredTable(spark, f"{args.output}/deployments").replace(deployments)


def _lifecycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one turn from scoring through retraining to promotion."""
    return run_lifecycle(spark, args.data, args.output, _build_retraining_policy(args))


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take the files that have arrived since the last run into a streaming job."""
    run = StreamRun(
        spark,
        args.data,
        args.output,
        args.files_per_batch,
        args.state_partitions,
        args.final,
    )
    for _ in ticks(args.every_seconds):
        result = STREAMS[args.job](run)
    return result


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a table of the output folder, after folding its writes into one if asked to."""
    table = StoredTable.open(spark, f"{args.output}/{args.name}")
    if args.compact:
        table.compact()
    return table.read()


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    parser = ArgumentParser(
        prog="costloom", description=sys.modules["costloom"].__doc__
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(run: Command, *options: Callable[[ArgumentParser], None]) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument(
            "--output", required=run is not _query, help="folder for the results"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for option in options:
            option(command)
        return command

    query = add(_query, _data_option)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    export = add(_billing, _csv_options)
    export.add_argument("--rows", type=int, help="expected number of rows")
    export.add_argument("--columns", type=int, help="expected number of columns")
    export.add_argument(
        "--first-date", type=date.fromisoformat, help="expected first day"
    )
    export.add_argument(
        "--last-date", type=date.fromisoformat, help="expected last day"
    )

    add(_cost_history, _csv_options)
    for run in (_telemetry, _deploy):
        add(run, _input_option)
    for run in (_split, _train, _experiment, _anomalies, _export):
        add(run, _hourly_options)
    for run in (_score, _record_actuals, _datasets, _approve):
        add(run, _data_option)
    add(_promote, _data_option, _gate_options)
    add(_lifecycle, _data_option, _policy_options)

    source = add(_vm_features).add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with vm_samples.parquet")
    source.add_argument("--summary-csv", help="one row of mean usage per VM")

    batch = add(_score_csv, _data_option, _input_option)
    batch.add_argument("--series", type=int, help="the series that all records are for")

    forecast = add(_forecast, _hourly_options)
    forecast.add_argument("--model", help="folder of a model that a job has saved")

    profiles = add(_profiles, _hourly_options)
    profiles.add_argument(
        "--as-files", action="store_true", help="write one file per series"
    )

    check = add(_check, _data_option, _hourly_csv_options, _policy_options)
    check.add_argument(
        "--retrain", action="store_true", help="let a triggered check retrain"
    )
    check.add_argument(
        "--interval-seconds", type=int, default=DEFAULT_INTERVAL, help="60 or more"
    )
    check.add_argument("--run-once", action="store_true", help="stop after catching up")

    retrain = add(_retrain, _data_option, _hourly_csv_options, _policy_options)
    retrain.add_argument(
        "--register", action="store_true", help="give better models a version"
    )
    retrain.add_argument(
        "--job-id", help="names the folder of the reports; random by default"
    )

    stream = add(_stream, _data_option)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int, help="all new files by default")
    stream.add_argument("--state-partitions", type=int, help="fixed by the first run")
    lifetime = stream.add_mutually_exclusive_group()
    lifetime.add_argument(
        "--every-seconds", type=int, help="keep running at this interval"
    )
    lifetime.add_argument("--final", action="store_true", help="the feed has ended")

    table = add(_table)
    table.add_argument("name", help="the table's folder within the output folder")
    table.add_argument(
        "--compact", action="store_true", help="keeps reads fast after many writes"
    )
    return parser


def _input_option(command: ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="file or folder to read")


def _csv_options(command: ArgumentParser) -> None:
    _input_option(command)
    command.add_argument(
        "--single-line",
        dest="multi_line",
        action="store_false",
        help="no field holds a line break, so many tasks can read one file",
    )


def _data_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, help="folder with the Parquet input tables"
    )


def _hourly_csv_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--hourly-csv", help="hourly series as CSV, in place of the table"
    )
    command.add_argument(
        "--series-column",
        default=SERIES,
        help="the CSV's series key; empty for a single series",
    )


def _hourly_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--data", default=".", help="folder with hourly_metrics.parquet"
    )
    _hourly_csv_options(command)


def _gate_options(command: ArgumentParser) -> None:
    improvement = DEFAULT_GATE.minimum_improvement
    samples = DEFAULT_GATE.minimum_samples
    command.add_argument(
        "--minimum-improvement", type=float, default=improvement, help="percent"
    )
    command.add_argument(
        "--minimum-samples", type=int, default=samples, help="test rows"
    )


def _policy_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--minimum-rows", type=int, default=DEFAULT_POLICY.minimum_rows
    )
    _gate_options(command)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{query.__doc__}" for name, query in QUERIES.items()))
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        result = args.run(build_session(f"costloom {args.command}"), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"costloom {args.command}: {error}", file=sys.stderr)
        return 1
    if result is not None and args.show:
        result.show(args.show, truncate=False)
    return 0
