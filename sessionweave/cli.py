"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sessionweave.catalog import (
    DELIVERY_REPORTS,
    STORE_REPORTS,
    run_report,
    snapshot_queries,
)
from sessionweave.config import JobConfig, read_settings
from sessionweave.maintenance.compaction import compact_store
from sessionweave.maintenance.dedup import insert_missing_events, remove_copies
from sessionweave.maintenance.relabel import merge_late_rows, repair_since, repair_store
from sessionweave.maintenance.retention import archive_old_rows
from sessionweave.maintenance.withdrawal import withdraw_day
from sessionweave.operators.validation import filter_complete_rows
from sessionweave.plans.daily import DailyJob
from sessionweave.plans.enrichment import check_delivery, enrich_files
from sessionweave.plans.inbox import ingest_lines, get_quarantine_table
from sessionweave.scratch import materialize_parsed_rows
from sessionweave.sources.csv_lines import read_lines
from sessionweave.sources.landing import LandingArea
from sessionweave.sources.store import SessionStore
from sessionweave.sources.synthetic import Workload, generate_logs
from sessionweave.spark import build_session
from sessionweave.streaming import aggregates, ingest, sessions
from sessionweave.streaming.batches import StreamSettings

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, JobConfig, Namespace], None]

_SETTING_FLAGS = {
    "raw_path": {"help": "root of the CSV deliveries"},
    "store_path": {"help": "root of the session store"},
    "gap_minutes": {"type": int, "help": "longest pause inside a session"},
    "lookback_days": {"type": int, "help": "event days of history that a run reads"},
    "user_events": {"nargs": "*", "help": "events that start and extend sessions"},
    "strict_clock": {
        "action": "store_true",
        "help": "let only user events keep a stored session alive",
    },
    "refuse_incomplete": {
        "action": "store_true",
        "help": "refuse a delivery if a row lacks a field",
    },
    "strict_lines": {
        "action": "store_true",
        "help": "take every line as one record, without empty values",
    },
}

# Maps each job that consumes a row stream to its (sink factory, query start function).
_ROW_STREAM_JOBS = {
    "enrich": (SessionStore, sessions.start_enrichment),
    "closed-sessions": (sessions.closed_session_table, sessions.start_closed_sessions),
    "latest-sessions": (sessions.latest_session_table, sessions.start_latest_sessions),
    "activity": (aggregates.activity_table, aggregates.start_activity_windows),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Flags override the config file, which overrides the defaults."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sessionweave").setLevel(logging.INFO)
    overrides = {
        name: value
        for name, value in vars(args).items()
        if name in _SETTING_FLAGS and value is not None
    }
    config = JobConfig.from_settings(
        (read_settings(args.config) if args.config else {}) | overrides
    )
    args.command(build_session(args.master), config, args)


def _daily(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Ingest the unprocessed files for one arrival date into the store."""
    DailyJob(spark, config).run(args.date, args.without)


def _backfill(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Run the daily job for a range of arrival dates, in order."""
    DailyJob(spark, config).backfill(args.first, args.last, args.skip_refused)


def _enrich(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Enrich the given CSV files against the given history files and append them to the store."""
    enrich_files(
        spark,
        args.files,
        args.history,
        config.store_path,
        config.rules,
        config.refuse_incomplete,
        config.strict_lines,
    )


def _ingest_text(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Ingest untrusted CSV files into the store line by line, quarantining invalid lines."""
    store = SessionStore(spark, config.store_path)
    quarantine = get_quarantine_table(spark, args.quarantine)
    ingest_lines(read_lines(spark, args.files), store, quarantine, config.rules)


def _generate(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Generate a synthetic delivery for an arrival date, with events starting the previous day."""
    logs_df = generate_logs(
        spark, args.date - timedelta(days=1), Workload(n_rows=args.rows, seed=args.seed)
    )
    _create_landing_area(spark, config).deliver(logs_df, arrival=args.date)


def _merge_late(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Merge the unprocessed files for one arrival date into the store and recompute the affected session ids."""
    landing = _create_landing_area(spark, config)
    store = SessionStore(spark, config.store_path)
    store.journal.recover()
    if markers := landing.unprocessed(args.date):
        with materialize_parsed_rows(landing.read(markers)) as delivery_df:
            check_delivery(delivery_df, config.refuse_incomplete)
            merge_late_rows(store, delivery_df, config.rules, list(markers.values()))


def _insert_missing(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Insert the events for one arrival date that are missing from the store, ignoring processed-file markers."""
    landing = _create_landing_area(spark, config)
    with materialize_parsed_rows(
        landing.read(landing.files([args.date]))
    ) as delivery_df:
        check_delivery(delivery_df, config.refuse_incomplete)
        insert_missing_events(
            SessionStore(spark, config.store_path), delivery_df, config.rules
        )


def _repair(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Recompute session ids for the whole store, or from a given event date onward."""
    store = SessionStore(spark, config.store_path)
    changes_df = (
        repair_since(store, args.since, config.rules)
        if args.since
        else repair_store(store, config.rules)
    )
    logger.info("Relabelled %d rows", changes_df.count())


def _dedup(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Remove duplicate rows from the store."""
    logger.info(
        "Removed the copies of %d events",
        remove_copies(SessionStore(spark, config.store_path)).count(),
    )


def _compact(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Compact small files in the store's date partitions."""
    logger.info(
        "Compacted %d days", len(compact_store(SessionStore(spark, config.store_path)))
    )


def _archive(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Archive rows older than a run's lookback window without splitting any session."""
    store = SessionStore(spark, config.store_path)
    archive = SessionStore(spark, args.archive)
    retention_days = config.lookback_days if args.keep_days is None else args.keep_days
    logger.info(
        "Archived rows of %d days",
        len(archive_old_rows(store, archive, args.date, retention_days)),
    )


def _withdraw(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Roll back one arrival date: delete its ingested rows from the store and mark its files as unprocessed."""
    landing = _create_landing_area(spark, config)
    store = SessionStore(spark, config.store_path)
    logger.info(
        "Withdrew %d files", len(withdraw_day(landing, store, args.date, config.rules))
    )


def _stream(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Run a streaming job on the files that land under the raw path."""
    landing = _create_landing_area(spark, config)
    settings = StreamSettings(args.state, args.interval)
    if args.job == "ingest":
        accepted_table = ingest.accepted_table(spark, f"{args.output}/accepted")
        quarantine_table = ingest.quarantine_table(spark, f"{args.output}/quarantine")
        query = ingest.start_ingest(landing, accepted_table, quarantine_table, settings)
    elif args.job == "frozen-history":
        query = ingest.start_frozen_history_runs(
            landing, SessionStore(spark, args.output), settings, config.rules
        )
    elif args.job == "dedup":
        query = aggregates.start_dedup(
            landing.stream_rows(), ingest.accepted_table(spark, args.output), settings
        )
    else:
        create_sink, start_query = _ROW_STREAM_JOBS[args.job]
        query = start_query(
            landing.stream_rows(),
            create_sink(spark, args.output),
            settings,
            config.rules,
        )
    query.awaitTermination()


def _finish_stream(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Flush the rows still buffered by an enrich stream after it has been permanently stopped."""
    sessions.finish_enrichment(
        SessionStore(spark, args.output), StreamSettings(args.state), config.rules
    )


def _report(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Run a report over a range of event dates in the store or arrival dates in the landing area."""
    if args.name in STORE_REPORTS:
        report = STORE_REPORTS[args.name]
        store = SessionStore(spark, config.store_path)
        df = store.read_days(
            day for day in store.days() if args.first <= day <= args.last
        )
    else:
        report = DELIVERY_REPORTS[args.name]
        landing = _create_landing_area(spark, config)
        files = landing.files(
            day for day in landing.days() if args.first <= day <= args.last
        )
        df = filter_complete_rows(landing.read(files, refuse_unreadable=False))
    _write_or_show(run_report(report, df, config.rules), args.output)


def _query(spark: SparkSession, config: JobConfig, args: Namespace) -> None:
    """Run a report or dry-run a job against a snapshot."""
    _write_or_show(snapshot_queries()[args.name](spark, args.snapshot), args.output)


def _create_landing_area(spark: SparkSession, config: JobConfig) -> LandingArea:
    return LandingArea(spark, config.raw_path, config.strict_lines)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sessionweave",
        description="Session ids for event logs that arrive daily and late.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, configurable: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, config=None)
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        if configurable:
            settings = subparser.add_argument_group("settings")
            settings.add_argument(
                "--config", help="TOML file with any of the settings below"
            )
            for setting, options in _SETTING_FLAGS.items():
                settings.add_argument(
                    f"--{setting.replace('_', '-')}", default=None, **options
                )
        return subparser

    def add_dated_command(name: str, command: Command) -> ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "date", type=date.fromisoformat, help="arrival day, as YYYY-MM-DD"
        )
        return subparser

    add_dated_command("daily", _daily).add_argument(
        "--without", nargs="*", default=[], help="files to leave for a later run"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("first", type=date.fromisoformat, help="first arrival day")
    backfill.add_argument("last", type=date.fromisoformat, help="last arrival day")
    backfill.add_argument(
        "--skip-refused", action="store_true", help="go on after a refused delivery"
    )

    enrich = add_command("enrich", _enrich)
    enrich.add_argument("files", nargs="+", help="headed CSV files")
    enrich.add_argument(
        "--history", nargs="*", default=[], help="Parquet files of session logs"
    )

    ingest_text = add_command("ingest-text", _ingest_text)
    ingest_text.add_argument("files", nargs="+", help="CSV files or glob patterns")
    ingest_text.add_argument(
        "--quarantine", required=True, help="folder for rejected lines"
    )

    generate = add_dated_command("generate", _generate)
    generate.add_argument("--rows", type=int, default=Workload.n_rows)
    generate.add_argument("--seed", type=int, default=Workload.seed)

    add_dated_command("merge-late", _merge_late)
    add_dated_command("insert-missing", _insert_missing)
    add_command("repair", _repair).add_argument(
        "--since", type=date.fromisoformat, help="first event day to repair"
    )
    add_command("dedup", _dedup)
    add_command("compact", _compact)
    add_dated_command("withdraw", _withdraw)

    archive = add_dated_command("archive", _archive)
    archive.add_argument("--archive", required=True, help="root of the archive")
    archive.add_argument(
        "--keep-days",
        type=int,
        help="event days before the date to keep; by default the lookback",
    )

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=["ingest", "frozen-history", "dedup", *_ROW_STREAM_JOBS]
    )
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    for subparser in (stream, add_command("finish-stream", _finish_stream)):
        subparser.add_argument(
            "--output", required=True, help="folder of the job's output"
        )
        subparser.add_argument(
            "--state",
            required=True,
            help="shared folder for the job's checkpoint and state",
        )

    report = add_command("report", _report)
    report.add_argument(
        "name",
        choices=[*STORE_REPORTS, *DELIVERY_REPORTS],
        metavar="name",
        help="one of %(choices)s",
    )
    report.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="first day to read"
    )
    report.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="last day to read"
    )

    query = add_command("query", _query, configurable=False)
    query.add_argument(
        "name",
        choices=sorted(snapshot_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("snapshot", help="folder of the snapshot's tables")

    for subparser in (report, query):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, show the first rows",
        )
    return parser
