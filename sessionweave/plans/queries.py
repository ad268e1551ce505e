"""Sandboxed runs of the batch jobs against a snapshot.

Each function restores the snapshot data it needs into a sandbox, runs the production job on those files, and
returns the job's output.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionweave.audits.deliveries import completeness_by_day
from sessionweave.audits.store import day_statistics
from sessionweave.config import SessionRules
from sessionweave.functions.day_folders import day_folder_column
from sessionweave.operators.enrich import enrich_logs
from sessionweave.operators.retime import retime
from sessionweave.plans.daily import DailyJob
from sessionweave.plans.enrichment import enrich_files
from sessionweave.plans.inbox import ingest_lines, get_quarantine_table
from sessionweave.plans.profiles import load_profiles, run_profiles
from sessionweave.schema import LOG_COLUMNS, SESSION_LOG_SCHEMA, SESSION_LOG_COLUMNS
from sessionweave.sources.csv_lines import (
    get_valid_rows,
    validate_lines,
    rejected_lines,
)
from sessionweave.sources.landing import RAW_SUFFIX
from sessionweave.sources.raw_csv import UnreadableFilesError
from sessionweave.sources.sandbox import PendingFile, Sandbox
from sessionweave.sources.snapshot import DEFAULT_RUN_DATE, Snapshot
from sessionweave.sources.tables import create_empty_df
from sessionweave.spark import run_concurrently


def daily_session_run(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the rows appended by one daily run, with their ``year``, ``month`` and ``day`` partition columns."""
    job = _restore_job(spark, snapshot_dir, run_date)
    return job.store.read_files(job.run(run_date).change.files)


def enrich_files_with_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrich all raw files against all store files in one run and return the appended rows."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    run_concurrently(
        spark,
        lambda: sandbox.store.append(snapshot.session_logs),
        lambda: sandbox.landing.deliver(
            snapshot.raw_logs, arrival=F.col("arrival_date")
        ),
    )
    return _enrich_all_files(spark, sandbox)


def first_run_without_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run an initial load of all raw files with no existing store and return the new store's rows."""
    sandbox = Sandbox(spark)
    sandbox.landing.deliver(
        Snapshot(spark, snapshot_dir).raw_logs, arrival=F.col("arrival_date")
    )
    return _enrich_all_files(spark, sandbox)


def enrich_strict_clock(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Enrich all new rows against the full store, with only user events resetting the session timeout."""
    snapshot = Snapshot(spark, snapshot_dir)
    return enrich_logs(
        snapshot.raw_logs.select(LOG_COLUMNS),
        snapshot.session_logs,
        SessionRules(strict_clock=True),
    )


def same_day_reruns(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the rows appended by each scheduled run of ``run_date``, landing files at their recorded times."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    restored_files = sandbox.restore(
        snapshot.processed_logs, snapshot.delivery(run_date), snapshot.storage_listing
    )
    pending_files = {file for file in restored_files if file.landed_ms is not None}
    schedule = snapshot.run_schedule.filter(F.col("run_date") == run_date).select(
        "started_ms", "run_id"
    )

    job = DailyJob(spark, sandbox.config)
    appended_by_run = {}
    for started_ms, run_id in sorted(schedule.collect()):
        landed_files = {file for file in pending_files if file.landed_ms <= started_ms}
        sandbox.land(landed_files)
        pending_files -= landed_files
        appended_by_run[run_id] = job.store.read_files(job.run(run_date).change.files)
    return _union_with_tags(spark, "run_id bigint", appended_by_run)


def backfill_arrival_days(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill all arrival dates and return the appended rows, tagged with the run date that ingested them."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    sandbox.land(
        sandbox.restore(
            snapshot.processed_logs, snapshot.raw_logs, snapshot.storage_listing
        )
    )
    job = DailyJob(spark, sandbox.config)
    appended_by_date = {
        run_date: job.store.read_files(run.change.files)
        for run_date, run in job.backfill().items()
    }
    return _union_with_tags(spark, "arrival_date date", appended_by_date)


def restart_after_failed_write(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate a failure between staging and commit, restart the job and return the full store."""
    job = _restore_job(spark, snapshot_dir, run_date)
    job.prepare(run_date)

    restarted_job = DailyJob(spark, job.config)
    restarted_job.run(run_date)
    restarted_job.run(run_date)
    return restarted_job.store.read()


def restart_after_unmarked_append(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate a failure between the append and the last marker, restart and return counts per event date."""
    job = _restore_job(spark, snapshot_dir, run_date)
    if staged_run := job.prepare(run_date):
        job.store.journal.record(staged_run.change)
        job.store.journal.move_files(staged_run.change)
        job.store.journal.create_markers(staged_run.change.markers[:-1])

    restarted_job = DailyJob(spark, job.config)
    restarted_job.run(run_date)
    return day_statistics(restarted_job.store.read()).select(
        "event_date", "n_rows", "outside_rows", "n_ids"
    )


def configured_runs(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Enrich one arrival date's rows under each job profile and read them back from the profiles' stores."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    sandbox.store.append(snapshot.session_logs)
    profiles = load_profiles(snapshot.job_profiles, sandbox.path("profiles"))
    stores = run_profiles(
        snapshot.delivery(run_date), sandbox.store, run_date, profiles
    )
    return _union_with_tags(
        spark, "profile string", {name: store.read() for name, store in stores.items()}
    )


def strict_delivery_validation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Backfill with incomplete deliveries rejected, and report null counts and acceptance per arrival date.

    Validation must cover every file in a delivery, so all files land with the raw suffix, whatever their names.
    """
    sandbox = Sandbox(spark)
    raw_logs = Snapshot(spark, snapshot_dir).raw_logs
    pending_files = sandbox.hold_files(raw_logs)
    sandbox.land(map(_with_raw_suffix, pending_files))
    runs = DailyJob(spark, replace(sandbox.config, refuse_incomplete=True)).backfill(
        skip_refused=True
    )
    return completeness_by_day(raw_logs).withColumn(
        "accepted", F.col("arrival_date").isin(list(runs))
    )


def unbindable_file_refusal(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Run the daily job on each directory of delivered CSV text and report line counts for every file.

    A run that fails on invalid headers is retried without those files. For each file, the result shows whether its
    directory's first run failed, whether it was marked as processed, and its total, stored and rejected line counts.
    """
    sandbox = Sandbox(spark)
    lines = Snapshot(spark, snapshot_dir).csv_lines
    files_by_dir = defaultdict(list)
    for file in sandbox.hold_text(lines, DEFAULT_RUN_DATE):
        files_by_dir[file.arrival_date, file.file_path.rpartition("/")[0]].append(file)
    outcomes = []
    for index, ((run_date, _), files) in enumerate(sorted(files_by_dir.items())):
        job = DailyJob(
            spark,
            replace(
                sandbox.config,
                raw_path=sandbox.path(f"inbox-{index}"),
                strict_lines=True,
            ),
        )
        outcomes += _run_skipping_unreadable_files(sandbox, job, run_date, files)
    schema = "file_path string, run_stopped boolean, marked boolean, stored_rows bigint, rejected_lines bigint"
    line_counts = lines.groupBy("file_path").agg(F.count("*").alias("n_lines"))
    return line_counts.join(
        spark.createDataFrame(outcomes, schema), "file_path"
    ).select(
        "file_path", "run_stopped", "marked", "n_lines", "stored_rows", "rejected_lines"
    )


def csv_bind_by_header(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the valid delivered CSV lines as typed log rows."""
    return get_valid_rows(validate_lines(Snapshot(spark, snapshot_dir).csv_lines))


def csv_line_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Quarantine the invalid delivered CSV lines and return them with their rejection reasons."""
    quarantine = get_quarantine_table(spark, Sandbox(spark).path("quarantine"))
    quarantine.append(
        rejected_lines(validate_lines(Snapshot(spark, snapshot_dir).csv_lines))
    )
    return quarantine.read()


def csv_text_to_session_store(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines, quarantining invalid ones, and return the store's rows."""
    sandbox = Sandbox(spark)
    quarantine = get_quarantine_table(spark, sandbox.path("quarantine"))
    ingest_lines(Snapshot(spark, snapshot_dir).csv_lines, sandbox.store, quarantine)
    return sandbox.store.read()


def raw_csv_delivery(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write raw rows as CSV arriving the day after each event, and read them back with their partition ``folder``."""
    landing = Sandbox(spark).landing
    landing.deliver(Snapshot(spark, snapshot_dir).complete_logs)
    delivered_logs = landing.read(landing.files(), refuse_unreadable=False)
    return delivered_logs.select(
        day_folder_column(F.col("arrival_date")).alias("folder"), *LOG_COLUMNS
    )


def retimed_replay_delivery(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Replay the raw logs as a ``run_date`` delivery on a compressed timeline starting the day before.

    The result includes both the original and the replay timestamps.
    """
    retimed_logs = retime(
        Snapshot(spark, snapshot_dir).complete_logs, start=run_date - timedelta(days=1)
    )
    Sandbox(spark).landing.deliver(
        retimed_logs.withColumn("timestamp", F.col("replay_ms")), arrival=run_date
    )
    return retimed_logs


def _restore_job(spark: SparkSession, snapshot_dir: str, run_date: date) -> DailyJob:
    """Create a daily job in a sandbox containing the full store and the files and markers for ``run_date``."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    sandbox.land(
        sandbox.restore(
            snapshot.session_logs, snapshot.delivery(run_date), snapshot.storage_listing
        )
    )
    return DailyJob(spark, sandbox.config)


def _run_skipping_unreadable_files(
    sandbox: Sandbox, job: DailyJob, run_date: date, files: list[PendingFile]
) -> Iterator[tuple]:
    """Land the files and run the job, retrying without any unreadable files.

    Yields ``(file_path, run_stopped, marked, stored_rows, rejected_lines)`` for each file.
    """
    paths_by_file_key = defaultdict(list)
    for path, file in sandbox.land(map(_with_raw_suffix, files), job.landing).items():
        paths_by_file_key[file.file_key].append(path)
    try:
        run, run_stopped = job.run(run_date), False
    except UnreadableFilesError as error:
        run, run_stopped = job.run(run_date, without=error.faults), True
    processed_paths = job.landing.processed(run_date)
    counts_by_path = {unquote(uri): counts for uri, counts in run.check.files.items()}
    for file in files:
        paths = paths_by_file_key[file.file_key]
        n_stored, n_rejected = map(
            sum, zip(*(counts_by_path.get(path, (0, 0)) for path in paths), strict=True)
        )
        yield file.file_path, run_stopped, all(
            path in processed_paths for path in paths
        ), n_stored, n_rejected


def _with_raw_suffix(file: PendingFile) -> PendingFile:
    return replace(file, file_path=file.file_path.removesuffix(RAW_SUFFIX) + RAW_SUFFIX)


def _enrich_all_files(spark: SparkSession, sandbox: Sandbox) -> DataFrame:
    landing, store = sandbox.landing, sandbox.store
    return store.read_files(
        enrich_files(spark, landing.files(), store.files(), store.path).change.files
    )


def _union_with_tags(
    spark: SparkSession, tag_ddl: str, logs_by_tag: Mapping[object, DataFrame]
) -> DataFrame:
    """Union the session log DataFrames, adding each one's key as a leading tag column."""
    (tag_field,) = StructType.fromDDL(tag_ddl)
    tagged_logs = (
        logs.select(F.lit(tag).alias(tag_field.name), *SESSION_LOG_COLUMNS)
        for tag, logs in logs_by_tag.items()
    )
    return reduce(
        DataFrame.unionByName,
        tagged_logs,
        create_empty_df(spark, StructType([tag_field, *SESSION_LOG_SCHEMA])),
    )
