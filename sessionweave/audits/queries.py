"""Audit queries that run against a snapshot with the default configuration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionweave.audits import deliveries, devices, drift, files, store
from sessionweave.config import JobConfig
from sessionweave.operators.enrich import trace_decisions
from sessionweave.schema import LOG_COLUMNS
from sessionweave.sources.sandbox import Sandbox
from sessionweave.sources.snapshot import DEFAULT_RUN_DATE, Snapshot


def unprocessed_raw_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the backlog of raw files not yet marked as processed, across all arrival dates."""
    return files.find_unprocessed_files(
        Snapshot(spark, snapshot_dir).storage_listing, JobConfig()
    )


def lookback_history_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the store files in the lookback window of each scheduled run date."""
    snapshot = Snapshot(spark, snapshot_dir)
    return files.history_files(
        snapshot.storage_listing, snapshot.run_schedule, JobConfig()
    )


def lookback_history_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return per-partition statistics for each scheduled run date's lookback window, read from a restored store."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    sandbox.store.append(snapshot.session_logs)
    return store.compute_history_volume(
        sandbox.store, snapshot.run_schedule, sandbox.config.lookback_days
    )


def stray_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return files that no job will read because of their name or location, causing silent data loss."""
    return files.find_stray_files(
        Snapshot(spark, snapshot_dir).storage_listing, JobConfig()
    )


def compaction_backlog(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate how many files compaction would save per event date, using only the storage listing."""
    return files.surplus_files(
        Snapshot(spark, snapshot_dir).storage_listing, JobConfig()
    )


def marker_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return invalid markers, such as those of files rewritten after being marked as processed."""
    return files.find_invalid_markers(
        Snapshot(spark, snapshot_dir).storage_listing, JobConfig()
    )


def file_pickup_by_run(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the scheduled run that will pick up each pending file, or null if it landed after its day's last run."""
    snapshot = Snapshot(spark, snapshot_dir)
    return files.assign_files_to_runs(
        snapshot.raw_logs, snapshot.storage_listing, snapshot.run_schedule
    )


def raw_store_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile each raw file's processed marker with the rows in the store."""
    snapshot = Snapshot(spark, snapshot_dir)
    return files.reconcile(
        snapshot.complete_logs, snapshot.session_logs, snapshot.storage_listing
    )


def resent_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return raw files redelivered under another name or date, which path-based markers cannot detect."""
    return deliveries.copied_files(Snapshot(spark, snapshot_dir).raw_logs)


def arrival_lateness_matrix(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the arrival lag and cumulative completeness of each event date by arrival date."""
    return deliveries.lateness_matrix(Snapshot(spark, snapshot_dir).complete_logs)


def delivery_volume_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return days on which a product delivered no rows, or far fewer or more than in the preceding week."""
    return deliveries.volume_alerts(Snapshot(spark, snapshot_dir).complete_logs)


def device_clock_faults(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return devices that send future-dated rows or rows beyond the lateness limit, with their fault rate."""
    return devices.wrong_clocks(Snapshot(spark, snapshot_dir).complete_logs)


def device_id_spellings(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return likely variants of the same device id, which split that device's sessions."""
    return devices.id_spellings(Snapshot(spark, snapshot_dir).complete_logs)


def redelivery_dedup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate raw events, returning each event's first delivery and its number of copies."""
    return deliveries.first_deliveries(Snapshot(spark, snapshot_dir).complete_logs)


def hot_session_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top 100 (device, product) keys by combined new and stored row count."""
    snapshot = Snapshot(spark, snapshot_dir)
    return deliveries.find_hot_keys(snapshot.complete_logs, snapshot.session_logs)


def stored_session_audit(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return stored sessions that violate the session rules, with a flag for each rule."""
    return store.faulty_sessions(Snapshot(spark, snapshot_dir).session_logs)


def shared_session_ids(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return stored session ids shared by multiple (device, product) keys."""
    return store.ambiguous_ids(Snapshot(spark, snapshot_dir).session_logs)


def session_decision_trace(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each new row's session id, the anchor for its inactivity gap, and why a session started or continued."""
    snapshot = Snapshot(spark, snapshot_dir)
    return trace_decisions(snapshot.raw_logs.select(LOG_COLUMNS), snapshot.session_logs)


def lookback_miss_report(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return rows arriving on ``run_date`` whose session id differs between full history and the lookback window."""
    snapshot = Snapshot(spark, snapshot_dir)
    return drift.find_lookback_misses(
        snapshot.delivery(run_date), snapshot.processed_logs, run_date, JobConfig()
    )


def lookback_sizing(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the rows a run would read and the sessions it would continue from each stored day."""
    snapshot = Snapshot(spark, snapshot_dir)
    return drift.compute_lookback_cost_benefit(
        snapshot.delivery(run_date), snapshot.processed_logs, run_date
    )


def batch_cut_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Measure session id drift between daily runs with immutable history and a single run over the same logs."""
    return drift.compare_daily_to_single_run(
        Snapshot(spark, snapshot_dir).raw_logs, JobConfig()
    )
