"""Queries that run the maintenance jobs against a sandbox copy of a snapshot's store."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.audits.store import day_statistics
from sessionweave.config import JobConfig
from sessionweave.functions.epoch import lookup_by_day
from sessionweave.maintenance.compaction import (
    compact_store,
    split_into_small_partitions,
)
from sessionweave.maintenance.dedup import insert_missing_events, remove_copies
from sessionweave.maintenance.relabel import merge_late_rows, repair_since, repair_store
from sessionweave.maintenance.retention import archive_old_rows
from sessionweave.maintenance.session_table import SessionTable
from sessionweave.maintenance.stitching import stitch_fragments
from sessionweave.maintenance.withdrawal import withdraw_day
from sessionweave.operators.bloom import split_by_bloom_filter
from sessionweave.operators.enrich import enrich_logs
from sessionweave.schema import LOG_COLUMNS, SESSION_LOG_COLUMNS
from sessionweave.sources.sandbox import Sandbox
from sessionweave.sources.snapshot import DEFAULT_RUN_DATE, Snapshot
from sessionweave.sources.store import SessionStore


def store_repair(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Recompute all stored session ids; return the changed rows with their old and new ids."""
    return repair_store(_restore_store(spark, snapshot_dir))


def recent_days_repair(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Recompute session ids from the start of the lookback window, without a full scan; return the changed rows."""
    return repair_since(
        _restore_store(spark, snapshot_dir),
        run_date - timedelta(days=JobConfig.lookback_days),
    )


def late_data_relabel_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Merge all raw rows into the store, relabelling the affected sessions; return inserts and updates."""
    return merge_late_rows(
        _restore_store(spark, snapshot_dir), Snapshot(spark, snapshot_dir).raw_logs
    )


def insert_only_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert the raw events missing from the store; read back and return the inserted rows."""
    store = _restore_store(spark, snapshot_dir)
    change = insert_missing_events(store, Snapshot(spark, snapshot_dir).raw_logs)
    return store.read_files(change.files).select(SESSION_LOG_COLUMNS)


def store_dedup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deduplicate the store; return its rows with each event's original row and label counts."""
    store = _restore_store(spark, snapshot_dir)
    duplicates = remove_copies(store).drop("session_id")
    counts = {
        "n_copies": F.coalesce("n_copies", F.lit(1)),
        "n_labels": F.coalesce(
            "n_labels", F.col("session_id").isNotNull().cast("long")
        ),
    }
    candidates, unique_rows = split_by_bloom_filter(
        store.read(), duplicates, LOG_COLUMNS
    )
    return (
        candidates.join(duplicates, LOG_COLUMNS, "left")
        .unionByName(unique_rows, allowMissingColumns=True)
        .withColumns(counts)
    )


def store_compaction(
    spark: SparkSession, snapshot_dir: str, n_appends: int = 3
) -> DataFrame:
    """Restore the store in several appends and compact it; return row and file counts per event date."""
    store = Sandbox(spark).store
    for batch in split_into_small_partitions(
        Snapshot(spark, snapshot_dir).session_logs
    ).randomSplit([1.0] * n_appends, seed=0):
        store.append(batch)
    files_before = _file_count(store)
    compact_store(store)
    return (
        day_statistics(split_into_small_partitions(store.read()))
        .select("event_date", "n_rows", "n_distinct_rows", "first_ms", "last_ms")
        .withColumns({"files_before": files_before, "files_after": _file_count(store)})
    )


def store_retention(
    spark: SparkSession, snapshot_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Archive rows older than the lookback window, keeping sessions intact; return all rows with an archived flag."""
    store = _restore_store(spark, snapshot_dir)
    archive = Sandbox(spark).store
    archive_old_rows(store, archive, run_date, JobConfig.lookback_days)
    return (
        store.read()
        .withColumn("archived", F.lit(False))
        .union(archive.read().withColumn("archived", F.lit(True)))
    )


def withdraw_delivery(
    spark: SparkSession, snapshot_dir: str, arrival_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Delete the rows loaded from one day's processed files and repair their sessions; return the whole store."""
    snapshot = Snapshot(spark, snapshot_dir)
    sandbox = Sandbox(spark)
    sandbox.land(
        sandbox.restore(
            snapshot.session_logs,
            snapshot.delivery(arrival_date),
            snapshot.storage_listing,
        )
    )
    withdraw_day(sandbox.landing, sandbox.store, arrival_date)
    return sandbox.store.read()


def session_table_upsert(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the session table from the store and upsert all new rows; return the resulting table."""
    snapshot = Snapshot(spark, snapshot_dir)
    sessions = SessionTable(spark, Sandbox(spark).path("sessions"))
    sessions.load(snapshot.session_logs)
    sessions.upsert(
        enrich_logs(snapshot.raw_logs.select(LOG_COLUMNS), snapshot.session_logs),
        delivery="raw_logs",
    )
    return sessions.read()


def session_fragment_stitching(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map stored session ids that are fragments of the same logical session to a canonical id."""
    return stitch_fragments(Snapshot(spark, snapshot_dir).session_logs)


def _restore_store(spark: SparkSession, snapshot_dir: str) -> SessionStore:
    store = Sandbox(spark).store
    store.append(Snapshot(spark, snapshot_dir).session_logs)
    return store


def _file_count(store: SessionStore) -> Column:
    """Return the number of data files in each row's ``event_date`` partition, as of this call."""
    return lookup_by_day(
        {day: len(files) for day, files in store.files_by_day().items()},
        F.col("event_date"),
    )
