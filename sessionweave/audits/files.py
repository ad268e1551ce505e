"""Audits for the daily job's input files and their processed markers."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.audits.store import lookback_days
from sessionweave.config import JobConfig
from sessionweave.operators.copies import collapse_duplicates
from sessionweave.operators.joins import lookup_join
from sessionweave.schema import LOG_COLUMNS
from sessionweave.sources.inventory import (
    get_day_partition_files,
    parse_partition_date,
    is_under_root,
    get_listed_files,
    get_marked_paths,
    get_marker_entries,
)
from sessionweave.sources.landing import MARKER_SUFFIX, RAW_SUFFIX
from sessionweave.sources.tables import DATA_SUFFIX, TARGET_FILE_BYTES

_METADATA_PATH_PATTERN = (
    rf"/_journal/|/_temporary/|(?:/_SUCCESS|\.crc|{re.escape(MARKER_SUFFIX)})\z"
)


def find_unprocessed_files(listing: DataFrame, config: JobConfig) -> DataFrame:
    """Return the raw files without a processed marker, across all arrival dates."""
    return (
        get_day_partition_files(listing, config.raw_path, RAW_SUFFIX)
        .join(
            get_marked_paths(listing), F.col("path") == F.col("file_path"), "left_anti"
        )
        .select("path", F.col("folder_date").alias("arrival_date"), "size_bytes")
    )


def history_files(
    listing: DataFrame, schedule: DataFrame, config: JobConfig
) -> DataFrame:
    """Return the store files in the lookback window of each scheduled run date."""
    return (
        get_day_partition_files(listing, config.store_path, DATA_SUFFIX)
        .withColumnRenamed("folder_date", "event_date")
        .join(lookback_days(schedule, config.lookback_days), "event_date")
        .select("run_date", "path", "event_date", "size_bytes")
    )


def find_stray_files(listing: DataFrame, config: JobConfig) -> DataFrame:
    """Return the files in the ``landing`` and ``store`` areas that no job will read, with the ``reason``.

    The reason is ``misplaced`` if a file is not directly under a valid, zero-padded date partition, otherwise
    ``wrong_suffix``, or ``hidden`` for a store file whose name starts with a dot or an underscore. Markers,
    checksums, ``_SUCCESS`` and files under ``_journal`` or ``_temporary`` are not reported.
    """
    path = F.col("path")

    def classify_files(area: str, root: str, suffix: str) -> DataFrame:
        is_metadata = F.substr(path, F.lit(len(root.rstrip("/")) + 1)).rlike(
            _METADATA_PATH_PATTERN
        )
        reason = (
            F.when(parse_partition_date(root).isNull(), "misplaced")
            .when(~path.endswith(suffix), "wrong_suffix")
            .when(F.lit(area == "store") & path.rlike(r"/[._][^/]*\z"), "hidden")
        )
        files = listing.filter(~F.col("is_dir") & is_under_root(root) & ~is_metadata)
        return files.select(
            path, F.lit(area).alias("area"), reason.alias("reason"), "size_bytes"
        )

    classified = classify_files("landing", config.raw_path, RAW_SUFFIX).unionByName(
        classify_files("store", config.store_path, DATA_SUFFIX)
    )
    return classified.filter(F.col("reason").isNotNull())


def surplus_files(
    listing: DataFrame, config: JobConfig, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return store file statistics per event date, including how many files compaction to the target size saves."""
    target_file_count = F.greatest(F.ceil(F.sum("size_bytes") / target_bytes), F.lit(1))
    return (
        get_day_partition_files(listing, config.store_path, DATA_SUFFIX)
        .groupBy(F.col("folder_date").alias("event_date"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_bytes"),
            F.max("modified_ms").alias("last_written_ms"),
            F.greatest(F.count("*") - target_file_count, F.lit(0)).alias(
                "surplus_files"
            ),
        )
    )


def find_invalid_markers(listing: DataFrame, config: JobConfig) -> DataFrame:
    """Return markers flagged as ``directory``, ``orphan``, ``stale`` (older than the data file) or ``not_empty``."""
    problem = (
        F.when(F.col("is_dir"), "directory")
        .when(F.col("landed_ms").isNull(), "orphan")
        .when(F.col("landed_ms") > F.col("modified_ms"), "stale")
        .when(F.col("size_bytes") != 0, "not_empty")
    )
    landing_entries = listing.filter(is_under_root(config.raw_path))
    return (
        get_marker_entries(landing_entries)
        .join(get_listed_files(landing_entries), "file_path", "left")
        .select(
            F.col("path").alias("marker_path"), "file_path", problem.alias("problem")
        )
        .filter(F.col("problem").isNotNull())
    )


def assign_files_to_runs(
    raw_logs: DataFrame, listing: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each pending file with the scheduled run that will pick it up and the wait time.

    A run picks up the files for its run date that landed since the previous run. These intervals do not overlap, so
    a file matches at most one run. If runs share a start time, all but the first have an empty interval.
    """
    run_window = Window.partitionBy("run_date").orderBy("started_ms", "run_id")
    runs = schedule.withColumn("previous_ms", F.lag("started_ms").over(run_window))
    landed_ms = F.col("landed_ms")
    previous_start_ms = F.col("previous_ms")
    join_condition = [
        F.col("arrival_date") == F.col("run_date"),
        landed_ms <= F.col("started_ms"),
        previous_start_ms.isNull() | (landed_ms > previous_start_ms),
    ]
    return (
        raw_logs.filter(F.col("file_path").endswith(RAW_SUFFIX))
        .groupBy("arrival_date", "file_path")
        .agg(F.count("*").alias("n_rows"))
        .join(get_marked_paths(listing), "file_path", "left_anti")
        .join(get_listed_files(listing), "file_path", "left")
        .join(runs, join_condition, "left")
        .withColumn("wait_ms", F.col("started_ms") - landed_ms)
        .select("arrival_date", "file_path", "n_rows", "landed_ms", "run_id", "wait_ms")
    )


def reconcile(logs: DataFrame, stored: DataFrame, listing: DataFrame) -> DataFrame:
    """Count how many rows of each raw file are in the store, and check the result against the file's marker.

    ``lost`` files are marked as processed but have missing rows. A rerun would duplicate the rows of
    ``stored_unmarked`` files.
    """
    stored_events = (
        stored.select(LOG_COLUMNS).distinct().withColumn("is_stored", F.lit(True))
    )
    is_marked = F.col("marked")
    all_stored = F.col("stored_rows") == F.col("n_rows")
    status = (
        F.when(all_stored & is_marked, "done")
        .when(all_stored, "stored_unmarked")
        .when(is_marked, "lost")
        .otherwise("pending")
    )
    return (
        lookup_join(
            collapse_duplicates(logs.select(*LOG_COLUMNS, "file_path")),
            stored_events,
            LOG_COLUMNS,
            "left",
        )
        .groupBy("file_path")
        .agg(
            F.sum("n_copies").alias("n_rows"),
            F.sum(F.when(F.col("is_stored"), F.col("n_copies")).otherwise(0)).alias(
                "stored_rows"
            ),
        )
        .join(
            get_marked_paths(listing).withColumn("marked", F.lit(True)),
            "file_path",
            "left",
        )
        .fillna({"marked": False})
        .withColumn("status", status)
    )
