"""Compact the small files that each run appends to the store's daily partitions."""

import math
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sessionweave.functions.bins import bin_index
from sessionweave.functions.digests import content_digest
from sessionweave.functions.epoch import lookup_by_day, utc_date
from sessionweave.schema import SESSION_KEY, SESSION_LOG_COLUMNS
from sessionweave.sources.journal import Change
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import TARGET_FILE_BYTES

_ROWS_PER_STRETCH = 10_000

# Rows are roughly 20x larger in memory than on disk, so tasks that buffer rows are sized by row count.
_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class FileSize:
    """Target size of compacted files: about ``target_bytes``, without splitting below ``min_rows``."""

    target_bytes: int = TARGET_FILE_BYTES
    min_rows: int = 100_000


DEFAULT_FILE_SIZE = FileSize()


class CompactionError(RuntimeError):
    """The rows in the compacted files do not match the originals. The store is left unchanged."""


def compact_store(
    store: SessionStore, size: FileSize = DEFAULT_FILE_SIZE
) -> list[date]:
    """Compact the daily partitions that have more files than their size requires, and return their dates.

    Output files are sorted by key and timestamp so that ids compress well; a large file consists of several sorted
    runs. The new files are read back and verified against the originals before replacing them.
    """
    store.journal.recover()
    files_by_day = {
        day: files for day, files in store.files_by_day().items() if len(files) > 1
    }
    digests = _compute_daily_digests(store.read_days(files_by_day))
    if unexpected_days := digests.keys() - files_by_day.keys():
        raise CompactionError(
            f"rows of {min(unexpected_days)} lie in the folder of another day"
        )
    target_file_counts = {}
    for day, digest in digests.items():
        n_bytes = sum(file.size_bytes for file in files_by_day[day])
        n_files = min(
            math.ceil(n_bytes / size.target_bytes),
            math.ceil(digest.n_rows / size.min_rows),
        )
        if n_files < len(files_by_day[day]):
            target_file_counts[day] = n_files
    if not target_file_counts:
        return []

    staged = _stage_sorted(
        store,
        target_file_counts,
        {day: digests[day].n_rows for day in target_file_counts},
    )
    if _compute_daily_digests(store.read_staged(staged)) != {
        day: digests[day] for day in target_file_counts
    }:
        raise CompactionError(
            f"the rewritten files of {store.path} differ from the old ones"
        )
    store.journal.commit(store.retire_days(target_file_counts) + staged)
    return sorted(target_file_counts)


def split_into_small_partitions(rows: DataFrame) -> DataFrame:
    """Repartition rows read from Parquet so that each task can sort or count its partition with little memory."""
    n_tasks = math.ceil(rows.count() / _ROWS_PER_TASK)
    if n_tasks <= 1:
        return rows
    return rows.repartition(
        max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism),
        _file_chunk_hash(),
    )


def _compute_daily_digests(rows: DataFrame) -> dict[date, Row]:
    return dict(
        rows.groupBy(utc_date()).agg(content_digest(SESSION_LOG_COLUMNS)).collect()
    )


def _stage_sorted(
    store: SessionStore, file_counts: dict[date, int], n_rows: dict[date, int]
) -> Change:
    """Stage at most ``file_counts[day]`` files per day. Large files are sorted in several runs, one task per run."""
    sort_columns = [*SESSION_KEY, "timestamp"]
    run_counts = {
        day: n_files * math.ceil(n_rows[day] / n_files / _ROWS_PER_TASK)
        for day, n_files in file_counts.items()
    }
    bucketed = store.read_days(file_counts).withColumns(
        {"run_no": _bucket_id(run_counts), "file_no": _bucket_id(file_counts)}
    )
    partitioned_by_run = bucketed.repartitionById(sum(run_counts.values()), "run_no")
    if run_counts == file_counts:
        return store.stage(partitioned_by_run, rebalance=False, sort_by=sort_columns)
    partitioned_by_file = partitioned_by_run.sortWithinPartitions(
        sort_columns
    ).repartitionById(sum(file_counts.values()), "file_no")
    return store.stage(partitioned_by_file, rebalance=False)


def _bucket_id(n_buckets: dict[date, int]) -> Column:
    """Assign each row to one of its day's buckets. Bucket ids are unique across days."""
    end_offsets = dict(zip(n_buckets, accumulate(n_buckets.values()), strict=True))
    return (
        lookup_by_day(end_offsets, utc_date())
        - 1
        - F.pmod(_file_chunk_hash(), lookup_by_day(n_buckets, utc_date()))
    ).cast("int")


def _file_chunk_hash() -> Column:
    """Hash a row's source file name and its chunk index within that file.

    Partitioning by this hash preserves session locality, is deterministic across task retries, and avoids skew from
    duplicate rows or hot keys.
    """
    return F.xxhash64(
        "_metadata.file_name", bin_index("_metadata.row_index", _ROWS_PER_STRETCH)
    )
