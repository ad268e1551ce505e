"""Partitioned Parquet tables that can be appended to and rewritten safely."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from sessionweave.functions.day_folders import (
    day_folder,
    day_partition_columns,
    parse_day_folder,
)
from sessionweave.functions.epoch import utc_date
from sessionweave.scratch import is_small_input
from sessionweave.sources.files import FileEntry, FileSystem, parallel_map, literal_path
from sessionweave.sources.journal import Change, Journal
from sessionweave.spark import clone_session, run_concurrently

DATA_SUFFIX = ".parquet"
TARGET_FILE_BYTES = 128 * 1024 * 1024

# For longer lookbacks, listing the table takes fewer file system calls than checking each daily partition.
_MAX_DAYS_BY_NAME = 366

# A task keeps one writer open per partition and sorts only above this limit. Writes share the codegen cache.
_UNSORTED_WRITES = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.artifact.isolation.enabled": "false",
}

# The row group size caps each open writer's buffer and is the smallest unit a read task can be assigned.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .filter(F.lit(False))
    )


def collect_distinct_days(rows: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted distinct values of a date column. The result size is bounded by the date range."""
    return sorted(row[0] for row in rows.select(date_col).distinct().collect())


def stage_concurrently(spark: SparkSession, *stage_fns: Callable[[], Change]) -> Change:
    """Stage independent changes concurrently and combine them into one."""
    return sum(run_concurrently(spark, *stage_fns), Change())


class Table:
    """A Hive-partitioned Parquet table, modified only through a ``Journal``. A missing table reads as empty.

    ``partitions`` maps partition columns to string expressions, outermost first. Partition directories are
    relative to the table root, e.g. ``year=2021/month=04/day=13``. Files are sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitions: dict[str, Column],
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.path = self.fs.qualify(path)
        self.schema = schema
        self.journal = Journal(self.fs, self.path)
        self._partitions = partitions
        self._folder_glob = "/".join(f"{name}=*" for name in partitions)
        self._sort_by = list(sort_by)

    def folders(self) -> list[str]:
        """List the existing partition directories."""
        entries = self.fs.glob(self.path, self._folder_glob)
        return sorted(
            entry.path.removeprefix(f"{self.path}/")
            for entry in entries
            if entry.is_dir
        )

    def read(self, partition_dirs: Iterable[str] | None = None) -> DataFrame:
        """Read only the given partitions, or all by default. Missing partitions are treated as empty."""
        self.journal.require_settled()
        return self._scan_folders(
            self.folders() if partition_dirs is None else self._present(partition_dirs)
        )

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """Read the given data files, preserving their partition values as strings."""
        partition_fields = [
            StructField(name, StringType()) for name in self._partitions
        ]
        return self._scan(
            files, StructType([*self.schema, *partition_fields]), basePath=self.path
        )

    def append(self, rows: DataFrame, name: str | None = None) -> Change:
        """Append rows atomically. This is a no-op if ``name`` has already been committed."""
        self.journal.recover()
        if name and self.journal.is_committed(name):
            return Change()
        change = self.stage(rows)
        self.journal.commit(change, name)
        return change

    def stage(
        self,
        rows: DataFrame,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
        rows_per_file: int | None = None,
    ) -> Change:
        """Write rows to a staging directory and return the change that publishes them.

        Rebalancing writes one file per small partition and splits large ones into files of Spark's advisory
        partition size, written in parallel. Disable it if the rows are already partitioned as needed.
        ``sort_by`` overrides the table's sort order. If neither is set, large inputs are written unsorted so
        that tasks do not buffer their rows. ``rows_per_file`` limits the number of rows in each file.
        """
        staging = self.journal.new_staging()
        output_df = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        output_df = output_df.withColumns(self._partitions)
        sort_cols = sort_by or self._sort_by
        skip_sort = not sort_cols and not is_small_input(rows)
        if skip_sort:
            # A union runs in the SparkSession of its left operand.
            output_df = create_empty_df(
                clone_session(rows.sparkSession, _UNSORTED_WRITES), output_df.schema
            ).union(output_df)
        if rebalance:
            output_df = output_df.hint("rebalance", *self._partitions)
        if not skip_sort:
            output_df = output_df.sortWithinPartitions(*self._partitions, *sort_cols)
        writer = output_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*self._partitions).parquet(staging.path)
        staged_files = self.fs.glob(staging.path, f"{self._folder_glob}/*{DATA_SUFFIX}")
        target_paths = {
            file.path: self.path + file.path.removeprefix(staging.path)
            for file in staged_files
        }
        return Change(publish=target_paths, staging=[staging])

    def read_staged(self, change: Change) -> DataFrame:
        """Read the uncommitted rows of a change returned by ``stage``."""
        return self._scan(list(change.publish), self.schema)

    def retire(self, partition_dirs: Iterable[str]) -> Change:
        """Return a change that removes the given partitions from the table."""
        retired_dir = self.journal.new_shelf()
        return Change(
            retire={
                f"{self.path}/{folder}": f"{retired_dir}/{folder}"
                for folder in self._present(partition_dirs)
            }
        )

    def stage_upsert(self, rows: DataFrame, key_cols: list[str]) -> Change:
        """Stage an upsert that inserts ``rows`` and deletes existing rows that match on ``key_cols``.

        Only partitions that receive new rows are rewritten, so the key must determine a row's partition.
        """
        insert_change = self.stage(rows)
        affected_dirs = self._present(
            file.removeprefix(f"{self.path}/").rpartition("/")[0]
            for file in insert_change.files
        )
        if not affected_dirs:
            return insert_change
        retained_df = self.read(affected_dirs).join(
            self.read_staged(insert_change), key_cols, "left_anti"
        )
        return self.retire(affected_dirs) + self.stage(retained_df) + insert_change

    def _present(self, partition_dirs: Iterable[str]) -> list[str]:
        """Return the given partitions that exist, checking each path instead of listing the table."""
        requested_dirs = sorted(set(partition_dirs))
        return list(
            compress(
                requested_dirs,
                parallel_map(
                    self.fs.is_folder,
                    (f"{self.path}/{folder}" for folder in requested_dirs),
                ),
            )
        )

    def _scan_folders(self, partition_dirs: Iterable[str]) -> DataFrame:
        return self._scan(
            [f"{self.path}/{folder}" for folder in partition_dirs], self.schema
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            pathGlobFilter=f"*{DATA_SUFFIX}", **options
        )
        return reader.parquet(*map(literal_path, paths))


class DayPartitionedTable(Table):
    """A table with one ``year=/month=/day=`` partition per UTC day of a date or epoch-millisecond column.

    ``day_of`` is the name of that column, or an expression that evaluates to the partition date.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | Column,
        sort_by: Sequence[str] = (),
    ):
        if isinstance(day_of, str):
            day_of = (
                F.col(day_of)
                if schema[day_of].dataType == DateType()
                else utc_date(day_of)
            )
        super().__init__(spark, path, schema, day_partition_columns(day_of), sort_by)

    def folders(self) -> list[str]:
        return [folder for folder in super().folders() if parse_day_folder(folder)]

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        return [parse_day_folder(folder) for folder in self.folders()]

    def files_by_day(self) -> dict[date, list[FileEntry]]:
        """Return the data files grouped by partition date."""
        days = self.days()
        listings = parallel_map(
            self.fs.children, (f"{self.path}/{day_folder(day)}" for day in days)
        )
        return {
            day: [
                entry
                for entry in entries
                if not entry.is_dir and entry.name.endswith(DATA_SUFFIX)
            ]
            for day, entries in zip(days, listings, strict=True)
        }

    def files(self) -> list[str]:
        """List the paths of all data files."""
        return [file.path for files in self.files_by_day().values() for file in files]

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given days. Missing partitions are treated as empty."""
        return self.read(map(day_folder, days))

    def lookback(self, run_date: date, n_days: int) -> DataFrame | None:
        """Read the ``n_days`` days before ``run_date``, or return None if none of their partitions exist."""
        self.journal.require_settled()
        if n_days <= _MAX_DAYS_BY_NAME:
            days = map(
                date.fromordinal,
                range(max(run_date.toordinal() - n_days, 1), run_date.toordinal()),
            )
        else:
            days = [day for day in self.days() if 1 <= (run_date - day).days <= n_days]
        partition_dirs = self._present(map(day_folder, days))
        return self._scan_folders(partition_dirs) if partition_dirs else None

    def retire_days(self, days: Iterable[date]) -> Change:
        """Return a change that removes the partitions for the given days."""
        return self.retire(map(day_folder, days))
