"""The landing area: raw CSV files partitioned by arrival date, with a marker next to each processed file."""

import logging
from collections.abc import Collection, Iterable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.day_folders import (
    DAY_FOLDER_GLOB,
    day_folder,
    day_partition_columns,
    folder_date,
    parse_day_folder,
)
from sessionweave.functions.epoch import MS_PER_DAY, saturating_add, utc_date
from sessionweave.sources.files import FileEntry, FileSystem, parallel_map, literal_path
from sessionweave.sources.journal import Change, Journal
from sessionweave.sources.raw_csv import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    csv_writer,
    read_raw_files,
    stream_raw_files,
)
from sessionweave.spark import limit_file_listing_parallelism

logger = logging.getLogger(__name__)

# Suffixes of a raw file and of the empty marker file that flags it as processed.
RAW_SUFFIX = ".csv"
MARKER_SUFFIX = ".processed"


class LandingArea:
    """The raw files under one root directory, which need not exist. See ``read_raw_files`` for ``strict_lines``."""

    def __init__(self, spark: SparkSession, path: str, strict_lines: bool = False):
        self.spark = spark
        self.fs = FileSystem(spark)
        self.path = self.fs.qualify(path)
        self._strict_lines = strict_lines

    def folder(self, day: date) -> str:
        """Return the full path of an arrival date's partition."""
        return f"{self.path}/{day_folder(day)}"

    def days(self) -> list[date]:
        """List the arrival dates that have a partition, in ascending order."""
        paths = [
            entry.path
            for entry in self.fs.glob(self.path, DAY_FOLDER_GLOB)
            if entry.is_dir
        ]
        return sorted(
            filter(
                None,
                (
                    parse_day_folder(path.removeprefix(f"{self.path}/"))
                    for path in paths
                ),
            )
        )

    def files(self, days: Iterable[date] | None = None) -> list[str]:
        """List the raw files for the given days (all days by default), processed or not."""
        listings = parallel_map(
            self.fs.children, map(self.folder, self.days() if days is None else days)
        )
        return [file for entries in listings for file in _filter_raw_files(entries)]

    def unprocessed(self, day: date) -> dict[str, str]:
        """Map each of the day's unprocessed raw files to the path where its marker will be written.

        A directory at the marker path is not a marker. We do not own it, so we keep it and put the marker inside.
        """
        pending = {
            file: marker for file, marker, exists in self._markers(day) if not exists
        }
        for file, marker in pending.items():
            if marker != file + MARKER_SUFFIX:
                logger.warning(
                    "A folder is in the place of the marker of %s; the marker goes inside it",
                    file,
                )
        return pending

    def processed(self, day: date) -> dict[str, str]:
        """Map each of the day's processed raw files to its marker path."""
        return {file: marker for file, marker, exists in self._markers(day) if exists}

    def without_marker(self, files: Collection[str]) -> list[str]:
        """Filter ``files`` to those without a marker, using one listing per arrival date."""
        days = {
            parse_day_folder(file.removeprefix(f"{self.path}/").rpartition("/")[0])
            for file in files
        }
        processed_files = {
            file for day in days - {None} for file in self.processed(day)
        }
        return [file for file in files if file not in processed_files]

    def unmark(self, markers: Iterable[str]) -> Change:
        """Build a change that removes markers. Like replaced data, they are archived under ``_journal/retired``."""
        archive_dir = Journal(self.fs, self.path).new_shelf()
        return Change(
            unmark={
                marker: archive_dir + marker.removeprefix(self.path)
                for marker in markers
            }
        )

    def hidden_files(self) -> list[str]:
        """List the raw files that Spark's own listings skip because their names start with a dot or an underscore."""
        return _filter_raw_files(self.fs.glob(self.path, f"{DAY_FOLDER_GLOB}/[._]*"))

    def read(self, files: Iterable[str], refuse_unreadable: bool = True) -> DataFrame:
        """Read raw files using ``read_raw_files``, with each row's ``file_path`` and ``arrival_date``."""
        files = list(files)
        has_unpartitioned = not all(
            parse_day_folder("/".join(file.split("/")[-4:-1])) for file in files
        )
        return _with_arrival_date(
            read_raw_files(self.spark, files, self._strict_lines, refuse_unreadable),
            has_unpartitioned,
        )

    def stream_rows(self) -> DataFrame:
        """Stream rows from raw files as they land, with ``file_path`` and ``arrival_date``. Markers are ignored."""
        for file in self.hidden_files():
            logger.warning(
                "A stream of rows cannot see the hidden file %s; it waits until it is renamed",
                file,
            )
        return _with_arrival_date(stream_raw_files(self.spark, self._file_glob()))

    def stream_files(self, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` of each raw file as it lands, excluding ``hidden_files``. No file is opened."""
        limit_file_listing_parallelism(self.spark)
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS)
            .load(self._file_glob())
            .select("path")
        )

    def deliver(self, logs: DataFrame, arrival: Column | date | None = None) -> None:
        """Append rows as new raw files. The arrival date defaults to the day after each row's event.

        With that default, clock skew spreads a few rows over many partitions, so only then are rows rebalanced first.
        """
        day = (
            utc_date(saturating_add("timestamp", MS_PER_DAY))
            if arrival is None
            else F.lit(arrival)
        )
        csv_writer(logs, day_partition_columns(day), rebalance=arrival is None).mode(
            "append"
        ).save(self.path)

    def _markers(self, day: date) -> Iterator[tuple[str, str, bool]]:
        """Yield each of the day's raw files, its marker path, and whether the marker exists."""
        entries = {entry.path: entry for entry in self.fs.children(self.folder(day))}
        for file in _filter_raw_files(entries.values()):
            marker = file + MARKER_SUFFIX
            if marker in entries and entries[marker].is_dir:
                yield file, f"{marker}/{MARKER_SUFFIX}", self.fs.exists(
                    f"{marker}/{MARKER_SUFFIX}"
                )
            else:
                yield file, marker, marker in entries

    def _file_glob(self) -> str:
        return f"{literal_path(self.path)}/{DAY_FOLDER_GLOB}/*{RAW_SUFFIX}"


def _filter_raw_files(entries: Iterable[FileEntry]) -> list[str]:
    return sorted(
        entry.path
        for entry in entries
        if entry.name.endswith(RAW_SUFFIX) and not entry.is_dir
    )


def _with_arrival_date(df: DataFrame, drop_unpartitioned: bool = True) -> DataFrame:
    """Add ``arrival_date``, null for files not directly in a day partition (e.g. in a directory named ``*.csv``).

    Dropping those rows requires parsing every row's path, which a job that ignores the date would otherwise avoid.
    """
    dated_df = df.withColumn("arrival_date", folder_date(F.col("file_path")))
    return (
        dated_df.filter(F.col("arrival_date").isNotNull())
        if drop_unpartitioned
        else dated_df
    )
