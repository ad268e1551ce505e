"""Restore a snapshot into scratch directories to test a job on real files without affecting production."""

import posixpath
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.config import JobConfig
from sessionweave.functions.day_folders import folder_date
from sessionweave.scratch import materialize, scratch_folder
from sessionweave.sources.files import parallel_map
from sessionweave.sources.inventory import get_listed_files, get_marker_entries
from sessionweave.sources.landing import MARKER_SUFFIX, LandingArea
from sessionweave.sources.raw_csv import csv_writer
from sessionweave.sources.store import SessionStore
from sessionweave.spark import run_concurrently

_MAX_NAME_LENGTH = 120
_LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class PendingFile:
    """A restored raw file that is staged but not yet moved to the landing area.

    Attributes:
        file_key: Partition value of the staging directory that contains its part files.
        arrival_date: Date of its target landing directory.
        file_path: Original path in the snapshot.
        landed_ms: Original landing time, if the file is listed in the inventory.
        marker_is_dir: False if its marker is a file, True if the marker path is a directory, otherwise None.
    """

    file_key: str
    arrival_date: date
    file_path: str
    landed_ms: int | None = None
    marker_is_dir: bool | None = None


class Sandbox:
    """An initially empty landing area and session store in a new scratch directory.

    Set ``small_tasks`` when replaying rows to a streaming job whose tasks buffer all their rows.
    """

    def __init__(self, spark: SparkSession, small_tasks: bool = False):
        self.small_tasks = small_tasks
        self.root = scratch_folder(spark, "sandbox")
        self.config = JobConfig(
            raw_path=self.path("raw"), store_path=self.path("processed")
        )
        self.landing = LandingArea(spark, self.config.raw_path)
        self.store = SessionStore(spark, self.config.store_path)
        self._held_parts: dict[str, list[str]] = defaultdict(list)

    def path(self, name: str) -> str:
        """Return a path under the sandbox root for additional output."""
        return f"{self.root}/{name}"

    def restore(
        self,
        session_logs: DataFrame,
        raw_logs: DataFrame,
        listing: DataFrame | None = None,
    ) -> list[PendingFile]:
        """Load ``session_logs`` into the store and stage the files of ``raw_logs`` for ``land``."""
        _, pending_files = run_concurrently(
            session_logs.sparkSession,
            lambda: self.store.append(session_logs),
            lambda: self.hold_files(raw_logs, listing),
        )
        return pending_files

    def hold_files(
        self, raw_logs: DataFrame, listing: DataFrame | None = None
    ) -> list[PendingFile]:
        """Stage the files of ``raw_logs`` outside the landing area and record their markers from ``listing``."""
        files_df = (
            raw_logs.select("arrival_date", "file_path")
            .distinct()
            .withColumn("file_key", _file_key())
        )
        if listing is not None:
            markers_df = get_marker_entries(listing).select(
                "file_path", F.col("is_dir").alias("marker_is_dir")
            )
            files_df = files_df.join(
                get_listed_files(listing), "file_path", "left"
            ).join(markers_df, "file_path", "left")
        writer = csv_writer(raw_logs, {"file_key": _file_key()})
        _, file_rows = run_concurrently(
            raw_logs.sparkSession,
            lambda: writer.save(self.path("held")),
            files_df.collect,
        )
        self._note_held_parts("part-*")
        return [PendingFile(**row.asDict()) for row in file_rows]

    def hold_text(self, lines: DataFrame, default_date: date) -> list[PendingFile]:
        """Rebuild files from ``line_no`` and ``line``, including malformed lines, outside the landing area.

        Each part file starts with line 1 of its source file, or an empty line if that is missing. Files outside
        a date directory use ``default_date`` as their arrival date.
        """
        arrival_date = F.coalesce(folder_date(F.col("file_path")), F.lit(default_date))
        part_index = F.floor(F.col("line_no") / _LINES_PER_PART)
        is_first_line = F.col("line_no") == 1
        keyed_df = lines.withColumn("arrival_date", arrival_date).withColumns(
            {"file_key": _file_key(), "part": part_index}
        )
        parts_df = materialize(
            keyed_df.select("file_key", "arrival_date", "file_path", "part").distinct(),
            "parts",
        )
        first_lines_df = parts_df.join(
            lines.filter(is_first_line), "file_path", "left"
        ).fillna({"line_no": 1, "line": ""})
        text_df = (
            first_lines_df.unionByName(keyed_df.filter(~is_first_line))
            .repartition("file_key", "part")
            .sortWithinPartitions("file_key", "part", ~is_first_line, "line_no")
            .select("file_key", "part", "line")
        )
        # Use CRLF as the separator so that a trailing carriage return is preserved as part of the line.
        text_df.write.partitionBy("file_key", "part").text(
            self.path("held"), lineSep="\r\n"
        )
        self._note_held_parts("part=*/part-*")
        return [
            PendingFile(**row.asDict())
            for row in parts_df.drop("part").distinct().collect()
        ]

    def land(
        self, files: Iterable[PendingFile], landing: LandingArea | None = None
    ) -> dict[str, PendingFile]:
        """Move staged files to their arrival directories and return them by target path. Large files land in parts."""
        files, landing = list(files), landing or self.landing
        parallel_map(
            landing.fs.make_folder,
            {landing.folder(file.arrival_date) for file in files},
        )
        target_paths = parallel_map(partial(self._land, landing=landing), files)
        return {
            path: file
            for file, paths in zip(files, target_paths, strict=True)
            for path in paths
        }

    def _note_held_parts(self, pattern: str) -> None:
        """Index all staged part files with a single glob, so that landing a file only requires renames."""
        for part in self.landing.fs.glob(self.path("held"), f"file_key=*/{pattern}"):
            self._held_parts[
                part.path.rpartition("/file_key=")[2].partition("/")[0]
            ].append(part.path)

    def _land(self, file: PendingFile, landing: LandingArea) -> list[str]:
        fs, target_paths = landing.fs, []
        # The path comes from the data, so use only a prefix and suffix of its sanitized name to prevent path traversal.
        sanitized_name = re.sub(
            r"[^\w.-]", "-", posixpath.basename(file.file_path), flags=re.ASCII
        )
        for part_index, part_path in enumerate(self._held_parts.pop(file.file_key, [])):
            target_name = f"{sanitized_name[:1]}{file.file_key}-{part_index}-{sanitized_name[-_MAX_NAME_LENGTH:]}"
            target_paths.append(
                target_path := f"{landing.folder(file.arrival_date)}/{target_name}"
            )
            fs.rename(part_path, target_path)
            if file.marker_is_dir:
                fs.make_folder(target_path + MARKER_SUFFIX)
            elif file.marker_is_dir is not None:
                fs.touch(target_path + MARKER_SUFFIX)
        return target_paths


def _file_key() -> Column:
    return F.hex(F.xxhash64("arrival_date", "file_path"))
