"""Daily job that ingests an arrival date's new files into the session store exactly once."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from sessionweave.config import JobConfig
from sessionweave.plans.enrichment import DeliveryRefusedError, StagedRun, stage_run
from sessionweave.sources.journal import Change
from sessionweave.sources.landing import LandingArea
from sessionweave.sources.raw_csv import UnreadableFilesError, read_raw_files
from sessionweave.sources.store import SessionStore

logger = logging.getLogger(__name__)


class DailyJob:
    """Incremental ingestion from one landing area into one session store.

    A run commits its rows and processed markers as a single journalled change, so it can be interrupted at any
    point and safely retried: no file is skipped or appended twice.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        self.spark = spark
        self.config = config
        self.landing = LandingArea(spark, config.raw_path, config.strict_lines)
        self.store = SessionStore(spark, config.store_path)

    def run(self, run_date: date, without: Collection[str] = ()) -> StagedRun:
        """Enrich the date's unprocessed files, append their rows, then mark the files as processed.

        History is read from the ``lookback_days`` event dates before ``run_date``. Nothing is written or marked
        if there are no new files, or if a file is unreadable, which raises ``UnreadableFilesError`` with its path.
        Rerun with such files in ``without`` to ingest the rest; they stay unmarked, for a later run once corrected.
        """
        staged_run = self.prepare(run_date, without)
        if staged_run is None:
            logger.info("No unprocessed files for %s", run_date)
            return StagedRun()
        self.store.journal.commit(staged_run.change)
        for file, (n_stored, n_rejected) in sorted(staged_run.check.files.items()):
            logger.info("%s: %d rows stored, %d rejected", file, n_stored, n_rejected)
        logger.info(
            "Took %d rows from %d files of %s",
            staged_run.check.n_rows,
            len(staged_run.change.markers),
            run_date,
        )
        return staged_run

    def prepare(
        self, run_date: date, without: Collection[str] = ()
    ) -> StagedRun | None:
        """Stage a run without committing it. Return None if there are no new files."""
        self.store.journal.recover()
        excluded_paths = set(self.landing.fs.qualify_all(without))
        markers = {
            file: marker
            for file, marker in self.landing.unprocessed(run_date).items()
            if file not in excluded_paths
        }
        if not markers:
            return None
        staged_run = stage_run(
            raw=read_raw_files(self.spark, markers, self.config.strict_lines),
            history=self.store.lookback(run_date, self.config.lookback_days),
            store=self.store,
            rules=self.config.rules,
            refuse_incomplete=self.config.refuse_incomplete,
        )
        return replace(
            staged_run,
            change=staged_run.change + Change(markers=list(markers.values())),
        )

    def backfill(
        self,
        start_date: date = date.min,
        end_date: date = date.max,
        skip_refused: bool = False,
    ) -> dict[date, StagedRun]:
        """Process arrival dates from ``start_date`` through ``end_date`` in order, using earlier output as history.

        Completed dates have no unprocessed files, so an interrupted backfill resumes where it stopped. Unless
        ``skip_refused`` is set, a rejected delivery aborts the backfill, because later dates would be assigned
        session IDs from incomplete history.
        """
        runs = {}
        for arrival_date in self.landing.days():
            if not start_date <= arrival_date <= end_date:
                continue
            try:
                runs[arrival_date] = self.run(arrival_date)
            except (DeliveryRefusedError, UnreadableFilesError) as error:
                if not skip_refused:
                    raise
                logger.error("Refused the delivery of %s: %s", arrival_date, error)
        return runs
