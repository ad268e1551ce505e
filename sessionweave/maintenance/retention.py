"""Limit the size of the store by archiving rows that runs no longer read."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from sessionweave.functions.epoch import utc_date
from sessionweave.functions.sessions import has_session
from sessionweave.operators.joins import lookup_join
from sessionweave.schema import STORED_SESSION_KEY
from sessionweave.scratch import temporary_table
from sessionweave.sources.journal import Change
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import collect_distinct_days
from sessionweave.spark import run_concurrently


def archive_old_rows(
    store: SessionStore, archive: SessionStore, run_date: date, retention_days: int
) -> list[date]:
    """Move rows older than ``retention_days`` days to the archive, and return the affected partition dates.

    A session with any row in the retention window is retained in full, however old its first rows are. Partitions with
    nothing to archive are not rewritten. Rows are written to the archive before they are deleted from the store, in
    one journalled change.
    """
    if archive.path == store.path:
        raise ValueError("the archive must not be the store itself")
    store.journal.recover()
    cutoff_date = run_date - timedelta(days=retention_days)
    days = store.days()
    old, recent = (
        store.read_days(day for day in days if (day < cutoff_date) == is_old)
        for is_old in (True, False)
    )
    active_sessions = (
        recent.filter(has_session())
        .select(STORED_SESSION_KEY)
        .distinct()
        .withColumn("is_live", F.lit(True))
    )
    with temporary_table(
        lookup_join(old, active_sessions, STORED_SESSION_KEY, "left", salted=True),
        "old-rows",
    ) as rows:
        expired = rows.filter(F.col("is_live").isNull())
        affected_days = collect_distinct_days(expired, utc_date())
        if not affected_days:
            return []
        staged_archive, staged_rewrite = run_concurrently(
            store.spark,
            lambda: archive.stage(expired),
            lambda: store.stage(
                rows.filter(F.col("is_live") & utc_date().isin(affected_days))
            ),
        )
    archive_change = Change(
        secure=staged_archive.publish, staging=staged_archive.staging
    )
    store.journal.commit(
        archive_change + store.retire_days(affected_days) + staged_rewrite
    )
    return affected_days
