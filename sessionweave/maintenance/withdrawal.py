"""Roll back a bad delivery so that corrected files can be processed in its place."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import utc_date
from sessionweave.operators.bloom import split_by_bloom_filter
from sessionweave.operators.copies import collapse_duplicates, expand_duplicates
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.spans import sessionize
from sessionweave.operators.validation import filter_complete_rows
from sessionweave.schema import LOG_COLUMNS, SESSION_KEY
from sessionweave.scratch import temporary_table
from sessionweave.sources.landing import LandingArea
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import collect_distinct_days


def withdraw_day(
    landing: LandingArea,
    store: SessionStore,
    arrival_date: date,
    rules: SessionRules = DEFAULT_RULES,
) -> list[str]:
    """Delete the rows loaded from a day's processed files, remove the files' markers, and return the file paths.

    Each delivered row deletes one matching stored row regardless of session id, so duplicates from other files remain.
    Session ids are recomputed for every device and product with a deleted row. The raw files are kept. Markers are
    removed last, in the same journalled change, so a restart or repeated withdrawal deletes no additional rows.
    """
    store.journal.recover()
    markers = landing.processed(arrival_date)
    if not markers:
        return []
    delivered = collapse_duplicates(
        filter_complete_rows(landing.read(markers)).select(LOG_COLUMNS)
    )
    with (
        temporary_table(
            delivered.withColumnRenamed("n_copies", "n_withdrawn"), "withdrawn"
        ) as withdrawn,
        temporary_table(_get_affected_keys(store, withdrawn), "affected-keys") as keys,
        temporary_table(
            _get_events_for_keys(store, keys, withdrawn), "affected-events"
        ) as events,
        temporary_table(
            _get_changed_events(events, rules), "changed-events"
        ) as changed,
    ):
        remaining = expand_duplicates(
            changed.filter(F.col("n_copies") > 0), spread_by=LOG_COLUMNS
        )
        change = store.stage_replacement(changed.select(LOG_COLUMNS), remaining)
    store.journal.commit(change + landing.unmark(markers.values()))
    return list(markers)


def _get_affected_keys(store: SessionStore, withdrawn: DataFrame) -> DataFrame:
    """Return the distinct (device, product) keys that have rows to delete."""
    candidates, _ = split_by_bloom_filter(
        store.read_days(collect_distinct_days(withdrawn, utc_date())),
        withdrawn,
        LOG_COLUMNS,
    )
    return (
        lookup_join(candidates, withdrawn, LOG_COLUMNS, "left_semi", salted=True)
        .select(SESSION_KEY)
        .distinct()
    )


def _get_events_for_keys(
    store: SessionStore, keys: DataFrame, withdrawn: DataFrame
) -> DataFrame:
    """Return each event for ``keys`` with its stored and withdrawn counts, and its session id if all copies agree."""
    candidates, _ = split_by_bloom_filter(store.read(), keys, SESSION_KEY)
    has_consistent_id = (F.min("session_id") == F.max("session_id")) & (
        F.count("session_id") == F.count("*")
    )
    return (
        lookup_join(candidates, keys, SESSION_KEY, "left_semi", salted=True)
        .groupBy(LOG_COLUMNS)
        .agg(
            F.count("*").alias("n_stored"),
            F.when(has_consistent_id, F.min("session_id")).alias("old_session_id"),
        )
        .join(withdrawn, LOG_COLUMNS, "left")
    )


def _get_changed_events(events: DataFrame, rules: SessionRules) -> DataFrame:
    """Return the withdrawn or relabelled events with their remaining ``n_copies`` and new ``session_id``."""
    with_counts = events.withColumn(
        "n_copies", F.col("n_stored") - F.zeroifnull("n_withdrawn")
    )
    is_retained = F.col("n_copies") > 0
    labelled = sessionize(with_counts.filter(is_retained), rules).unionByName(
        with_counts.filter(~is_retained), allowMissingColumns=True
    )
    return labelled.filter(
        F.col("n_withdrawn").isNotNull()
        | ~F.col("session_id").eqNullSafe(F.col("old_session_id"))
    )
