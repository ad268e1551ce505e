"""Deduplicate stored events, either by removing existing duplicates or by skipping them on insert."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.sessions import has_session
from sessionweave.operators.bloom import split_by_bloom_filter
from sessionweave.operators.copies import collapse_duplicates
from sessionweave.operators.validation import filter_complete_rows
from sessionweave.plans.enrichment import stage_enriched
from sessionweave.schema import LOG_COLUMNS
from sessionweave.scratch import is_small_input, materialize, temporary_table
from sessionweave.sources.journal import Change
from sessionweave.sources.store import SessionStore


def remove_copies(store: SessionStore) -> DataFrame:
    """Deduplicate the store to one row per event.

    The retained row gets the greatest valid session id among the duplicates, which is the one later runs continue,
    falling back to ``n/a`` and then null. Returns the duplicated events with their ``n_copies`` and ``n_labels``.
    """
    store.journal.recover()
    retained_id = F.coalesce(
        F.max(F.when(has_session(), F.col("session_id"))), F.max("session_id")
    )
    counts = F.sum("n_copies").alias("n_copies"), F.count("session_id").alias(
        "n_labels"
    )
    with _find_duplicate_candidates(store.read()) as candidates:
        events = (
            collapse_duplicates(candidates)
            .groupBy(LOG_COLUMNS)
            .agg(retained_id.alias("session_id"), *counts)
        )
        duplicates = materialize(events.filter(F.col("n_copies") > 1), "doubled-events")
    store.journal.commit(
        store.stage_replacement(duplicates.select(LOG_COLUMNS), duplicates)
    )
    return duplicates


def insert_missing_events(
    store: SessionStore, raw: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> Change:
    """Enrich and append the distinct events that are not yet in the store.

    Idempotent without markers: reloading the same rows finds no missing events and writes nothing.
    """
    store.journal.recover()
    events = filter_complete_rows(raw).select(LOG_COLUMNS)
    stored = store.days_around(events, rules)
    new_events = events.distinct().join(
        stored.select(LOG_COLUMNS).distinct(), LOG_COLUMNS, "left_anti"
    )
    with temporary_table(new_events, "missing-events") as missing:
        if missing.isEmpty():
            return Change()
        change = stage_enriched(
            missing, stored.dropna(subset="session_id"), store, rules
        )
    store.journal.commit(change)
    return change


@contextmanager
def _find_duplicate_candidates(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield all rows of duplicated events, possibly with false positives, shuffling only one hash per event."""
    if is_small_input(rows):
        yield rows
        return
    hashed = rows.withColumn("event_hash", F.xxhash64(*LOG_COLUMNS))
    with temporary_table(
        hashed.groupBy("event_hash").count().filter("count > 1"), "repeated-hashes"
    ) as duplicate_hashes:
        candidates, _ = split_by_bloom_filter(hashed, duplicate_hashes, ["event_hash"])
        yield candidates.drop("event_hash")
