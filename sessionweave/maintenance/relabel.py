"""Recompute stored session ids, which the daily job never updates."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import MS_PER_DAY, midnight_ms
from sessionweave.operators.enrich import enrich_logs
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.spans import sessionize
from sessionweave.operators.validation import filter_complete_rows
from sessionweave.schema import LOG_COLUMNS, SESSION_KEY
from sessionweave.scratch import materialize, temporary_table
from sessionweave.sources.journal import Change
from sessionweave.sources.store import SessionStore


def repair_store(store: SessionStore, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Recompute all session ids as if the store were processed in a single run. Returns the changed rows."""
    store.journal.recover()
    changes = _materialize_changed_rows(sessionize(_as_updates(store.read()), rules))
    store.journal.commit(_stage_changes(store, changes))
    return changes.drop("action")


def repair_since(
    store: SessionStore, start_date: date, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Like ``repair_store``, but only from ``start_date`` onwards, so the cost does not grow with the store.

    Earlier data is read only for the inactivity gap before ``start_date``, to continue sessions that cross midnight.
    If the earlier partitions are correct, the whole store is correct afterwards. Running this over the lookback
    window after each daily run maintains that invariant.
    """
    store.journal.recover()
    history = store.lookback(start_date, math.ceil(rules.gap_ms / MS_PER_DAY))
    if history is not None:
        history = history.filter(
            F.col("timestamp") >= midnight_ms(start_date) - rules.gap_ms
        ).dropna(subset="session_id")
    rows = _as_updates(
        store.read_days(day for day in store.days() if day >= start_date)
    )
    changes = _materialize_changed_rows(
        enrich_logs(rows, history, replace(rules, strict_clock=True))
    )
    store.journal.commit(_stage_changes(store, changes))
    return changes.drop("action")


def merge_late_rows(
    store: SessionStore,
    raw: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    markers: Sequence[str] = (),
) -> DataFrame:
    """Insert raw rows and relabel the stored rows with the same device and product.

    A late-arriving row can shift a session's start or merge two sessions. The raw files' ``markers`` are created in
    the same commit. Returns the changed rows, with ``action`` set to ``insert`` or ``update``.
    """
    store.journal.recover()
    incoming = filter_complete_rows(raw).select(
        *LOG_COLUMNS, F.lit("insert").alias("action")
    )
    affected = lookup_join(
        store.read(),
        incoming.select(SESSION_KEY).distinct(),
        SESSION_KEY,
        "left_semi",
        salted=True,
    )
    # Finding sessions and labelling rows take two passes, so materialize the affected rows to scan the store only once.
    with temporary_table(affected, "affected-rows") as stored:
        changes = _materialize_changed_rows(
            sessionize(
                _as_updates(stored).unionByName(incoming, allowMissingColumns=True),
                rules,
            )
        )
    store.journal.commit(_stage_changes(store, changes) + Change(markers=list(markers)))
    return changes


def _as_updates(stored: DataFrame) -> DataFrame:
    return stored.withColumnRenamed("session_id", "old_session_id").withColumn(
        "action", F.lit("update")
    )


def _materialize_changed_rows(relabelled: DataFrame) -> DataFrame:
    """Materialize the rows whose session id changed, since their source partitions are about to be overwritten."""
    changed = relabelled.filter(
        ~F.col("old_session_id").eqNullSafe(F.col("session_id"))
    )
    return materialize(
        changed.select(*LOG_COLUMNS, "old_session_id", "session_id", "action"),
        "relabelled",
    )


def _stage_changes(store: SessionStore, changes: DataFrame) -> Change:
    updates = changes.filter(F.col("action") == "update")
    return store.stage_replacement(
        updates.select(*LOG_COLUMNS, F.col("old_session_id").alias("session_id")),
        changes,
    )
