"""Row-level column expressions for sessionization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionweave.config import SessionRules
from sessionweave.functions.epoch import saturating_add
from sessionweave.schema import NO_SESSION


def is_user_event(rules: SessionRules) -> Column:
    """Check whether the row's event can start or extend a session."""
    return F.col("event").isin(list(rules.user_events))


def within_gap(
    last_activity_ms: Column, event_ms: Column, rules: SessionRules
) -> Column:
    """Check whether ``event_ms`` is at most the inactivity gap after ``last_activity_ms``. False if either is null."""
    return F.coalesce(
        event_ms <= saturating_add(last_activity_ms, rules.gap_ms), F.lit(False)
    )


def build_session_id(start_ms: Column) -> Column:
    """Build the session id ``device_id#product#start_ms`` without escaping. Return null if ``start_ms`` is null."""
    return F.concat(
        "device_id", F.lit("#"), "product", F.lit("#"), start_ms.cast("string")
    )


def has_session() -> Column:
    """Check whether the row is assigned to a session. Null for unprocessed rows, so filters exclude them."""
    return F.col("session_id") != NO_SESSION
