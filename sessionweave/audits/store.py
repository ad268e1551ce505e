"""Session store statistics and audits for session rule violations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import days_between, utc_date
from sessionweave.functions.sessions import (
    build_session_id,
    has_session,
    is_user_event,
    within_gap,
)
from sessionweave.operators.spans import time_bucket, session_bin_ms
from sessionweave.schema import (
    NO_SESSION,
    SESSION_KEY,
    SESSION_LOG_COLUMNS,
    STORED_SESSION_KEY,
)
from sessionweave.scratch import materialize
from sessionweave.sources.store import SessionStore
from sessionweave.sources.tables import collect_distinct_days


def day_statistics(stored: DataFrame) -> DataFrame:
    """Compute statistics per ``event_date``. Select the columns you need; Spark prunes the unused aggregates."""
    return stored.groupBy(utc_date().alias("event_date")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("session_id") == NO_SESSION).alias("outside_rows"),
        F.count_if(F.col("session_id").isNull()).alias("unprocessed_rows"),
        F.count_distinct(F.when(has_session(), F.col("session_id"))).alias("n_ids"),
        F.count_distinct(*SESSION_KEY).alias("n_keys"),
        F.count_distinct(F.struct(*SESSION_LOG_COLUMNS)).alias("n_distinct_rows"),
        F.min("timestamp").alias("first_ms"),
        F.max("timestamp").alias("last_ms"),
    )


def lookback_days(schedule: DataFrame, n_days: int) -> DataFrame:
    """Pair each scheduled ``run_date`` with every ``event_date`` in its lookback window."""
    run_date = F.col("run_date")
    return (
        schedule.select(run_date)
        .distinct()
        .withColumn(
            "event_date",
            F.explode(days_between(F.date_sub(run_date, n_days), run_date)),
        )
        .filter(F.col("event_date") < run_date)
    )


def compute_history_volume(
    store: SessionStore, schedule: DataFrame, n_days: int
) -> DataFrame:
    """Compute daily statistics for the lookback window of each scheduled run date.

    Only the required partitions are read, and each is scanned once even if several runs share it.
    """
    lookback_dates = lookback_days(schedule, n_days)
    metric_cols = [
        "n_rows",
        "outside_rows",
        "unprocessed_rows",
        "n_keys",
        "first_ms",
        "last_ms",
    ]
    history = store.read_days(collect_distinct_days(lookback_dates, "event_date"))
    return (
        day_statistics(history)
        .join(lookback_dates, "event_date")
        .select("run_date", "event_date", *metric_cols)
    )


def ambiguous_ids(stored: DataFrame) -> DataFrame:
    """Return session ids shared by multiple devices or products, where grouping by id alone would merge sessions.

    Collisions come from imported data or from a ``#`` in a device id or product, since the delimiter is not escaped.
    """
    return (
        stored.filter(has_session())
        .groupBy("session_id")
        .agg(
            F.count_distinct(*SESSION_KEY).alias("n_keys"),
            F.count("*").alias("n_rows"),
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
        )
        .filter(F.col("n_keys") > 1)
    )


def faulty_sessions(
    stored: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return stored sessions flagged with ``wrong_id``, ``no_user_start``, ``long_pause`` or ``has_overlap``."""
    user_event_ms = F.when(is_user_event(rules), F.col("timestamp"))
    buckets = (
        stored.filter(has_session())
        .groupBy(*STORED_SESSION_KEY, time_bucket(rules).alias("cell"))
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            F.min(user_event_ms).alias("first_user_ms"),
            F.max(user_event_ms).alias("last_user_ms"),
        )
    )
    # Gaps within a time bucket cannot exceed the inactivity gap, so only check the gaps between buckets.
    preceding_window = (
        Window.partitionBy(*STORED_SESSION_KEY)
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_user_ms = F.col("previous_user_ms")
    first_user_ms = F.col("first_user_ms")
    exceeds_gap = (
        prev_user_ms.isNotNull()
        & first_user_ms.isNotNull()
        & ~within_gap(prev_user_ms, first_user_ms, rules)
    )
    sessions = (
        buckets.withColumn(
            "previous_user_ms", F.max("last_user_ms").over(preceding_window)
        )
        .groupBy(STORED_SESSION_KEY)
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            (F.col("session_id") != build_session_id(F.min("first_ms"))).alias(
                "wrong_id"
            ),
            (~F.min(first_user_ms).eqNullSafe(F.min("first_ms"))).alias(
                "no_user_start"
            ),
            F.bool_or(exceeds_gap).alias("long_pause"),
        )
    )
    flagged = _with_overlap_flag(
        materialize(sessions, "stored-sessions"), session_bin_ms(rules)
    )
    return flagged.filter(
        F.col("wrong_id")
        | F.col("no_user_start")
        | F.col("long_pause")
        | F.col("has_overlap")
    )


def _with_overlap_flag(sessions: DataFrame, bin_ms: int) -> DataFrame:
    """Add a ``has_overlap`` column without comparing sessions pairwise.

    Ordered by start time, a session overlaps another if an earlier one ends at or after its start, or the next one
    starts at or before its end. Sessions are sorted within time bins, and one summary row per bin is used to
    detect overlaps across bins.
    """
    binned = sessions.withColumn("block", bin_index("first_ms", bin_ms))
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("block")
    neighbor_bounds = (
        binned.groupBy(*SESSION_KEY, "block")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .select(
            *SESSION_KEY,
            "block",
            F.max("last_ms")
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("reach_before"),
            F.lead("first_ms").over(key_window).alias("start_after"),
        )
    )
    bin_window = Window.partitionBy(*SESSION_KEY, "block").orderBy(
        "first_ms", "session_id"
    )
    max_prev_end = F.greatest(
        F.max("last_ms").over(bin_window.rowsBetween(Window.unboundedPreceding, -1)),
        "reach_before",
    )
    next_start = F.coalesce(F.lead("first_ms").over(bin_window), "start_after")
    has_overlap = (max_prev_end >= F.col("first_ms")) | (next_start <= F.col("last_ms"))
    return binned.join(neighbor_bounds, [*SESSION_KEY, "block"]).select(
        *sessions.columns, F.coalesce(has_overlap, F.lit(False)).alias("has_overlap")
    )
