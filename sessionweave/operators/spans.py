"""Sessions of a set of logs on its own, without history.

Time is cut into *cells* at most one gap wide. Two user events in a cell therefore share a session, and a cell
is fully described by its first and last user event. That is a plain aggregate, combined before the shuffle.
Only cells are then ordered per device and product: at most 330 a day with the default gap, however many rows
the device sends. To label rows, ordinary keys take one window instead, and only hot keys go through their cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import saturating_add
from sessionweave.functions.sessions import build_session_id, is_user_event, within_gap
from sessionweave.operators.hot_keys import hot_key_condition
from sessionweave.operators.joins import interval_join
from sessionweave.schema import NO_SESSION, SESSION_KEY

_GAPS_PER_BIN = 4


def session_bin_ms(rules: SessionRules) -> int:
    """A bin width for ``interval_join`` at which a bin meets at most a handful of one key's sessions."""
    return _GAPS_PER_BIN * rules.gap_ms


def time_bucket(rules: SessionRules) -> Column:
    """The cell of a row's timestamp."""
    return bin_index("timestamp", rules.gap_ms)


def bucket_user_events(logs: DataFrame, rules: SessionRules) -> DataFrame:
    """One span per key and cell with user events: ``first_user_ms``, ``last_user_ms``, ``n_user_events``."""
    return (
        logs.filter(is_user_event(rules))
        .groupBy(*SESSION_KEY, time_bucket(rules).alias("cell"))
        .agg(
            F.min("timestamp").alias("first_user_ms"),
            F.max("timestamp").alias("last_user_ms"),
            F.count("*").alias("n_user_events"),
        )
        .drop("cell")
    )


def assign_span_sessions(spans: DataFrame, rules: SessionRules) -> DataFrame:
    """Add the ``start_ms`` of its session to every span from ``first_user_ms`` to ``last_user_ms``.

    A span is any stretch of user events without a break: a cell, or a session found earlier. Spans may
    overlap.
    """
    in_time = Window.partitionBy(*SESSION_KEY).orderBy("first_user_ms")
    reached = F.max("last_user_ms").over(
        in_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    first = F.col("first_user_ms")
    opening = F.when(~within_gap(F.col("reached_ms"), first, rules), first)
    return (
        spans.withColumn("reached_ms", reached)
        .withColumn("start_ms", F.max(opening).over(in_time))
        .drop("reached_ms")
    )


def merge_spans(
    spans: DataFrame, rules: SessionRules, *aggregates: Column
) -> DataFrame:
    """Merge spans into sessions: ``start_ms``, ``last_user_ms``, ``n_user_events`` and any ``aggregates``."""
    return (
        assign_span_sessions(spans, rules)
        .groupBy(*SESSION_KEY, "start_ms")
        .agg(
            F.max("last_user_ms").alias("last_user_ms"),
            F.sum("n_user_events").alias("n_user_events"),
            *aggregates
        )
    )


def find_sessions(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """One row per session: its key, ``start_ms``, ``last_user_ms`` and ``n_user_events``."""
    return merge_spans(bucket_user_events(logs, rules), rules)


def session_end(rules: SessionRules) -> Column:
    """The last instant that a session holds: one gap after its last user event."""
    return saturating_add("last_user_ms", rules.gap_ms)


def join_sessions(
    logs: DataFrame,
    sessions: DataFrame,
    rules: SessionRules,
    how: str = "inner",
    salted: bool = True,
) -> DataFrame:
    """Add to each row the columns of the session that holds it. Distinct rows need not be ``salted``."""
    held = sessions.withColumns(
        {"from_ms": F.col("start_ms"), "to_ms": session_end(rules)}
    )
    return interval_join(
        logs, held, SESSION_KEY, session_bin_ms(rules), how=how, salted=salted
    )


def assign_session_ids(
    logs: DataFrame, sessions: DataFrame, rules: SessionRules
) -> DataFrame:
    """Set ``session_id`` on every row from ``sessions``; ``n/a`` outside all of them."""
    return _with_session_id(_assign_starts_by_join(logs, sessions, rules))


def assign_session_starts(logs: DataFrame, rules: SessionRules) -> DataFrame:
    """Add the ``start_ms`` of each row's session; null outside all. The call runs one job, to look for hot keys."""
    is_hot = hot_key_condition(logs, SESSION_KEY)
    if is_hot is None:
        return _assign_starts_by_window(logs, rules)
    hot = _assign_starts_by_join(
        logs.filter(is_hot), find_sessions(logs.filter(is_hot), rules), rules
    )
    return _assign_starts_by_window(logs.filter(~is_hot), rules).unionByName(hot)


def sessionize(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Set ``session_id`` on every row from these logs alone. Other columns pass through."""
    return _with_session_id(assign_session_starts(logs, rules))


def _assign_starts_by_join(
    logs: DataFrame, sessions: DataFrame, rules: SessionRules
) -> DataFrame:
    spans = sessions.select(*SESSION_KEY, "start_ms", "last_user_ms")
    return join_sessions(logs, spans, rules, "left").drop("last_user_ms")


def _assign_starts_by_window(logs: DataFrame, rules: SessionRules) -> DataFrame:
    at, is_user = F.col("timestamp"), F.col("is_user")
    timeline = Window.partitionBy(*SESSION_KEY).orderBy(at, is_user.desc())
    previous_user_ms = F.max(F.when(is_user, at)).over(
        timeline.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_alive = within_gap(F.col("previous_user_ms"), at, rules)
    opens = is_user & ~is_alive & F.lit(rules.gap_ms >= 0)
    last_start = F.max(F.when(opens, at)).over(
        timeline.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        logs.withColumn("is_user", is_user_event(rules))
        .withColumn("previous_user_ms", previous_user_ms)
        .withColumn("start_ms", F.when(is_alive | opens, last_start))
        .drop("is_user", "previous_user_ms")
    )


def _with_session_id(located: DataFrame) -> DataFrame:
    label = F.coalesce(build_session_id(F.col("start_ms")), F.lit(NO_SESSION))
    return located.withColumn("session_id", label).drop("start_ms")
