"""Incremental sessionization: assign session ids to new rows, continuing sessions from an immutable history.

Rows are ordered by time per device and product. Two preceding rows determine a new row's id:

* its *anchor*, the latest row that resets the inactivity timer: a stored row or a new user event. The
  session is active if the anchor belongs to a session and is at most one inactivity gap old;
* its *source*, the latest row that provides an id: a stored row, or a new user event that started a session
  because none was active.

For a regular key, these are two running windows that share one shuffle and one sort. A hot key is instead
split into time *slices* of a few minutes. Each slice is aggregated into one summary row, the anchor and source
are forward-filled across the summaries, and the same two windows then process each slice independently.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.bins import bin_index, bins_between
from sessionweave.functions.epoch import MS_PER_MINUTE, saturating_add
from sessionweave.functions.sessions import build_session_id, is_user_event, within_gap
from sessionweave.operators.bloom import build_bloom_filter
from sessionweave.operators.copies import collapse_duplicates, expand_duplicates
from sessionweave.operators.hot_keys import hot_key_condition
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.spans import session_bin_ms, sessionize
from sessionweave.operators.validation import filter_complete_rows
from sessionweave.schema import NO_SESSION, SESSION_KEY, SESSION_LOG_COLUMNS
from sessionweave.scratch import is_small_input

_SLICE_MS = 5 * MS_PER_MINUTE
_SLICE_KEY = [*SESSION_KEY, "slice"]
_SORT_COLUMNS = ["timestamp", "kind", "session_id", "event"]


class _RowKind(IntEnum):
    """Row kinds, in tie-breaking order for rows with the same timestamp."""

    STORED_OUTSIDE = 0
    STORED_IN_SESSION = 1
    NEW_USER = 2
    NEW_TECHNICAL = 3


def enrich_logs(
    raw: DataFrame,
    history: DataFrame | None = None,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a ``session_id`` to every raw row and to every history row that does not have one.

    History rows with an id are used only as context: they are neither returned nor relabelled, and their
    ids are copied verbatim. Rows missing a required field are dropped. Extra columns in ``raw`` pass
    through. May trigger one Spark job to detect hot keys.
    """
    if history is None and rules.gap_minutes > 0:
        return sessionize(filter_complete_rows(raw), rules)
    return _assign_sessions(raw, history, rules).drop("anchor")


def prune_history(
    raw: DataFrame, history: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return a subset of ``history`` that produces the same ``enrich_logs`` result as the full history.

    A daily run has six days of history for one day of new rows, but a stored row matters only if a new row
    with the same key follows within the inactivity gap. Only time bins that overlap this lookback are kept.
    Bins are identified by a hash, and collisions only retain a few extra rows. So do false positives from the
    Bloom filter that prunes a large history without shuffling it. Sizing the filter triggers one Spark job.
    """
    bin_ms = session_bin_ms(rules)
    key_time_cols = [*SESSION_KEY, "timestamp"]
    new_rows = raw.select(key_time_cols).unionByName(
        history.filter(F.col("session_id").isNull()).select(key_time_cols)
    )
    lookback_bins = bins_between(
        saturating_add("timestamp", -max(rules.gap_ms, 0)), "timestamp", bin_ms
    )
    required = new_rows.withColumn("bin", F.explode(lookback_bins)).select(
        F.xxhash64(*SESSION_KEY, "bin").alias("bin")
    )
    binned = history.withColumn(
        "bin", F.xxhash64(*SESSION_KEY, bin_index("timestamp", bin_ms))
    )
    if not is_small_input(history) and (bloom := build_bloom_filter(required, ["bin"])):
        return bloom.passed(binned).select(SESSION_LOG_COLUMNS)
    return lookup_join(
        binned, required.distinct(), ["bin"], "left_semi", salted=True
    ).select(SESSION_LOG_COLUMNS)


def trace_decisions(
    raw: DataFrame, history: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``enrich_logs`` result with columns that explain each session id assignment.

    Adds ``anchor_ms`` and ``anchor_is_history`` (null without an anchor), ``reason`` (one of
    ``no_anchor``, ``anchor_outside``, ``gap_exceeded`` or ``continued``), and ``starts_session``.
    """
    anchor = F.col("anchor")
    is_active = _is_session_active(anchor, F.col("timestamp"), rules)
    reason = (
        F.when(anchor.isNull(), "no_anchor")
        .when(anchor["kind"] == _RowKind.STORED_OUTSIDE, "anchor_outside")
        .when(is_active, "continued")
        .otherwise("gap_exceeded")
    )
    trace_cols = {
        "anchor_ms": anchor["timestamp"],
        "anchor_is_history": anchor["kind"] < _RowKind.NEW_USER,
        "reason": reason,
        "starts_session": is_user_event(rules) & ~is_active,
    }
    return _assign_sessions(raw, history, rules).withColumns(trace_cols).drop("anchor")


def _assign_sessions(
    raw: DataFrame, history: DataFrame | None, rules: SessionRules
) -> DataFrame:
    """Return the new rows with their ``session_id`` and ``anchor``, a struct of ``timestamp`` and ``kind``."""
    # A row is new if its session id is null, regardless of which input it came from.
    logs = raw.withColumn("session_id", F.lit(None).cast("string"))
    if history is not None:
        logs = logs.unionByName(
            history.select(SESSION_LOG_COLUMNS), allowMissingColumns=True
        )
    logs, columns = filter_complete_rows(logs), [*logs.columns, "anchor"]
    is_hot = hot_key_condition(logs, SESSION_KEY)
    if is_hot is None:
        return _assign_sessions_by_key(logs, rules).select(columns)
    regular = _assign_sessions_by_key(logs.filter(~is_hot), rules)
    hot = _assign_sessions_by_slice(logs.filter(is_hot), rules)
    return regular.select(columns).unionByName(hot.select(columns))


def _assign_sessions_by_key(logs: DataFrame, rules: SessionRules) -> DataFrame:
    window = Window.partitionBy(*SESSION_KEY).orderBy(*_SORT_COLUMNS)
    return _label_new_rows(
        _with_anchors(logs, window, rules), window, F.lit(None), rules
    )


def _assign_sessions_by_slice(logs: DataFrame, rules: SessionRules) -> DataFrame:
    # Spark reuses one exchange for the summaries and the labels only if both read the same columns with the
    # same filters. The window therefore references every column, and the slice column is non-nullable.
    collapsed = collapse_duplicates(logs)
    other_cols = [
        name for name in collapsed.columns if name not in _SORT_COLUMNS + SESSION_KEY
    ]
    window = Window.partitionBy(*_SLICE_KEY).orderBy(*_SORT_COLUMNS, *other_cols)
    sliced = collapsed.withColumn(
        "slice", F.coalesce(bin_index("timestamp", _SLICE_MS), F.lit(0))
    )
    anchored = _with_anchors(sliced, window, rules)
    with_state = anchored.join(
        _compute_inherited_state(anchored, rules), _SLICE_KEY, "left"
    ).withColumn("anchor", F.coalesce("anchor", "inherited_anchor"))
    labelled = _label_new_rows(with_state, window, F.col("inherited_id"), rules)

    # After the first copy of a user event, each duplicate uses the previous copy as its anchor.
    duplicate_anchor = F.when(F.col("copy_no") > 0, F.col("tick"))
    expanded = expand_duplicates(
        labelled.select(*collapsed.columns, "anchor", "tick"),
        spread_by=[*SESSION_KEY, "timestamp"],
    )
    return expanded.withColumn("anchor", F.coalesce(duplicate_anchor, "anchor"))


def _with_anchors(
    logs: DataFrame, window: WindowSpec, rules: SessionRules
) -> DataFrame:
    """Add ``kind``, ``tick`` (set if the row resets the inactivity timer) and ``anchor`` (the last preceding tick)."""
    kind = (
        F.when(F.col("session_id") == NO_SESSION, _RowKind.STORED_OUTSIDE)
        .when(F.col("session_id").isNotNull(), _RowKind.STORED_IN_SESSION)
        .when(is_user_event(rules), _RowKind.NEW_USER)
        .otherwise(_RowKind.NEW_TECHNICAL)
    )
    if rules.strict_clock:
        resets_timer = is_user_event(rules) | (F.col("kind") == _RowKind.STORED_OUTSIDE)
    else:
        resets_timer = F.col("kind") != _RowKind.NEW_TECHNICAL
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        logs.withColumn("kind", kind)
        .withColumn("tick", F.when(resets_timer, F.struct("timestamp", "kind")))
        .withColumn("anchor", F.last("tick", ignorenulls=True).over(preceding))
    )


def _label_new_rows(
    anchored: DataFrame, window: WindowSpec, inherited_id: Column, rules: SessionRules
) -> DataFrame:
    is_user = F.col("kind") == _RowKind.NEW_USER
    is_active = _is_session_active(F.col("anchor"), F.col("timestamp"), rules)
    own_id = F.coalesce(
        "session_id", F.when(is_user & ~is_active, build_session_id(F.col("timestamp")))
    )
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        anchored.withColumn(
            "source_id",
            F.coalesce(F.last(own_id, ignorenulls=True).over(cumulative), inherited_id),
        )
        .filter(F.col("session_id").isNull())
        .withColumn(
            "session_id",
            F.when(is_user | is_active, F.col("source_id")).otherwise(NO_SESSION),
        )
    )


def _is_session_active(
    anchor: Column, timestamp: Column, rules: SessionRules
) -> Column:
    return within_gap(anchor["timestamp"], timestamp, rules) & (
        anchor["kind"] != _RowKind.STORED_OUTSIDE
    )


def _compute_inherited_state(anchored: DataFrame, rules: SessionRules) -> DataFrame:
    """Return the anchor and session id that each slice inherits from earlier slices of the same key.

    Sources can be identified within a slice, with one exception: if ``first_tick`` is a new user event, whether
    it starts a session depends on the inherited anchor. A source with a null id marks a session start.
    """
    anchor = F.col("anchor")
    is_start = (
        (F.col("kind") == _RowKind.NEW_USER)
        & anchor.isNotNull()
        & ~_is_session_active(anchor, F.col("timestamp"), rules)
    )
    source = F.when(
        F.col("session_id").isNotNull() | is_start,
        F.struct("timestamp", "kind", "session_id"),
    )
    summaries = anchored.groupBy(*_SLICE_KEY).agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.max(source).alias("last_source"),
    )

    preceding = (
        Window.partitionBy(*SESSION_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_tick = F.col("first_tick")
    first_is_start = (first_tick["kind"] == _RowKind.NEW_USER) & ~_is_session_active(
        F.col("inherited_anchor"), first_tick["timestamp"], rules
    )
    first_source = F.when(
        first_is_start, first_tick.withField("session_id", F.lit(None).cast("string"))
    )
    inherited = F.col("inherited_source")
    return (
        summaries.withColumn(
            "inherited_anchor", F.last("last_tick", ignorenulls=True).over(preceding)
        )
        .withColumn(
            "inherited_source",
            F.last(F.greatest("last_source", first_source), ignorenulls=True).over(
                preceding
            ),
        )
        .select(
            *_SLICE_KEY,
            "inherited_anchor",
            F.coalesce(
                inherited["session_id"], build_session_id(inherited["timestamp"])
            ).alias("inherited_id"),
        )
    )
