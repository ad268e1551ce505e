"""Event sequence analysis within sessions: transitions, funnels and paths.

A single session can last for days and contain a large share of all rows. To avoid skew, events are only sorted
within short time buckets, such as cells (see ``operators.spans``), and the partial results are then combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.digests import content_digest
from sessionweave.functions.sessions import is_user_event, within_gap
from sessionweave.operators.copies import collapse_duplicates
from sessionweave.operators.joins import lookup_join
from sessionweave.operators.scans import assign_overlapping_blocks
from sessionweave.operators.spans import time_bucket, assign_span_sessions
from sessionweave.schema import LOG_COLUMNS, SESSION_KEY
from sessionweave.scratch import cached, materialize

_SESSION_COLUMNS = [*SESSION_KEY, "start_ms"]
_PATH_SEPARATOR = ">"


def count_transitions(
    logs: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the count and mean delay of each within-session event transition per product.

    Timestamp ties are broken by event. ``share`` is relative to all transitions with the same ``from_event``.

    Two consecutive events share a session if and only if the last user event at or before the first is within the
    inactivity gap of the second. This needs a lookback of only one gap, so sessions are never built.
    """
    timestamp = F.col("timestamp")
    event = F.col("event")
    time_window = Window.partitionBy(*SESSION_KEY, "block").orderBy(timestamp)
    event_window = time_window.orderBy(timestamp, event)
    current = F.struct(timestamp, event, "is_borrowed")
    pairs_df = (
        assign_overlapping_blocks(
            collapse_duplicates(logs.select(LOG_COLUMNS)), rules.gap_ms
        )
        .withColumn("next", F.lead(current).over(event_window))
        .withColumn(
            "last_user_ms",
            F.max(F.when(is_user_event(rules), timestamp)).over(time_window),
        )
    )

    def build_transition(target: Column, count: Column) -> Column:
        pause_ms = (target["timestamp"] - timestamp).cast("double").alias("pause_ms")
        should_count = (
            within_gap(F.col("last_user_ms"), target["timestamp"], rules)
            & ~target["is_borrowed"]
        )
        return F.when(
            should_count,
            F.struct(target["event"].alias("to_event"), count.alias("count"), pause_ms),
        )

    to_next = build_transition(F.col("next"), F.lit(1))
    to_self = build_transition(current, F.col("n_copies") - 1)
    n_transitions = F.col("n_transitions")
    return (
        pairs_df.select(
            "product", event.alias("from_event"), F.inline(F.array(to_next, to_self))
        )
        .filter(F.col("count") > 0)
        .groupBy("product", "from_event", "to_event")
        .agg(F.sum("count").alias("n_transitions"), F.sum("pause_ms").alias("total_ms"))
        .withColumn(
            "share",
            n_transitions
            / F.sum(n_transitions).over(Window.partitionBy("product", "from_event")),
        )
        .withColumn("mean_pause_ms", F.col("total_ms") / n_transitions)
        .drop("total_ms")
    )


def count_funnel(
    logs: DataFrame,
    steps: Sequence[str] = ("a", "b", "c"),
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Count sessions that reach each of ``steps`` in order, with the mean completion time, per product.

    Each step matches the earliest event of its type strictly after the previous step. Regardless of a session's
    funnel progress at the start of a cell, only a few events in the cell can match its remaining steps. All
    other events, except the cell's first, are pruned before sessionization.
    """
    if (
        not steps
        or len(set(steps)) < len(steps)
        or not set(steps) <= set(rules.user_events)
    ):
        raise ValueError("the steps of a funnel must be distinct user events")
    timestamp = F.col("timestamp")
    cell_window = Window.partitionBy(*SESSION_KEY, "cell")
    events_df = (
        logs.filter(is_user_event(rules))
        .select(LOG_COLUMNS)
        .distinct()
        .withColumn("cell", time_bucket(rules))
        .withColumns(
            {
                "first_user_ms": F.min(timestamp).over(cell_window),
                "last_user_ms": F.max(timestamp).over(cell_window),
            }
        )
    )
    events_df, match_cols = _add_funnel_step_times(
        events_df, cell_window, {f"from_{i}": steps[i:] for i in range(len(steps))}
    )
    pruned_df = events_df.filter(
        timestamp.isin(F.col("first_user_ms"), *map(F.col, match_cols))
    ).drop("cell", *match_cols)

    funnel_df, step_cols = _add_funnel_step_times(
        assign_span_sessions(pruned_df, rules),
        Window.partitionBy(*_SESSION_COLUMNS),
        {"step": steps},
    )
    return (
        funnel_df.select(*_SESSION_COLUMNS, *step_cols)
        .distinct()
        .groupBy("product")
        .agg(
            F.count("*").alias("n_sessions"),
            *(
                F.count(column).alias(f"reached_{step}")
                for step, column in zip(steps, step_cols, strict=True)
            ),
            F.avg(F.col(step_cols[-1]) - F.col(step_cols[0])).alias(
                "mean_completion_ms"
            ),
        )
    )


def _add_funnel_step_times(
    df: DataFrame, scope: WindowSpec, funnels: dict[str, Sequence[str]]
) -> tuple[DataFrame, list[str]]:
    """Add ``<funnel>_<n>`` columns with the time each window partition reaches step n of each funnel."""
    added_cols = []
    for step_index in range(max(map(len, funnels.values()))):
        step_exprs = {}
        for name, steps in funnels.items():
            if step_index < len(steps):
                matches_step = F.col("event") == steps[step_index]
                if step_index:
                    matches_step &= F.col("timestamp") > F.col(
                        f"{name}_{step_index - 1}"
                    )
                step_exprs[f"{name}_{step_index}"] = F.min(
                    F.when(matches_step, F.col("timestamp"))
                ).over(scope)
        df = df.withColumns(step_exprs)
        added_cols += step_exprs
    return df, added_cols


def top_paths(
    logs: DataFrame,
    top: int = 10,
    rules: SessionRules = DEFAULT_RULES,
    long_path_steps: int = 10_000,
) -> DataFrame:
    """Return the ``top`` most common user event sequences per product, collapsing consecutive repeats.

    Each path string is built in a single task. Paths longer than ``long_path_steps`` are therefore counted by digest
    and ranked by prefix, and only the top candidates are built in full, once each. Paths are never truncated.
    """
    with cached(_aggregate_steps_by_cell(logs, rules)) as cells_df:
        segments_df = materialize(_build_path_segments(cells_df, rules), "path-pieces")
    is_long = F.col("n_steps") > long_path_steps
    short_paths_df = (
        _spell_paths(segments_df.filter(~is_long))
        .groupBy("product", "path")
        .agg(F.count("*").alias("n_sessions"))
    )
    top_short_paths_df = materialize(_rank_paths(short_paths_df, top), "path-leaders")
    long_segments_df = segments_df.filter(is_long)
    if long_segments_df.isEmpty():
        return top_short_paths_df

    prefixes_df = _count_distinct_paths(long_segments_df, long_path_steps + 1)
    candidates_df = (
        prefixes_df.unionByName(
            top_short_paths_df.drop("position"), allowMissingColumns=True
        )
        .withColumn("best_position", F.rank().over(_path_rank_window()))
        .filter((F.col("best_position") <= top) & F.col("start_ms").isNotNull())
        .select(*_SESSION_COLUMNS, "n_sessions")
    )
    long_paths_df = _spell_paths(
        lookup_join(long_segments_df, candidates_df, _SESSION_COLUMNS), "n_sessions"
    )
    return _rank_paths(
        top_short_paths_df.unionByName(long_paths_df, allowMissingColumns=True), top
    )


def _aggregate_steps_by_cell(logs: DataFrame, rules: SessionRules) -> DataFrame:
    """Return the user event time range and ``steps`` per session key and cell, collapsing consecutive repeats."""
    timeline = F.col("timeline")
    changes = F.filter(
        timeline,
        lambda entry, index: ~entry["event"].eqNullSafe(
            F.get(timeline, index - 1)["event"]
        ),
    )
    # The set size is bounded by the cell width in milliseconds times the number of user event types.
    return (
        logs.filter(is_user_event(rules))
        .groupBy(*SESSION_KEY, time_bucket(rules).alias("cell"))
        .agg(
            F.sort_array(F.collect_set(F.struct("timestamp", "event"))).alias(
                "timeline"
            )
        )
        .select(
            *SESSION_KEY,
            "cell",
            F.element_at(timeline, 1)["timestamp"].alias("first_user_ms"),
            F.element_at(timeline, -1)["timestamp"].alias("last_user_ms"),
            changes["event"].alias("steps"),
        )
    )


def _build_path_segments(cells_df: DataFrame, rules: SessionRules) -> DataFrame:
    """Return the ``steps`` each cell adds to its session, with offset ``steps_before`` and path length ``n_steps``."""
    steps = F.col("steps")
    cell_summaries_df = cells_df.withColumns(
        {
            "first_step": F.element_at(steps, 1),
            "last_step": F.element_at(steps, -1),
            "size": F.size(steps),
        }
    )
    session_window = Window.partitionBy(*_SESSION_COLUMNS)
    repeats_previous_step = F.col("first_step").eqNullSafe(
        F.lag("last_step").over(session_window.orderBy("cell"))
    )
    n_added = F.col("size") - F.col("skip")
    offsets_df = (
        assign_span_sessions(cell_summaries_df, rules)
        .withColumn("skip", repeats_previous_step.cast("int"))
        .withColumn(
            "steps_before",
            F.sum(n_added).over(session_window.orderBy("cell")) - n_added,
        )
        .withColumn("n_steps", F.sum(n_added).over(session_window))
        .filter(n_added > 0)
        .select(*_SESSION_COLUMNS, "cell", "skip", "steps_before", "n_steps")
    )
    return cells_df.join(offsets_df, [*SESSION_KEY, "cell"]).select(
        *_SESSION_COLUMNS,
        "cell",
        "steps_before",
        "n_steps",
        F.slice(steps, F.col("skip") + 1, F.size(steps)).alias("steps"),
    )


def _spell_paths(pieces: DataFrame, *further_columns: str) -> DataFrame:
    """Build the ``path`` string for each session. Segments are converted to strings before aggregation."""
    segments = F.sort_array(
        F.collect_list(
            F.struct("cell", F.array_join("steps", _PATH_SEPARATOR).alias("text"))
        )
    )
    return pieces.groupBy(*_SESSION_COLUMNS, *further_columns).agg(
        F.array_join(segments["text"], _PATH_SEPARATOR).alias("path")
    )


def _count_distinct_paths(pieces: DataFrame, prefix_length: int) -> DataFrame:
    """Return ``n_sessions``, an example session and the prefix (as ``path``) per product and distinct path."""
    steps_df = pieces.select(
        *_SESSION_COLUMNS,
        "steps_before",
        F.posexplode("steps").alias("step_no", "step"),
    )
    paths_df = (
        steps_df.withColumn("step_no", F.col("steps_before") + F.col("step_no"))
        .groupBy(_SESSION_COLUMNS)
        .agg(content_digest(["step_no", "step"]).alias("digest"))
        .groupBy("product", "digest")
        .agg(
            F.count("*").alias("n_sessions"),
            F.min(F.struct("device_id", "start_ms")).alias("example"),
        )
        .select("product", "example.*", "n_sessions")
    )
    n_remaining = prefix_length - F.col("steps_before")
    prefixes_df = pieces.filter(n_remaining > 0).withColumn(
        "steps", F.slice("steps", 1, n_remaining.cast("int"))
    )
    return _spell_paths(
        lookup_join(prefixes_df, paths_df, _SESSION_COLUMNS), "n_sessions"
    )


def _path_rank_window() -> WindowSpec:
    return Window.partitionBy("product").orderBy(F.desc("n_sessions"), "path")


def _rank_paths(counts_df: DataFrame, top: int) -> DataFrame:
    """Keep the ``top`` paths per product. Spark also filters by rank map-side, so only top rows are shuffled."""
    ranked_df = counts_df.select(
        "product",
        F.row_number().over(_path_rank_window()).alias("position"),
        "path",
        "n_sessions",
    )
    return ranked_df.filter(F.col("position") <= top)
