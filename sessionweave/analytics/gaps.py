"""Reports on how the inactivity gap affects sessions and unassigned rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, SessionRules
from sessionweave.functions.epoch import (
    MS_PER_MINUTE,
    saturating_elapsed,
    saturating_add,
)
from sessionweave.functions.sessions import is_user_event
from sessionweave.operators.joins import interval_join, lookup_join
from sessionweave.operators.scans import with_previous
from sessionweave.operators.spans import (
    time_bucket,
    find_sessions,
    session_bin_ms,
    session_end,
)
from sessionweave.schema import SESSION_KEY


def compute_user_event_gaps(
    logs: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``pause_ms`` between consecutive distinct user event timestamps per device and product."""
    timestamps_df = (
        logs.filter(is_user_event(rules)).select(*SESSION_KEY, "timestamp").distinct()
    )
    return (
        with_previous(timestamps_df, SESSION_KEY, time_bucket(rules), "timestamp")
        .filter(F.col("previous").isNotNull())
        .select(
            *SESSION_KEY, saturating_elapsed("previous", "timestamp").alias("pause_ms")
        )
    )


def compare_gaps(
    logs: DataFrame,
    gaps_minutes: Sequence[int] = (1, 2, 5, 10, 30, 60),
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the session count, unassigned row count and active time (first to last user event) per gap and product.

    The logs are sessionized once, with the smallest gap. A larger gap only merges some adjacent
    sessions and includes technical rows that are further from the last user event, so every metric
    is a conditional sum over these time differences.
    """
    gaps_ms = {minutes: minutes * MS_PER_MINUTE for minutes in gaps_minutes}
    max_gap_ms = max(gaps_ms.values())
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("start_ms")
    base_sessions_df = find_sessions(
        logs, replace(rules, gap_minutes=min(gaps_ms))
    ).withColumn("next_start_ms", F.lead("start_ms").over(key_window))

    def exceeds_gap(elapsed_ms: Column, gap_ms: int) -> Column:
        return F.coalesce(elapsed_ms > gap_ms, F.lit(True))

    def aggregate_by_gap(df: DataFrame, metrics_fn) -> DataFrame:
        structs = [
            F.struct(F.lit(minutes).alias("gap_minutes"), *metrics_fn(ms))
            for minutes, ms in gaps_ms.items()
        ]
        return (
            df.groupBy("product")
            .agg(F.array(*structs).alias("gaps"))
            .select("product", F.inline("gaps"))
        )

    pause_ms = F.col("pause_ms")
    active_ms = F.col("last_user_ms") - F.col("start_ms")
    session_metrics_df = aggregate_by_gap(
        base_sessions_df.withColumn(
            "pause_ms", saturating_elapsed("last_user_ms", "next_start_ms")
        ),
        lambda gap_ms: (
            F.count_if(exceeds_gap(pause_ms, gap_ms)).alias("n_sessions"),
            F.sum(active_ms + F.when(pause_ms <= gap_ms, pause_ms).otherwise(0)).alias(
                "active_ms"
            ),
        ),
    )

    interval_end = F.least(
        saturating_add("last_user_ms", max_gap_ms), F.col("next_start_ms") - 1
    )
    intervals_df = base_sessions_df.withColumns(
        {"from_ms": F.col("start_ms"), "to_ms": interval_end}
    )
    technical_df = interval_join(
        logs.filter(~is_user_event(rules)),
        intervals_df,
        SESSION_KEY,
        max_gap_ms,
        how="left",
        salted=True,
    )
    idle_ms = F.col("timestamp") - F.col("last_user_ms")
    outside_df = aggregate_by_gap(
        technical_df,
        lambda gap_ms: (
            F.count_if(exceeds_gap(idle_ms, gap_ms)).alias("outside_rows"),
        ),
    )

    joined_df = session_metrics_df.join(outside_df, ["gap_minutes", "product"], "full")
    return joined_df.select(
        "gap_minutes", "product", "n_sessions", "outside_rows", "active_ms"
    ).fillna(0)


def place_technical_events(
    logs: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per product and technical event, classified by their position relative to sessions.

    ``inside_rows`` are in a session, ``lead_in_rows`` are at most one inactivity gap before a session,
    ``sessionless_rows`` are on devices with no session in the product, and ``idle_rows`` are the rest.
    """
    sessions_df = find_sessions(logs, rules)
    min_from_ms = saturating_add(
        F.lag(session_end(rules)).over(
            Window.partitionBy(*SESSION_KEY).orderBy("start_ms")
        ),
        1,
    )
    intervals_df = sessions_df.withColumns(
        {
            "from_ms": F.greatest(
                saturating_add("start_ms", -rules.gap_ms), min_from_ms
            ),
            "to_ms": session_end(rules),
        }
    )
    start = F.col("start_ms")
    technical_df = logs.filter(~is_user_event(rules))
    device_counts_df = (
        interval_join(
            technical_df,
            intervals_df,
            SESSION_KEY,
            session_bin_ms(rules),
            how="left",
            salted=True,
        )
        .groupBy(*SESSION_KEY, "event")
        .agg(
            F.count_if(F.col("timestamp") >= start).alias("inside"),
            F.count_if(F.col("timestamp") < start).alias("lead_in"),
            F.count_if(start.isNull()).alias("apart"),
        )
    )
    active_keys_df = (
        logs.filter(is_user_event(rules))
        .select(*SESSION_KEY, F.lit(True).alias("is_active"))
        .distinct()
    )
    n_unmatched = F.col("apart")
    is_active = F.col("is_active")
    return (
        lookup_join(device_counts_df, active_keys_df, SESSION_KEY, "left")
        .groupBy("product", "event")
        .agg(
            F.sum(F.col("inside") + F.col("lead_in") + n_unmatched).alias("n_rows"),
            F.sum("inside").alias("inside_rows"),
            F.sum("lead_in").alias("lead_in_rows"),
            F.sum(F.when(is_active, 0).otherwise(n_unmatched)).alias(
                "sessionless_rows"
            ),
            F.sum(F.when(is_active, n_unmatched).otherwise(0)).alias("idle_rows"),
        )
    )
