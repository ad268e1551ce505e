"""Per-session summaries and the aggregate metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.config import DEFAULT_RULES, MAX_LATENESS_DAYS, SessionRules
from sessionweave.functions.bins import bin_index
from sessionweave.functions.epoch import MS_PER_MINUTE, saturating_elapsed, utc_date
from sessionweave.functions.sessions import build_session_id, is_user_event
from sessionweave.operators.scans import with_running_total
from sessionweave.operators.spans import find_sessions, assign_session_starts
from sessionweave.schema import SESSION_KEY


def compute_session_metrics(
    logs: DataFrame, rules: SessionRules, *aggregates: Column
) -> DataFrame:
    """Compute ``end_ms``, ``duration_ms``, ``n_rows``, ``n_user_events`` and any extra ``aggregates`` per session."""
    return (
        assign_session_starts(logs, rules)
        .filter(F.col("start_ms").isNotNull())
        .groupBy(*SESSION_KEY, "start_ms")
        .agg(
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("n_rows"),
            F.count_if(is_user_event(rules)).alias("n_user_events"),
            *aggregates,
        )
        .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
    )


def summarize_sessions(
    logs: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return each session's time range, event and arrival day counts, sequence number and preceding idle time."""
    key_window = Window.partitionBy(*SESSION_KEY).orderBy("start_ms")
    return compute_session_metrics(
        logs, rules, F.count_distinct("arrival_date").alias("n_arrival_days")
    ).select(
        *SESSION_KEY,
        "start_ms",
        build_session_id(F.col("start_ms")).alias("session_id"),
        "end_ms",
        "n_rows",
        "n_user_events",
        "n_arrival_days",
        F.row_number().over(key_window).cast("long").alias("session_no"),
        saturating_elapsed(F.lag("end_ms").over(key_window), "start_ms").alias(
            "idle_before_ms"
        ),
    )


def daily_rollup(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate session metrics by start date and product. A null marks the total across that dimension."""
    n_sessions = F.sum("sessions")
    return (
        compute_session_metrics(logs, rules)
        .groupBy(utc_date("start_ms").alias("session_date"), *SESSION_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.sum("n_rows").alias("rows"),
            F.sum(F.col("duration_ms").cast("double")).alias("total_ms"),
            F.count_if(F.col("n_user_events") == 1).alias("bounces"),
        )
        .cube("session_date", "product")
        .agg(
            n_sessions.alias("n_sessions"),
            F.count_distinct("device_id").alias("n_devices"),
            F.sum("rows").alias("n_rows"),
            (F.sum("total_ms") / n_sessions).alias("mean_duration_ms"),
            (F.sum("bounces") / n_sessions).alias("bounce_share"),
        )
    )


def duration_percentiles(
    logs: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of session duration per product.

    Uses a cumulative histogram, so no single task has to hold all durations for a product.
    """
    histogram_df = (
        compute_session_metrics(logs, rules).groupBy("product", "duration_ms").count()
    )
    cumulative_df = with_running_total(
        histogram_df,
        ["product"],
        bin_index("duration_ms", MS_PER_MINUTE),
        "duration_ms",
        "count",
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = (
            F.col("running_total") * 100 >= F.col("group_total") * percent
        )
        return F.min(F.when(reaches_percentile, F.col("duration_ms"))).alias(
            f"p{percent}_ms"
        )

    return cumulative_df.groupBy("product").agg(
        F.sum("count").alias("n_sessions"),
        *map(compute_percentile, percents),
        F.max("duration_ms").alias("max_ms"),
    )


def settling_curve(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Return the share of sessions per product that are final ``wait_days`` after their start date.

    A session counts toward ``named_share`` once its first event has arrived, which determines its id, and toward
    ``complete_share`` once all its rows have arrived. This tells consumers how long to treat a day as provisional.
    Sessions more recent than the maximum wait are excluded, since they may still receive late-arriving rows.
    """
    max_wait_days = MAX_LATENESS_DAYS + 1
    arrival = F.col("arrival_date")
    is_session_start = is_user_event(rules) & (F.col("timestamp") == F.col("start_ms"))
    sessions_df = compute_session_metrics(
        logs,
        rules,
        F.min(F.when(is_session_start, arrival)).alias("named_on"),
        F.max(arrival).alias("complete_on"),
    )

    def days_since_start(date_col: Column | str) -> Column:
        return F.datediff(date_col, utc_date("start_ms"))

    def compute_final_share(date_col: str) -> Column:
        return F.avg((days_since_start(date_col) <= F.col("wait_days")).cast("int"))

    return (
        sessions_df.filter(
            days_since_start(logs.select(F.max(arrival)).scalar()) >= max_wait_days
        )
        .withColumn("wait_days", F.explode(F.sequence(F.lit(1), F.lit(max_wait_days))))
        .groupBy("product", "wait_days")
        .agg(
            F.count("*").alias("n_sessions"),
            compute_final_share("named_on").alias("named_share"),
            compute_final_share("complete_on").alias("complete_share"),
        )
    )


def cohort_retention(logs: DataFrame, rules: SessionRules = DEFAULT_RULES) -> DataFrame:
    """Count devices that start a session ``day_offset`` days after their first, per product and cohort date."""
    cohort_window = Window.partitionBy("product", "cohort_date").orderBy("day_offset")
    return (
        find_sessions(logs, rules)
        .select(*SESSION_KEY, utc_date("start_ms").alias("active_date"))
        .distinct()
        .withColumn(
            "cohort_date", F.min("active_date").over(Window.partitionBy(*SESSION_KEY))
        )
        .groupBy(
            "product",
            "cohort_date",
            F.datediff("active_date", "cohort_date").alias("day_offset"),
        )
        .agg(F.count("*").alias("n_devices"))
        .withColumn(
            "retention", F.col("n_devices") / F.first("n_devices").over(cohort_window)
        )
    )
