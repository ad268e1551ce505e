"""Session reports that run on a snapshot with the default rules."""

from pyspark.sql import DataFrame, SparkSession

from sessionweave.analytics import concurrency, gaps, journeys, summaries
from sessionweave.schema import LOG_COLUMNS
from sessionweave.sources.snapshot import Snapshot


def session_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per session with its time range, event counts and sequence number."""
    return summaries.summarize_sessions(Snapshot(spark, snapshot_dir).complete_logs)


def product_daily_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return daily session metrics per product, with totals per day, per product and overall."""
    return summaries.daily_rollup(Snapshot(spark, snapshot_dir).complete_logs)


def session_duration_percentiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum session duration per product."""
    return summaries.duration_percentiles(Snapshot(spark, snapshot_dir).complete_logs)


def session_settling_curve(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the share of sessions with a final id and the share with all rows, by product and days elapsed."""
    return summaries.settling_curve(Snapshot(spark, snapshot_dir).complete_logs)


def retention_cohorts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count returning devices for each day after their first session, using both raw and stored rows."""
    snapshot = Snapshot(spark, snapshot_dir)
    logs = snapshot.complete_logs.select(LOG_COLUMNS).unionByName(
        snapshot.session_logs.select(LOG_COLUMNS)
    )
    return summaries.cohort_retention(logs)


def gap_sensitivity(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare session counts, active time and unassigned rows per product for gaps from one minute to an hour."""
    return gaps.compare_gaps(Snapshot(spark, snapshot_dir).complete_logs)


def outside_session_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count technical events inside, just before and between sessions, and on devices with no sessions."""
    return gaps.place_technical_events(Snapshot(spark, snapshot_dir).complete_logs)


def event_transitions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the count and mean delay of each within-session event transition per product."""
    return journeys.count_transitions(Snapshot(spark, snapshot_dir).complete_logs)


def session_funnel(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count sessions per product that reach events a, b and c in that order."""
    return journeys.count_funnel(Snapshot(spark, snapshot_dir).complete_logs)


def top_session_paths(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten most common user event sequences in each product's sessions."""
    return journeys.top_paths(Snapshot(spark, snapshot_dir).complete_logs)


def peak_concurrent_sessions(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per product and day, for capacity planning."""
    return concurrency.peak_concurrency(Snapshot(spark, snapshot_dir).complete_logs)


def cross_product_overlap(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return product pairs used concurrently on the same device."""
    return concurrency.product_overlap(Snapshot(spark, snapshot_dir).complete_logs)


def cross_product_visits(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return one row per device visit, merging sessions across products."""
    return concurrency.device_visits(Snapshot(spark, snapshot_dir).complete_logs)
