"""Sketch and sampling queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from sessionweave.scratch import scratch_folder
from sessionweave.sketches.distributions import heavy_devices, pause_quantiles
from sessionweave.sketches.membership import StoredEventFilter
from sessionweave.sketches.reach import ReachSketches
from sessionweave.sketches.sampling import sample_sessions
from sessionweave.sources.snapshot import Snapshot


def approx_rolling_reach(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate daily and weekly active devices per product by merging sketches of the stored and raw logs."""
    snapshot = Snapshot(spark, snapshot_dir)
    sketches = ReachSketches(spark, scratch_folder(spark, "reach"))
    sketches.add(snapshot.session_logs)
    sketches.add(snapshot.complete_logs)
    return sketches.estimate()


def approx_pause_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between user events per product, to help tune the session timeout."""
    return pause_quantiles(Snapshot(spark, snapshot_dir).complete_logs)


def approx_heavy_devices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate which devices account for at least 0.5% of an arrival date's rows."""
    return heavy_devices(Snapshot(spark, snapshot_dir).complete_logs)


def approx_already_stored(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find raw events that may already be stored, using only a Bloom filter of the store."""
    snapshot = Snapshot(spark, snapshot_dir)
    bloom_filter = StoredEventFilter(spark, scratch_folder(spark, "stored-events"))
    bloom_filter.refresh(snapshot.session_logs)
    return bloom_filter.screen(snapshot.complete_logs)


def whole_session_sample(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all rows from a deterministic 10% sample of sessions."""
    return sample_sessions(Snapshot(spark, snapshot_dir).complete_logs)
