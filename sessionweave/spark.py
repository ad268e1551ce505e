"""SparkSession configuration for the sessionization jobs, and a helper to run independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

_STARTUP_SETTINGS = {
    # Backfills and streams run the same plans repeatedly, so let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TUNING = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions. Rows with the same key compress
    # very well, so the skew threshold is lowered to a quarter of Spark's default.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's defaults target a cluster. In local mode, aim for one task per core, even for files of a few megabytes.
_LOCAL_TUNING = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

_MAX_CONCURRENT_JOBS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Tuning options from ``settings``, ``spark-submit`` or the cluster defaults are not overridden.
    """
    builder = SparkSession.builder.appName("sessionweave").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _TUNING | _LOCAL_TUNING if is_local(spark) else _TUNING)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Store streaming state in RocksDB instead of on the heap, unless another provider is configured."""
    set_defaults(spark, _ROCKSDB_STATE_SETTINGS)


def limit_file_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core instead of one per file, unless already configured."""
    n_cores = spark.sparkContext.defaultParallelism
    set_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)},
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus ``settings`` as defaults, without affecting concurrent jobs."""
    session = spark.newSession()
    for key, value in {**settings, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            # The config can include application-wide settings, which cannot be set at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently to make use of otherwise idle executors.

    Waits for all jobs to finish, then returns their results in order or raises the first error. Jobs inherit
    the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
