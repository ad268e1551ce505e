"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from sessionweave.sources.files import FileSystem, TemporaryFolder, literal_path
from sessionweave.spark import is_local

SMALL_INPUT_SETTING = "spark.sessionweave.smallInputBytes"
"""Spark config key: inputs up to this many bytes skip the extra jobs that only benefit large inputs."""

_DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024
_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def is_small_input(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` is within the small-input threshold."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_DEFAULT_SMALL_INPUT_BYTES))
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a scratch table and read them back.

    This truncates lineage and produces a stable copy that survives executor loss. It also gives Spark size
    statistics, so a join broadcasts the rows if they are under the broadcast threshold and shuffles them otherwise.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporary_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager version of ``materialize`` that deletes its scratch directory on exit."""
    temp_dir = TemporaryFolder(
        FileSystem(rows.sparkSession), _scratch_root(rows.sparkSession), purpose
    )
    try:
        yield _write_and_read(rows, temp_dir.path)
    finally:
        temp_dir.remove()


def materialize_parsed_rows(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize rows parsed from text files for reuse: cache small inputs, otherwise write a temporary table."""
    return cached(rows) if is_small_input(rows) else temporary_table(rows, "parsed")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse and unpersist them on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(folder))


def _scratch_root(spark: SparkSession) -> str:
    return f"{_shared_folder(spark).rstrip('/')}/sessionweave"


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionweave-"))
    return spark.sparkContext.getCheckpointDir()
