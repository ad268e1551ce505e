"""Spark session utilities for the corpus operators: scratch tables and Python worker setup."""

import io
import math
import zipfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.scratch import scratch_folder, temporary_table
from sessionweave.sources.files import FileSystem
from sessionweave.spark import set_defaults

TableWriter = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARCHIVE_NAME = "sessionweave-workers.zip"

# Smaller waves do not justify the overhead of their Spark jobs.
_MIN_WAVE_BYTES = 128 << 20


@contextmanager
def workspace(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a function that stages a DataFrame as a table in the shared scratch folder and reads it back.

    The tables are deleted on exit. Once a table is written, the shuffle files that produced it are no longer needed
    and are cleaned up immediately, so a multi-step job needs no more disk space than its largest step.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with ExitStack() as stack:
            yield lambda df, label: stack.enter_context(temporary_table(df, label))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def waves(n_bytes: int, wave_bytes: int, *keys: str) -> list[Column]:
    """Return filter predicates that hash-partition ``n_bytes`` of data into waves of about ``wave_bytes``.

    Each row matches exactly one predicate, and rows with equal ``keys`` fall in the same wave. Writing each wave's
    result to a ``workspace`` before starting the next keeps only one wave's shuffle files on disk at a time.
    """
    n_waves = max(math.ceil(n_bytes / max(wave_bytes, _MIN_WAVE_BYTES)), 1)
    return [
        F.pmod(F.xxhash64(*keys), F.lit(n_waves)) == wave for wave in range(n_waves)
    ]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and use small Arrow batches unless the session overrides the size.

    The operators allocate tens of bytes of arrays per byte of text, so the batch size bounds their memory usage.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})
    if not any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
        fs = FileSystem(spark)
        path = fs.qualify(f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}")
        fs.write_bytes(path, _build_library_archive())
        spark.sparkContext.addPyFile(path)


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
