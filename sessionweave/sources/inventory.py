"""Views of a storage inventory: a table of ``path``, ``is_dir``, ``size_bytes`` and ``modified_ms``.

The daily job lists a single directory. Queries across all directories use an inventory instead, such as
an object store's inventory report, so that they run as joins and scale with the number of files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.functions.day_folders import folder_date, partition_relative_path
from sessionweave.sources.landing import MARKER_SUFFIX


def get_listed_files(listing: DataFrame) -> DataFrame:
    """Return each non-directory entry as ``file_path`` and its modification time, ``landed_ms``."""
    return listing.filter(~F.col("is_dir")).select(
        F.col("path").alias("file_path"), F.col("modified_ms").alias("landed_ms")
    )


def get_marker_entries(listing: DataFrame) -> DataFrame:
    """Return entries with the marker suffix, including directories, with the ``file_path`` each refers to."""
    path = F.col("path")
    return listing.filter(path.endswith(MARKER_SUFFIX)).withColumn(
        "file_path", F.left(path, F.length(path) - len(MARKER_SUFFIX))
    )


def get_marked_paths(listing: DataFrame) -> DataFrame:
    """Return each ``file_path`` that has a marker file, regardless of the marker's size or age."""
    return get_marker_entries(listing).filter(~F.col("is_dir")).select("file_path")


def is_under_root(root: str) -> Column:
    """Return whether an entry is under ``root``, at any depth."""
    return F.col("path").startswith(root.rstrip("/") + "/")


def parse_partition_date(root: str) -> Column:
    """Return the partition date of an entry directly inside a day partition under ``root``, otherwise null."""
    path = F.col("path")
    return F.when(
        path == F.concat(F.lit(root.rstrip("/") + "/"), partition_relative_path(path)),
        folder_date(path),
    )


def get_day_partition_files(listing: DataFrame, root: str, suffix: str) -> DataFrame:
    """Return files ending in ``suffix`` directly inside a day partition under ``root``, with its ``folder_date``."""
    return (
        listing.filter(
            ~F.col("is_dir") & is_under_root(root) & F.col("path").endswith(suffix)
        )
        .withColumn("folder_date", parse_partition_date(root))
        .filter(F.col("folder_date").isNotNull())
    )
