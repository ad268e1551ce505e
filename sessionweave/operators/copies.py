"""Collapse duplicate rows into one row with a count, and expand them again.

Redeliveries and stuck clocks can produce any number of duplicates. No partition key can separate identical
rows, so operators that sort or apply window functions collapse them first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.spark import get_shuffle_partitions

_COPIES_PER_CHUNK = 20_000


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add their count as ``n_copies``. Counts are partially aggregated before the shuffle."""
    return df.groupBy(df.columns).agg(F.count("*").alias("n_copies"))


def expand_duplicates(collapsed: DataFrame, spread_by: list[str]) -> DataFrame:
    """Repeat each row ``n_copies`` times, with a zero-based index in ``copy_no``.

    Large counts are split into chunks, which are repartitioned by the ``spread_by`` columns and the chunk
    offset before they are exploded.
    """
    # Chunks are tiny until exploded. Without an explicit partition count, Spark would coalesce their partitions.
    n_partitions = get_shuffle_partitions(collapsed.sparkSession)
    last_copy_no = F.col("n_copies") - 1
    chunk_start = F.col("chunk_start")
    chunk_end = F.least(chunk_start + (_COPIES_PER_CHUNK - 1), last_copy_no)
    return (
        collapsed.withColumn(
            "chunk_start",
            F.explode(F.sequence(F.lit(0), last_copy_no, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(n_partitions, *spread_by, chunk_start)
        .withColumn("copy_no", F.explode(F.sequence(chunk_start, chunk_end)))
        .drop("n_copies", "chunk_start")
    )
