"""Compress recorded logs onto a single timeline for replay in load tests."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sessionweave.functions.epoch import saturating_elapsed, midnight_ms
from sessionweave.schema import LOG_COLUMNS
from sessionweave.scratch import materialize
from sessionweave.spark import get_shuffle_partitions

_SORT_COLUMNS = ["timestamp", "device_id", "product", "event"]
_RANGES_PER_PARTITION = 8


def retime(logs: DataFrame, start: date, max_step_ms: int = 100) -> DataFrame:
    """Assign each row a global ``position`` in time order and a replay timestamp, ``replay_ms``.

    The replay starts at midnight UTC on ``start`` and preserves the time between consecutive rows, clamped
    to between 1 ms and ``max_step_ms``.

    Uses a two-level prefix sum. Rows are range-partitioned in one shuffle. Each range is summed independently
    and then offset by the totals of the preceding ranges.
    """

    def compute_step(previous: Column, current: Column) -> Column:
        clamped_ms = F.greatest(
            F.lit(1), F.least(saturating_elapsed(previous, current), F.lit(max_step_ms))
        )
        return F.when(previous.isNull(), 0).otherwise(clamped_ms)

    range_window = Window.partitionBy("range_no").orderBy(*_SORT_COLUMNS)
    step_ms = compute_step(F.lag("timestamp").over(range_window), F.col("timestamp"))
    # Ties are broken by input partition id, so materialize the ranges to keep them consistent across both reads.
    ranges = materialize(
        _assign_ranges(logs)
        .withColumns(
            {"step_ms": step_ms, "rows_in_range": F.row_number().over(range_window)}
        )
        .withColumn(
            "ms_in_range",
            F.sum("step_ms").over(
                range_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("step_ms"),
        "retime",
    )

    # An unpartitioned window is safe here: the aggregate has only a few rows per shuffle partition.
    global_window = Window.orderBy("range_no")
    offsets = (
        ranges.groupBy("range_no")
        .agg(
            F.min("timestamp").alias("first_ms"),
            F.max("timestamp").alias("last_ms"),
            F.max("rows_in_range").alias("n_rows"),
            F.max("ms_in_range").alias("inner_ms"),
        )
        .withColumn(
            "entry_ms",
            compute_step(F.lag("last_ms").over(global_window), F.col("first_ms")),
        )
        .select(
            "range_no",
            (F.sum("n_rows").over(global_window) - F.col("n_rows")).alias(
                "rows_before"
            ),
            (
                F.sum(F.col("entry_ms") + F.col("inner_ms")).over(global_window)
                - F.col("inner_ms")
            ).alias("ms_before"),
        )
    )
    return ranges.join(F.broadcast(offsets), "range_no").select(
        (F.col("rows_before") + F.col("rows_in_range")).alias("position"),
        *LOG_COLUMNS,
        (midnight_ms(start) + F.col("ms_before") + F.col("ms_in_range")).alias(
            "replay_ms"
        ),
    )


def _assign_ranges(logs: DataFrame) -> DataFrame:
    """Assign each row a ``range_no`` that follows the sort order, using binary search over sampled bounds.

    The input partition id breaks ties, so that large runs of duplicates are also split across ranges.
    """
    keyed = logs.select(
        *LOG_COLUMNS,
        F.struct(*_SORT_COLUMNS, F.spark_partition_id().alias("origin")).alias("place"),
    )
    n_levels = (
        _RANGES_PER_PARTITION * get_shuffle_partitions(logs.sparkSession)
    ).bit_length()
    sample = (
        keyed.orderBy(F.rand(0))
        .limit(2**n_levels - 1)
        .select(F.to_json(F.collect_list("place")))
        .first()[0]
    )
    bounds = F.sort_array(
        F.from_json(F.lit(sample), ArrayType(keyed.schema["place"].dataType))
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= F.col("place"), index + stride
        ).otherwise(index)

    strides = F.lit([2**level for level in reversed(range(n_levels))])
    return keyed.select(
        *LOG_COLUMNS, F.aggregate(strides, F.lit(0), advance_search).alias("range_no")
    )
