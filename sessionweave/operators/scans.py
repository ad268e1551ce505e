"""Ordered window operations over groups that may be too large for a single task.

Each group is split into *blocks* by an expression that is non-decreasing in the sort order. Rows are sorted only
within their block; group-wide windows sort at most one summary row per block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionweave.functions.bins import bin_index, bins_between
from sessionweave.functions.epoch import saturating_add

_LOOKBACKS_PER_BLOCK = 8


def assign_overlapping_blocks(df: DataFrame, reach_ms: int) -> DataFrame:
    """Add a time ``block`` for windows with a lookback of at most ``reach_ms``, which need no block summaries.

    Rows within ``reach_ms`` of the end of their block are replicated into the next, with ``is_borrowed`` set to true.
    """
    block_ms = _LOOKBACKS_PER_BLOCK * reach_ms
    blocks = bins_between("timestamp", saturating_add("timestamp", reach_ms), block_ms)
    is_overlap = F.col("block") > bin_index("timestamp", block_ms)
    return df.withColumn("block", F.explode(blocks)).withColumn(
        "is_borrowed", is_overlap
    )


def with_previous(
    df: DataFrame, group_cols: list[str], block: Column, order_col: str
) -> DataFrame:
    """Return ``group_cols``, ``order_col`` and ``previous``, the lag of ``order_col`` within each group.

    Rows must be unique on ``group_cols`` and ``order_col``. ``previous`` is null for the first row of a group.
    """
    blocked = df.select(*group_cols, order_col, block.alias("block"))
    block_window = Window.partitionBy(*group_cols, "block").orderBy(order_col)
    lagged = blocked.withColumn("previous", F.lag(order_col).over(block_window)).filter(
        F.col("previous").isNotNull()
    )
    block_first_rows = (
        blocked.groupBy(*group_cols, "block")
        .agg(F.min(order_col).alias(order_col), F.max(order_col).alias("block_end"))
        .withColumn(
            "previous",
            F.lag("block_end").over(Window.partitionBy(*group_cols).orderBy("block")),
        )
        .drop("block_end")
    )
    return lagged.unionByName(block_first_rows).drop("block")


def with_running_total(
    df: DataFrame, group_cols: list[str], block: Column, order_col: str, value_col: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_col`` including the current row, and ``group_total``.

    Rows that tie on ``group_cols`` and ``order_col`` are summed in arbitrary order.
    """
    blocked = df.withColumn("block", block)
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        blocked.groupBy(*group_cols, "block")
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            *group_cols,
            "block",
            (
                F.sum("block_total").over(group_window.orderBy("block"))
                - F.col("block_total")
            ).alias("offset"),
            F.sum("block_total").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked.join(offsets, [*group_cols, "block"])
        .withColumn(
            "running_total", F.col("offset") + F.sum(value_col).over(block_window)
        )
        .drop("block", "offset")
    )
