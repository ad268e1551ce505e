"""Validate untrusted CSV files line by line so that a malformed line cannot corrupt adjacent rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionweave.functions.csv_text import header_names, parse_long, split_fields
from sessionweave.operators.scans import with_running_total
from sessionweave.schema import LOG_COLUMNS
from sessionweave.scratch import materialize


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files as ``file_path``, 1-based ``line_no`` and ``line``. Large files are read in splits."""
    lines = spark.read.text(list(paths)).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.lit(1).alias("n_lines"),
        F.col("value").alias("line"),
    )
    numbered_lines = with_running_total(
        lines, ["file_path"], F.col("split"), "read_order", "n_lines"
    )
    return numbered_lines.select(
        "file_path", F.col("running_total").alias("line_no"), "line"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into the four log columns and add a rejection ``reason``, null for valid lines.

    If a file's first line does not name each log column exactly once, all its lines are rejected as
    ``bad_header``. Otherwise the header and empty lines are dropped, and each line gets the first of
    ``bad_quoting``, ``field_count``, ``missing_value`` and ``bad_timestamp`` that applies.

    The headers are materialized first so that Spark knows their size. If they are small enough to broadcast,
    the lines are validated without a shuffle.
    """
    fields, header = F.col("fields"), F.col("header")
    values = {name: F.try_element_at(fields, header[name]) for name in LOG_COLUMNS}
    has_empty_value = reduce(operator.or_, (value == "" for value in values.values()))
    values["timestamp"] = parse_long(values["timestamp"])
    reason = (
        F.when(header.isNull(), "bad_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != header["n_fields"], "field_count")
        .when(has_empty_value, "missing_value")
        .when(values["timestamp"].isNull(), "bad_timestamp")
    )
    return (
        lines.withColumn("fields", split_fields(F.col("line")))
        .join(materialize(_parse_valid_headers(lines), "headers"), "file_path", "left")
        .filter(header.isNull() | ((F.col("line_no") > 1) & (F.col("line") != "")))
        .withColumns({**values, "reason": reason})
        .drop("fields", "header")
    )


def get_valid_rows(validated_lines: DataFrame) -> DataFrame:
    """Return the valid lines as typed log rows, with their source file and line number."""
    return validated_lines.filter(F.col("reason").isNull()).select(
        "file_path", "line_no", *LOG_COLUMNS
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection reasons."""
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return a struct of the field count and log column positions for each file with a valid header."""
    names = F.col("names")
    log_column_names = F.filter(names, lambda name: name.isin(LOG_COLUMNS))
    positions = [
        F.array_position(names, name).cast("int").alias(name) for name in LOG_COLUMNS
    ]
    return (
        lines.filter(F.col("line_no") == 1)
        .withColumn("names", header_names(F.col("line")))
        .filter(F.array_sort(log_column_names) == F.lit(sorted(LOG_COLUMNS)))
        .select(
            "file_path",
            F.struct(F.size(names).alias("n_fields"), *positions).alias("header"),
        )
    )
