"""Null checks for the four required log fields."""

import operator
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionweave.schema import LOG_COLUMNS

NULL_COUNT_COLUMNS = {name: f"null_{name}s" for name in LOG_COLUMNS}
"""Maps each required field to the name of its null count column."""


@dataclass(frozen=True)
class FieldValidationResult:
    """Result of validating a delivery's required fields.

    Attributes:
        n_rows: Total number of rows validated.
        bad_rows: Number of rows missing at least one required field.
        bad_files: Null counts by field for each file with incomplete rows.
        files: Complete and incomplete row counts for each non-empty file.
    """

    n_rows: int = 0
    bad_rows: int = 0
    bad_files: dict[str, dict[str, int]] = field(default_factory=dict)
    files: dict[str, tuple[int, int]] = field(default_factory=dict)

    def describe(self) -> str:
        """Summarize the files and columns that failed validation, one line per file."""
        lines = [f"{self.bad_rows} of {self.n_rows} rows lack a required field"]
        for path, null_counts in sorted(self.bad_files.items()):
            lines.append(
                f"  {path}: "
                + ", ".join(f"{name} ({count})" for name, count in null_counts.items())
            )
        return "\n".join(lines)


def is_complete() -> Column:
    """Return a predicate that is true when all four required fields are non-null. Empty strings are valid."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in LOG_COLUMNS))


def filter_complete_rows(logs: DataFrame) -> DataFrame:
    """Return the rows that have all four required fields."""
    return logs.filter(is_complete())


def count_missing_fields(logs: DataFrame, *group_cols: str) -> DataFrame:
    """Count total rows (``n_rows``), nulls in each required field and incomplete rows (``bad_rows``) per group."""
    return logs.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        *(
            F.count_if(F.col(name).isNull()).alias(count_col)
            for name, count_col in NULL_COUNT_COLUMNS.items()
        ),
        F.count_if(~is_complete()).alias("bad_rows"),
    )


def validate_required_fields(logs: DataFrame) -> FieldValidationResult:
    """Validate a delivery in a single pass, collecting one row of counts per ``file_path`` to the driver."""
    file_stats = count_missing_fields(logs, "file_path").collect()
    return FieldValidationResult(
        n_rows=sum(row.n_rows for row in file_stats),
        bad_rows=sum(row.bad_rows for row in file_stats),
        bad_files={
            row.file_path: {
                name: row[count_col]
                for name, count_col in NULL_COUNT_COLUMNS.items()
                if row[count_col]
            }
            for row in file_stats
            if row.bad_rows
        },
        files={
            row.file_path: (row.n_rows - row.bad_rows, row.bad_rows)
            for row in file_stats
        },
    )
