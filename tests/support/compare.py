"""Helpers for comparing query results and inspecting query plans."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(df: DataFrame, statement: str, snapshot: str) -> None:
    """Assert that columns and rows match DuckDB's result, comparing floats with a relative tolerance."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{snapshot}/{table}.parquet").create_view(table)
        relation = conn.sql(statement)
        columns = relation.columns
        expected = relation.fetchall()
    assert df.columns == columns

    def get_non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    actual = df.collect()
    assert Counter(map(get_non_float_key, actual)) == Counter(
        map(get_non_float_key, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=get_non_float_key),
        sorted(expected, key=get_non_float_key),
        strict=True,
    ):
        assert all(
            a == b or math.isclose(a, b, rel_tol=1e-9)
            for a, b in zip(actual_row, expected_row, strict=True)
        )


def list_visible_files(root: Path) -> set[str]:
    """Return the relative paths of files under ``root`` that are visible to Spark, including marker files."""
    files = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(file)
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]
