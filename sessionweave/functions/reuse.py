"""Helpers that make Spark evaluate an expensive expression only once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression so the optimizer cannot inline it into downstream filters and projections."""
    return F.explode(F.array(value))
