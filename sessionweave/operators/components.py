"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never
grows, and a chain of any length converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionweave.operators.joins import lookup_join
from sessionweave.scratch import materialize


def find_connected_components(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    ``edges`` must contain ``group_cols``, which identify independent graphs, and the endpoints ``high`` > ``low``.
    """
    edges = materialize(
        edges.select(*group_cols, "high", "low").distinct(), "components"
    )
    while not _is_star_forest(edges, group_cols):
        edges = materialize(
            _small_star(_large_star(edges, group_cols), group_cols).distinct(),
            "components",
        )
    return edges.select(
        *group_cols, F.col("high").alias("node"), F.col("low").alias("root")
    )


def _get_min_neighbours(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges, group_cols).withColumnRenamed(
        "high", "low"
    )
    joined = lookup_join(edges, min_neighbours, [*group_cols, "low"], "left")
    return joined.select(*group_cols, "high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, group_cols: list[str]) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _get_min_neighbours(edges, group_cols), [*group_cols, "high"]
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(*group_cols, high.alias("high"), F.col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame, group_cols: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *group_cols, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
