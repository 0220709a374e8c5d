"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration uses only distributed aggregations and joins, so a component can be as large as the whole graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolag.operators.joins import lookup_join
from metrolag.workspace import Relay


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), ["low"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node in its component."""
    oriented_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    checkpointer = Relay()
    stars = checkpointer.hand_on(oriented_edges)
    while not _has_converged(stars):
        stars = checkpointer.hand_on(_small_stars(_large_stars(stars)))
    return stars.toDF("node", "root")
