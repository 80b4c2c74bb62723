"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both
steps preserve connectivity and never increase the edge count, and the number of iterations is
logarithmic in path length. Each edge is a row of ``high`` and ``low``, with ``high > low``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.operators.skew import lookup_join
from viewtally.sources.scratch import materialize


def group_linked_nodes(members: DataFrame, link_col: str, node: str) -> DataFrame:
    """Group nodes connected by shared ``link_col`` values, directly or transitively.

    Returns ``node`` and ``root``, the smallest node in its component, for every non-root node.
    Neither input column may be null.
    """
    members = materialize(members.select(link_col, node).distinct())
    shared_links = members.groupBy(link_col).agg(
        F.min(node).alias("low"), F.count("*").alias("size")
    )
    shared_links = shared_links.filter(F.col("size") > 1).drop("size")
    edges = (
        lookup_join(members, shared_links, [link_col], node)
        .filter(F.col(node) != F.col("low"))
        .select(F.col(node).alias("high"), "low")
    )
    return find_connected_components(edges).toDF(node, "root")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], "low")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
