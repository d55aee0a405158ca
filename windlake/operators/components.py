"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the path length, and the number of edges never grows. Each edge is
directed from its larger node, `high`, to its smaller node, `low`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from windlake.sources.scratch import materialize

COMPONENT = "component"


def with_component(memberships: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Add `component`: the smallest member transitively reachable through shared links.

    `memberships` must hold distinct (member, link) pairs and is read several times. Null links
    create no edges. Members that share a link are connected to the smallest one, not pairwise.
    """
    min_members = memberships.groupBy(link_col).agg(F.min(member_col).alias("low"))
    edges = memberships.join(min_members, link_col).select(
        col(member_col).alias("high"), "low"
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    roots = edges.select(col("high").alias(member_col), col("low").alias(COMPONENT))
    labelled = memberships.join(roots, member_col, "left")
    return labelled.withColumn(COMPONENT, coalesce(COMPONENT, member_col))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return nodes.filter("points = 1 AND degree > 1").isEmpty()
