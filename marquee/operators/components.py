"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
polylogarithmic number of steps even on a long chain, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from marquee.operators.joins import lookup_join
from marquee.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` rows, where ``component`` is the minimum reachable node id.

    Isolated nodes and the minimum node of each component are omitted.
    """
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("lower")
    )
    oriented_edges = _materialize_distinct_edges(oriented_edges)
    while not _has_converged(oriented_edges):
        oriented_edges = _materialize_distinct_edges(
            _small_star(_materialize_distinct_edges(_large_star(oriented_edges)))
        )
    return oriented_edges.withColumnRenamed("lower", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each edge's higher endpoint to the minimum neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    joined = lookup_join(edges, min_neighbours, "lower", "left")
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    neighbour_edges = lookup_join(edges, min_neighbours, "node").select(
        "lower", "lowest"
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "lower")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_higher_end)"
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_higher_end") & (count("*") > 1)).alias("open")
    )
    return nodes.where("open").isEmpty()


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.where(col("node") != col("lower")).distinct(), "components"
    )
