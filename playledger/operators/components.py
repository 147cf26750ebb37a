"""Connected components.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's
size rather than with its diameter, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from playledger.sources.scratch import stage


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    Nodes without an edge to another node are omitted.
    """
    canonical_edges = stage(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .where(col("high") > col("low"))
        .distinct()
    )
    while not _has_converged(canonical_edges):
        canonical_edges = stage(_small_star(_large_star(canonical_edges)))
    roots = canonical_edges.select("low", "low").distinct()
    return canonical_edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    # Stage so that both join inputs are plain shuffles, which Spark can split on a skewed key.
    min_neighbours = stage(_min_neighbours(edges).withColumnRenamed("high", "low"))
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(stage(_min_neighbours(edges)), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select("high", lit(True)).union(edges.select("low", lit(False)))
    by_node = endpoints.toDF("node", "looks_down").groupBy("node")
    node_status = by_node.agg(
        (bool_or("looks_down") & (count("*") > 1)).alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
