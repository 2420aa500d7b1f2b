"""Compute the connected components of an edge list using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.storage import Materializer
from martflow.operators.merge import fits_broadcast

# Estimated bytes an edge adds to a narrow row, assuming its nodes are small structs.
_BYTES_PER_EDGE = 96


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two columns of the same orderable type. Large-star and small-star steps (Kiveris
    et al., 2014) rewire the edges until each component is a star around its root. This takes a
    logarithmic number of iterations even on a long chain, and never increases the edge count.
    High-degree nodes do not overload a task: their neighbours are only grouped in a minimum, which
    is partially aggregated before the shuffle, and in a join, which Spark can split when skewed.
    """
    src, dst = edges.columns
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(oriented.where("node != root").distinct())
    use_broadcast = can_broadcast_edges(edges)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(_large_star(edges, use_broadcast), use_broadcast)
        )
    return edges


def can_broadcast_edges(edges: DataFrame) -> bool:
    """Return whether the edges fit in a broadcast join, which avoids shuffling both sides."""
    count = edges.count()
    return fits_broadcast(count, count * _BYTES_PER_EDGE)


def with_component_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component root of ``node_col`` as ``output_col``. An isolated node is its own root."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias(output_col)
    )
    return df.join(roots, node_col, "left").withColumn(
        output_col, F.coalesce(output_col, node_col)
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: list[str], *aggregations: Column
) -> DataFrame:
    """Aggregate by ``keys`` for joining back onto rows that may be heavily skewed.

    Spark only splits a skewed join when both sides are plain shuffles, which the hint ensures.
    """
    return df.groupBy(*keys).agg(*aggregations).hint("rebalance")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    undirected = edges.union(edges.select("root", "node"))
    nodes = undirected.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("n")
    )
    return nodes.where("least < node AND n > 1").count() == 0


def _min_neighbours(
    edges: DataFrame, output_col: str, use_broadcast: bool
) -> DataFrame:
    min_neighbour = F.min("root").alias(output_col)
    if use_broadcast:
        return F.broadcast(edges.groupBy("node").agg(min_neighbour))
    return aggregate_for_skew_join(edges, ["node"], min_neighbour)


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, "root", use_broadcast)
    return with_component_root(edges, min_neighbours, "root", "least").select(
        "node", F.col("least").alias("root")
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges, "least", use_broadcast)
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_neighbours, "node")
        .select(new_node, "least")
        .toDF("node", "root")
        .distinct()
    )
