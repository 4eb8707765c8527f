"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import join_lookup
from encore.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (high, low) edges until every node points directly to the smallest node in its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Long paths shrink geometrically, and the number of edges never grows.
    """
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if the neighbour is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lower"))
        .withColumnRenamed("high", "low")
    )
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("lower", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == "high").alias("points")
    )
    return nodes.filter(F.col("points") & (F.col("links") > 1)).isEmpty()
