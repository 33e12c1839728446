"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a long chain takes a logarithmic number of iterations rather than one per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join
from starmart.sinks.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node of its component.

    Roots and isolated nodes are omitted from the result.
    """
    oriented_edges = edges.dropna().select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    scratch = Scratch("components")
    graph = scratch.advance(
        oriented_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(graph):
        graph = scratch.advance(_small_star(_large_star(graph), graph).distinct())
    return graph.toDF("node", "root")


def _find_min_neighbours(graph: DataFrame) -> DataFrame:
    return graph.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(graph: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(graph).withColumnRenamed("high", "low")
    joined_df = skew_join(graph, min_neighbours, "low", "left")
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(graph: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = skew_join(
        graph, _find_min_neighbours(graph), "high", keys_like=keys_like
    )
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(source_node.alias("high"), F.col("smallest").alias("low"))


def _is_star_forest(graph: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = graph.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
