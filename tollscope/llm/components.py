"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.llm.skew import with_group_aggregates
from tollscope.runtime import checkpoint


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node reachable over undirected (``a``, ``b``) edges.

    The smallest node of each component has no output row. Self-loops, duplicate edges and nulls are ignored.
    """
    oriented_df = input_edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    edges_df = checkpoint(oriented_df.filter(F.col("node") > F.col("other")).distinct())
    while not _is_star_forest(edges_df):
        # Running small-star first re-roots any star at its smallest node in a single iteration.
        edges_df = checkpoint(_large_star(_small_star(edges_df)).distinct())
    return edges_df.select("node", F.col("other").alias("component"))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges_df, "node", "other", F.min("other").alias("smallest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges_df).select(
        source_node.alias("node"), F.col("smallest").alias("other")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree one."""
    node_stats_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("n"))
    )
    return (
        node_stats_df.filter(
            (F.col("smallest") < F.col("node")) & (F.col("n") > 1)
        ).count()
        == 0
    )
