"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm processes multiple graphs at once, keyed by the ``by`` columns, and runs until convergence.
State is checkpointed every few iterations to truncate the lineage and tolerate executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero
from tollscope.runtime import checkpoint

STEPS_PER_CHECK = 6


def least_costs(
    edges: DataFrame, destinations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the shortest-path ``cost`` from each ``node`` to any destination, omitting nodes with no path.

    ``edges`` has ``source``, ``target`` and a positive ``cost``; ``destinations`` has ``node``. Iteration k
    finds the shortest paths of up to k edges (Bellman-Ford). It has converged once no path has k edges.
    """
    zero_cost = F.lit(0).cast(edges.schema["cost"].dataType)
    # A zero-cost self-loop keeps each destination in the state without a second join.
    augmented_edges = checkpoint(
        edges.select(*by, "source", "target", "cost", F.lit(1))
        .union(destinations.select(*by, "node", "node", zero_cost, F.lit(0)))
        .toDF(*by, "source", "node", "move_cost", "move_hops")
    )
    paths = augmented_edges.filter("move_hops = 0").selectExpr(
        *by, "node", "move_cost AS cost", "move_hops AS hops"
    )
    source_node = F.col("source").alias("node")
    shortest_path = F.expr(
        "min(struct(cost + move_cost AS cost, hops + move_hops AS hops)) AS best"
    )
    for num_iterations in count(STEPS_PER_CHECK, STEPS_PER_CHECK):
        for _ in range(STEPS_PER_CHECK):
            candidate_paths = paths.join(augmented_edges, [*by, "node"])
            paths = (
                candidate_paths.groupBy(*by, source_node)
                .agg(shortest_path)
                .selectExpr(*by, "node", "best.*")
            )
        paths = checkpoint(paths)
        if paths.filter(F.col("hops") == num_iterations).isEmpty():
            return paths.drop("hops")


def pagerank(
    edges: DataFrame,
    by: Sequence[str] = (),
    damping: float = 0.85,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with an L1 error below ``tolerance`` per graph.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The random walk follows an edge with
    probability ``damping``; otherwise, or at a dangling node, it teleports to a random node of its graph.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    # Zero-weight self-loops keep nodes with no incoming edges in the state.
    self_loops_expr = "stack(3, source, target, double(weight), source, source, 0D, target, target, 0D)"
    graph_key = F.struct(*by, F.lit(0)).alias("graph")
    edge_weights = checkpoint(
        edges.select(graph_key, F.expr(f"{self_loops_expr} AS (node, target, weight)"))
        .groupBy("graph", "node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    out_weights = edge_weights.groupBy("graph", "node").agg(
        F.sum("weight").alias("outflow")
    )
    node_counts = out_weights.groupBy("graph").agg(F.count("*").alias("size"))
    transitions = checkpoint(
        _build_transitions(edge_weights, out_weights, node_counts, damping)
    )

    # Each iteration scales the error by at most the damping factor, so the latest delta bounds the error.
    # The hub's delta is at most the sum of the node deltas.
    contraction = damping**STEPS_PER_CHECK
    hub = F.struct(
        "graph", F.lit(None).cast(edge_weights.schema["node"].dataType).alias("node")
    )
    state = checkpoint(
        node_counts.select(hub.alias("place"), (1 / F.col("size")).alias("mass"))
    )
    while True:
        negated_prev_state = state.selectExpr("place", "-mass")
        for _ in range(STEPS_PER_CHECK):
            contributions = state.join(transitions, "place").groupBy(
                F.col("next_place").alias("place")
            )
            state = contributions.agg(F.expr("sum(chance * mass) AS mass"))
        state = checkpoint(state)
        deltas = (
            state.union(negated_prev_state)
            .groupBy("place")
            .agg(F.expr("abs(sum(mass)) AS change"))
        )
        if (
            2
            * deltas.agg(coalesce_zero(F.sum("change"))).first()[0]
            * contraction
            / (1 - contraction)
            <= tolerance
        ):
            break
    masses = state.select("place.*", "mass")
    teleport_mass = masses.filter(F.col("node").isNull()).select(
        "graph", F.col("mass").alias("jump")
    )
    nodes = masses.filter(F.col("node").isNotNull()).join(teleport_mass, "graph")
    return nodes.selectExpr(
        *(f"graph.{name}" for name in by), "node", "mass + jump AS score"
    )


def _build_transitions(
    edge_weights: DataFrame,
    out_weights: DataFrame,
    node_counts: DataFrame,
    damping: float,
) -> DataFrame:
    """Build the transition probabilities used by the PageRank iteration.

    Teleports are routed through a hub, each graph's null node, so an iteration is one join and one
    aggregation. The hub holds the teleport mass that every node receives, so a node's score is its own mass
    plus the hub's. The hub therefore also gets the outgoing transitions of every node.
    """
    edge_prob = coalesce_zero(damping * F.try_divide("weight", "outflow")).alias(
        "chance"
    )
    edge_transitions = edge_weights.join(out_weights, ["graph", "node"]).select(
        "graph", "node", "target", edge_prob
    )
    teleport_prob = F.when(F.col("outflow") > 0, 1 - damping).otherwise(1) / F.col(
        "size"
    )
    node_transitions = edge_transitions.union(
        out_weights.join(node_counts, "graph").select(
            "graph", "node", F.lit(None), teleport_prob
        )
    )
    all_transitions = node_transitions.withColumn(
        "node", F.explode(F.array("node", F.lit(None)))
    )
    endpoints = F.struct("graph", "node").alias("place"), F.expr(
        "struct(graph, target AS node) AS next_place"
    )
    return all_transitions.groupBy(*endpoints).agg(F.sum("chance").alias("chance"))
