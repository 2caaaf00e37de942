"""Minimum distances between zones, and detection of trips that report a shorter distance.

Comparing all edge pairs of two zone boundaries would take millions of comparisons per route. Instead,
consecutive edges are grouped into a bounding box hierarchy of *arcs*, which is searched by branch and bound
from whole boundaries down to single edges, with one join per level. The distance between two arcs is bounded
below by that of their bounding boxes and above by that of their first points, so each level prunes most pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.geometry import distance_to_segment, ring_edges
from tollscope.operators.spatial import find_adjacent_zone_pairs
from tollscope.runtime import broadcast_if_small, checkpoint
from tollscope.schemas import ROUTE_KEY

FEET_PER_MILE = 5280
# Taximeters round distances to hundredths of a mile.
TOLERANCE_MILES = 0.01
PARTS_PER_ARC = 6


def route_gaps(routes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute ``gap_miles``, the minimum distance between the zones, for each distinct route with both shapes.

    Coordinates are in planar feet. A zone is the union of its shapes, excluding holes. The gap is symmetric,
    and is 0 within one zone and between zones that touch or overlap.
    """
    zone_ids = shapes.select("locationid").distinct()
    known_routes = routes.select(*ROUTE_KEY).distinct()
    for zone_col in ROUTE_KEY:
        known_routes = known_routes.join(zone_ids.toDF(zone_col), zone_col, "left_semi")
    known_routes = checkpoint(
        known_routes.withColumns(
            {"a": F.least(*ROUTE_KEY), "b": F.greatest(*ROUTE_KEY)}
        )
    )
    zone_pairs = known_routes.select("a", "b").filter("a < b").distinct()
    disjoint_pairs = zone_pairs.join(
        find_adjacent_zone_pairs(shapes).toDF("a", "b"), ["a", "b"], "left_anti"
    )
    gaps = known_routes.join(
        _outline_distances(disjoint_pairs, shapes), ["a", "b"], "left"
    )
    return gaps.select(
        *ROUTE_KEY, (F.coalesce("feet", F.lit(0)) / FEET_PER_MILE).alias("gap_miles")
    )


def find_too_short_trips(trips: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return trips shorter than their route's ``gap_miles``, with that column. Null distances are excluded."""
    is_too_short = F.col("trip_distance") < F.col("gap_miles") - TOLERANCE_MILES
    return trips.join(gaps, list(ROUTE_KEY)).filter(is_too_short)


def route_counts(trips: DataFrame) -> DataFrame:
    aggregations = F.count("*").alias("trips"), F.count("trip_distance").alias(
        "measured_trips"
    )
    return trips.groupBy("taxi_type", *ROUTE_KEY).agg(*aggregations)


def summarize_route_checks(
    counts: DataFrame, gaps: DataFrame, failed_trips: DataFrame
) -> DataFrame:
    """Break down :func:`route_counts` into passed, failed and unverifiable trips."""
    failure_counts = failed_trips.groupBy("taxi_type", *ROUTE_KEY).agg(
        F.count("*").alias("failed_trips")
    )
    joined = counts.join(gaps, list(ROUTE_KEY), "left").join(
        failure_counts, ["taxi_type", *ROUTE_KEY], "left"
    )
    verifiable_count = F.when(
        F.col("gap_miles").isNotNull(), F.col("measured_trips")
    ).otherwise(0)
    return joined.fillna({"failed_trips": 0}).select(
        "taxi_type",
        *ROUTE_KEY,
        "gap_miles",
        (verifiable_count - F.col("failed_trips")).alias("passed_trips"),
        "failed_trips",
        (F.col("trips") - verifiable_count).alias("unverifiable_trips"),
    )


def _outline_distances(pairs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute the minimum distance in ``feet`` between each pair of disjoint zones ``a`` and ``b``."""
    edges = checkpoint(_numbered_edges(shapes))
    arc_sizes = [1]
    max_edge_index = edges.agg(F.max("number")).first()[0] or 0
    while arc_sizes[0] * PARTS_PER_ARC <= max_edge_index:
        arc_sizes.insert(0, arc_sizes[0] * PARTS_PER_ARC)
    arcs = broadcast_if_small(_build_arcs(edges, arc_sizes))
    candidates = pairs.repartition("a", "b").withColumns(
        {"a_number": F.lit(0), "b_number": F.lit(0)}
    )
    for arc_size in arc_sizes[:-1]:
        child_pairs = _join_child_arcs(candidates, arcs, arc_size)
        upper_bound = F.hypot(
            F.expr("a_arc.edge.x1 - b_arc.edge.x1"),
            F.expr("a_arc.edge.y1 - b_arc.edge.y1"),
        )
        lower_bound = F.hypot(
            _bounding_box_gap("west", "east"), _bounding_box_gap("south", "north")
        )
        bounds = child_pairs.select(
            "a", "b", "a_arc.number", "b_arc.number", lower_bound, upper_bound
        )
        bounds = bounds.toDF(*candidates.columns, "at_least", "at_most")
        best_bound = F.min("at_most").over(Window.partitionBy("a", "b"))
        candidates = (
            bounds.withColumn("nearest", best_bound)
            .filter("at_least <= nearest")
            .select(candidates.columns)
        )
    edge_a = F.col("a_arc.edge")
    edge_b = F.col("b_arc.edge")
    feet = F.least(
        distance_to_segment(edge_a.x1, edge_a.y1, edge_b),
        distance_to_segment(edge_b.x1, edge_b.y1, edge_a),
    )
    return (
        _join_child_arcs(candidates, arcs, 1)
        .groupBy("a", "b")
        .agg(F.min(feet).alias("feet"))
    )


def _numbered_edges(shapes: DataFrame) -> DataFrame:
    boundary = F.flatten(F.transform(F.flatten("geometry"), ring_edges))
    edges = shapes.select(
        "locationid", "objectid", F.posexplode(boundary).alias("place", "edge")
    )
    edge_index = (
        F.row_number().over(
            Window.partitionBy("locationid").orderBy("objectid", "place")
        )
        - 1
    )
    return edges.select("locationid", edge_index.alias("number"), "edge")


def _build_arcs(edges: DataFrame, arc_sizes: list[int]) -> DataFrame:
    """Group edges into arcs of each size, with their bounding box and first edge, keyed by parent arc."""
    arc_edges = edges.withColumn("size", F.explode(F.lit(arc_sizes))).withColumn(
        "arc", F.expr("number DIV size")
    )
    arc_struct = F.expr(
        """struct(arc AS number, min_by(edge, number) AS edge,
        min(least(edge.x1, edge.x2)) AS west, max(greatest(edge.x1, edge.x2)) AS east,
        min(least(edge.y1, edge.y2)) AS south, max(greatest(edge.y1, edge.y2)) AS north)"""
    )
    arcs = arc_edges.groupBy("size", "locationid", "arc").agg(
        arc_struct.alias("described")
    )
    return arcs.select(
        "size", "locationid", F.expr(f"arc DIV {PARTS_PER_ARC}"), "described"
    )


def _join_child_arcs(pairs: DataFrame, arcs: DataFrame, arc_size: int) -> DataFrame:
    for side in "ab":
        child_arcs = (
            arcs.filter(F.col("size") == arc_size)
            .drop("size")
            .toDF(side, f"{side}_number", f"{side}_arc")
        )
        pairs = pairs.join(child_arcs, [side, f"{side}_number"])
    return pairs


def _bounding_box_gap(min_field: str, max_field: str) -> Column:
    return F.expr(
        f"greatest(a_arc.{min_field} - b_arc.{max_field}, b_arc.{min_field} - a_arc.{max_field}, 0)"
    )
