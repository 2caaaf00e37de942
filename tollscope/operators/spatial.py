"""Exact detection of touching and overlapping shapes, using equi-joins on a grid index.

Shapes are split into edges, directed so that the interior lies on their left. Only edges that pass
through the same grid cell are compared. Two shapes can then intersect in one of three ways:

* Two edges cross: the interiors overlap.
* A vertex of one lies on the boundary of the other: they share a point. To check whether they also
  overlap there, a *probe* (test point) is offset infinitesimally along each edge that leaves the point,
  just inside that edge's own shape, and tested against the other shape by ray casting.
* The boundaries do not intersect, but the other shape contains a ring. One probe per ring detects this.

Probes never lie on a boundary and need no computed coordinates, so every test is an exact comparison of
input points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.geometry import (
    area,
    point_count,
    flatten_points,
    reverse,
    ring_edges,
    side,
    turn,
)
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import checkpoint

# Cell width in mean edge lengths, chosen to keep both cells per edge and edges per cell low.
EDGES_PER_CELL = 2
# Edges are also indexed in cells they miss by less than this fraction of a cell, to absorb float error.
CELL_MARGIN = 1 / 64
# Cells per block in the coarse index of shape extents.
BLOCK_CELLS = 32

PROBE_COLUMNS = ("shape", "target", "x", "y", "heading")


def compute_shape_metrics(shapes: DataFrame) -> DataFrame:
    """Compute the polygon, hole and point counts, area and bounding box of each shape."""
    xs = F.transform(flatten_points("geometry"), lambda point: point[0])
    ys = F.transform(flatten_points("geometry"), lambda point: point[1])
    return shapes.select(
        "objectid",
        "locationid",
        F.size("geometry").alias("polygons"),
        (F.size(F.flatten("geometry")) - F.size("geometry")).alias("holes"),
        point_count("geometry").alias("points"),
        area("geometry").alias("area_sqft"),
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )


def filter_shapes_in_zones(shapes: DataFrame, zones: ZoneSet) -> DataFrame:
    return zones.mark(shapes, inside="locationid").filter("inside").drop("inside")


def find_bordering_zones(shapes: DataFrame, zones: ZoneSet) -> DataFrame:
    """Find the other zones with a shape that touches the area of ``zones`` without overlapping it.

    The area is never dissolved into one polygon: a shape touches it if and only if it intersects at least
    one member and overlaps none.
    """
    contacts = find_shape_contacts(
        _filter_by_bounding_box(zones.mark(shapes, inside="locationid")), layer="inside"
    )
    touching = (
        contacts.groupBy("shape")
        .agg(F.bool_or("overlap").alias("overlap"))
        .filter("NOT overlap")
    )
    return touching.select(F.col("shape.locationid").alias("location_id")).distinct()


def find_adjacent_zone_pairs(shapes: DataFrame) -> DataFrame:
    """Find the zone pairs (``location_id``, ``neighbour_id``) that share a point, in both orders."""
    symmetric_pairs = F.stack(
        F.lit(2), "shape.layer", "other.layer", "other.layer", "shape.layer"
    )
    contacts = find_shape_contacts(shapes, layer="locationid")
    return contacts.select(
        symmetric_pairs.alias("location_id", "neighbour_id")
    ).distinct()


def find_shape_contacts(shapes: DataFrame, layer: str) -> DataFrame:
    """Find the contacts (shared points) between valid shapes that differ in the ``layer`` column.

    ``shape`` and ``other`` are structs of ``layer``, ``objectid`` and ``locationid``; ``shape`` has the
    lower layer. A pair has one row per contact, and its interiors overlap if ``overlap`` is true in any row.
    """
    edges = checkpoint(_extract_directed_edges(shapes, layer))
    mean_length = edges.selectExpr(
        "avg(hypot(edge.x2 - edge.x1, edge.y2 - edge.y1))"
    ).first()[0]
    cell_size = EDGES_PER_CELL * (mean_length or 1.0)
    bands = checkpoint(_index_edges_by_band(edges, cell_size))
    intersections = checkpoint(_find_edge_intersections(bands))
    probes = _build_contact_probes(intersections).unionByName(
        _build_ring_probes(edges, bands, cell_size)
    )
    interior_probes = _filter_probes_in_polygon(probes, bands, cell_size)
    return intersections.selectExpr("shape", "other", "crossing AS overlap").union(
        interior_probes.selectExpr(
            "least(shape, target)", "greatest(shape, target)", "true"
        )
    )


def _filter_by_bounding_box(shapes: DataFrame) -> DataFrame:
    """Keep the shapes whose bounding box intersects the combined bounding box of the ``inside`` shapes."""
    xs, ys = (
        F.transform(flatten_points("geometry"), lambda point: point[axis])
        for axis in (0, 1)
    )
    west = F.array_min(xs)
    east = F.array_max(xs)
    south = F.array_min(ys)
    north = F.array_max(ys)
    bbox = (
        shapes.filter("inside")
        .agg(F.min(west), F.max(east), F.min(south), F.max(north))
        .first()
    )
    return shapes.filter(
        (east >= bbox[0]) & (west <= bbox[1]) & (north >= bbox[2]) & (south <= bbox[3])
    )


def _extract_directed_edges(shapes: DataFrame, layer: str) -> DataFrame:
    shape = F.struct(F.col(layer).alias("layer"), "objectid", "locationid")
    polygons = shapes.select(
        shape.alias("shape"), F.explode("geometry").alias("polygon")
    )
    rings = polygons.selectExpr("shape", "posexplode(polygon) AS (ring_number, ring)")
    with_edges = rings.withColumn("edges", ring_edges(F.col("ring")))
    with_reversed = with_edges.withColumn("reversed", F.transform("edges", reverse))
    # A ring is convex at its leftmost vertex, so the turn there gives its winding order.
    with_winding = with_reversed.withColumn(
        "anticlockwise", turn(F.array_min("edges"), F.array_min("reversed")) > 0
    )
    return with_winding.selectExpr(
        "shape",
        "posexplode(if(anticlockwise = (ring_number = 0), edges, reversed)) AS (edge_number, edge)",
    )


def _index_edges_by_band(edges: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per edge and band (grid row) it passes through, with the grid columns it spans there."""

    def interpolate_x(y: str, horizontal_fraction: int) -> str:
        fraction = f"coalesce(try_divide({y} - y1, y2 - y1), {horizontal_fraction})"
        return f"x1 + least(greatest({fraction}, 0), 1) * (x2 - x1)"

    x_bottom = interpolate_x(f"band - {CELL_MARGIN}D", 0)
    x_top = interpolate_x(f"band + 1 + {CELL_MARGIN}D", 1)
    scaled = edges.withColumns(
        {
            coord: F.col(f"edge.{coord}") / cell_size
            for coord in ("x1", "y1", "x2", "y2")
        }
    )
    return scaled.selectExpr(
        "*", "explode(sequence(floor(y1), floor(y2))) AS band"
    ).selectExpr(
        "shape",
        "edge",
        "band",
        f"floor(least({x_bottom}, {x_top}) - {CELL_MARGIN}D) AS first_column",
        f"floor(greatest({x_bottom}, {x_top}) + {CELL_MARGIN}D) AS last_column",
    )


def _find_edge_intersections(bands: DataFrame) -> DataFrame:
    """Find the edge pairs, ``a`` of ``shape`` and ``b`` of ``other``, that cross or where one starts on the other.

    Each edge is replicated for every higher layer in its cell, and the layer is part of the join key,
    so edges of the same layer are never paired.
    """
    cells = bands.selectExpr(
        "band", "explode(sequence(first_column, last_column)) AS col", "shape", "edge"
    )
    cell_layers = F.collect_set("shape.layer").over(Window.partitionBy("band", "col"))
    left_edges = (
        cells.withColumn("layers", cell_layers)
        .selectExpr("band", "col", "explode(layers) AS layer", "shape", "edge AS a")
        .filter("shape.layer < layer")
    )
    right_edges = cells.selectExpr(
        "band", "col", "shape.layer", "shape AS other", "edge AS b"
    )
    candidate_pairs = left_edges.join(right_edges, ["band", "col", "layer"]).filter(
        """least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
        AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)"""
    )
    with_sides = candidate_pairs.withColumns(
        {
            f"{edge}{end}_side": side(
                F.col(other_edge), F.col(f"{edge}.x{end}"), F.col(f"{edge}.y{end}")
            )
            for edge, other_edge in ("ab", "ba")
            for end in (1, 2)
        }
    )
    return with_sides.selectExpr(
        "shape",
        "other",
        "a",
        "b",
        "a1_side * a2_side < 0 AND b1_side * b2_side < 0 AS crossing",
        f"{_starts_on_edge_sql('a', 'b')} AS a_starts_on_b",
        f"{_starts_on_edge_sql('b', 'a')} AS b_starts_on_a",
    ).filter("crossing OR a_starts_on_b OR b_starts_on_a")


def _starts_on_edge_sql(edge: str, other_edge: str) -> str:
    """Build a SQL predicate for ``edge`` starting on ``other_edge``, whose end point belongs to the next edge."""
    return f"""{edge}1_side = 0
        AND {edge}.x1 BETWEEN least({other_edge}.x1, {other_edge}.x2) AND greatest({other_edge}.x1, {other_edge}.x2)
        AND {edge}.y1 BETWEEN least({other_edge}.y1, {other_edge}.y2) AND greatest({other_edge}.y1, {other_edge}.y2)
        AND ({edge}.x1 != {other_edge}.x2 OR {edge}.y1 != {other_edge}.y2)"""


def _build_contact_probes(intersections: DataFrame) -> DataFrame:
    starts = intersections.selectExpr(
        "*", "stack(2, a_starts_on_b, a, b_starts_on_a, b) AS (in_contact, spot)"
    )
    symmetric_probes_sql = (
        "stack(2, shape, other, spot.x1, spot.y1, a, other, shape, spot.x1, spot.y1, b)"
    )
    return (
        starts.filter("in_contact")
        .selectExpr(symmetric_probes_sql)
        .toDF(*PROBE_COLUMNS)
    )


def _build_ring_probes(
    edges: DataFrame, bands: DataFrame, cell_size: float
) -> DataFrame:
    """Build a probe at each ring's first vertex for every other-layer shape whose extent in that band covers it."""
    spans = bands.groupBy("shape", "band").agg(
        F.floor(F.min("first_column") / BLOCK_CELLS).alias("first_block"),
        F.floor(F.max("last_column") / BLOCK_CELLS).alias("last_block"),
    )
    blocks = spans.selectExpr(
        "shape AS target", "band", "explode(sequence(first_block, last_block)) block"
    )
    vertices = edges.filter("edge_number = 0").selectExpr(
        "shape", "edge.x1 x", "edge.y1 y", "edge heading"
    )
    indexed = vertices.withColumns(
        {
            "band": F.floor(F.col("y") / cell_size),
            "block": F.floor(F.floor(F.col("x") / cell_size) / BLOCK_CELLS),
        }
    )
    return (
        indexed.join(blocks, ["band", "block"])
        .filter("shape.layer != target.layer")
        .select(*PROBE_COLUMNS)
    )


def _filter_probes_in_polygon(
    probes: DataFrame, bands: DataFrame, cell_size: float
) -> DataFrame:
    """Keep the probes inside their target: a ray cast to the right crosses its boundary an odd number of times."""
    # A probe is offset below its point if its edge points down, or directly left (the interior is then below).
    is_below = F.expr(
        "heading.y2 < heading.y1 OR (heading.y2 = heading.y1 AND heading.x2 < heading.x1)"
    )
    edge = F.col("edge")
    candidate_edges = (
        probes.distinct()
        .withColumns({"band": F.floor(F.col("y") / cell_size), "dips": is_below})
        .join(bands.selectExpr("shape AS target", "band", "edge"), ["target", "band"])
        .filter(
            "if(dips, (edge.y1 >= y) != (edge.y2 >= y), (edge.y1 > y) != (edge.y2 > y))"
        )
        .withColumns(
            {
                "point": side(edge, F.col("x"), F.col("y")),
                "step": turn(edge, F.col("heading")),
            }
        )
    )
    # The ray crosses an upward edge if the probe is on its left, and a downward edge if on its right. If the point
    # is collinear, the tie is broken by the offset along the heading, then by the smaller offset into the shape.
    crosses_sql = """CASE WHEN point != 0 THEN (point > 0) = (edge.y2 > edge.y1)
        WHEN step != 0 THEN (step > 0) = (edge.y2 > edge.y1)
        ELSE heading.y2 > heading.y1 END"""
    return (
        candidate_edges.groupBy(*PROBE_COLUMNS)
        .agg(F.expr(f"bit_xor(int({crosses_sql})) AS odd"))
        .filter("odd = 1")
    )
