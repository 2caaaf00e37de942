"""Planar geometry on nested arrays. A segment is a struct of ``x1``, ``y1``, ``x2`` and ``y2``."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName


def flatten_points(geometry: ColumnOrName) -> Column:
    return F.flatten(F.flatten(geometry))


def point_count(geometry: ColumnOrName) -> Column:
    return F.size(flatten_points(geometry))


def segment(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.struct(x1.alias("x1"), y1.alias("y1"), x2.alias("x2"), y2.alias("y2"))


def reverse(edge: Column) -> Column:
    return segment(edge.x2, edge.y2, edge.x1, edge.y1)


def ring_edges(ring: Column) -> Column:
    """Return the segments of a closed ring, excluding zero-length segments."""
    edge_count = F.size(ring) - 1
    starts = F.slice(ring, 1, edge_count)
    ends = F.slice(ring, 2, edge_count)
    edges = F.zip_with(
        starts, ends, lambda start, end: segment(start[0], start[1], end[0], end[1])
    )
    return F.filter(edges, lambda edge: (edge.x1 != edge.x2) | (edge.y1 != edge.y2))


def area(geometry: ColumnOrName) -> Column:
    """Return the area of the exterior rings minus the holes, regardless of winding order."""

    def ring_area(ring: Column, ring_index: Column) -> Column:
        # Measure y relative to the first vertex to avoid catastrophic cancellation far from the origin.
        y0 = ring[0][1]
        shoelace_terms = F.transform(
            ring_edges(ring), lambda e: (e.x2 - e.x1) * ((e.y1 - y0) + (e.y2 - y0))
        )
        return F.when(ring_index == 0, 0.5).otherwise(-0.5) * F.abs(
            _array_sum(shoelace_terms)
        )

    return _array_sum(
        F.flatten(
            F.transform(geometry, lambda polygon: F.transform(polygon, ring_area))
        )
    )


def distance_to_segment(x: Column, y: Column, edge: Column) -> Column:
    """Return the shortest Euclidean distance from a point to a segment."""
    dx = edge.x2 - edge.x1
    dy = edge.y2 - edge.y1
    offset_x = x - edge.x1
    offset_y = y - edge.y1
    projection = F.least(
        F.greatest(
            F.try_divide(offset_x * dx + offset_y * dy, dx**2 + dy**2), F.lit(0)
        ),
        F.lit(1),
    )
    return F.hypot(offset_x - projection * dx, offset_y - projection * dy)


def turn(first: Column, second: Column) -> Column:
    """Return the orientation of segment ``second`` relative to ``first``: 1 left, -1 right, 0 parallel.

    The result is exact. The floating-point sign is used when the cross product exceeds its error bound
    (Shewchuk, "Adaptive Precision Floating-Point Arithmetic and Fast Robust Geometric Predicates",
    1997); the few nearly parallel pairs fall back to rational arithmetic.
    """

    def cross_product_terms(ax, ay, bx, by, cx, cy, dx, dy):
        return (bx - ax) * (dy - cy), (by - ay) * (dx - cx)

    @F.arrow_udf("tinyint")
    def cross_product_sign(
        first_segments: pa.Array, second_segments: pa.Array
    ) -> pa.Array:
        fields = [*first_segments.flatten(), *second_segments.flatten()]
        coords = np.stack([field.to_numpy(zero_copy_only=False) for field in fields])
        left, right = cross_product_terms(*coords)
        signs = np.sign(left - right).astype(np.int8)
        error_bound = 2 * np.finfo(float).eps * (np.abs(left) + np.abs(right))
        for row in np.flatnonzero(np.abs(left - right) < error_bound):
            exact_left, exact_right = cross_product_terms(
                *map(Fraction, coords[:, row])
            )
            signs[row] = (exact_left > exact_right) - (exact_left < exact_right)
        return pa.array(signs)

    return cross_product_sign(first, second)


def side(edge: Column, x: Column, y: Column) -> Column:
    """Return 1 if a point is left of the directed line through ``edge``, -1 if right, 0 if exactly collinear."""
    return turn(edge, segment(edge.x1, edge.y1, x, y))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
