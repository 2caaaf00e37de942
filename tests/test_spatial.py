import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import rows, table, zone_set
from tollscope.functions.geometry import segment, side
from tollscope.operators.spatial import (
    find_shape_contacts,
    compute_shape_metrics,
    find_bordering_zones,
)
from tollscope.operators.zone_network import compute_hop_distances
from tollscope.schemas import SHAPE_SCHEMA

TOUCH, OVERLAP, APART = False, True, None
EPSILON = 2.0**-30


def ring(*points):
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def box(x1, y1, x2, y2):
    return ring((x1, y1), (x2, y1), (x2, y2), (x1, y2))


def translate_geometry(geometry, dx, dy=0):
    return [
        [[[x + dx, y + dy] for x, y in ring_coords] for ring_coords in polygon]
        for polygon in geometry
    ]


def randomize_ring_order(geometry, rng):
    """Return an equivalent geometry with a random start vertex and winding order for each ring."""

    def reorder_ring(ring_coords):
        start = rng.randrange(len(ring_coords) - 1)
        return ring(
            *(ring_coords[start:-1] + ring_coords[:start])[:: rng.choice((1, -1))]
        )

    return [
        [reorder_ring(ring_coords) for ring_coords in polygon] for polygon in geometry
    ]


def shapes_table(spark, geometries, zones=None):
    records = [
        {"objectid": i, "locationid": zones[i] if zones else i, "geometry": geometry}
        for i, geometry in enumerate(geometries)
    ]
    return table(spark, records, SHAPE_SCHEMA)


def compute_spatial_relations(spark, geometries):
    contacts_df = find_shape_contacts(
        shapes_table(spark, geometries), layer="locationid"
    )
    contacts = set(rows(contacts_df, "shape.objectid", "other.objectid", "overlap"))
    return {
        (left_id, right_id): (left_id, right_id, True) in contacts
        for left_id, right_id, _ in contacts
    }


SQUARE = [[box(0, 0, 10, 10)]]
SQUARE_WITH_HOLE = [[box(0, 0, 10, 10), box(3, 3, 7, 7)]]

CASES = {
    "shared edge": (SQUARE, [[box(10, 0, 20, 10)]], TOUCH),
    "shared corner": (SQUARE, [[box(10, 10, 20, 20)]], TOUCH),
    "vertex in mid-edge": (SQUARE, [[ring((10, 5), (15, 0), (15, 10))]], TOUCH),
    "stretch in mid-edge": (SQUARE, [[box(3, 10, 6, 12)]], TOUCH),
    "repeated points": (
        SQUARE,
        [[ring((10, 0), (10, 0), (20, 0), (10, 10), (10, 10))]],
        TOUCH,
    ),
    "fills the hole": (SQUARE_WITH_HOLE, [[box(3, 3, 7, 7)]], TOUCH),
    "second polygon touches": (
        SQUARE,
        [[box(30, 0, 31, 1)], [box(10, 0, 11, 1)]],
        TOUCH,
    ),
    "misses by a hair": (SQUARE, [[box(10 + EPSILON, 0, 20, 10)]], APART),
    "floats in the hole": (SQUARE_WITH_HOLE, [[box(4, 4, 6, 6)]], APART),
    "overlaps by a hair": (SQUARE, [[box(10 - EPSILON, 0, 20, 10)]], OVERLAP),
    "identical": (SQUARE, SQUARE, OVERLAP),
    "inside": (SQUARE, [[box(4, 4, 6, 6)]], OVERLAP),
    "around": (SQUARE, [[box(-5, -5, 15, 15)]], OVERLAP),
    "inscribed": (SQUARE, [[ring((5, 0), (10, 5), (5, 10), (0, 5))]], OVERLAP),
    "enters through corners": (SQUARE, [[ring((0, 0), (10, 10), (20, -10))]], OVERLAP),
    "covers the hole and more": (SQUARE_WITH_HOLE, [[box(2, 2, 8, 8)]], OVERLAP),
    "crosses with no vertex inside": (SQUARE, [[box(4, -5, 6, 15)]], OVERLAP),
}


def test_classifies_spatial_relations_regardless_of_vertex_order(spark):
    rng = random.Random(1)
    cases = list(CASES.items()) * 6
    geometries = [
        randomize_ring_order(translate_geometry(geometry, 100 * i), rng)
        for i, (_, (*pair, _)) in enumerate(cases)
        for geometry in rng.sample(pair, 2)
    ]
    actual = compute_spatial_relations(spark, geometries)
    for i, (name, (_, _, expected)) in enumerate(cases):
        assert actual.pop((2 * i, 2 * i + 1), APART) is expected, name
    assert not actual


def test_relations_match_brute_force_for_random_shapes_on_coarse_grid(spark):
    rng = random.Random(2)
    directions = [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]

    def make_star_polygon():
        rays = [
            (direction, rng.randint(1, 2))
            for i, direction in enumerate(directions)
            if i % 2 == 0 or rng.random() < 0.6
        ]
        star_ring = ring(*((dx * length, dy * length) for (dx, dy), length in rays))
        polygon = [box(-3, -3, 3, 3), star_ring] if rng.random() < 0.15 else [star_ring]
        return randomize_ring_order(
            translate_geometry([polygon], rng.randint(-18, 18), rng.randint(-18, 18)),
            rng,
        )

    geometries = [make_star_polygon() for _ in range(160)]
    shapes = list(enumerate(map(brute_force.Shape, geometries)))
    expected = {
        (left_id, right_id): brute_force.overlap(left, right)
        for (left_id, left), (right_id, right) in combinations(shapes, 2)
        if brute_force.shapes_intersect(left, right)
    }
    assert (
        min(list(expected.values()).count(relation) for relation in (TOUCH, OVERLAP))
        > 100
    )
    assert compute_spatial_relations(spark, geometries) == expected


def test_orientation_is_exact_for_nearly_collinear_points(spark):
    step = math.ulp(0.5)
    points = [
        {"x": 0.5 + i * step, "y": 0.5 + j * step} for i in range(8) for j in range(8)
    ]
    diagonal = segment(*map(F.lit, (12.0, 12.0, 24.0, 24.0)))
    points_df = table(spark, points, {"x": "double", "y": "double"})
    for x, y, orientation in rows(
        points_df.withColumn("side", side(diagonal, F.col("x"), F.col("y")))
    ):
        assert orientation == (y > x) - (y < x)


def test_bordering_zones_exclude_shapes_overlapping_any_member(spark):
    geometries = {
        "first member": (1, SQUARE),
        "second member": (2, translate_geometry(SQUARE, 20)),
        "touches one, overlaps the other": (3, [[box(10, 0, 21, 2)]]),
        "touches both": (4, [[box(10, 4, 20, 6)]]),
        "this row overlaps": (5, [[box(1, 1, 2, 2)]]),
        "but the zone's other row touches": (5, [[box(0, 10, 1, 11)]]),
    }
    zone_ids, shapes = zip(*geometries.values())
    assert rows(
        find_bordering_zones(
            shapes_table(spark, shapes, zone_ids), zone_set(spark, 1, 2)
        )
    ) == [(4,), (5,)]


def test_hop_distance_increases_along_chain_and_is_null_for_unreachable_zones(spark):
    chain = [translate_geometry(SQUARE, 10 * i) for i in range(12)]
    distances_df = compute_hop_distances(
        shapes_table(spark, [*chain, translate_geometry(SQUARE, 0, 50)]),
        zone_set(spark, 0, 99),
    )
    assert dict(rows(distances_df)) == {i: i for i in range(12)} | {12: None}


def test_shape_metrics_subtract_holes_at_large_coordinates(spark):
    offset = 1e9 + 0.5
    geometry = randomize_ring_order(
        translate_geometry(
            [*SQUARE_WITH_HOLE, [ring((20, 0), (24, 0), (20, 3))]], offset, offset
        ),
        random.Random(3),
    )
    [metrics] = rows(compute_shape_metrics(shapes_table(spark, [geometry])))
    assert metrics == (
        0,
        0,
        2,
        1,
        14,
        pytest.approx(100 - 16 + 6),
        offset,
        offset,
        offset + 24,
        offset + 10,
    )
