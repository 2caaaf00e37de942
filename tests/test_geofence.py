import math
import random
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from itertools import product

from pytest import approx

from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    rows,
    trip,
    trips_table,
)
from tests.test_spatial import box, randomize_ring_order, ring, shapes_table
from tollscope.operators.geofence import FEET_PER_MILE, route_gaps
from tollscope.plans.quarantine import GeofenceQuarantine
from tollscope.queries.data_quality import geofence_trip_validation
from tollscope.queries.shared_sql import WITH_TRIPS
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import ROUTE_KEY


def test_route_gaps_handle_vertices_edges_holes_and_multipolygons(spark):
    zone_cases = {
        2: ([[box(103, 104, 110, 110)]], 5),
        3: ([[ring((107, 50), (120, 40), (120, 60))]], 7),
        4: ([[box(42, 45, 55, 55)]], 2),
        5: ([[box(5, 5, 9, 9)]], 0),
        6: ([[box(100, 100, 105, 105)]], 0),
        7: ([[box(-9, 20, 109, 21)]], 0),
        8: ([[box(500, 0, 600, 9)], [box(0, -90, 9, -30)]], 11),
    }
    geometries = [
        [[box(0, 0, 100, 100), box(40, 40, 60, 60)]],
        *(shape for shape, _ in zone_cases.values()),
    ]
    geometries = [
        randomize_ring_order(shape, random.Random(1))
        for shape in (*geometries, [[box(-20, 0, -11, 5)]])
    ]
    expected_feet = {(1, 1): 0} | {
        route: gap
        for zone, (_, gap) in zone_cases.items()
        for route in ((1, zone), (zone, 1))
    }
    routes_df = create_small_dataframe(
        spark,
        [*expected_feet, (1, 2), (1, 99), (None, 1)],
        dict.fromkeys(ROUTE_KEY, "bigint"),
    )
    gaps_df = route_gaps(
        routes_df, shapes_table(spark, geometries, zones=[1, *zone_cases, 8])
    )
    assert rows(gaps_df) == [
        (*route, approx(gap / FEET_PER_MILE))
        for route, gap in sorted(expected_feet.items())
    ]


def test_quarantines_only_trips_shorter_than_zone_gap_beyond_tolerance(spark, tmp_path):
    zones_two_miles_apart = shapes_table(
        spark, [[[box(0, 0, 9, 9)]], [[box(10_569, 0, 11_000, 9)]]], zones=[1, 2]
    )
    trips = [trip(trip_distance=miles) for miles in (2.0, 1.99, 1.98, 1.98, 0, None)]
    trips += [
        trip(dropoff_location_id=zone, trip_distance=0, taxi_type="green")
        for zone in (1, 3, None)
    ]
    quarantine = GeofenceQuarantine(spark, str(tmp_path))
    (tmp_path / "attempt=000001").mkdir()
    assert set(
        rows(quarantine.validate(trips_table(spark, trips), zones_two_miles_apart))
    ) == {
        ("yellow", 1, 2, 2.0, 2, 3, 1),
        ("green", 1, 1, 0.0, 1, 0, 0),
        ("green", 1, 3, None, 0, 0, 1),
        ("green", 1, None, None, 0, 0, 1),
    }
    quarantined_rows = rows(
        quarantine.trips(), "taxi_type", "source_month", "trip_distance", "gap_miles"
    )
    assert quarantined_rows == [
        ("yellow", date(2025, 3, 1), miles, 2.0) for miles in (0, 1.98, 1.98)
    ]
    assert (
        tmp_path / "attempt=000002/taxi_type=yellow/source_month=2025-03-01"
    ).is_dir()


def test_geofence_query_matches_brute_force(spark):
    data_path = data_dir("sf0.001")
    shapes_by_zone = defaultdict(list)
    with connect_duckdb(data_path) as connection:
        for zone, geometry in connection.execute(
            "SELECT locationid, geometry FROM zone_shapes"
        ).fetchall():
            shapes_by_zone[zone].append(brute_force.Shape(geometry))
        sql = f"{WITH_TRIPS} SELECT taxi_type, {', '.join(ROUTE_KEY)}, trip_distance FROM trips"
        trips = connection.execute(sql).fetchall()

    @cache
    def get_gap_miles(origin, destination):
        pairs = product(shapes_by_zone[origin], shapes_by_zone[destination])
        return min(
            (brute_force.distance(*pair) / FEET_PER_MILE for pair in pairs),
            default=None,
        )

    def classify_trip(origin, destination, miles):
        if (
            get_gap_miles(origin, destination) is None
            or miles is None
            or math.isnan(miles)
        ):
            return "unverifiable"
        return (
            "failed" if miles < get_gap_miles(origin, destination) - 0.01 else "passed"
        )

    counts_by_route = defaultdict(Counter)
    for taxi_type, origin, destination, miles in trips:
        counts_by_route[
            taxi_type, origin, destination, get_gap_miles(origin, destination)
        ][classify_trip(origin, destination, miles)] += 1
    expected = [
        (*route, counts["passed"], counts["failed"], counts["unverifiable"])
        for route, counts in counts_by_route.items()
    ]
    assert_same_rows(rows(geofence_trip_validation(spark, data_path)), expected)
