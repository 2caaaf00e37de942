"""Boundary and edge-case tests for the trip operators, using hand-written trips."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from math import nan

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_same_rows,
    rows,
    table,
    trip,
    trips_table,
    zone_set,
)
from tollscope.functions.clock import hour_start
from tollscope.functions.numeric import pearson, sum_money
from tollscope.functions.trips import trip_seconds
from tollscope.models.suspicious_trips import score_trips
from tollscope.models.zone_clusters import cluster_zones
from tollscope.operators import compliance, dropoffs, reconcile, speed, zones
from tollscope.operators.ghosts import flag_ghosts, ghost_statistics, split_ghosts
from tollscope.operators.imputation import impute_december, monthly_revenue_estimate
from tollscope.operators.occupancy import hourly_concurrent_trips
from tollscope.operators.tips import compute_monthly_tips
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.unify import normalize_trips
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    ROUTE_KEY,
    RULE_FLAGS_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from tollscope.settings import DEFAULT_SETTINGS

# Inputs (seconds, miles, fare), then expected flags (too fast, teleporter, stationary, valid for speed metrics).
RULE_CASES = {
    "ordinary": (600, 2, 12, False, False, False, True),
    "exactly 65 mph": (3600, 65, 90, False, False, False, False),
    "just over 65 mph": (3600, 65.1, 90, True, False, False, False),
    "just under a minute": (59.999, 0.2, 20.01, False, True, False, True),
    "exactly a minute": (60, 0.2, 50, False, False, False, True),
    "fare of exactly 20": (30, 0.1, 20, False, False, False, False),
    "no duration": (0, 5, 10, False, False, False, False),
    "negative duration": (-120, 5, 25, False, True, False, False),
    "stationary": (600, 0, 3, False, False, True, False),
    "stationary and free": (600, 0, 0, False, False, False, False),
    "two rules at once": (30, 5, 25, True, True, False, False),
    "exactly 36 seconds": (36, 0.1, 5, False, False, False, False),
    "exactly 3 hours": (10800, 30, 80, False, False, False, False),
    "no drop-off time": (None, 2, 25, False, False, False, False),
    "null miles and fare": (30, None, None, False, False, False, False),
    "NaN miles and fare": (40, nan, nan, False, False, False, False),
}


@pytest.fixture(scope="module")
def rule_trips(spark):
    trips = [
        trip(seconds=seconds, trip_distance=miles, fare_amount=fare, vendor_id=case_id)
        for case_id, (seconds, miles, fare, *_) in enumerate(RULE_CASES.values())
    ]
    return normalize_trips(trips_table(spark, trips), "yellow")


def test_ghost_rule_and_speed_filter_boundaries(rule_trips):
    flags = rows(flag_ghosts(rule_trips), "vendor_id", *RULE_FLAGS_SCHEMA)
    valid_speed_ids = rows(speed.filter_valid_speed_trips(rule_trips), "vendor_id")
    actual = {
        name: (*row[1:], row[:1] in valid_speed_ids)
        for name, row in zip(RULE_CASES, flags, strict=True)
    }
    assert actual == {name: case[3:] for name, case in RULE_CASES.items()}


def test_split_ghosts_preserves_row_count_and_respects_settings(rule_trips):
    clean, ghosts = split_ghosts(
        rule_trips, replace(DEFAULT_SETTINGS, ghost_speed_mph=60)
    )
    assert (clean.count(), ghosts.count()) == (len(RULE_CASES) - 6, 6)


def test_fleet_without_trips_gets_zero_filled_rows(spark):
    trips = trips_table(spark, [trip(congestion_surcharge=0)])
    assert rows(ghost_statistics(flag_ghosts(trips)))[0] == (
        "green",
        0,
        0,
        0,
        0.0,
        0,
        0,
        0,
    )
    entering = compliance.entering_compliance(
        trips, zone_set(spark, 2), table(spark, [], ZONE_SCHEMA)
    )
    assert rows(entering) == [
        ("green", 0, 0, 0.0, ()),
        ("yellow", 1, 0, 0.0, ((1, "Unknown", 1),)),
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    trips = trips_table(spark, [trip(datetime(2025, 3, 9, 2, 30), seconds=2400.25)])
    result = trips.select(hour_start("pickup_datetime"), trip_seconds())
    assert rows(result) == [(datetime(2025, 3, 9, 2), 2400.25)]


@pytest.mark.parametrize("max_inline_ids", [10, 1], ids=["listed", "joined"])
def test_direction_treats_null_zone_as_outside(spark, max_inline_ids):
    expected = {
        (4, 12): "internal",
        (1, 4): "entering",
        (None, 4): "entering",
        (4, 1): "exiting",
        (4, None): "exiting",
        (1, 2): "external",
        (None, None): "external",
    }
    trips = trips_table(
        spark, [trip(**dict(zip(ROUTE_KEY, route))) for route in expected]
    )
    result = with_toll_zone_columns(
        trips, zone_set(spark, 4, 4, 12, None, max_inline_ids=max_inline_ids)
    )
    assert_same_rows(
        rows(result, *ROUTE_KEY, "direction"),
        [(*route, label) for route, label in expected.items()],
    )


def test_refunded_surcharge_counts_as_missing_but_is_excluded_from_zone_ranking(spark):
    fees = {
        1: [2.5, 0, None, -2.5],
        2: [-2.5, -2.5],
        5: [0],
        4: [0],
        3: [None],
        None: [0, 0, 0],
    }
    trips = [
        trip(pickup_location_id=zone, congestion_surcharge=fee)
        for zone in fees
        for fee in fees[zone]
    ]
    leakage = compliance.leakage_record(trips_table(spark, trips))
    assert_same_rows(
        rows(leakage), [(12, 1, 11, 100 / 12, 1100 / 12, ((1, 2), (3, 1), (4, 1)))]
    )


def test_leakage_handles_empty_input(spark):
    assert rows(compliance.leakage_record(trips_table(spark, []))) == [
        (0, 0, 0, 0.0, 100.0, ())
    ]


def test_vendor_trend_windows_use_calendar_days(spark):
    fees = {0: 2.5, 6: 0, 7: 2.5, 34: 0, 35: 0}
    trips = [
        trip(NOON - timedelta(days=days_ago), congestion_surcharge=fee)
        for days_ago, fee in fees.items()
    ]
    trend = compliance.vendor_trend(trips_table(spark, trips), zone_set(spark, 1))
    assert rows(
        trend.filter(F.col("date") == NOON.date()), "rate_7d", "rate_prior_28d"
    ) == [(50.0, 50.0)]


def test_lost_revenue_uses_lower_surcharge_when_mode_is_tied(spark):
    trips = [trip(congestion_surcharge=fee) for fee in (2.75, 2.5, 0, None)]
    trips.append(trip(congestion_surcharge=0, taxi_type="green"))
    routes = compliance.lost_revenue_by_route(
        trips_table(spark, trips), zone_set(spark, 1)
    )
    assert rows(routes, "taxi_type", "lost_revenue") == [
        ("green", 0.0),
        ("yellow", 5.0),
    ]


def test_monthly_tips_clip_outliers_and_skip_nulls(spark):
    trips = [trip(fare_amount=10, tip_amount=tip) for tip in (2, 30, -1, None)] + [
        trip(fare_amount=0)
    ]
    assert rows(
        compute_monthly_tips(trips_table(spark, trips)), "avg_tip_pct", "avg_fare"
    ) == [(40.0, 10.0)]


def test_average_dropoffs_round_half_to_even(spark):
    trips = [
        trip(dropoff_location_id=zone)
        for zone, n in {1: 2, 2: 3, 3: 3, 4: 4}.items()
        for _ in range(n)
    ]
    counts = dropoffs.dropoff_counts(trips_table(spark, trips), zone_set(spark, 1, 2))
    assert rows(dropoffs.totals_by_zone_type(counts)) == [
        ("Congestion Zone", 5, 2, 2),
        ("Other", 7, 4, 2),
    ]


def test_daypart_speed_weights_each_hour_of_week_equally(spark):
    slow_trips = [trip(NOON.replace(hour=8), 3600, trip_distance=10)] * 3
    valid_df = speed.filter_valid_speed_trips(
        trips_table(spark, [*slow_trips, trip(NOON, 3600, trip_distance=20)])
    )
    speed_by_daypart = dict(
        rows(speed.compute_speed_by_daypart(valid_df), "daypart", "speed_mph")
    )
    assert speed_by_daypart == {"overall": 15.0, "peak": 10.0, "off_peak": None}


def test_concurrent_trips_treat_dropoff_time_as_exclusive(spark):
    one_am, two_am, three_am = (datetime(2025, 3, 9, hour) for hour in (1, 2, 3))
    trips = [
        trip(one_am, 1800),
        trip(one_am.replace(minute=30), 1800),
        trip(one_am.replace(minute=45), 5400),
    ]
    trips += [trip(three_am.replace(minute=14, second=59, microsecond=999000), 360)] * 2
    concurrency = hourly_concurrent_trips(
        speed.filter_valid_speed_trips(trips_table(spark, trips))
    )
    assert_same_rows(
        rows(concurrency),
        [(one_am, 3, 1.25, 2), (two_am, 1, 1.0, 1), (three_am, 3, 0.45, 3)],
    )


def test_refunds_match_charges_one_to_one(spark):
    charge = trip(vendor_id=None, congestion_surcharge=None)
    refund = charge | {"fare_amount": -12.0, "congestion_surcharge": 0.0}
    unmatched_charge = charge | {"congestion_surcharge": 2.5}
    matches = reconcile.match_refunds(
        trips_table(spark, [charge] * 2 + [refund] * 3 + [unmatched_charge])
    )
    assert rows(matches) == [("yellow", None, 3, 2, 1, 24.0, 0.0)]


def test_each_delivery_is_compared_with_previous_version(spark):
    june = datetime(2025, 6, 1)
    july = datetime(2025, 7, 1)
    default_trip = trip()
    null_time_trip = trip(None, congestion_surcharge=None)
    versions = {
        june: [default_trip, null_time_trip, null_time_trip],
        july: [null_time_trip],
    }
    deliveries = [
        record | {"issued_at": issued_at}
        for issued_at, records in versions.items()
        for record in records
    ]
    changes = reconcile.compare_deliveries(
        table(spark, deliveries, DELIVERY_KEY_SCHEMA | TRIP_SCHEMA),
        trips_table(spark, [default_trip] * 3 + [null_time_trip]),
    )
    assert [row[2:] for row in rows(changes)] == [
        (june, 2, 1, 2, -5.0),
        (july, 1, 0, 2, -2.5),
    ]


@pytest.fixture(scope="module")
def decembers(spark):
    def make_trips(year, day, count, **overrides):
        return [
            trip(datetime(year, 12, day), source_month=date(year, 12, 1), **overrides)
        ] * count

    out_of_month_trip = trip(datetime(2025, 12, 1), source_month=date(2025, 11, 1))
    yellow_trips = (
        make_trips(2023, 1, 10)
        + make_trips(2024, 1, 20)
        + make_trips(2024, 2, 5)
        + [out_of_month_trip]
    )
    return trips_table(spark, yellow_trips + make_trips(2025, 2, 3, taxi_type="green"))


def test_december_is_imputed_unless_published(decembers):
    daily_rows = rows(
        impute_december(decembers), "taxi_type", "date", "trips", "is_imputed"
    )
    assert len(daily_rows) == 62
    assert {
        (fleet, day.day): tuple(rest)
        for fleet, day, *rest in daily_rows
        if day.day <= 2
    } == {
        ("yellow", 1): (17.0, True),
        ("yellow", 2): (None, True),
        ("green", 1): (0.0, False),
        ("green", 2): (3.0, False),
    }


def test_only_december_revenue_is_imputed(decembers):
    estimates = {row[:2]: row[2:] for row in rows(monthly_revenue_estimate(decembers))}
    assert estimates["yellow", 10] == ("missing", None, 0.0)
    assert estimates["yellow", 12] == ("imputed", 51.25, 53.75)
    assert estimates["green", 12] == ("actual", 7.5, 7.5)


def test_zone_filters_and_display_names(spark):
    zone_rows = [
        (1, "North", "Docks", "Core"),
        (2, "north", None, None),
        (3, None, "Bay", None),
    ]
    lookup = create_small_dataframe(spark, zone_rows, ZONE_SCHEMA)
    area = zone_set(spark, 1, 99)
    assert rows(zones.filter_zones_inside(lookup, area), "location_id") == [(1,)]
    assert rows(zones.filter_zones_outside(lookup, area), "location_id") == [(2,), (3,)]
    assert rows(zones.filter_zones_by_borough(lookup, "north"), "location_id") == [(2,)]
    assert zones.collect_display_names(lookup) == {
        1: "North - Docks",
        2: "north - Unknown",
        3: "Unknown - Bay",
    }


def test_sum_money_preserves_cent_precision_with_large_amounts(spark):
    amounts = create_small_dataframe(
        spark, zip([4e13, *[0.01] * 1000, *[0.004] * 5, None]), {"dollars": "double"}
    )
    assert rows(amounts.coalesce(1).agg(sum_money("dollars"))) == [
        (40_000_000_000_010.02,)
    ]


def test_pearson_is_null_when_series_is_constant_over_complete_pairs(spark):
    pairs = [(0.1, float(y)) for y in range(50)] + [(7.0, None)]
    df = create_small_dataframe(
        spark, pairs, {"x": "double", "y": "double"}
    ).repartition(7)
    assert rows(df.agg(pearson("x", "y"))) == [(None,)]


@pytest.mark.parametrize(
    "hours, expected", [((8, 8, 8), [0, 0, 0]), ((9, 8, 9), [0, 1, 0])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours, expected):
    trips = [
        trip(NOON.replace(hour=hour), pickup_location_id=zone)
        for zone, hour in enumerate(hours)
    ]
    assert [row[2:] for row in rows(cluster_zones(trips_table(spark, trips)))] == [
        (k, 0.0) for k in expected
    ]


def test_fare_outliers_are_scored_per_route(spark):
    short_trips = [trip(fare_amount=10 + n % 3) for n in range(8)]
    long_trips = [
        trip(seconds=2400, trip_distance=15, fare_amount=70 + n, dropoff_location_id=9)
        for n in range(8)
    ]
    edge_cases = [
        trip(fare_amount=72, vendor_id=7),
        trip(fare_amount=-11),
        trip(dropoff_location_id=None),
    ]
    null_trip = trip(None, trip_distance=None, fare_amount=None)
    scored = score_trips(
        flag_ghosts(
            trips_table(spark, [*short_trips, *long_trips, *edge_cases, null_trip])
        )
    ).collect()
    assert [(row.vendor_id, row.reason) for row in scored if row.is_suspicious] == [
        (7, "high fare")
    ]
    assert (len(scored), sum(row.score is None for row in scored)) == (20, 1)
