"""Test estimators and models on small synthetic datasets with known results, including invalid rows."""

from datetime import date, datetime, timedelta

import pytest

from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    rows,
    trip,
    trips_table,
    weather_table,
    zone_set,
)
from tollscope.models.bootstrap import speed_change_interval
from tollscope.models.demand_forecast import forecast_month
from tollscope.models.regressions import tip_effects, weather_effects
from tollscope.models.trip_time import predict_times_without_toll
from tollscope.models.unpaid_risk import score_unpaid_risk
from tollscope.operators.dropoffs import (
    buffer_exposure,
    change_by_class,
    dropoff_change,
    with_zone_class,
)
from tollscope.operators.speed import (
    filter_valid_speed_trips,
    compute_speed_change_vs_control,
    estimate_speed_percentiles,
)
from tollscope.operators.zone_network import (
    compute_flow_centrality,
    compute_shortest_travel_times,
)

LAST_YEAR = datetime(2024, 3, 4, 12)
NULL_TRIP = dict.fromkeys(trip()) | {
    "taxi_type": "yellow",
    "source_month": date(2025, 3, 1),
}


def trip_between(origin, destination, pickup_time=NOON, seconds=600, **overrides):
    return trip(
        pickup_time,
        seconds,
        pickup_location_id=origin,
        dropoff_location_id=destination,
        **overrides
    )


def trip_at_speed(mph, pickup_time, **overrides):
    return trip(pickup_time, 3600, trip_distance=mph, **overrides)


def moving_trips_table(spark, trips):
    return filter_valid_speed_trips(
        trips_table(spark, [*trips, NULL_TRIP, trip(seconds=0), trip(seconds=-60)])
    )


def test_unpaid_risk_trains_on_earlier_files_without_label_leakage(spark):
    def get_risk_by_vendor(scoring_fee):
        training_trips = [
            trip(
                vendor_id=vendor_id,
                congestion_surcharge=fee,
                source_month=date(2024, 12, 1),
            )
            for vendor_id, fee in [(1, 2.5), (1, -2.5), (2, None), (None, 0)] * 100
        ]
        scoring_trips = [
            trip(vendor_id=vendor_id, congestion_surcharge=scoring_fee)
            for vendor_id in (1, 2, 99)
        ]
        scored_df = score_unpaid_risk(
            trips_table(spark, [*training_trips, *scoring_trips, NULL_TRIP]),
            zone_set(spark, 2),
        )
        return dict(rows(scored_df, "vendor_id", "risk"))

    risk_when_paid = get_risk_by_vendor(2.5)
    assert (
        risk_when_paid[1] < 0.1
        and risk_when_paid[99] == pytest.approx(0.5)
        and risk_when_paid[2] > 0.9
    )
    assert get_risk_by_vendor(0) == pytest.approx(risk_when_paid)


def test_trip_time_predictions_use_training_period_pace(spark):
    training_trips = [trip(datetime(2024, 9, 30, 23, 59, 59), 600)] * 3
    scoring_trips = [
        trip(datetime(2024, 10, 1), 9000),
        trip_between(None, 77, datetime(2025, 1, 5), 300, trip_distance=4),
    ]
    predictions_df = predict_times_without_toll(
        moving_trips_table(spark, training_trips + scoring_trips)
    )
    assert_same_rows(
        rows(predictions_df, "period", "predicted_seconds"),
        [("holdout", 600.0), ("toll", 1200.0)],
    )


def test_bootstrap_resamples_days_not_trips(spark):
    before_trips = [trip_at_speed(10, LAST_YEAR)] * 5
    after_trips = [trip_at_speed(12, NOON)] * 50 + [
        trip_at_speed(16, NOON + timedelta(days=1))
    ]
    no_baseline_trip = trip_at_speed(30, NOON, taxi_type="green")
    interval_df = speed_change_interval(
        moving_trips_table(spark, [*before_trips, *after_trips, no_baseline_trip])
    )
    assert rows(interval_df) == [("yellow", 1, 2, 4.0, 2.0, 6.0)]


def test_citywide_speed_increase_is_not_attributed_to_toll(spark):
    speeds = {LAST_YEAR: (10, 20), NOON: (15, 23)}
    trips = [
        trip_at_speed(speeds[day][zone], day, pickup_location_id=zone)
        for day in speeds
        for zone in (0, 1)
    ]
    effect_df = compute_speed_change_vs_control(
        moving_trips_table(spark, trips), zone_set(spark, 0)
    )
    assert rows(effect_df) == [("yellow", 1, 1, 5.0, 3.0, 2.0, None)]


def test_speed_percentiles_handle_small_groups_and_duplicate_values(spark):
    trips = [trip_at_speed(mph, NOON) for mph in (*range(1, 11), *[30] * 10, 65)]
    trips.append(trip_at_speed(7, NOON.replace(day=9)))
    assert rows(estimate_speed_percentiles(moving_trips_table(spark, trips))) == [
        (12, 0, 20, 2, 10, 30),
        (12, 6, 1, 7, 7, 7),
    ]


def test_forecast_learns_weekday_and_rain_effects_and_imputes_missing_weather(spark):
    days = [date(2025, 3, 1) + timedelta(days=n) for n in range(31)]
    rain_by_day = {day: 5.0 * (day.day % 3 == 0) for day in days} | {
        date(2025, 4, 1): 5.0,
        date(2025, 4, 6): 0.0,
    }
    demand_by_day = {
        day: 4 * (day.weekday() < 6) + 3 * (rain_by_day[day] > 0) for day in days
    }
    trips = [
        trip(datetime(2025, 3, day.day))
        for day in days
        for _ in range(demand_by_day[day])
    ]
    trips += [NULL_TRIP, trip(datetime(2001, 1, 1)), trip(datetime(2025, 4, 1))]
    forecast_df = forecast_month(
        trips_table(spark, trips), weather_table(spark, rain_by_day), date(2025, 4, 1)
    )
    forecast_by_day = {
        day.day: count for day, count in rows(forecast_df, "date", "forecast_trips")
    }
    assert (
        len(forecast_by_day),
        forecast_by_day[1],
        forecast_by_day[6],
    ) == pytest.approx((30, 7, 0), abs=1e-9)
    assert 4 < forecast_by_day[2] < 7


def test_regressions_are_empty_without_pre_toll_trips(spark):
    days = [NOON + timedelta(days=n) for n in range(20)]
    trips = [
        trip(day, fare_amount=5 + day.day, congestion_surcharge=day.day % 3)
        for day in days
    ] + [NULL_TRIP]
    weather_df = weather_table(spark, {day.date(): day.day % 4 for day in days}).fillna(
        9.0
    )
    assert tip_effects(trips_table(spark, trips)).isEmpty()
    assert weather_effects(trips_table(spark, trips), weather_df).isEmpty()


def test_zone_network_metrics_are_computed_per_period(spark):
    after_trips = [trip_between(3, 2, seconds=s) for s in (200, 300)] + [
        trip_between(2, 1),
        trip_between(3, 1, seconds=2000),
        trip_between(1, 4),
    ]
    invalid_trips = [NULL_TRIP, trip_between(5, None), trip_between(6, 1, None)]
    trips_df = trips_table(
        spark, [*after_trips, *invalid_trips, trip_between(3, 2, LAST_YEAR)]
    )
    travel_times = {
        row[:2]: row[2]
        for row in rows(compute_shortest_travel_times(trips_df, zone_set(spark, 1)))
    }
    reachable_times = {("after", 1): 0, ("after", 2): 600, ("after", 3): 850}
    assert travel_times == reachable_times | dict.fromkeys(
        [("after", 4), ("before", 2), ("before", 3)]
    )
    before_scores = {
        zone: score
        for period, zone, score in rows(compute_flow_centrality(trips_df))
        if period == "before"
    }
    assert before_scores == pytest.approx(
        brute_force.stationary_distribution({(3, 2): 1}), abs=1e-10
    )


def test_trip_between_two_border_zones_counts_for_both(spark):
    trips = [
        trip_between(2, 2),
        trip_between(2, 3),
        trip_between(1, 2),
        trip_between(2, 1),
        trip_between(None, 3),
        trip_between(2, None),
    ]
    trips_df = trips_table(spark, [*trips, NULL_TRIP, trip_between(9, 2, LAST_YEAR)])
    toll_zone = zone_set(spark, 1)
    border_zones = zone_set(spark, 2, 3, 4)
    assert rows(buffer_exposure(trips_df, toll_zone, border_zones.table)) == [
        (2, 2, 1, 3),
        (3, 2, 2, 2),
        (4, 0, 0, 0),
    ]
    class_changes_df = change_by_class(
        with_zone_class(dropoff_change(trips_df), toll_zone, border_zones)
    )
    expected = {
        ("all", 3, 1, 5, 400, 100),
        ("border", 2, 1, 4, 300, 100),
        ("inside", 1, 0, 1, None, None),
    }
    assert set(rows(class_changes_df)) == expected
