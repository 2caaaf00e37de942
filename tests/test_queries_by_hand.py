"""Test query edge cases on small handwritten datasets with manually calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from tests.support import (
    NOON,
    rows,
    trip,
    weather_table,
    omit_columns,
    write_parquet,
    write_raw_trips,
)
from tollscope.operators.file_quality import surcharge_coverage
from tollscope.operators.tips import SURCHARGE_DEFAULTS
from tollscope.operators.weather import filter_rainy_days
from tollscope.queries import (
    border,
    cleaning,
    compliance,
    data_quality,
    fleets,
    rain,
    speed,
    tips,
    zones,
)
from tollscope.schemas import (
    SHAPE_SCHEMA,
    SURCHARGE_COLUMN,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
)
from tollscope.settings import FLEETS
from tollscope.sources.trip_files import TripFiles

MARCH = date(2025, 3, 1)
# Zone 2 is the toll zone; the default trip enters it from zone 1.
ZONE_LOOKUP_ROWS = [
    (1, "Calderune", "Docks"),
    (2, "Tarnisle and Westbank", "é" * 31),
    (3, "calderune", None),
]
PRECIPITATION_MM = {
    date(2025, 3, 3): 10.0,
    date(2025, 3, 4): 10.1,
    date(2025, 4, 1): None,
}


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given trips, three zones and three days of weather."""
    zone_schema = {"locationid": "bigint", "borough": "string", "zone": "string"}
    write_parquet(
        tmp_path / "zone_lookup.parquet",
        [dict(zip(zone_schema, zone)) for zone in ZONE_LOOKUP_ROWS],
        zone_schema,
    )
    write_parquet(
        tmp_path / "toll_zones.parquet",
        [{"locationid": 2}, {"locationid": 999}],
        zone_schema,
    )
    weather_rows = [
        {"date": day, "precipitation_mm": mm} for day, mm in PRECIPITATION_MM.items()
    ]
    write_parquet(tmp_path / "weather_daily.parquet", weather_rows, WEATHER_SCHEMA)

    def run_query(query, trips, *columns):
        for fleet in FLEETS:
            fleet_trips = [record for record in trips if record["taxi_type"] == fleet]
            write_raw_trips(
                tmp_path / f"{fleet}_tripdata.parquet",
                fleet_trips,
                TRIP_SCHEMA | {"source_month": "date"},
            )
        return rows(query(spark, str(tmp_path)), *columns)

    return run_query


def ghost(**overrides):
    return trip(trip_distance=0, **overrides)


def unpaid(**overrides):
    return trip(congestion_surcharge=0, **overrides)


def test_vendor_ghost_rate_is_compared_with_other_vendors(ask):
    trips = (
        [ghost()] * 6
        + [trip()] * 2
        + [ghost(vendor_id=2)] * 2
        + [trip(vendor_id=2)] * 6
    )
    assert ask(cleaning.vendor_ghost_rates, [*trips, ghost(vendor_id=None)]) == [
        ("yellow", 1, 8, 6, 75.0, 25.0, approx(2.0)),
        ("yellow", 2, 8, 2, 25.0, 75.0, approx(-2.0)),
    ]


def test_overcharges_count_only_trips_between_known_non_toll_zones(ask):
    non_toll_trips = [
        trip(dropoff_location_id=3, congestion_surcharge=fee)
        for fee in (2.5, 2.75, -2.5, None)
    ]
    excluded_trips = [
        trip(),
        trip(dropoff_location_id=77),
        trip(dropoff_location_id=None),
    ]
    assert ask(compliance.surcharge_overcharges, non_toll_trips + excluded_trips) == [
        ("yellow", 1, 4, 2, 50.0, 2.75)
    ]


def test_arrival_delay_is_measured_in_calendar_months(ask):
    pickup_times = [
        datetime(2025, 4, 1),
        datetime(2025, 3, 1),
        datetime(2025, 2, 28, 23, 59),
        datetime(2024, 3, 9),
    ]
    assert ask(
        data_quality.late_trip_arrivals, [*map(trip, pickup_times), trip(None)]
    ) == [
        ("yellow", -1, 1, 2.5, 25.0),
        ("yellow", 0, 1, 2.5, 50.0),
        ("yellow", 1, 1, 2.5, 75.0),
        ("yellow", 12, 1, 2.5, 100.0),
    ]


def test_tip_verdict_excludes_out_of_month_and_ghost_trips(ask):
    def trip_in_month(month, tip, fee):
        pickup_time = datetime(2025, month, 9)
        return trip(
            pickup_time,
            source_month=date(2025, month, 1),
            tip_amount=tip,
            congestion_surcharge=fee,
        )

    excluded_trips = [
        trip(datetime(2025, 12, 1), tip_amount=12, congestion_surcharge=9),
        ghost(tip_amount=12),
    ]
    verdict = ask(
        tips.tip_verdict_without_strays,
        [
            trip_in_month(1, 6, 0),
            trip_in_month(3, 3, 1),
            trip_in_month(11, 0, 2),
            *excluded_trips,
        ],
    )
    assert verdict == [(2025, 3, approx(-1.0), "NEGATIVE", 50.0, 0.0)]


def test_top_ghost_vendors_breaks_ties_by_lowest_id(ask):
    trips = [
        ghost(vendor_id=vendor_id)
        for vendor_id in (9, 9, 5, 4, 3, 2, 1, None, None, None)
    ]
    ranking = ask(cleaning.top_ghost_vendors, trips, "rank", "vendor_id", "ghost_trips")
    assert ranking == [(1, 9, 2), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)]


def test_top_dropoff_zones_breaks_ties_by_lowest_id_and_truncates_names(ask):
    ranking = ask(
        border.top_dropoff_zones,
        [trip(dropoff_location_id=zone) for zone in (2, *range(1, 12))],
    )
    assert ranking[0] == (1, 2, "é" * 30, "Tarnisle and We", 2, "Congestion Zone")
    assert ranking[-1] == (10, 10, "Unknown", "Unknown", 1, "Other")


def test_zones_without_baseline_rank_last_by_change(ask):
    current_trips = [trip(dropoff_location_id=zone) for zone in (3, 3, *range(1, 22))]
    baseline_trips = [
        trip(datetime(2024, 11, 30, 23, 59), dropoff_location_id=zone)
        for zone in (2, 2, 3, 3)
    ]
    december_trips = [trip(datetime(2024, 12, 1), dropoff_location_id=1)]
    columns = "change_rank", "zone_id", "volume_rank", "pct_change"
    ranking = sorted(
        ask(
            border.top_zones_by_change,
            current_trips + baseline_trips + december_trips,
            *columns,
        )
    )
    assert ranking[:3] == [(1, 3, 1, 50.0), (2, 2, 3, -50.0), (3, 1, 2, None)]
    assert ranking[-1] == (20, 20, 20, None)


def test_leakage_excludes_refunds_and_untolled_trips(ask):
    unpaid_trips = [
        trip(pickup_location_id=3, congestion_surcharge=fee)
        for fee in (None, float("nan"))
    ]
    unpaid_trips += [unpaid(), unpaid(pickup_location_id=8)]
    excluded_trips = [
        trip(congestion_surcharge=-2.5),
        unpaid(dropoff_location_id=3),
        unpaid(pickup_location_id=None),
    ]
    ranking = ask(compliance.leakage_by_pickup, unpaid_trips + excluded_trips)
    assert ranking == [(1, "Docks", 1, 2), (3, "Unknown", 2, 1), (8, "Unknown", 1, 3)]


def test_frequent_unpaid_route_threshold_is_inclusive(ask):
    trips = (
        [unpaid()] * 1496
        + [unpaid(pickup_location_id=3)] * 3
        + [unpaid(pickup_location_id=4)]
    )
    assert ask(compliance.frequent_unpaid_routes, trips) == [
        (1, 2, 1496, 1500),
        (3, 2, 3, 1500),
    ]


def test_trip_failing_multiple_checks_counts_as_invalid_once(ask):
    valid_trips = [
        trip(datetime(2025, 3, 1), 0, fare_amount=0),
        trip(datetime(2025, 3, 31, 23, 59, 59)),
    ]
    invalid_trips = [
        trip(seconds=None, trip_distance=float("nan")),
        trip(datetime(2025, 2, 28, 23, 59, 59), pickup_location_id=None),
        trip(datetime(2025, 4, 1), -1, dropoff_location_id=77, fare_amount=-0.01),
    ]
    counts = ask(data_quality.trip_file_validation, valid_trips + invalid_trips)
    assert counts == [("yellow", MARCH, 5, 1, 1, 1, 1, 2, 1, 1, 3)]


def test_duplicates_are_detected_across_files_but_not_across_fleets(ask):
    duplicate_trips = [
        trip(tip_amount=None),
        trip(tip_amount=float("nan"), source_month=date(2025, 5, 1)),
    ]
    distinct_trips = [
        trip(tip_amount=None, taxi_type="green"),
        trip(tip_amount=None, fare_amount=-12.0),
    ]
    columns = "tip_amount", "copies", "first_source_month", "last_source_month"
    result = ask(
        data_quality.repeated_trip_records, duplicate_trips + distinct_trips, *columns
    )
    assert result == [(None, 2, MARCH, date(2025, 5, 1))]


def test_ghost_trips_bias_compliance_fare_and_tip_metrics(ask):
    trips = [
        trip(fare_amount=10),
        ghost(fare_amount=30, tip_amount=60, congestion_surcharge=0),
    ]
    assert ask(cleaning.ghost_bias_on_findings, trips) == [
        ("yellow", "clean", 1, 1, 100.0, 10.0, 20.0),
        ("yellow", "ghost", 1, 1, 0.0, 30.0, 100.0),
        ("yellow", "raw", 2, 2, 50.0, 20.0, 60.0),
    ]


def test_direction_flows_are_compared_with_same_month_of_prior_year(ask):
    prior_year_trips = [
        trip(datetime(2024, 3, 31)),
        trip(datetime(2024, 4, 1), pickup_location_id=2),
    ]
    current_trips = [
        trip(),
        unpaid(pickup_location_id=None),
        trip(pickup_location_id=2),
        unpaid(dropoff_location_id=3),
    ]
    flows = {
        row[2:]
        for row in ask(fleets.trip_direction_flows, prior_year_trips + current_trips)
        if row[1] == MARCH
    }
    assert flows == {
        ("entering", 2, 50.0, 50.0, 100.0),
        ("internal", 1, 25.0, 100.0, None),
        ("external", 1, 25.0, 0.0, None),
    }


def test_yoy_change_respects_q1_boundaries_and_is_null_for_zero_baseline(ask):
    q1_end = datetime(2025, 3, 31, 23, 59, 59, 999999)
    pickup_times = [
        datetime(2024, 1, 1),
        datetime(2024, 2, 29),
        datetime(2024, 4, 1),
        q1_end,
        None,
    ]
    changes = ask(
        fleets.fleet_yoy_change, [*map(trip, pickup_times), trip(taxi_type="green")]
    )
    assert changes == [("green", 0, 1, None), ("yellow", 2, 1, -50.0)]


def test_fleet_shares_are_ratios_of_sums_by_source_year(ask):
    trips = [
        trip(),
        trip(datetime(2019, 1, 1)),
        trip(),
        trip(taxi_type="green"),
        trip(datetime(2025, 4, 1)),
    ]
    assert ask(fleets.fleet_share_totals, trips) == [
        (2025, "Q1", 3, 1, 75.0, 25.0),
        (2025, "Q2", 1, 0, 100.0, 0.0),
        (2025, "year", 4, 1, 80.0, 20.0),
    ]


def test_tip_periods_are_split_at_toll_start(ask):
    before_trips = [
        trip(datetime(2025, 1, 4, 23, 59, 59), tip_amount=tip) for tip in (24, 6, None)
    ]
    after_trips = [trip(datetime(2025, 1, 5), tip_amount=tip) for tip in (3, -1)]
    assert ask(tips.tips_before_after_toll, before_trips + after_trips) == [
        ("yellow", True, 2, 2, 75.0, 12.5, 0.0, 50.0, -62.5)
    ]


def test_rain_surcharge_threshold_is_exclusive(ask):
    pickup_times = [
        NOON,
        NOON.replace(day=4),
        NOON.replace(day=4),
        NOON.replace(day=5),
        datetime(2025, 4, 1),
    ]
    assert ask(rain.rain_surcharge_revenue, list(map(trip, pickup_times))) == [
        ("yellow", MARCH, 3, 1, 2, 3.0),
        ("yellow", date(2025, 4, 1), 1, 0, 0, 0.0),
    ]


def test_borough_counts_are_case_sensitive(ask):
    counts = dict(ask(zones.zone_statistics, []))
    zero_counts = dict.fromkeys(["Brenmoor", "Quillhaven", "Ostravel", "Skyreach"], 0)
    assert counts == zero_counts | {
        "Total Zones": 3,
        "Congestion Zone": 2,
        "Calderune": 1,
        "Tarnisle and Westbank": 1,
    }


def test_rainy_day_threshold_is_inclusive(spark):
    weather_df = weather_table(
        spark, {date(2025, 3, 1): 1.0, date(2025, 3, 2): 0.999, date(2025, 3, 3): None}
    )
    assert rows(filter_rainy_days(weather_df), "date") == [(MARCH,)]


def test_paid_count_is_null_when_surcharge_column_is_missing(spark, tmp_path):
    write_raw_trips(
        tmp_path / "yellow_tripdata_2025-02.parquet",
        [trip()],
        omit_columns(TRIP_SCHEMA, SURCHARGE_COLUMN),
    )
    write_raw_trips(
        tmp_path / "yellow_tripdata_2025-03.parquet",
        [trip(), unpaid(pickup_location_id=3)],
    )
    coverage_df = surcharge_coverage(
        TripFiles.find(spark, str(tmp_path)).read(defaults=SURCHARGE_DEFAULTS)
    )
    assert rows(coverage_df) == [
        (date(2025, 2, 1), 1, 1, False, None, 0.0),
        (MARCH, 2, 2, True, 1, 1.25),
    ]


def test_revenue_nets_refunds_skips_missing_fees_and_keeps_out_of_range_years(ask):
    trips = [
        trip(congestion_surcharge=fee)
        for fee in (2.5, 2.5, 0.1, 0.2, -2.5, 0, math.nan, None)
    ]
    trips += [trip(datetime(2009, 1, 1), congestion_surcharge=0.75), trip(None)]
    trips += [
        trip(datetime(2024, 12, 31, 23, 59, 59), congestion_surcharge=fee)
        for fee in (None, math.nan)
    ]
    assert ask(
        fleets.surcharge_revenue,
        [*trips, trip(taxi_type="green", congestion_surcharge=-2.75)],
    ) == [
        ("green", 2025, 0, 0.0, -2.75),
        ("yellow", 2009, 1, 0.75, 0.75),
        ("yellow", 2024, 0, 0.0, 0.0),
        ("yellow", 2025, 4, 5.3, 2.8),
    ]


def trip_at_speed(mph, *datetime_args, **overrides):
    return trip(datetime(*datetime_args), seconds=3600, trip_distance=mph, **overrides)


def test_speed_change_is_null_unless_cell_has_trips_in_both_quarters(ask):
    monday_8am_trips = [
        trip_at_speed(8, 2024, 1, 1, 8),
        trip_at_speed(12, 2024, 2, 5, 8),
        trip_at_speed(15, 2025, 1, 6, 8),
    ]
    q1_end_trips = [
        trip_at_speed(20, 2024, 3, 31, 23, 59, 59),
        trip_at_speed(30, 2025, 3, 31, 23, 59, 59),
    ]
    non_q1_trips = [
        trip_at_speed(50, 2024, 4, 1),
        trip_at_speed(50, 2024, 12, 31, 23, 59),
        trip_at_speed(50, 2025, 4, 1),
    ]
    ineligible_trips = [
        trip_at_speed(65, 2025, 1, 6, 8),
        trip_at_speed(50, 2025, 1, 6, 8, dropoff_location_id=3),
    ]
    result = ask(
        speed.speed_before_after,
        monday_8am_trips + q1_end_trips + non_q1_trips + ineligible_trips,
    )
    assert {row[:2]: row[2:6] for row in result} == {
        (8, 0): (10.0, 15.0, 5.0, 50.0),
        (23, 6): (20.0, None, None, None),
        (23, 0): (None, 30.0, None, None),
    }


@pytest.mark.parametrize(("slow_year", "fast_year"), [(2024, 2025), (2025, 2024)])
def test_speed_scale_spans_cell_means_of_both_quarters(ask, slow_year, fast_year):
    slow_trips = [
        trip_at_speed(mph, slow_year, 2, 1, hour)
        for mph, hour in ((2, 1), (6, 1), (20, 2))
    ]
    fast_trips = [
        trip_at_speed(mph, fast_year, 2, 1, hour)
        for mph, hour in ((10, 3), (30, 4), (50, 4))
    ]
    assert (
        ask(speed.speed_before_after, slow_trips + fast_trips, "scale_min", "scale_max")
        == [(4.0, 40.0)] * 4
    )


def test_speed_matrix_has_nulls_for_empty_hours_and_omits_empty_weekdays(ask):
    trips = [
        trip_at_speed(10, 2025, 3, 3, 0),
        trip_at_speed(20, 2025, 3, 10, 0, 59),
        trip_at_speed(7, 2025, 3, 9, 23, 59),
    ]
    assert set(ask(speed.speed_matrix, [*trips, trip_at_speed(0, 2025, 3, 4, 5)])) == {
        (0, "Monday", 15.0, *[None] * 23),
        (6, "Sunday", *[None] * 23, 7.0),
    }


def test_map_layer_keeps_all_shapes_and_drops_zones_without_geometry(ask, tmp_path):
    triangle = [[[[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]]]
    shapes = [(10, 2, "West", "Isle", triangle), (11, 2, "East", None, triangle * 2)]
    shapes += [(12, 3, "Idle", "Isle", triangle), (13, 4, "New", "Isle", triangle)]
    write_parquet(
        tmp_path / "zone_shapes.parquet",
        [dict(zip(SHAPE_SCHEMA, shape)) for shape in shapes],
        SHAPE_SCHEMA,
    )
    trips = (
        [trip(datetime(2024, 11, 30, 23, 59))] * 2
        + [trip()] * 3
        + [trip(datetime(2024, 12, 1))]
    )
    trips += [trip(dropoff_location_id=4), trip(dropoff_location_id=77)]
    assert set(ask(border.border_effect_map_layer, trips)) == {
        (10, 2, "West", "Isle", 4, 2, 3, 50.0),
        (11, 2, "East", None, 8, 2, 3, 50.0),
        (12, 3, "Idle", "Isle", 4, 0, 0, None),
        (13, 4, "New", "Isle", 4, 0, 1, None),
    }


def test_null_precipitation_day_is_included_in_summary_but_not_correlation(ask):
    trip_counts_by_day = {(3, 3): 3, (3, 4): 1, (4, 1): 2, (3, 5): 9}
    trips = [
        trip(datetime(2025, *day))
        for day, count in trip_counts_by_day.items()
        for _ in range(count)
    ]
    result = ask(
        rain.rain_correlation_by_fleet,
        [*trips, trip(datetime(2025, 4, 1), taxi_type="green")],
    )
    assert {row[0]: row[1:6] for row in result} == {
        "yellow": (3, date(2025, 3, 3), date(2025, 4, 1), 2.0, approx(-1.0)),
        "green": (1, date(2025, 4, 1), date(2025, 4, 1), 1.0, None),
    }
