"""Validate queries with no SQL equivalent against brute-force implementations, error bounds or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    connect_duckdb,
    rows,
)
from tollscope.models.demand_forecast import forecast_month
from tollscope.queries import (
    border,
    compliance,
    data_quality,
    fleets,
    rain,
    reports,
    speed,
    tips,
    zones,
)
from tollscope.queries.shared_sql import DEMAND_CTE, TRIP_COLUMNS_SQL, WITH_TRIPS
from tollscope.sources.data_folder import DataFolder

PERIODS = {"before": "NOT since_toll", "after": "since_toll"}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def ask(folder):
    """Yield a function that runs SQL in DuckDB with the shared ``trips``, ``yellow`` and ``demand`` CTEs."""
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.execute(
            f"{WITH_TRIPS}, {DEMAND_CTE} {sql}"
        ).fetchall()


@pytest.fixture(scope="module")
def toll_ids(ask):
    return {zone for (zone,) in ask("SELECT locationid FROM toll_zones")}


@pytest.fixture(scope="module")
def shapes(ask):
    shape_rows = ask("SELECT locationid, geometry FROM zone_shapes")
    return [(zone, brute_force.Shape(geometry)) for zone, geometry in shape_rows]


@pytest.fixture(scope="module")
def border_ids(shapes, toll_ids):
    zone_ids = set()
    toll_shapes = [shape for zone, shape in shapes if zone in toll_ids]
    for zone, shape in shapes:
        if zone not in toll_ids:
            intersecting = [
                other
                for other in toll_shapes
                if brute_force.shapes_intersect(shape, other)
            ]
            if intersecting and not any(
                brute_force.overlap(shape, other) for other in intersecting
            ):
                zone_ids.add(zone)
    return sorted(zone_ids)


def test_bordering_zones(spark, folder, border_ids):
    assert border_ids
    assert rows(zones.bordering_zones(spark, folder)) == [
        (zone,) for zone in border_ids
    ]


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            border.border_dropoff_change, border.CHANGE_BY_ZONE_CLASS_SQL, id="change"
        ),
        pytest.param(
            border.border_change_summary, border.CLASS_SUMMARY_SQL, id="summary"
        ),
        pytest.param(
            border.border_buffer_exposure, border.BUFFER_EXPOSURE_SQL, id="exposure"
        ),
    ],
)
def test_border_zone_metrics_match_sql(spark, folder, border_ids, query, statement):
    assert_matches_sql(query(spark, folder), folder, statement, border_ids=border_ids)


def test_border_rings(spark, folder, shapes, toll_ids):
    edges = {}
    for (left_zone, left_shape), (right_zone, right_shape) in combinations(shapes, 2):
        if brute_force.shapes_intersect(left_shape, right_shape):
            edges[left_zone, right_zone] = edges[right_zone, left_zone] = 1
    ring_by_zone = brute_force.shortest_path_costs(toll_ids, edges)
    with connect_duckdb(folder) as connection:
        counts = connection.execute(
            f"SELECT DISTINCT locationid, dropoffs_2024, dropoffs_2025 FROM ({border.MAP_LAYER_SQL})"
        ).fetchall()
    expected = [(zone, ring_by_zone.get(zone), *dropoffs) for zone, *dropoffs in counts]
    assert_same_rows(rows(border.border_rings(spark, folder)), expected)


def test_zone_flow_rank(spark, folder, ask):
    expected = []
    for period, condition in PERIODS.items():
        routes = ask(
            f"""SELECT pickup_location_id, dropoff_location_id FROM trips
            WHERE {condition} AND pickup_location_id + dropoff_location_id IS NOT NULL"""
        )
        expected += [
            (period, *zone_score)
            for zone_score in brute_force.stationary_distribution(
                Counter(routes)
            ).items()
        ]
    assert_same_rows(rows(zones.zone_flow_rank(spark, folder)), expected)


def test_fastest_time_to_toll_zone(spark, folder, ask, toll_ids):
    expected = []
    for period, condition in PERIODS.items():
        medians = ask(
            f"""SELECT pickup_location_id, dropoff_location_id, median(seconds) FROM trips
            WHERE {condition} AND moving AND pickup_location_id <> dropoff_location_id GROUP BY ALL"""
        )
        edges = {(source, target): seconds for source, target, seconds in medians}
        costs = {
            zone: float(cost)
            for zone, cost in brute_force.shortest_path_costs(toll_ids, edges).items()
        }
        expected += [
            (period, zone, costs.get(zone))
            for zone in {zone for edge in edges for zone in edge}
        ]
    assert_same_rows(rows(zones.fastest_time_to_toll_zone(spark, folder)), expected)


def test_speed_percentile_rank_error_is_within_one_percent(spark, folder, ask):
    speed_groups = ask(
        """SELECT hour(pickup_datetime), isodow(pickup_date) - 1, list(speed_mph) FROM yellow
        WHERE tolled AND moving GROUP BY ALL ORDER BY ALL"""
    )
    estimates = rows(speed.approx_speed_percentiles(spark, folder))
    for (*group_key, speeds), (hour, weekday, trip_count, *quantiles) in zip(
        speed_groups, estimates, strict=True
    ):
        assert (hour, weekday, trip_count) == (*group_key, len(speeds))
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (
                sum(mph < estimate for mph in speeds)
                <= (probability + 0.01) * trip_count + 1
            )
            assert (
                sum(mph > estimate for mph in speeds)
                <= (1.01 - probability) * trip_count + 1
            )


def test_approx_distinct_routes_are_within_five_percent(spark, folder, ask):
    exact_rows = ask(
        f"SELECT * FROM ({fleets.EXACT_DISTINCT_ROUTES_SQL}) ORDER BY period"
    )
    for estimate, exact in zip(
        rows(fleets.approx_distinct_routes(spark, folder)), exact_rows, strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_stratified_sample_covers_every_file_and_is_representative(spark, folder, ask):
    population = ask(f"SELECT taxi_type, source_month, {TRIP_COLUMNS_SQL} FROM trips")
    sample = rows(data_quality.stratified_trip_sample(spark, folder))
    stratum_sizes = Counter(row[:2] for row in population)
    assert Counter(row[:2] for row in sample) == {
        stratum: min(size, 100) for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[:-1] for row in sample) <= Counter(population)
    assert all(
        row[-1] == stratum_sizes[row[:2]] / min(stratum_sizes[row[:2]], 100)
        for row in sample
    )
    for predicate in (
        lambda row: bool(row[2]) and row[2].day <= 15,
        lambda row: (row[10] or 0) > 0,
    ):
        estimate = sum(row[-1] for row in sample if predicate(row)) / len(population)
        assert estimate == pytest.approx(
            np.mean([predicate(row) for row in population]), abs=0.04
        )


def test_bootstrap_interval_matches_normal_approximation(spark, folder, ask):
    stats_by_fleet = defaultdict(list)
    for fleet, *stats in ask(
        """SELECT taxi_type, count(*), avg(mph), var_pop(mph) / count(*)
        FROM (
            SELECT taxi_type, first_quarter_of, pickup_date, avg(speed_mph) AS mph FROM trips
            WHERE tolled AND moving AND first_quarter_of IN (2024, 2025) GROUP BY ALL
        ) GROUP BY taxi_type, first_quarter_of ORDER BY first_quarter_of"""
    ):
        stats_by_fleet[fleet].append(stats)
    intervals = rows(speed.speed_change_bootstrap(spark, folder))
    assert [row[0] for row in intervals] == sorted(stats_by_fleet)
    for fleet, before_days, after_days, change, lower, upper in intervals:
        before, after = stats_by_fleet[fleet]
        std_error = math.sqrt(before[2] + after[2])
        assert (before_days, after_days, change) == (
            before[0],
            after[0],
            pytest.approx(after[1] - before[1]),
        )
        assert (lower, upper) == pytest.approx(
            (change - 1.96 * std_error, change + 1.96 * std_error), abs=0.3 * std_error
        )


def test_demand_weather_regression(spark, folder, ask):
    terms = ("intercept", "precipitation_mm", "temperature_mean_c", "weekend", "toll")
    expected = []
    for fleet in ("yellow", "green"):
        observations = ask(
            f"""SELECT ln(trip_count), precipitation_mm, temperature_mean_c, isodow(date) > 5,
                date >= DATE '2025-01-05'
            FROM demand WHERE taxi_type = '{fleet}' AND precipitation_mm + temperature_mean_c IS NOT NULL"""
        )
        expected += [
            (fleet, *term_row, len(observations))
            for term_row in zip(terms, *brute_force.least_squares(observations))
        ]
    assert_same_rows(rows(rain.demand_weather_regression(spark, folder)), expected)


def test_tip_crowding_regression(spark, folder, ask):
    observations = ask(
        """SELECT tip_pct, congestion_surcharge, ln(fare_amount), isodow(pickup_date) > 5, since_toll
        FROM yellow WHERE NOT is_ghost_trip AND fare_amount > 0 AND pickup_date IS NOT NULL
            AND tip_pct + congestion_surcharge IS NOT NULL"""
    )
    terms = ("intercept", "surcharge", "log_fare", "weekend", "toll")
    expected = [
        (*term_row, len(observations))
        for term_row in zip(terms, brute_force.least_squares(observations)[0])
    ]
    assert_same_rows(rows(tips.tip_crowding_regression(spark, folder)), expected)


def test_unpaid_risk_model_outperforms_base_rate_on_holdout(spark, folder, ask):
    eligible_trips_sql = """FROM yellow WHERE tolled AND (paid OR unpaid) AND pickup_date IS NOT NULL
        AND vendor_id + pickup_location_id IS NOT NULL"""
    [(base_rate,)] = ask(
        f"SELECT avg(unpaid::INT) {eligible_trips_sql} AND year(source_month) < 2025"
    )
    expected_counts = ask(
        f"""SELECT vendor_id, pickup_location_id, hour(pickup_datetime), count(*), count(*) FILTER (unpaid)
        {eligible_trips_sql} AND year(source_month) >= 2025 GROUP BY ALL"""
    )
    scored_rows = rows(compliance.unpaid_risk_model(spark, folder))
    assert_same_rows([row[:-1] for row in scored_rows], expected_counts)
    trip_counts, unpaid_counts, risk = np.array(scored_rows)[:, 3:].T

    def squared_error(prediction):
        return (
            unpaid_counts * (1 - prediction) ** 2
            + (trip_counts - unpaid_counts) * prediction**2
        ).sum()

    assert 0 <= risk.min() <= risk.max() <= 1
    assert squared_error(risk) < 0.92 * squared_error(base_rate)


def test_trip_time_model_outperforms_constant_speed_on_holdout(spark, folder, ask):
    trips_sql_prefix = "FROM yellow WHERE tolled AND moving AND pickup_date"
    [(seconds_per_mile,)] = ask(
        f"SELECT sum(seconds) / sum(trip_distance) {trips_sql_prefix} < DATE '2024-10-01'"
    )
    expected_trips = ask(
        f"""SELECT pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, seconds,
            if(since_toll, 'toll', 'holdout') {trips_sql_prefix} >= DATE '2024-10-01'"""
    )
    predictions = rows(speed.trip_time_without_toll_model(spark, folder))
    assert_same_rows([row[:-1] for row in predictions], expected_trips)
    assert all(0 < row[-1] < math.inf for row in predictions)
    miles, actual, predicted = np.array(
        [(row[3], row[4], row[6]) for row in predictions if row[5] == "holdout"]
    ).T
    assert (
        np.abs(predicted - actual).mean()
        < 0.7 * np.abs(miles * seconds_per_mile - actual).mean()
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, folder, ask):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for zone, hour, count in ask(
        """SELECT pickup_location_id, hour(pickup_datetime), count(*) FROM trips
        WHERE pickup_location_id IS NOT NULL AND pickup_date IS NOT NULL GROUP BY ALL"""
    ):
        hourly_counts[zone][hour] = count
    zone_ids, trip_counts, clusters, distances = map(
        np.array, zip(*rows(zones.zone_demand_clusters(spark, folder)))
    )
    count_matrix = np.array([hourly_counts[zone] for zone in sorted(hourly_counts)])
    assert (zone_ids.tolist(), trip_counts.tolist()) == (
        sorted(hourly_counts),
        count_matrix.sum(axis=1).tolist(),
    )
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    centroids = np.array(
        [
            count_matrix[clusters == k].sum(axis=0) / trip_counts[clusters == k].sum()
            for k in range(4)
        ]
    )
    centroid_distances = np.linalg.norm(
        (count_matrix / trip_counts[:, None])[:, None] - centroids[None], axis=2
    )
    assert centroid_distances.argmin(axis=1).tolist() == clusters.tolist()
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)


def test_forecast_outperforms_historical_mean_on_holdout_month(spark):
    folder = data_dir("sf0.1")
    data = DataFolder(spark, folder)
    forecast_df = forecast_month(data.yellow_trips, data.weather, date(2025, 11, 1))
    days, predicted, lower, upper = zip(
        *rows(forecast_df, "date", "forecast_trips", "low_trips", "high_trips")
    )
    with connect_duckdb(folder) as connection:
        demand_by_day = dict(
            row[:2] for row in connection.execute(rain.DAILY_DEMAND_SQL).fetchall()
        )
    actual = np.array([demand_by_day.get(day, np.nan) for day in days])
    historical_mean = np.mean(
        [count for day, count in demand_by_day.items() if day < days[0]]
    )
    assert np.nanmean(np.abs(actual - predicted)) < 0.7 * np.nanmean(
        np.abs(actual - historical_mean)
    )
    assert np.mean((lower <= actual) & (actual <= upper)) > 0.8


def test_december_forecast_covers_every_day_for_both_fleets(spark, folder):
    forecast = rows(
        fleets.december_demand_forecast(spark, folder),
        "taxi_type",
        "date",
        "forecast_trips",
    )
    expected_keys = [
        (fleet, date(2025, 12, day))
        for fleet in ("green", "yellow")
        for day in range(1, 32)
    ]
    assert [row[:2] for row in forecast] == expected_keys
    assert all(trip_count > 0 for _, _, trip_count in forecast)


def test_suspicious_scores_flag_few_trips_including_all_over_20_hours(
    spark, folder, ask
):
    scored_pdf = data_quality.suspicious_trip_scores(spark, folder).toPandas()
    assert [(len(scored_pdf),)] == ask(
        "SELECT count(*) FROM trips WHERE NOT is_ghost_trip"
    )
    duration_hours = (
        scored_pdf.dropoff_datetime - scored_pdf.pickup_datetime
    ).dt.total_seconds() / 3600
    assert (duration_hours > 20).any() and scored_pdf.is_suspicious[
        duration_hours > 20
    ].all()
    assert scored_pdf.is_suspicious.mean() < 0.03


def test_dashboard_metrics_match_source_trips(spark, folder, ask, tmp_path):
    metrics_df = reports.dashboard_tables(spark, folder, str(tmp_path))
    metrics = {(tab, metric): value for tab, metric, value, _ in rows(metrics_df)}
    [(dropoff_count,)] = ask("""SELECT count(dropoff_location_id) FROM yellow
        WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-11-30'""")
    [(january_tip_pct,)] = ask(
        "SELECT avg(tip_pct) FROM yellow WHERE year(source_month) = 2025 AND month(pickup_date) = 1"
    )
    [(peak_change,)] = ask(
        f"SELECT pct_change FROM ({speed.SPEED_BY_DAYPART_SQL}) WHERE daypart = 'peak'"
    )
    assert (metrics["status", "yellow_months"], metrics["status", "green_months"]) == (
        11,
        10,
    )
    assert metrics["map", "total_dropoffs"] == dropoff_count
    assert metrics["flow", "peak_pct_change"] == pytest.approx(peak_change)
    assert metrics["economics", "january_tip_pct"] == pytest.approx(january_tip_pct)
    assert None not in metrics.values()
    assert len((tmp_path / "map_top_zones.csv").read_text().splitlines()) == 21
    assert len((tmp_path / "flow_grid.csv").read_text().splitlines()) == 8
