"""Queries for fleet trip volumes, flows and revenue, including estimates for the unpublished December."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.models.demand_forecast import forecast_month
from tollscope.operators import volume
from tollscope.operators.imputation import monthly_revenue_estimate
from tollscope.operators.revenue import compute_yearly_revenue
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.plans.december import publish_december
from tollscope.plans.rollups import RouteSketchTable
from tollscope.queries.shared_sql import WITH_TRIPS
from tollscope.runtime import new_scratch_path
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFolder

_FLEET_COUNTS = """count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
    count(*) FILTER (taxi_type = 'green') AS green_trips"""


def fleet_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly trip counts and market shares for the yellow and green fleets."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir).run(
        published.FLEET_VOLUMES_RESULT
    )


FLEET_COMPARISON_SQL = f"""{WITH_TRIPS}
SELECT year(source_month)::INT AS file_year, month(pickup_date)::INT AS month, {_FLEET_COUNTS},
    count(*) AS total_trips, 100 * yellow_trips / total_trips AS yellow_pct,
    100 * green_trips / total_trips AS green_pct, strftime(min(pickup_date), '%b') AS month_name
FROM trips WHERE pickup_date IS NOT NULL GROUP BY 1, 2"""


def fleet_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's trip count and market share by quarter and by year."""
    return volume.roll_up_fleet_shares(
        volume.compute_monthly_volumes(DataFolder(spark, data_dir).trips)
    )


FLEET_SHARE_TOTALS_SQL = f"""{WITH_TRIPS}
SELECT year(source_month)::INT AS file_year, period, {_FLEET_COUNTS},
    100 * yellow_trips / count(*) AS yellow_share, 100 * green_trips / count(*) AS green_share
FROM (SELECT *, unnest(['Q' || quarter(pickup_date), 'year']) AS period FROM trips)
WHERE pickup_date IS NOT NULL GROUP BY 1, 2"""


def fleet_yoy_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each fleet's trip count in the first tolled quarter with the same quarter a year earlier."""
    return volume.compute_first_quarter_change(
        DataFolder(spark, data_dir).trips, settings
    )


FLEET_YOY_CHANGE_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, count(*) FILTER (first_quarter_of = 2024) AS q1_2024_trips,
    count(*) FILTER (first_quarter_of = 2025) AS q1_2025_trips,
    100 * (q1_2025_trips - q1_2024_trips) / nullif(q1_2024_trips, 0) AS pct_change
FROM fleets LEFT JOIN trips USING (taxi_type) GROUP BY taxi_type"""


def trip_direction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly breakdown of trips by direction: internal, entering, exiting or external."""
    data = DataFolder(spark, data_dir)
    return volume.compute_direction_flows(data.trips, data.toll_zone)


DIRECTION_FLOWS_SQL = f"""{WITH_TRIPS},
flows AS (
    SELECT taxi_type, date_trunc('month', pickup_date)::DATE AS pickup_month, direction, count(*) AS trips,
        100 * avg(paid::INT) AS paid_pct
    FROM trips WHERE pickup_date IS NOT NULL GROUP BY ALL
)
SELECT this.taxi_type, this.pickup_month, this.direction, this.trips,
    100 * this.trips / sum(this.trips) OVER (PARTITION BY this.taxi_type, this.pickup_month) AS share_pct,
    this.paid_pct, 100 * (this.trips - past.trips) / past.trips AS yoy_pct
FROM flows this
LEFT JOIN flows past ON past.taxi_type = this.taxi_type AND past.direction = this.direction
    AND past.pickup_month = this.pickup_month - INTERVAL 12 MONTH"""


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct yellow taxi routes and rides per month, per year and overall from stored sketches."""
    sketch_table = RouteSketchTable(spark, output_dir or new_scratch_path(spark))
    sketch_table.add(DataFolder(spark, data_dir).yellow_files)
    return sketch_table.estimates()


EXACT_DISTINCT_ROUTES_SQL = f"""{WITH_TRIPS}
SELECT period, count(*) AS trips, count(DISTINCT route) AS routes,
    count(DISTINCT (route, pickup_datetime)) AS rides
FROM (
    SELECT (pickup_location_id, dropoff_location_id) AS route, pickup_datetime,
        unnest([strftime(source_month, '%Y-%m'), strftime(source_month, '%Y'), 'all']) AS period
    FROM yellow
    WHERE pickup_date IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
)
GROUP BY period"""


def surcharge_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surcharge revenue by fleet and pickup year, gross and net of refunds."""
    return compute_yearly_revenue(DataFolder(spark, data_dir).trips)


SURCHARGE_REVENUE_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, year(pickup_date)::INT AS pickup_year, count(*) FILTER (paid) AS paid_trips,
    round(coalesce(fsum(congestion_surcharge) FILTER (paid), 0), 2) AS gross_revenue,
    round(coalesce(fsum(congestion_surcharge), 0), 2) AS net_revenue
FROM trips WHERE pickup_date IS NOT NULL GROUP BY ALL"""


def impute_missing_december(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return December's daily trips, fares and surcharges per fleet, imputed from prior years if missing."""
    december_df = publish_december(
        DataFolder(spark, data_dir).trips, ResultFolder(spark, output_dir), settings
    )
    return december_df.drop("formula", "missing_sources")


IMPUTED_DECEMBER_SQL = f"""{WITH_TRIPS},
daily AS (
    SELECT taxi_type AS fleet, pickup_date AS day, count(*)::DOUBLE AS trips,
        round(coalesce(fsum(fare_amount), 0), 2) AS fares,
        round(coalesce(fsum(congestion_surcharge), 0), 2) AS fees
    FROM trips WHERE date_trunc('month', pickup_date) = source_month GROUP BY ALL
),
december AS (
    SELECT taxi_type, DATE '2025-12-01' + unnest(range(31))::INT AS date,
        taxi_type NOT IN (SELECT taxi_type FROM trips WHERE source_month = DATE '2025-12-01') AS is_imputed
    FROM fleets
)
SELECT taxi_type, date,
    if(is_imputed, 0.3 * older.trips + 0.7 * newer.trips, coalesce(actual.trips, 0)) AS trips,
    if(is_imputed, 0.3 * older.fares + 0.7 * newer.fares, coalesce(actual.fares, 0)) AS fare_total,
    if(is_imputed, 0.3 * older.fees + 0.7 * newer.fees, coalesce(actual.fees, 0)) AS surcharge_total,
    is_imputed
FROM december
LEFT JOIN daily older ON older.fleet = taxi_type AND older.day = date - INTERVAL 2 YEAR
LEFT JOIN daily newer ON newer.fleet = taxi_type AND newer.day = date - INTERVAL 1 YEAR
LEFT JOIN daily actual ON actual.fleet = taxi_type AND actual.day = date"""


def revenue_with_imputed_december(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly surcharge revenue for the audit year, imputing December if it is missing."""
    return monthly_revenue_estimate(DataFolder(spark, data_dir).trips, settings)


ESTIMATED_REVENUE_SQL = f"""{WITH_TRIPS},
files AS (
    SELECT taxi_type AS fleet, source_month,
        round(coalesce(fsum(congestion_surcharge) FILTER (paid), 0), 2) AS gross
    FROM trips GROUP BY ALL
),
months AS (
    SELECT taxi_type, month, actual.gross AS actual,
        CASE WHEN month = 12 THEN 0.3 * older.gross + 0.7 * newer.gross END AS blend
    FROM (SELECT taxi_type, unnest(range(1, 13))::INT AS month FROM fleets)
    LEFT JOIN files actual ON actual.fleet = taxi_type AND actual.source_month = make_date(2025, month, 1)
    LEFT JOIN files older ON older.fleet = taxi_type AND older.source_month = DATE '2023-12-01'
    LEFT JOIN files newer ON newer.fleet = taxi_type AND newer.source_month = DATE '2024-12-01'
)
SELECT taxi_type, month,
    CASE WHEN actual IS NOT NULL THEN 'actual' WHEN blend IS NULL THEN 'missing' ELSE 'imputed' END AS basis,
    coalesce(actual, blend) AS revenue,
    sum(coalesce(actual, blend, 0)) OVER (PARTITION BY taxi_type ORDER BY month) AS revenue_to_date
FROM months"""


def december_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each fleet's daily trip count for December from calendar, weather and toll features."""
    data = DataFolder(spark, data_dir)
    return forecast_month(data.trips, data.weather, settings.december, settings)
