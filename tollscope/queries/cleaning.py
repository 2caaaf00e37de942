"""Cleaning queries: unify the fleets' schemas and separate ghost trips from valid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.operators.ghosts import (
    findings_by_basis,
    flag_ghosts,
    ghost_rates_by_vendor,
    ghost_statistics,
    vendors_with_most_ghosts,
)
from tollscope.plans.deliveries import clean_deliveries
from tollscope.plans.ingest import apply_reissues, ingest, summarize_store
from tollscope.queries.shared_sql import DELIVERIES_CTE, TRIP_COLUMNS_SQL, WITH_TRIPS
from tollscope.runtime import new_scratch_path
from tollscope.schemas import DELIVERY_KEY_SCHEMA, FILE_KEY_SCHEMA, TRIP_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.trip_store import TripStore

_GHOST_AGGREGATES = """count(is_ghost_trip) AS total_trips,
    count(*) FILTER (NOT is_ghost_trip) AS clean_trips, count(*) FILTER (is_ghost_trip) AS ghost_trips,
    coalesce(100 * avg(is_ghost_trip::INT), 0) AS ghost_percentage,
    count(*) FILTER (is_impossible_physics) AS impossible_physics,
    count(*) FILTER (is_teleporter) AS teleporter, count(*) FILTER (is_stationary) AS stationary"""


def unify_trip_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fleets' records in a unified schema, tagged with fleet and source month."""
    return DataFolder(spark, data_dir).trips


UNIFIED_TRIPS_SQL = (
    f"{WITH_TRIPS} SELECT {TRIP_COLUMNS_SQL}, taxi_type, source_month FROM trips"
)


def flag_ghost_trips(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every trip with its duration, speed and a flag for each ghost trip rule."""
    return flag_ghosts(
        DataFolder(spark, data_dir).trips.select(*FILE_KEY_SCHEMA, *TRIP_SCHEMA),
        settings,
    )


FLAGGED_TRIPS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, source_month, {TRIP_COLUMNS_SQL}, seconds, speed_mph,
    is_impossible_physics, is_teleporter, is_stationary, is_ghost_trip
FROM trips"""


def ghost_rule_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count ghost trips per fleet, in total and by rule."""
    return ghost_statistics(flag_ghost_trips(spark, data_dir, settings))


GHOST_RULE_SUMMARY_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, {_GHOST_AGGREGATES} FROM fleets LEFT JOIN trips USING (taxi_type) GROUP BY taxi_type"""


def top_ghost_vendors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five meter vendors per fleet by ghost trip count."""
    return vendors_with_most_ghosts(flag_ghost_trips(spark, data_dir, settings))


TOP_GHOST_VENDORS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, row_number() OVER (PARTITION BY taxi_type ORDER BY count(*) DESC, vendor_id)::INT AS rank,
    vendor_id, count(*) AS ghost_trips
FROM trips WHERE is_ghost_trip AND vendor_id IS NOT NULL
GROUP BY taxi_type, vendor_id QUALIFY rank <= 5"""


def vendor_ghost_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each vendor's ghost trip rate with the rest of its fleet using a two-proportion z-score."""
    return ghost_rates_by_vendor(flag_ghost_trips(spark, data_dir, settings))


VENDOR_GHOST_RATES_SQL = f"""{WITH_TRIPS},
vendors AS (
    SELECT taxi_type, vendor_id, count(*) AS total_trips, count(*) FILTER (is_ghost_trip) AS ghost_trips
    FROM trips WHERE vendor_id IS NOT NULL GROUP BY ALL
),
totals AS (SELECT taxi_type, sum(total_trips) AS n, sum(ghost_trips) AS g FROM vendors GROUP BY ALL)
SELECT vendors.*, 100 * ghost_trips / total_trips AS ghost_pct,
    100 * (g - ghost_trips) / nullif(n - total_trips, 0) AS other_vendors_pct,
    (ghost_pct - other_vendors_pct) / 100
        / nullif(sqrt(g / n * (1 - g / n) * (1 / total_trips + 1 / nullif(n - total_trips, 0))), 0) AS z_score
FROM vendors JOIN totals USING (taxi_type)"""


def ghost_bias_on_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare compliance, fares and tips with and without ghost trips to measure the impact of cleaning."""
    data = DataFolder(spark, data_dir)
    return findings_by_basis(flag_ghosts(data.trips, settings), data.toll_zone)


GHOST_BIAS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, basis, count(*) AS trips, count(*) FILTER (tolled) AS toll_trips,
    coalesce(100 * avg(paid::INT) FILTER (tolled), 0) AS compliance_rate,
    avg(fare_amount) FILTER (fare_amount > 0) AS avg_fare, avg(tip_pct) AS avg_tip_pct
FROM (SELECT *, unnest(['raw', if(is_ghost_trip, 'ghost', 'clean')]) AS basis FROM trips)
GROUP BY taxi_type, basis"""


def ingest_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean and ingest all pending monthly files into a trip store, then summarize the store per file."""
    store = TripStore(spark, output_dir or new_scratch_path(spark))
    ingest(DataFolder(spark, data_dir).trip_files, store, settings)
    return summarize_store(store).select(
        *FILE_KEY_SCHEMA, "clean_trips", "ghost_trips", "clean_fare", "ghost_fare"
    )


INGESTED_FILES_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, source_month,
    count(*) FILTER (NOT is_ghost_trip) AS clean_trips, count(*) FILTER (is_ghost_trip) AS ghost_trips,
    round(coalesce(fsum(fare_amount) FILTER (NOT is_ghost_trip), 0), 2) AS clean_fare,
    round(coalesce(fsum(fare_amount) FILTER (is_ghost_trip), 0), 2) AS ghost_fare
FROM trips GROUP BY ALL"""


def replace_reissued_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest the original files into a trip store, then overwrite reissued months with their latest version."""
    data = DataFolder(spark, data_dir)
    store = TripStore(spark, output_dir or new_scratch_path(spark))
    ingest(data.trip_files, store, settings)
    apply_reissues(data.reissues, store, settings)
    return summarize_store(store).select(
        *DELIVERY_KEY_SCHEMA, "clean_trips", "ghost_trips", "paid_trips"
    )


CURRENT_FILE_VERSIONS_SQL = f"""{WITH_TRIPS}, {DELIVERIES_CTE}
SELECT taxi_type, source_month, issued_at,
    count(*) FILTER (NOT is_ghost_trip) AS clean_trips, count(*) FILTER (is_ghost_trip) AS ghost_trips,
    count(*) FILTER (NOT is_ghost_trip AND congestion_surcharge > 0) AS paid_trips
FROM (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM deliveries)
GROUP BY taxi_type, source_month, issued_at
QUALIFY row_number() OVER (PARTITION BY taxi_type, source_month ORDER BY issued_at DESC NULLS LAST) = 1"""


def clean_and_audit_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean each reissued file independently and report its ghost trip counts and top ghost trip vendors."""
    deliveries = DataFolder(spark, data_dir).raw_reissues
    return clean_deliveries(deliveries, output_dir or new_scratch_path(spark), settings)


DELIVERY_REPORTS_SQL = f"""WITH {DELIVERIES_CTE},
statistics AS (SELECT taxi_type, source_month, issued_at, {_GHOST_AGGREGATES} FROM deliveries GROUP BY ALL),
vendors AS (
    SELECT taxi_type, source_month, issued_at, vendor_id, count(*) AS ghosts
    FROM deliveries WHERE is_ghost_trip AND vendor_id IS NOT NULL GROUP BY ALL
),
worst AS (
    SELECT taxi_type, source_month, issued_at, list(vendor_id ORDER BY ghosts DESC, vendor_id)[:5] AS ids
    FROM vendors GROUP BY ALL
)
SELECT statistics.*, coalesce(ids, []) AS top_vendors
FROM statistics LEFT JOIN worst USING (taxi_type, source_month, issued_at)"""
