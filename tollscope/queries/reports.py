"""End-to-end pipelines that turn raw files into audit reports and dashboard tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.plans.briefing import FleetBriefing
from tollscope.plans.dashboard import build_dashboard
from tollscope.plans.phased_audit import PHASES, PhasedAudit
from tollscope.plans.report import build_headline_metrics
from tollscope.queries.shared_sql import (
    DEMAND_CTE,
    RAIN_CORRELATION_EXPR,
    RAIN_LABEL_EXPR,
    WITH_TRIPS,
)
from tollscope.runtime import new_scratch_path
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFolder


def yearly_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the seven result files from the audit year's raw data and return their control totals."""
    analysis = TripAnalysis(
        DataFolder(spark, data_dir), output_dir, settings.audit_year, settings
    )
    analysis.publish()
    return analysis.control_totals()


CONTROL_TOTALS_SQL = f"""{WITH_TRIPS},
audited AS (SELECT * FROM yellow WHERE year(source_month) = 2025),
dated AS (SELECT * FROM audited JOIN weather_daily ON date = pickup_date WHERE year(date) = 2025)
SELECT 'leakage_audit_results' AS result, 1::BIGINT AS row_count, count(*)::DOUBLE AS total
FROM audited WHERE tolled
UNION ALL SELECT 'yellow_green_comparison', count(DISTINCT month(pickup_date)), count(pickup_date)
FROM trips WHERE year(source_month) = 2025
UNION ALL SELECT 'border_effect_data', count(DISTINCT dropoff_location_id), count(dropoff_location_id)
FROM audited
UNION ALL SELECT 'velocity_data', count(*), coalesce(sum(mph), 0)
FROM (
    SELECT avg(speed_mph) AS mph FROM audited WHERE tolled AND moving
    GROUP BY hour(pickup_datetime), isodow(pickup_date)
)
UNION ALL SELECT 'tip_surcharge_analysis', count(*), coalesce(sum(fare), 0)
FROM (
    SELECT avg(fare_amount) AS fare FROM audited WHERE fare_amount > 0 AND pickup_date IS NOT NULL
    GROUP BY month(pickup_date)
)
UNION ALL SELECT 'weather_trip_correlation', count(DISTINCT date), count(*) FROM dated
UNION ALL SELECT 'rain_elasticity_results', 1, count(DISTINCT date) FROM dated WHERE precipitation_mm >= 1"""


def phased_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    phases: Sequence[str] = PHASES,
) -> DataFrame:
    """Run the given audit phases (default: all) on the year's clean trips and return the executive summary."""
    return PhasedAudit(
        DataFolder(spark, data_dir), output_dir or new_scratch_path(spark), settings
    ).run(phases)


EXECUTIVE_SUMMARY_SQL = f"""{WITH_TRIPS},
clean AS (SELECT * FROM trips WHERE year(source_month) = 2025 AND NOT is_ghost_trip),
entering AS (SELECT * FROM clean WHERE since_toll AND direction = 'entering'),
daily AS (
    SELECT date, precipitation_mm, count(*) AS trip_count
    FROM clean JOIN weather_daily ON date = pickup_date WHERE year(date) = 2025 GROUP BY ALL
),
origins AS (
    SELECT pickup_location_id AS id, count(*) AS missing
    FROM entering WHERE unpaid AND pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT (SELECT round(coalesce(fsum(congestion_surcharge), 0), 2) FROM clean WHERE paid) AS surcharge_revenue,
    (SELECT {RAIN_CORRELATION_EXPR} FROM daily) AS rain_elasticity_score,
    (SELECT coalesce(100 * avg(paid::INT), 0) FROM entering) AS compliance_rate,
    (SELECT coalesce(list(id ORDER BY missing DESC, id)[:3], []) FROM origins) AS top_leakage_zones"""


def fleet_audit_briefing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    phases: Sequence[str] = PHASES,
) -> DataFrame:
    """Run the phased audit and return each fleet's Q1 change, December trips and top leakage zones."""
    data = DataFolder(spark, data_dir)
    return FleetBriefing(data, output_dir or new_scratch_path(spark), settings).run(
        phases
    )


FLEET_BRIEFING_SQL = f"""{WITH_TRIPS},
clean AS (SELECT * FROM trips WHERE NOT is_ghost_trip),
files AS (SELECT taxi_type, source_month, count_if(NOT is_ghost_trip)::DOUBLE AS n FROM trips GROUP BY ALL),
decembers AS (
    SELECT taxi_type, max(n) FILTER (source_month = '2025-12-01') AS actual,
        0.3 * max(n) FILTER (source_month = '2023-12-01')
            + 0.7 * max(n) FILTER (source_month = '2024-12-01') AS blend
    FROM files GROUP BY ALL
),
quarters AS (
    SELECT taxi_type, count_if(first_quarter_of = 2024) AS base, count_if(first_quarter_of = 2025) AS audited
    FROM clean GROUP BY ALL
),
origins AS (
    SELECT taxi_type, pickup_location_id AS id, coalesce(zone, 'Unknown') AS name, count(*) AS missing
    FROM clean LEFT JOIN zone_lookup ON locationid = pickup_location_id
    WHERE since_toll AND direction = 'entering' AND unpaid AND pickup_location_id IS NOT NULL GROUP BY ALL
),
worst AS (
    SELECT taxi_type,
        list({{'location_id': id, 'zone': name, 'missing_count': missing}} ORDER BY missing DESC, id) AS zones
    FROM origins GROUP BY ALL
)
SELECT taxi_type, 100 * (audited - base) / nullif(base, 0) AS q1_pct_change, actual IS NULL AS is_imputed,
    coalesce(actual, blend) AS december_trips, coalesce(zones[:3], []) AS top_leakage_zones
FROM fleets LEFT JOIN quarters USING (taxi_type) LEFT JOIN decembers USING (taxi_type)
LEFT JOIN worst USING (taxi_type)"""


def report_from_saved_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the leakage, rain and fleet results, then build the report's headline metrics from those files."""
    analysis = TripAnalysis(DataFolder(spark, data_dir), output_dir, settings=settings)
    analysis.publish(
        published.LEAKAGE_RESULT,
        published.RAIN_ELASTICITY_RESULT,
        published.FLEET_VOLUMES_RESULT,
    )
    return build_headline_metrics(analysis.results)


REPORT_HEADLINES_SQL = f"""{WITH_TRIPS}, {DEMAND_CTE},
rain AS (
    SELECT {RAIN_CORRELATION_EXPR} AS correlation, {RAIN_LABEL_EXPR} AS label FROM demand WHERE taxi_type = 'yellow'
)
SELECT (SELECT coalesce(100 * avg(paid::INT), 0) FROM yellow WHERE tolled) AS compliance_rate,
    (SELECT printf('%,d', count(*)) FROM yellow WHERE tolled AND NOT paid) AS missing_trips_text,
    (SELECT correlation FROM rain) AS correlation, (SELECT label FROM rain) AS demand_label,
    count(pickup_date) FILTER (taxi_type = 'yellow') AS yellow_trips,
    count(pickup_date) FILTER (taxi_type = 'green') AS green_trips
FROM trips"""


def dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the tables for each dashboard tab and return the headline metrics and data status."""
    return build_dashboard(
        DataFolder(spark, data_dir), ResultFolder(spark, output_dir), settings
    )
