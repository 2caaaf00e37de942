"""Compliance queries: surcharge payment rates and where enforcement would recover the most revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.models.unpaid_risk import score_unpaid_risk
from tollscope.operators import compliance
from tollscope.operators.toll_zone import enrich_trips
from tollscope.operators.zone_set import ZoneSet
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.plans.vendor_bills import VendorBills
from tollscope.queries.shared_sql import DELIVERIES_CTE, TRIP_COLUMNS_SQL, WITH_TRIPS
from tollscope.runtime import new_scratch_path
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder

_TOLL_ROUTES_CTE = """
routed AS (
    SELECT * FROM trips WHERE tolled AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
)"""


def leakage_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return surcharge compliance for yellow toll trips and the top three pickup zones by unpaid trips."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir).run(
        published.LEAKAGE_RESULT
    )


LEAKAGE_AUDIT_SQL = f"""{WITH_TRIPS},
worst AS (
    SELECT pickup_location_id AS location_id, count(*) AS missing_count
    FROM yellow WHERE tolled AND unpaid AND pickup_location_id IS NOT NULL
    GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
)
SELECT count(*) AS total_congestion_trips, count(*) FILTER (paid) AS trips_with_surcharge,
    count(*) FILTER (NOT paid) AS trips_missing_surcharge,
    coalesce(100 * avg(paid::INT), 0) AS compliance_rate, 100 - compliance_rate AS leakage_rate,
    (SELECT coalesce(list(worst ORDER BY missing_count DESC, location_id), []) FROM worst)
        AS top3_missing_locations
FROM yellow WHERE tolled"""


def leakage_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by their number of unpaid yellow toll trips."""
    data = DataFolder(spark, data_dir)
    return compliance.enforcement_list(data.yellow_trips, data.toll_zone, data.zones)


LEAKAGE_BY_PICKUP_SQL = f"""{WITH_TRIPS}
SELECT pickup_location_id AS location_id, coalesce(zone, 'Unknown') AS zone, count(*) AS missing_count,
    row_number() OVER (ORDER BY count(*) DESC, pickup_location_id)::INT AS rank
FROM yellow LEFT JOIN zone_lookup ON locationid = pickup_location_id
WHERE tolled AND unpaid AND pickup_location_id IS NOT NULL GROUP BY 1, 2"""


def entering_trip_compliance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return per-fleet compliance for trips entering the toll zone since tolling began, with the top leakage zones."""
    data = DataFolder(spark, data_dir)
    return compliance.entering_compliance(
        data.trips, data.toll_zone, data.zones, settings
    )


ENTERING_COMPLIANCE_SQL = f"""{WITH_TRIPS},
entering AS (SELECT * FROM trips WHERE since_toll AND direction = 'entering'),
origins AS (
    SELECT taxi_type AS fleet, pickup_location_id AS location_id, coalesce(zone, 'Unknown') AS zone,
        count(*) AS missing_count
    FROM entering LEFT JOIN zone_lookup ON locationid = pickup_location_id
    WHERE unpaid AND pickup_location_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT taxi_type, count(paid) AS entering_trips, count(*) FILTER (paid) AS paid_trips,
    coalesce(100 * avg(paid::INT), 0) AS compliance_rate,
    coalesce((
        SELECT list(struct_pack(location_id, zone, missing_count) ORDER BY missing_count DESC, location_id)
        FROM origins WHERE fleet = taxi_type
    ), [])[:3] AS top_leakage_zones
FROM fleets LEFT JOIN entering USING (taxi_type) GROUP BY taxi_type"""


def label_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every trip with its direction, surcharge status and human-readable zone names."""
    data = DataFolder(spark, data_dir)
    return enrich_trips(data.trips, data.toll_zone, data.zones)


LABELLED_TRIPS_SQL = f"""{WITH_TRIPS},
labels AS (
    SELECT locationid, coalesce(borough, 'Unknown') || ' - ' || coalesce(zone, 'Unknown') AS label
    FROM zone_lookup
)
SELECT taxi_type, pickup_datetime, pickup_location_id, dropoff_location_id, direction,
    CASE WHEN paid THEN 'paid' WHEN unpaid THEN 'unpaid' ELSE 'negative' END AS surcharge_status,
    coalesce(origin.label, 'Unknown Zone ' || pickup_location_id) AS pickup_name,
    coalesce(goal.label, 'Unknown Zone ' || dropoff_location_id) AS dropoff_name
FROM trips
LEFT JOIN labels origin ON origin.locationid = pickup_location_id
LEFT JOIN labels goal ON goal.locationid = dropoff_location_id"""


def vendor_compliance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 7-day compliance rate per vendor and day, alongside the rate for the prior 28 days."""
    data = DataFolder(spark, data_dir)
    return compliance.vendor_trend(data.trips, data.toll_zone)


VENDOR_TREND_SQL = f"""{WITH_TRIPS},
daily AS (
    SELECT vendor_id, pickup_date AS date, count(*) AS trips, count(*) FILTER (paid) AS paid_trips
    FROM trips WHERE tolled GROUP BY ALL
)
SELECT today.*,
    100 * sum(past.paid_trips) FILTER (today.date - past.date < 7)
        / sum(past.trips) FILTER (today.date - past.date < 7) AS rate_7d,
    100 * sum(past.paid_trips) FILTER (today.date - past.date >= 7)
        / sum(past.trips) FILTER (today.date - past.date >= 7) AS rate_prior_28d
FROM daily today
JOIN daily past ON past.vendor_id = today.vendor_id AND today.date - past.date BETWEEN 0 AND 34
GROUP BY ALL"""


def route_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's routes by lost surcharge revenue, with the cumulative share of the loss."""
    data = DataFolder(spark, data_dir)
    return compliance.lost_revenue_by_route(data.trips, data.toll_zone)


ROUTE_LOST_REVENUE_SQL = f"""{WITH_TRIPS}, {_TOLL_ROUTES_CTE},
usual AS (
    SELECT taxi_type, congestion_surcharge AS fee FROM routed WHERE paid GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY taxi_type ORDER BY count(*) DESC, congestion_surcharge) = 1
),
routes AS (
    SELECT taxi_type, pickup_location_id, dropoff_location_id, count(*) AS trips,
        count(*) FILTER (unpaid) AS unpaid_trips
    FROM routed GROUP BY ALL
)
SELECT routes.*, unpaid_trips * coalesce(fee, 0) AS lost_revenue, row_number() OVER worst::INT AS rank,
    100 * sum(unpaid_trips) OVER worst / sum(unpaid_trips) OVER (PARTITION BY taxi_type) AS cumulative_pct
FROM routes LEFT JOIN usual USING (taxi_type) WHERE unpaid_trips > 0
WINDOW worst AS (
    PARTITION BY taxi_type ORDER BY unpaid_trips DESC, pickup_location_id, dropoff_location_id
)"""


def frequent_unpaid_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that each account for at least 0.2% of all unpaid toll trips."""
    data = DataFolder(spark, data_dir)
    return compliance.heavy_unpaid_routes(data.trips, data.toll_zone)


FREQUENT_UNPAID_ROUTES_SQL = f"""{WITH_TRIPS}, {_TOLL_ROUTES_CTE}
SELECT pickup_location_id, dropoff_location_id, count(*) AS unpaid_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_unpaid
FROM routed WHERE unpaid GROUP BY 1, 2 QUALIFY 500 * unpaid_estimate >= total_unpaid"""


def surcharge_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the surcharges each vendor charged on exempt trips."""
    data = DataFolder(spark, data_dir)
    return compliance.summarize_overcharges(
        data.trips, data.toll_zone, ZoneSet(data.zones)
    )


OVERCHARGES_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, vendor_id, count(*) AS exempt_trips, count(*) FILTER (paid) AS charged_trips,
    100 * avg(paid::INT) AS charged_pct, round(coalesce(fsum(congestion_surcharge), 0), 2) AS net_charged
FROM trips
WHERE NOT tolled AND pickup_location_id IN (SELECT locationid FROM zone_lookup)
    AND dropoff_location_id IN (SELECT locationid FROM zone_lookup)
GROUP BY ALL"""


def unpaid_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability that a yellow toll trip is unpaid, by vendor, pickup zone and hour."""
    data = DataFolder(spark, data_dir)
    return score_unpaid_risk(data.yellow_trips, data.toll_zone, settings)


def vendor_surcharge_settlement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bill each vendor monthly for its unpaid toll trips, and store those trips as evidence."""
    bills = VendorBills(spark, output_dir or new_scratch_path(spark))
    bills.issue(DataFolder(spark, data_dir), settings)
    return bills.statements()


VENDOR_STATEMENTS_SQL = f"""{WITH_TRIPS}, {DELIVERIES_CTE},
latest AS (SELECT taxi_type, source_month, max(issued_at) AS issued_at FROM deliveries GROUP BY ALL),
records AS (
    SELECT taxi_type, {TRIP_COLUMNS_SQL}, is_ghost_trip
    FROM trips ANTI JOIN latest USING (taxi_type, source_month)
    UNION
    SELECT taxi_type, {TRIP_COLUMNS_SQL}, is_ghost_trip
    FROM deliveries SEMI JOIN latest USING (taxi_type, source_month, issued_at)
),
rides AS (
    SELECT *, bool_or(fare_amount < 0) OVER (
        PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
            dropoff_location_id, abs(fare_amount)
    ) AS refunded
    FROM records
)
SELECT taxi_type, vendor_id, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) AS liable_trips, count(*) FILTER (coalesce(congestion_surcharge, 0) = 0) AS unpaid_trips,
    round(coalesce(fsum(congestion_surcharge) FILTER (congestion_surcharge > 0), 0), 2) AS collected,
    unpaid_trips * if(taxi_type = 'yellow', 2.5, 2.75)::DOUBLE AS owed
FROM rides
WHERE fare_amount > 0 AND NOT refunded AND NOT is_ghost_trip
    AND pickup_datetime::DATE BETWEEN '2025-01-05' AND '2025-12-31'
    AND (pickup_location_id IN (FROM toll_zones) OR dropoff_location_id IN (FROM toll_zones))
GROUP BY 1, 2, 3"""
