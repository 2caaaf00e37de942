"""Data quality queries: invalid records, duplicates, refunds and revisions in the trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.models.suspicious_trips import score_trips
from tollscope.operators.file_quality import arrival_delays, fault_counts
from tollscope.operators.ghosts import split_ghosts
from tollscope.operators.reconcile import (
    compare_deliveries,
    match_refunds,
    find_duplicate_records,
)
from tollscope.operators.sampling import stratified_sample
from tollscope.operators.zone_set import ZoneSet
from tollscope.plans.quarantine import GeofenceQuarantine
from tollscope.queries.shared_sql import DELIVERIES_CTE, TRIP_COLUMNS_SQL, WITH_TRIPS
from tollscope.runtime import new_scratch_path
from tollscope.schemas import FILE_KEY_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.trip_files import collect_fleet_months


def trip_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, out-of-month dates, reversed timestamps, unknown zones and negative fares per file."""
    data = DataFolder(spark, data_dir)
    return fault_counts(data.trips, ZoneSet(data.zones))


FILE_FAULTS_SQL = f"""{WITH_TRIPS},
faults AS (
    SELECT taxi_type, source_month, seconds IS NULL AS untimed,
        date_trunc('month', pickup_date) < source_month AS early,
        date_trunc('month', pickup_date) > source_month AS late,
        seconds < 0 AS reversed, origin.locationid IS NULL OR goal.locationid IS NULL AS unplaced,
        trip_distance IS NULL OR fare_amount IS NULL AS unmeasured, fare_amount < 0 AS negative
    FROM trips
    LEFT JOIN zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN zone_lookup goal ON goal.locationid = dropoff_location_id
)
SELECT taxi_type, source_month, count(*) AS trips, count(*) FILTER (untimed) AS missing_time,
    count(*) FILTER (early) AS before_month, count(*) FILTER (late) AS after_month,
    count(*) FILTER (reversed) AS reversed_times, count(*) FILTER (unplaced) AS unknown_zone,
    count(*) FILTER (unmeasured) AS missing_measure, count(*) FILTER (negative) AS negative_fare,
    count(*) FILTER (untimed OR early OR late OR reversed OR unplaced OR unmeasured OR negative)
        AS faulty_trips
FROM faults GROUP BY ALL"""


def late_trip_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of record arrival delays in months, to show when monthly metrics can be finalized."""
    return arrival_delays(DataFolder(spark, data_dir).trips)


ARRIVAL_DELAYS_SQL = f"""{WITH_TRIPS},
delays AS (
    SELECT taxi_type, date_diff('month', date_trunc('month', pickup_date), source_month)::INT AS months_late,
        count(*) AS trips, round(coalesce(fsum(congestion_surcharge) FILTER (paid), 0), 2) AS gross_revenue
    FROM trips WHERE pickup_date IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * sum(trips) OVER (PARTITION BY taxi_type ORDER BY months_late)
    / sum(trips) OVER (PARTITION BY taxi_type) AS cumulative_pct
FROM delays"""


def repeated_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip records within and across files."""
    return find_duplicate_records(DataFolder(spark, data_dir).trips)


REPEATED_RECORDS_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, {TRIP_COLUMNS_SQL}, count(*) AS copies,
    min(source_month) AS first_source_month, max(source_month) AS last_source_month
FROM trips GROUP BY ALL HAVING count(*) > 1"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to recorded charges and return match counts and cancelled amounts per vendor."""
    return match_refunds(DataFolder(spark, data_dir).trips)


MATCHED_REFUNDS_SQL = f"""{WITH_TRIPS},
numbered AS (
    SELECT taxi_type, vendor_id, fare_amount AS fare, coalesce(congestion_surcharge, 0) AS surcharge,
        dense_rank() OVER (ORDER BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
            pickup_location_id, dropoff_location_id) AS ride
    FROM trips
),
copies AS (SELECT *, row_number() OVER (PARTITION BY ride, fare, surcharge) AS nth FROM numbered)
SELECT refund.taxi_type, refund.vendor_id, count(*) AS refunds, count(charge.ride) AS matched,
    count(*) - count(charge.ride) AS unmatched, round(coalesce(fsum(charge.fare), 0), 2) AS cancelled_fare,
    round(coalesce(fsum(charge.surcharge), 0), 2) AS cancelled_surcharge
FROM copies refund
LEFT JOIN copies charge ON charge.ride = refund.ride AND charge.nth = refund.nth
    AND charge.fare = -refund.fare AND charge.surcharge = -refund.surcharge
WHERE refund.fare < 0 GROUP BY ALL"""


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each reissued file against its previous version, counting unchanged, added and removed records."""
    data = DataFolder(spark, data_dir)
    return compare_deliveries(
        data.reissues, data.trip_files.among(collect_fleet_months(data.reissues)).read()
    )


REISSUE_CHANGES_SQL = f"""{WITH_TRIPS}, {DELIVERIES_CTE},
versions AS (SELECT * FROM trips UNION ALL BY NAME SELECT * FROM deliveries),
successions AS (
    SELECT taxi_type AS fleet, source_month AS month, issued_at AS next_issue,
        lag(issued_at) OVER (PARTITION BY taxi_type, source_month ORDER BY issued_at) AS previous_issue
    FROM (SELECT DISTINCT taxi_type, source_month, issued_at FROM deliveries)
),
later AS (SELECT taxi_type, source_month, issued_at, {TRIP_COLUMNS_SQL} FROM deliveries),
earlier AS (
    SELECT taxi_type, source_month, next_issue AS issued_at, {TRIP_COLUMNS_SQL}
    FROM versions JOIN successions
    ON taxi_type = fleet AND source_month = month AND issued_at IS NOT DISTINCT FROM previous_issue
),
fates AS (
    SELECT *, 0 AS fate FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL SELECT *, 1 FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT *, -1 FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT taxi_type, source_month, issued_at, count(*) FILTER (fate = 0) AS kept,
    count(*) FILTER (fate = 1) AS added, count(*) FILTER (fate = -1) AS removed,
    round(coalesce(fsum(fate * congestion_surcharge), 0), 2) AS surcharge_change
FROM fates GROUP BY ALL"""


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible, weighted sample of ``size`` trips per monthly file for spot checks."""
    return stratified_sample(
        DataFolder(spark, data_dir).trips, list(FILE_KEY_SCHEMA), size, seed
    )


def suspicious_trip_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute an anomaly score for every non-ghost trip, relative to its route."""
    clean_df, _ = split_ghosts(DataFolder(spark, data_dir).trips, settings)
    return score_trips(clean_df, settings)


def geofence_trip_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine trips whose recorded distance is too short to connect their zones, and count them per route."""
    data = DataFolder(spark, data_dir)
    return GeofenceQuarantine(spark, output_dir or new_scratch_path(spark)).validate(
        data.trips, data.shapes
    )
