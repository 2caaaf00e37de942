"""CTEs and SQL expressions shared by the DuckDB versions of the queries."""

TRIP_COLUMNS_SQL = """pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_distance,
    fare_amount, total_amount, tip_amount, congestion_surcharge, vendor_id"""

# Match NaN as a string because DuckDB's optimizer can drop a numeric NaN check on Parquet input.
NAN_TO_NULL_SQL = ", ".join(
    f"if({name}::VARCHAR LIKE '%nan', NULL, {name}) AS {name}"
    for name in (
        "trip_distance",
        "fare_amount",
        "total_amount",
        "tip_amount",
        "congestion_surcharge",
    )
)

GHOST_RULES_SQL = """(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds,
    trip_distance / nullif(seconds / 3600, 0) AS speed_mph,
    coalesce(speed_mph > 65, false) AS is_impossible_physics,
    coalesce(seconds < 60 AND fare_amount > 20, false) AS is_teleporter,
    coalesce(trip_distance = 0 AND fare_amount > 0, false) AS is_stationary,
    is_impossible_physics OR is_teleporter OR is_stationary AS is_ghost_trip"""

# Defines `fleets`, `trips` (the union of both fleets, with derived columns) and `yellow`.
WITH_TRIPS = f"""
WITH fleets (taxi_type) AS (VALUES ('yellow'), ('green')),
stacked AS (
    SELECT *, 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT *, 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime,
        lpep_dropoff_datetime AS dropoff_datetime
    FROM green_tripdata
),
unified AS (
    SELECT taxi_type, source_month, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, vendorid AS vendor_id, {NAN_TO_NULL_SQL},
        coalesce(pulocationid IN (SELECT locationid FROM toll_zones), false) AS starts_inside,
        coalesce(dolocationid IN (SELECT locationid FROM toll_zones), false) AS ends_inside
    FROM stacked
),
trips AS (
    SELECT *, {GHOST_RULES_SQL},
        pickup_datetime::DATE AS pickup_date,
        pickup_date >= DATE '2025-01-05' AS since_toll,
        CASE WHEN month(pickup_date) <= 3 THEN year(pickup_date) END AS first_quarter_of,
        starts_inside OR ends_inside AS tolled,
        CASE WHEN NOT tolled THEN 'external' WHEN NOT starts_inside THEN 'entering'
            WHEN NOT ends_inside THEN 'exiting' ELSE 'internal' END AS direction,
        coalesce(congestion_surcharge, 0) > 0 AS paid,
        coalesce(congestion_surcharge, 0) = 0 AS unpaid,
        coalesce(seconds > 36 AND seconds < 10800 AND speed_mph > 0 AND speed_mph < 65, false) AS moving,
        CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL
            THEN least(100, greatest(0, 100 * tip_amount / fare_amount)) END AS tip_pct
    FROM unified
),
yellow AS (SELECT * FROM trips WHERE taxi_type = 'yellow')"""

# Defines `deliveries`: rows from republished files, with ghost trip flags.
DELIVERIES_CTE = f"""
deliveries AS (
    SELECT *, {GHOST_RULES_SQL} FROM (SELECT * REPLACE ({NAN_TO_NULL_SQL}) FROM trip_reissues)
)"""

# Defines `demand`: trip counts by fleet and date, joined with daily weather.
DEMAND_CTE = """
demand AS (
    SELECT * FROM (SELECT taxi_type, pickup_date AS date, count(*) AS trip_count FROM trips GROUP BY ALL)
    JOIN weather_daily USING (date)
)"""

RAIN_CORRELATION_EXPR = "nullif(corr(trip_count, precipitation_mm), 'NaN')"
RAIN_LABEL_EXPR = """CASE WHEN correlation < -0.3 THEN 'ELASTIC' WHEN correlation < -0.1 THEN 'MODERATELY ELASTIC'
    WHEN correlation > 0.1 THEN 'INVERSE ELASTIC' ELSE 'INELASTIC' END"""

# Defines `replies` (parsed API responses with an `is_good` flag) and `reply_days` (valid ones exploded by day).
WITH_RESPONSE_DAYS = """
WITH documents AS (
    SELECT response_id, site_id, fetched_at, try_cast(body AS JSON) -> 'daily' AS daily FROM weather_responses
),
replies AS (
    SELECT response_id, site_id, fetched_at,
        try_cast(daily -> 'time' AS DATE[]) AS dates,
        try_cast(daily -> 'precipitation_sum' AS DOUBLE[]) AS rains,
        try_cast(daily -> 'temperature_2m_mean' AS DOUBLE[]) AS means,
        try_cast(daily -> 'temperature_2m_max' AS DOUBLE[]) AS highs,
        try_cast(daily -> 'temperature_2m_min' AS DOUBLE[]) AS lows,
        len(dates) AS size,
        coalesce(list_count(dates) = size AND len(rains) = size AND len(means) = size
            AND len(highs) = size AND len(lows) = size, false) AS is_good
    FROM documents
),
reply_days AS (
    SELECT response_id, site_id, fetched_at, unnest(range(1, size + 1))::INT AS position,
        unnest(dates) AS date, unnest(rains) AS precipitation_mm, unnest(means) AS temperature_mean_c,
        unnest(highs) AS temperature_max_c, unnest(lows) AS temperature_min_c
    FROM replies WHERE is_good
)"""
