"""Queries for the effect of the toll on traffic speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.models.bootstrap import speed_change_interval
from tollscope.models.trip_time import predict_times_without_toll
from tollscope.operators import speed
from tollscope.operators.occupancy import hourly_concurrent_trips
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.queries.shared_sql import WITH_TRIPS
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder

_WITH_SPEED_CELLS = f"""{WITH_TRIPS},
cells AS (
    SELECT hour(pickup_datetime)::INT AS hour, (isodow(pickup_date) - 1)::INT AS day_of_week,
        dayname(pickup_date) AS day_name, avg(speed_mph) AS mean_mph,
        avg(speed_mph) FILTER (first_quarter_of = 2024) AS mph_2024,
        avg(speed_mph) FILTER (first_quarter_of = 2025) AS mph_2025
    FROM yellow WHERE tolled AND moving GROUP BY ALL
)"""


def velocity_heatmap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the mean speed of yellow taxi toll-zone trips by hour and weekday."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir, settings=settings).run(
        published.SPEEDS_RESULT
    )


VELOCITY_HEATMAP_SQL = (
    f"{_WITH_SPEED_CELLS} SELECT hour, day_of_week, mean_mph AS speed_mph FROM cells"
)


def speed_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot mean toll-zone speeds into one row per weekday and one column per hour."""
    return speed.pivot_speed_by_hour(
        speed.compute_speed_by_hour_and_weekday(
            _load_yellow_toll_traffic(spark, data_dir, settings)
        )
    )


_HOUR_COLUMNS = ", ".join(
    f"max(mean_mph) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24)
)
SPEED_MATRIX_SQL = f"{_WITH_SPEED_CELLS} SELECT day_of_week, day_name, {_HOUR_COLUMNS} FROM cells GROUP BY ALL"


def speed_daypart_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return overall, peak and off-peak toll-zone speeds before and after the toll started."""
    return speed.compute_speed_by_daypart(
        _load_yellow_toll_traffic(spark, data_dir, settings), settings
    )


SPEED_BY_DAYPART_SQL = f"""{_WITH_SPEED_CELLS}
SELECT daypart, avg(mean_mph) AS speed_mph, avg(mph_2024) AS before_mph, avg(mph_2025) AS after_mph,
    100 * (after_mph - before_mph) / before_mph AS pct_change
FROM (SELECT unnest(['overall', 'peak', 'off_peak']) AS daypart)
LEFT JOIN cells ON daypart = 'overall' OR (daypart = 'peak' AND hour IN (8, 9))
    OR (daypart = 'off_peak' AND hour NOT BETWEEN 7 AND 21)
GROUP BY daypart"""


def speed_before_after(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare toll-zone speed by hour and weekday in the first tolled quarter with a year earlier."""
    return speed.compute_speed_change_grid(
        _load_yellow_toll_traffic(spark, data_dir, settings), settings
    )


SPEED_BEFORE_AFTER_SQL = f"""{_WITH_SPEED_CELLS},
speeds AS (SELECT unnest([mph_2024, mph_2025]) AS mph FROM cells)
SELECT hour, day_of_week, mph_2024 AS before_mph, mph_2025 AS after_mph, after_mph - before_mph AS change_mph,
    100 * change_mph / before_mph AS pct_change,
    (SELECT min(mph) FROM speeds) AS scale_min, (SELECT max(mph) FROM speeds) AS scale_max
FROM cells WHERE coalesce(mph_2024, mph_2025) IS NOT NULL"""


def speed_change_vs_control(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the toll's effect on speed by difference-in-differences, to control for citywide trends."""
    data = DataFolder(spark, data_dir)
    valid_trips_df = speed.filter_valid_speed_trips(data.trips, settings)
    return speed.compute_speed_change_vs_control(
        valid_trips_df, data.toll_zone, settings
    )


SPEED_CHANGE_VS_CONTROL_SQL = f"""{WITH_TRIPS},
daily AS (
    SELECT taxi_type, first_quarter_of = 2025 AS later, avg(speed_mph) FILTER (tolled) AS toll,
        avg(speed_mph) FILTER (NOT tolled) AS control
    FROM trips WHERE moving AND first_quarter_of IN (2024, 2025) GROUP BY taxi_type, later, pickup_date
)
SELECT taxi_type, count(*) FILTER (NOT later) AS before_days, count(*) FILTER (later) AS after_days,
    avg(toll) FILTER (later) - avg(toll) FILTER (NOT later) AS toll_change_mph,
    avg(control) FILTER (later) - avg(control) FILTER (NOT later) AS control_change_mph,
    toll_change_mph - control_change_mph AS effect_mph,
    sqrt(var_samp(toll - control) FILTER (NOT later) / before_days
        + var_samp(toll - control) FILTER (later) / after_days) AS std_error
FROM daily WHERE toll + control IS NOT NULL GROUP BY taxi_type"""


def approx_speed_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return approximate toll-zone speed percentiles by hour and weekday."""
    return speed.estimate_speed_percentiles(
        _load_yellow_toll_traffic(spark, data_dir, settings)
    )


def matched_route_time_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare median travel times on the same routes before and after the toll started."""
    return speed.compute_route_time_change(
        _load_yellow_toll_traffic(spark, data_dir, settings), settings
    )


ROUTE_TIME_CHANGE_SQL = f"""{WITH_TRIPS}
SELECT pickup_location_id, dropoff_location_id,
    count(*) FILTER (first_quarter_of = 2024) AS before_trips,
    count(*) FILTER (first_quarter_of = 2025) AS after_trips,
    median(seconds) FILTER (first_quarter_of = 2024) AS before_seconds,
    median(seconds) FILTER (first_quarter_of = 2025) AS after_seconds,
    after_seconds / before_seconds AS time_ratio
FROM yellow WHERE tolled AND moving AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2 HAVING before_trips > 0 AND after_trips > 0"""


def trip_time_without_toll_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the duration of each post-toll yellow taxi toll-zone trip under pre-toll traffic conditions."""
    return predict_times_without_toll(
        _load_yellow_toll_traffic(spark, data_dir, settings), settings
    )


def speed_change_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each fleet's change in toll-zone speed with a 95% bootstrap confidence interval."""
    data = DataFolder(spark, data_dir)
    return speed_change_interval(
        speed.get_toll_traffic(data.trips, data.toll_zone, settings), settings
    )


def toll_trips_under_way(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the average and peak number of concurrent toll-zone trips in each hour."""
    data = DataFolder(spark, data_dir)
    return hourly_concurrent_trips(
        speed.get_toll_traffic(data.trips, data.toll_zone, settings)
    )


TRIPS_UNDER_WAY_SQL = f"""{WITH_TRIPS},
touched AS (
    SELECT pickup_datetime, dropoff_datetime,
        unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM trips WHERE tolled AND moving
),
pieces AS (
    SELECT hour_start, greatest(pickup_datetime, hour_start) AS starts,
        least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS stops
    FROM touched
),
levels AS (
    SELECT hour_start, moment, count(*) AS under_way
    FROM (SELECT DISTINCT hour_start, starts AS moment FROM pieces) JOIN pieces USING (hour_start)
    WHERE starts <= moment AND moment < stops GROUP BY ALL
)
SELECT hour_start, count(*) AS trips, sum(epoch_us(stops) - epoch_us(starts)) / 3.6e9 AS avg_under_way,
    max(peak) AS peak_under_way
FROM pieces JOIN (SELECT hour_start, max(under_way) AS peak FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY ALL"""


def _load_yellow_toll_traffic(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return speed.get_toll_traffic(data.yellow_trips, data.toll_zone, settings)
