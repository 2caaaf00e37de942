"""Queries that parse, cache and summarize daily weather data from saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.operators.weather import (
    compute_monthly_precipitation,
    compute_weather_metrics,
)
from tollscope.operators.weather_replies import reply_days
from tollscope.plans.weather_cache import WeatherCache, partition_responses_by_status
from tollscope.queries.shared_sql import WITH_RESPONSE_DAYS
from tollscope.runtime import new_scratch_path
from tollscope.schemas import WEATHER_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.storage import StoragePath

_MEASURE_COLUMNS = (
    "precipitation_mm, temperature_mean_c, temperature_max_c, temperature_min_c"
)


def weather_json_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each saved weather response into one row per day. Malformed responses are listed and quarantined."""
    attempt_path = StoragePath(
        spark, output_dir or new_scratch_path(spark)
    ).next_numbered("attempt")
    responses_df = partition_responses_by_status(
        DataFolder(spark, data_dir).weather_replies, str(attempt_path)
    )
    return reply_days(responses_df).select(
        "response_id", "position", "site_id", "status", *WEATHER_SCHEMA
    )


REPLY_ROWS_SQL = f"""{WITH_RESPONSE_DAYS}
SELECT response_id, coalesce(position, 0) AS position, replies.site_id,
    CASE WHEN NOT is_good THEN 'rejected' WHEN size = 0 THEN 'empty' ELSE 'ok' END AS status,
    date, {_MEASURE_COLUMNS}
FROM replies LEFT JOIN reply_days USING (response_id)"""


def weather_cache_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Return the latest weather per site and day, rebuilding the cache from saved responses if needed."""
    cache = WeatherCache(spark, output_dir or new_scratch_path(spark))
    return cache.daily_weather(
        lambda: DataFolder(spark, data_dir).weather_replies, rebuild
    )


LATEST_WEATHER_SQL = f"""{WITH_RESPONSE_DAYS}
SELECT site_id, date, response_id, {_MEASURE_COLUMNS}
FROM reply_days
QUALIFY row_number() OVER (
    PARTITION BY site_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1"""


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation per month, flagging the wettest month of each year."""
    return compute_monthly_precipitation(DataFolder(spark, data_dir).weather)


MONTHLY_PRECIPITATION_SQL = """
SELECT *, row_number() OVER (PARTITION BY year ORDER BY precipitation_mm DESC, month) = 1 AS is_wettest
FROM (
    SELECT year(date)::INT AS year, month(date)::INT AS month,
        round(coalesce(fsum(precipitation_mm), 0), 3) AS precipitation_mm
    FROM weather_daily GROUP BY 1, 2
)"""


def weather_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eight summary metrics for the daily weather data."""
    return compute_weather_metrics(DataFolder(spark, data_dir).weather, settings)


WEATHER_SUMMARY_SQL = """
SELECT unnest(['Total Days', 'Rainy Days (>1mm)', 'Total Precipitation (mm)', 'Average Daily Precip (mm)',
    'Max Daily Precip (mm)', 'Average Temperature (°C)', 'Coldest Day (°C)', 'Hottest Day (°C)']) AS metric,
    unnest([count(*), count(*) FILTER (precipitation_mm >= 1), coalesce(sum(precipitation_mm), 0),
    avg(precipitation_mm), max(precipitation_mm), avg(temperature_mean_c), min(temperature_min_c),
    max(temperature_max_c)]) AS value
FROM weather_daily"""
