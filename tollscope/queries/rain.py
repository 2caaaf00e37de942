"""Queries for the effect of rain on trip demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.functions.verdicts import extract_verdict_label
from tollscope.models.regressions import weather_effects
from tollscope.operators import rain
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.plans.weather_cache import CACHE_FOLDER, WeatherCache
from tollscope.queries.shared_sql import (
    DEMAND_CTE,
    RAIN_CORRELATION_EXPR,
    RAIN_LABEL_EXPR,
    WITH_RESPONSE_DAYS,
    WITH_TRIPS,
)
from tollscope.runtime import new_scratch_path
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.storage import StoragePath

_WITH_DAILY_DEMAND = f"""{WITH_TRIPS}, {DEMAND_CTE},
yellow_days AS (SELECT * EXCLUDE (taxi_type) FROM demand WHERE taxi_type = 'yellow')"""


def daily_trips_with_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return daily yellow taxi trip counts joined with daily weather."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir).run(
        published.DAILY_DEMAND_RESULT
    )


DAILY_DEMAND_SQL = (
    f"{_WITH_DAILY_DEMAND} SELECT *, month(date)::INT AS month FROM yellow_days"
)


def rain_elasticity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return a single-row summary of the rain elasticity of yellow taxi demand."""
    elasticity_df = TripAnalysis(
        DataFolder(spark, data_dir), output_dir, settings=settings
    ).run(published.RAIN_ELASTICITY_RESULT)
    renamed_df = elasticity_df.withColumnRenamed(
        "elasticity_interpretation", "elasticity_label"
    )
    return renamed_df.withColumn(
        "elasticity_label", extract_verdict_label("elasticity_label")
    )


RAIN_ELASTICITY_SQL = f"""{_WITH_DAILY_DEMAND},
wettest AS (
    SELECT monthname(min(date)) AS name, round(coalesce(fsum(precipitation_mm), 0), 3) AS total
    FROM yellow_days GROUP BY month(date) ORDER BY total DESC, month(date) LIMIT 1
)
SELECT {RAIN_CORRELATION_EXPR} AS correlation, {RAIN_LABEL_EXPR} AS elasticity_label,
    coalesce(avg(trip_count) FILTER (precipitation_mm < 1), 0) AS avg_trips_dry_days,
    coalesce(avg(trip_count) FILTER (precipitation_mm >= 1), 0) AS avg_trips_rainy_days,
    coalesce(100 * (avg_trips_rainy_days / nullif(avg_trips_dry_days, 0) - 1), 0) AS pct_change_rainy,
    count(*) FILTER (precipitation_mm < 1) AS num_dry_days,
    count(*) FILTER (precipitation_mm >= 1) AS num_rainy_days,
    (SELECT name FROM wettest) AS wettest_month, (SELECT total FROM wettest) AS wettest_month_precipitation_mm
FROM yellow_days"""


def rain_band_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean yellow taxi trip count on dry, rainy and heavy-rain days."""
    data = DataFolder(spark, data_dir)
    return rain.demand_by_rain_band(
        rain.daily_demand(data.yellow_trips, data.weather), settings
    )


RAIN_BAND_DEMAND_SQL = f"""{_WITH_DAILY_DEMAND},
bands AS (
    SELECT band, count(date) AS days, coalesce(avg(trip_count), 0) AS avg_trips
    FROM (SELECT unnest(['dry', 'rainy', 'heavy']) AS band)
    LEFT JOIN yellow_days ON CASE band WHEN 'dry' THEN precipitation_mm < 1
        WHEN 'rainy' THEN precipitation_mm >= 1 ELSE precipitation_mm >= 10 END
    GROUP BY band
)
SELECT *,
    coalesce(100 * (avg_trips / (SELECT nullif(avg_trips, 0) FROM bands WHERE band = 'dry') - 1), 0)
        AS pct_change
FROM bands"""


def rain_correlation_by_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily trips with precipitation per fleet, and report the sample size and date range."""
    data = DataFolder(spark, data_dir)
    return rain.elasticity_overview(
        rain.daily_demand(data.trips, data.weather, ["taxi_type"]), ["taxi_type"]
    )


RAIN_CORRELATION_BY_FLEET_SQL = f"""{WITH_TRIPS}, {DEMAND_CTE}
SELECT taxi_type, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
    avg(trip_count) AS avg_daily_trips, {RAIN_CORRELATION_EXPR} AS correlation,
    CASE WHEN correlation < -0.3 THEN 'Elastic (rain significantly reduces demand)'
        WHEN correlation < -0.1 THEN 'Moderately elastic'
        WHEN correlation < 0.1 THEN 'Inelastic (rain has little effect)'
        ELSE 'Positive correlation (unusual - may indicate other factors)' END AS interpretation
FROM demand GROUP BY taxi_type"""


def demand_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 points on the linear regression line of daily yellow taxi trips against precipitation."""
    data = DataFolder(spark, data_dir)
    return rain.trendline(rain.daily_demand(data.yellow_trips, data.weather))


DEMAND_TRENDLINE_SQL = f"""{_WITH_DAILY_DEMAND},
fit AS (
    SELECT min(precipitation_mm) AS low, max(precipitation_mm) AS high,
        regr_slope(trip_count, precipitation_mm) AS slope,
        regr_intercept(trip_count, precipitation_mm) AS intercept
    FROM yellow_days
)
SELECT point, low + point * (high - low) / 99 AS precipitation_mm,
    intercept + slope * precipitation_mm AS fitted_trips, slope, intercept
FROM (SELECT *, unnest(range(100))::INT AS point FROM fit WHERE low < high)"""


def rain_sensitivity_by_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rain sensitivity of yellow taxi demand for each pickup zone."""
    data = DataFolder(spark, data_dir)
    return rain.sensitivity_by_zone(data.yellow_trips, data.weather, settings)


RAIN_SENSITIVITY_SQL = f"""
WITH pickups AS (
    SELECT pulocationid AS location_id, tpep_pickup_datetime::DATE AS date, count(*) AS n
    FROM yellow_tripdata GROUP BY ALL
),
zone_days AS (
    SELECT date, precipitation_mm,
        unnest((SELECT list_distinct(list(location_id)) FROM pickups)) AS location_id
    FROM weather_daily WHERE precipitation_mm IS NOT NULL AND date IN (SELECT date FROM pickups)
),
series AS (SELECT *, coalesce(n, 0) AS trip_count FROM zone_days LEFT JOIN pickups USING (location_id, date))
SELECT location_id, sum(trip_count)::BIGINT AS trips,
    coalesce(avg(trip_count) FILTER (precipitation_mm < 1), 0) AS avg_trips_dry,
    coalesce(avg(trip_count) FILTER (precipitation_mm >= 1), 0) AS avg_trips_rainy,
    {RAIN_CORRELATION_EXPR} AS correlation
FROM series GROUP BY location_id HAVING sum(trip_count) > 0"""


def rain_surcharge_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate revenue from a heavy-rain surcharge by fleet and month, assuming demand is unchanged."""
    data = DataFolder(spark, data_dir)
    return rain.heavy_rain_revenue(data.trips, data.weather, settings)


RAIN_SURCHARGE_REVENUE_SQL = f"""{WITH_TRIPS}
SELECT taxi_type, date_trunc('month', date)::DATE AS pickup_month, count(*) AS trips,
    count(DISTINCT date) FILTER (precipitation_mm > 10) AS liable_days,
    count(*) FILTER (precipitation_mm > 10) AS liable_trips, 1.5::DOUBLE * liable_trips AS revenue
FROM trips JOIN weather_daily ON date = pickup_date GROUP BY 1, 2"""


def demand_weather_regression(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress each fleet's daily demand on rain, controlling for temperature, weekends and the toll."""
    data = DataFolder(spark, data_dir)
    return weather_effects(data.trips, data.weather, settings)


def rain_audit_from_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rebuild: bool = False,
) -> DataFrame:
    """Return the rain sensitivity of yellow taxi demand per weather site, using cached weather API data."""
    data = DataFolder(spark, data_dir)
    output_path = StoragePath(spark, output_dir or new_scratch_path(spark))
    cache = WeatherCache(spark, str(output_path / CACHE_FOLDER))
    weather_df = cache.daily_weather(lambda: data.weather_replies, rebuild)
    attempt_path = str((output_path / "rain_by_site").next_numbered("attempt"))
    rain.response_by_site(data.yellow_trips, weather_df, settings).write.parquet(
        attempt_path
    )
    return spark.read.parquet(attempt_path)


RAIN_BY_SITE_SQL = f"""{WITH_RESPONSE_DAYS},
site_days AS (
    SELECT site_id, date, precipitation_mm FROM reply_days WHERE year(date) = 2025
    QUALIFY 1 = row_number() OVER (
        PARTITION BY site_id, date ORDER BY fetched_at DESC, response_id DESC, position DESC
    )
),
site_months AS (
    SELECT site_id, month(date)::INT AS wettest_month,
        round(coalesce(fsum(precipitation_mm), 0), 3) AS wettest_month_mm
    FROM site_days GROUP BY ALL
),
wettest AS (
    SELECT * FROM site_months
    QUALIFY 1 = row_number() OVER (PARTITION BY site_id ORDER BY wettest_month_mm DESC, wettest_month)
),
daily AS (SELECT tpep_pickup_datetime::DATE AS date, count(*) AS trip_count FROM yellow_tripdata GROUP BY ALL)
SELECT site_id, count(*) AS weather_days, wettest_month, wettest_month_mm,
    count(trip_count + precipitation_mm) AS matched_days, {RAIN_CORRELATION_EXPR} AS correlation,
    coalesce(avg(trip_count) FILTER (precipitation_mm < 1), 0) AS avg_trips_dry,
    coalesce(avg(trip_count) FILTER (precipitation_mm >= 1), 0) AS avg_trips_rainy
FROM site_days JOIN wettest USING (site_id) LEFT JOIN daily USING (date) GROUP BY ALL"""
