"""Aggregations of daily weather data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero
from tollscope.operators.ranking import with_rank
from tollscope.settings import DEFAULT_SETTINGS, Settings


def is_rainy(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.col("precipitation_mm") >= settings.rainy_mm


def round_precipitation(total: Column) -> Column:
    """Round a precipitation total to three decimals, so that equal totals tie regardless of summation order."""
    return F.round(coalesce_zero(total), 3)


def filter_rainy_days(
    weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return weather.filter(is_rainy(settings))


def compute_monthly_precipitation(weather: DataFrame) -> DataFrame:
    """Compute monthly totals and flag one month per year as ``is_wettest``; ties go to the earlier month."""
    totals = weather.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(round_precipitation(F.sum("precipitation_mm")).alias("precipitation_mm"))
    ranked = with_rank(totals, [F.desc("precipitation_mm"), "month"], within=["year"])
    return ranked.withColumn("is_wettest", F.col("rank") == 1).drop("rank")


def compute_weather_metrics(
    weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute eight summary statistics as rows of ``metric`` and ``value``."""
    # These are the published metric names. The rainy-day threshold is inclusive, although the name says ">".
    metrics = {
        "Total Days": F.count("*"),
        f"Rainy Days (>{settings.rainy_mm:g}mm)": F.count_if(is_rainy(settings)),
        "Total Precipitation (mm)": coalesce_zero(F.sum("precipitation_mm")),
        "Average Daily Precip (mm)": F.avg("precipitation_mm"),
        "Max Daily Precip (mm)": F.max("precipitation_mm"),
        "Average Temperature (°C)": F.avg("temperature_mean_c"),
        "Coldest Day (°C)": F.min("temperature_min_c"),
        "Hottest Day (°C)": F.max("temperature_max_c"),
    }
    metrics_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    return weather.agg(metrics_map.alias("figures")).select(
        F.explode("figures").alias("metric", "value")
    )
