"""Estimate the effects of rain on demand and of the surcharge on tips, controlling for other factors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.clock import is_weekend
from tollscope.functions.trips import has_positive_fare, since_toll, tip_percent
from tollscope.models.least_squares import coefficient_table, fit_least_squares
from tollscope.operators.rain import daily_demand
from tollscope.schemas import SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, Settings


def weather_effects(
    trips: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress each fleet's log daily trips on rain, temperature, weekends and the toll."""
    terms = {
        "precipitation_mm": F.col("precipitation_mm"),
        "temperature_mean_c": F.col("temperature_mean_c"),
        "weekend": is_weekend("date"),
        "toll": F.col("date") >= settings.toll_start,
    }
    demand = daily_demand(trips, weather, ["taxi_type"])
    fits = fit_least_squares(demand, F.log("trip_count"), terms, by=["taxi_type"])
    valid_fits = fits.filter(F.col("observations") > len(terms) + 1)
    return coefficient_table(valid_fits, terms).select(
        "taxi_type",
        "term",
        "coefficient",
        "std_error",
        F.col("observations").alias("days"),
    )


def tip_effects(
    clean_trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress trip-level tip percentage on the surcharge, log fare, weekends and the toll."""
    terms = {
        "surcharge": F.col(SURCHARGE_COLUMN),
        "log_fare": F.log("fare_amount"),
        "weekend": is_weekend("pickup_datetime"),
        "toll": since_toll(settings),
    }
    fits = fit_least_squares(
        clean_trips.filter(has_positive_fare()), tip_percent(), terms
    )
    return coefficient_table(fits, terms).select(
        "term", "coefficient", F.col("observations").alias("trips")
    )
