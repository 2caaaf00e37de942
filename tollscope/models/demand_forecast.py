"""Forecast daily demand for a month whose data has not been published yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import DAY_NAMES
from tollscope.functions.trips import pickup_date
from tollscope.models.least_squares import fit_least_squares, linear_prediction
from tollscope.runtime import checkpoint
from tollscope.schemas import FILE_KEY_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings

WEATHER_INPUTS = ("precipitation_mm", "temperature_mean_c")
Z_95 = 1.96


def forecast_month(
    trips: DataFrame,
    weather: DataFrame,
    month: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each fleet's daily trips in ``month``, with a 95% prediction interval, using only earlier files.

    Fits one linear model per fleet, regressing daily trips on weekday, rain, temperature, the toll, and a
    seasonal indicator for that calendar month. Terms that can't be estimated from the history are dropped.
    """
    month = month.replace(day=1)
    days = checkpoint(_with_weather(_build_daily_calendar(trips, month), weather))
    terms = {
        name: F.weekday("date") == weekday
        for weekday, name in enumerate(DAY_NAMES)
        if weekday
    } | {
        "rain": F.log1p(F.greatest("precipitation_mm", F.lit(0.0))),
        "temperature": F.col("temperature_mean_c"),
        "toll": F.col("date") >= settings.toll_start,
        "season": F.month("date") == month.month,
    }
    fits = fit_least_squares(
        days.filter(F.col("date") < month), F.col("trips"), terms, by=["taxi_type"]
    )
    forecast_days = days.filter(F.col("date") >= month).join(fits, "taxi_type")
    forecast = F.greatest(linear_prediction(terms), F.lit(0.0))
    margin = Z_95 * F.sqrt("residual_variance")
    return forecast_days.withColumn("forecast_trips", forecast).select(
        "taxi_type",
        "date",
        *WEATHER_INPUTS,
        "forecast_trips",
        F.greatest(F.col("forecast_trips") - margin, F.lit(0.0)).alias("low_trips"),
        (F.col("forecast_trips") + margin).alias("high_trips"),
        F.col("observations").alias("training_days"),
    )


def _build_daily_calendar(trips: DataFrame, month: date) -> DataFrame:
    """Build each fleet's date spine with daily trip counts, covering its source months and the forecast month.

    Days without trips count as zero. Months without a file are excluded: their few misdated trips don't reflect demand.
    """
    history = trips.filter(F.col("source_month") < month)
    counts = checkpoint(
        history.groupBy(*FILE_KEY_SCHEMA, pickup_date().alias("date")).count()
    )
    months = counts.select(
        "taxi_type", F.explode(F.array("source_month", F.lit(month))).alias("month")
    )
    epoch_day = F.explode(
        F.sequence(F.unix_date("month"), F.unix_date(F.last_day("month")))
    )
    days = months.distinct().withColumn("day", epoch_day)
    daily_counts = counts.groupBy("taxi_type", "date").agg(
        F.sum("count").alias("trips")
    )
    calendar = days.select("taxi_type", F.date_from_unix_date("day").alias("date"))
    return calendar.join(daily_counts, ["taxi_type", "date"], "left").fillna(
        0, ["trips"]
    )


def _with_weather(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Join the weather, imputing missing readings with the calendar-month mean, then the overall mean, then zero."""
    month_window = Window.partitionBy("taxi_type", F.month("date"))
    fleet_window = Window.partitionBy("taxi_type")
    joined = days.join(weather.select("date", *WEATHER_INPUTS), "date", "left")
    return joined.withColumns(
        {
            name: F.coalesce(
                name,
                F.avg(name).over(month_window),
                F.avg(name).over(fleet_window),
                F.lit(0.0),
            )
            for name in WEATHER_INPUTS
        }
    )
