"""Measure how demand responds to rain. "Elasticity" here means a correlation, not a price elasticity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import month_name, month_start
from tollscope.functions.numeric import (
    coalesce_zero,
    pearson,
    percent_change,
    has_variation,
)
from tollscope.functions.trips import has, pickup_date
from tollscope.functions.verdicts import (
    RAIN_BY_FLEET_SCALE,
    RAIN_REPORT_SCALE,
    CorrelationScale,
)
from tollscope.operators.tally import AggregationSpec
from tollscope.operators.weather import is_rainy, round_precipitation
from tollscope.operators.zones import coalesce_unknown, with_zone_columns
from tollscope.runtime import checkpoint
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Settings

TRENDLINE_POINTS = 100


def daily_demand(
    trips: DataFrame, weather: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count trips per day and inner-join the weather. Most other operators here take this as input."""
    return demand_tally(weather, by).of(trips)


def demand_tally(weather: DataFrame, by: Sequence[str] = ()) -> AggregationSpec:
    return AggregationSpec(
        where=has("pickup_datetime"),
        keys={name: F.col(name) for name in by} | {"date": pickup_date()},
        counts={"trip_count": F.lit(True)},
        finish=lambda daily_counts: daily_counts.join(weather, "date").withColumn(
            "month", F.month("date")
        ),
    )


def demand_by_rain_band(
    demand: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute mean demand on ``dry``, ``rainy`` and ``heavy`` days. Heavy days also count as rainy."""
    bands = _rain_band_conditions(settings)
    band_stats = [
        F.struct(
            F.lit(name).alias("band"),
            F.count_if(condition).alias("days"),
            _mean_trips(condition).alias("avg_trips"),
            _change_from_dry(condition, settings).alias("pct_change"),
        )
        for name, condition in bands.items()
    ]
    return demand.agg(F.array(*band_stats).alias("lines")).select(F.inline("lines"))


def elasticity_record(
    demand: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the correlation, its interpretation, dry vs. rainy demand and the wettest month."""
    bands = _rain_band_conditions(settings)
    monthly_mm = round_precipitation(
        F.sum("precipitation_mm").over(Window.partitionBy("month"))
    )
    summary = demand.withColumn("monthly_mm", monthly_mm).agg(
        _correlation().alias("correlation"),
        _mean_trips(bands["dry"]).alias("avg_trips_dry_days"),
        _mean_trips(bands["rainy"]).alias("avg_trips_rainy_days"),
        _change_from_dry(bands["rainy"], settings).alias("pct_change_rainy"),
        F.count_if(bands["dry"]).alias("num_dry_days"),
        F.count_if(bands["rainy"]).alias("num_rainy_days"),
        month_name(F.max_by("month", F.struct("monthly_mm", -F.col("month")))).alias(
            "wettest_month"
        ),
        F.max("monthly_mm").alias("wettest_month_precipitation_mm"),
    )
    interpretation = RAIN_REPORT_SCALE.read("correlation").alias(
        "elasticity_interpretation"
    )
    return summary.select("correlation", interpretation, *summary.columns[1:])


def elasticity_overview(
    demand: DataFrame,
    by: Sequence[str] = (),
    scale: CorrelationScale = RAIN_BY_FLEET_SCALE,
) -> DataFrame:
    """Summarise each group's date coverage, correlation and its ``interpretation`` on ``scale``."""
    overview = demand.groupBy(*by).agg(
        F.count("*").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.avg("trip_count").alias("avg_daily_trips"),
        _correlation().alias("correlation"),
    )
    return overview.withColumn("interpretation", scale.read("correlation"))


def response_by_site(
    trips: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the audit year's wettest month and rain-demand statistics per weather ``site_id``."""
    in_audit_year = F.year("date") == settings.audit_year
    daily_counts = (
        trips.groupBy(pickup_date().alias("date"))
        .agg(F.count("*").alias("trip_count"))
        .filter(in_audit_year)
    )
    # The daily counts have at most 366 rows, so they are safe to broadcast.
    site_days = (
        weather.filter(in_audit_year)
        .join(F.broadcast(daily_counts), "date", "left")
        .repartition("site_id")
    )
    month = F.month("date")
    bands = _rain_band_conditions(settings)
    monthly_mm = round_precipitation(
        F.sum("precipitation_mm").over(Window.partitionBy("site_id", month))
    )
    return (
        site_days.withColumn("monthly_mm", monthly_mm)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("weather_days"),
            F.max_by(month, F.struct("monthly_mm", -month)).alias("wettest_month"),
            F.max("monthly_mm").alias("wettest_month_mm"),
            F.count_if(has("trip_count", "precipitation_mm")).alias("matched_days"),
            _correlation().alias("correlation"),
            _mean_trips(bands["dry"]).alias("avg_trips_dry"),
            _mean_trips(bands["rainy"]).alias("avg_trips_rainy"),
        )
    )


def trendline(demand: DataFrame, num_points: int = TRENDLINE_POINTS) -> DataFrame:
    """Return evenly spaced points on the least-squares fit of trips on precipitation; empty if it is undefined."""
    regression = demand.agg(
        F.min("precipitation_mm").alias("low"),
        F.max("precipitation_mm").alias("high"),
        F.regr_slope("trip_count", "precipitation_mm").alias("slope"),
        F.regr_intercept("trip_count", "precipitation_mm").alias("intercept"),
    ).filter("low < high")
    x = F.col("low") + F.col("point") * (F.col("high") - F.col("low")) / (
        num_points - 1
    )
    return regression.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    ).select(
        "point",
        x.alias("precipitation_mm"),
        (F.col("intercept") + F.col("slope") * x).alias("fitted_trips"),
        "slope",
        "intercept",
    )


def sensitivity_by_zone(
    trips: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each pickup zone's rain sensitivity over all days with a trip in the city and a rain reading.

    A day with no pickups in the zone counts as zero trips. Such days do not affect the zone's sums, so
    they are accounted for using the citywide day statistics instead of being materialised as rows.
    """
    valid_weather = weather.select("date", "precipitation_mm").dropna()
    zone_days = checkpoint(daily_demand(trips, valid_weather, ["pickup_location_id"]))
    bands = _rain_band_conditions(settings)
    precipitation = F.col("precipitation_mm")
    trip_count = F.col("trip_count")
    global_aggs = F.struct(
        F.count("*").alias("days"),
        F.count_if(bands["dry"]).alias("dry_days"),
        F.count_if(bands["rainy"]).alias("rainy_days"),
        F.avg(precipitation).alias("mean_mm"),
        F.when(has_variation(precipitation), F.var_pop(precipitation)).alias(
            "variance_mm"
        ),
    )
    global_stats = (
        zone_days.select("date", precipitation).distinct().agg(global_aggs).scalar()
    )
    zone_stats = (
        zone_days.filter(has("pickup_location_id"))
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(
            F.sum(trip_count).alias("trips"),
            F.sum(F.when(bands["dry"], trip_count)).alias("dry_trips"),
            F.sum(F.when(bands["rainy"], trip_count)).alias("rainy_trips"),
            F.count("*").alias("active_days"),
            F.avg(trip_count).alias("active_mean"),
            F.avg(precipitation).alias("active_mean_mm"),
            F.when(has_variation(trip_count), F.var_pop(trip_count))
            .otherwise(0.0)
            .alias("active_variance"),
            F.covar_pop(trip_count, precipitation).alias("active_covariance"),
        )
        .withColumn("study", global_stats)
    )
    # Compute the moments of a mixture of the zone's active days (weight active_share) and zero-trip days.
    active_share = F.col("active_days") / F.col("study.days")
    active_mean = F.col("active_mean")
    variance = active_share * (
        F.col("active_variance") + (1 - active_share) * active_mean * active_mean
    )
    mean_mm_diff = F.col("active_mean_mm") - F.col("study.mean_mm")
    covariance = active_share * (
        F.col("active_covariance") + active_mean * mean_mm_diff
    )
    return zone_stats.select(
        "location_id",
        "trips",
        coalesce_zero(F.try_divide("dry_trips", "study.dry_days")).alias(
            "avg_trips_dry"
        ),
        coalesce_zero(F.try_divide("rainy_trips", "study.rainy_days")).alias(
            "avg_trips_rainy"
        ),
        F.try_divide(covariance, F.sqrt(variance * F.col("study.variance_mm"))).alias(
            "correlation"
        ),
    )


def heavy_rain_revenue(
    trips: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate revenue per fleet and month from a surcharge on days strictly above the heavy-rain threshold."""
    is_liable = F.col("precipitation_mm") > settings.heavy_rain_mm
    monthly_totals = (
        daily_demand(trips, weather, ["taxi_type"])
        .groupBy("taxi_type", month_start("date").alias("pickup_month"))
        .agg(
            F.sum("trip_count").alias("trips"),
            F.count_if(is_liable).alias("liable_days"),
            coalesce_zero(F.sum(F.when(is_liable, F.col("trip_count")))).alias(
                "liable_trips"
            ),
        )
    )
    return monthly_totals.withColumn(
        "revenue", F.col("liable_trips") * float(settings.rain_surcharge)
    )


def demand_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each fleet's pickups per date and borough. Supports batch and streaming DataFrames."""
    return (
        with_zone_columns(
            trips.filter(has("pickup_datetime")), zones, "pickup_location_id", "borough"
        )
        .groupBy(
            pickup_date().alias("date"), coalesce_unknown("borough").alias("borough")
        )
        .agg(
            *(
                F.count_if(F.col("taxi_type") == fleet).alias(f"{fleet}_trips")
                for fleet in FLEETS
            )
        )
    )


def with_rain(
    df: DataFrame, weather: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``precipitation_mm`` and ``is_rainy`` by joining on ``date``. Both are null if unknown."""
    enriched = df.join(weather.select("date", "precipitation_mm"), "date", "left")
    return enriched.withColumn("is_rainy", is_rainy(settings))


def _rain_band_conditions(settings: Settings) -> dict[str, Column]:
    is_heavy = F.col("precipitation_mm") >= settings.heavy_rain_mm
    return {"dry": ~is_rainy(settings), "rainy": is_rainy(settings), "heavy": is_heavy}


def _mean_trips(condition: Column) -> Column:
    return coalesce_zero(F.avg(F.when(condition, F.col("trip_count"))))


def _change_from_dry(condition: Column, settings: Settings) -> Column:
    return coalesce_zero(
        percent_change(_mean_trips(~is_rainy(settings)), _mean_trips(condition))
    )


def _correlation() -> Column:
    return pearson("precipitation_mm", "trip_count")
