"""Traffic speed in the toll zone, derived from taxi trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import day_name
from tollscope.functions.numeric import percent_change
from tollscope.functions.trips import (
    AFTER,
    BEFORE,
    comparison_quarter_label,
    has,
    is_in_comparison_quarters,
    picked_up_during,
    pickup_date,
)
from tollscope.operators.medians import exact_median
from tollscope.operators.tally import AggregationSpec, alias_columns
from tollscope.operators.timing import with_duration_and_speed
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.zone_set import ZoneSet
from tollscope.schemas import ROUTE_KEY
from tollscope.settings import DEFAULT_SETTINGS, Settings

HOURS = range(24)
DAYPARTS = {
    "overall": list(HOURS),
    "peak": [8, 9],
    "off_peak": [22, 23, 0, 1, 2, 3, 4, 5, 6],
}
PERCENTILES = {"p10_mph": 0.1, "p50_mph": 0.5, "p90_mph": 0.9}
MEDIAN_BUCKET_SECONDS = 30.0


def has_valid_speed(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Check that a trip's ``seconds`` and ``speed_mph`` are within the valid ranges."""
    seconds = F.col("seconds")
    speed = F.col("speed_mph")
    has_valid_duration = (seconds > settings.traffic_min_seconds) & (
        seconds < settings.traffic_max_seconds
    )
    return has_valid_duration & (speed > 0) & (speed < settings.traffic_max_mph)


def filter_valid_speed_trips(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return with_duration_and_speed(trips).filter(has_valid_speed(settings))


def with_traffic_columns(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Add the columns required by ``is_toll_traffic``, without filtering any trips."""
    return with_duration_and_speed(with_toll_zone_columns(trips, toll_zone))


def is_toll_traffic(settings: Settings = DEFAULT_SETTINGS) -> Column:
    return F.col("touches_toll_zone") & has_valid_speed(settings)


def get_toll_traffic(
    trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the toll zone trips with a valid speed, which are the ``traffic`` input of the other operators here."""
    return with_traffic_columns(trips, toll_zone).filter(is_toll_traffic(settings))


def compute_speed_by_hour_and_weekday(traffic: DataFrame) -> DataFrame:
    """Compute the unweighted mean trip speed per pickup hour and weekday (Monday is 0)."""
    return build_speed_agg_spec().of(traffic)


def build_speed_agg_spec() -> AggregationSpec:
    return AggregationSpec(
        where=has("speed_mph"),
        keys=build_hour_weekday_keys(),
        means={"speed_mph": F.col("speed_mph")},
    )


def pivot_speed_by_hour(cells: DataFrame) -> DataFrame:
    """Pivot the output of ``compute_speed_by_hour_and_weekday`` to one row per weekday and one column per hour."""
    labelled = cells.withColumns(
        {"day_name": day_name("day_of_week"), "hour": F.format_string("h%02d", "hour")}
    )
    hour_columns = [f"h{hour:02d}" for hour in HOURS]
    return (
        labelled.groupBy("day_of_week", "day_name")
        .pivot("hour", hour_columns)
        .max("speed_mph")
    )


def compute_speed_by_daypart(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute overall, peak and off-peak speed, across all dates and for each comparison quarter.

    Every hour of the week is weighted equally, so a demand shift between hours is not mistaken for a speed-up.
    """
    cells = _group_by_hour_and_weekday(traffic).agg(
        F.avg("speed_mph").alias("speed_mph"), *_build_quarter_speed_aggs(settings)
    )

    def build_daypart_struct(daypart: str, hours: list[int]) -> Column:
        in_daypart = F.col("hour").isin(hours)
        measures = ("speed_mph", "before_mph", "after_mph")
        means = [
            F.avg(F.when(in_daypart, F.col(name))).alias(name) for name in measures
        ]
        return F.struct(F.lit(daypart).alias("daypart"), *means)

    summary = cells.agg(
        F.array(
            *(build_daypart_struct(*daypart) for daypart in DAYPARTS.items())
        ).alias("lines")
    )
    return summary.select(F.inline("lines")).withColumn(
        "pct_change", percent_change("before_mph", "after_mph")
    )


def compute_speed_change_grid(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each comparison quarter's mean speed per hour and weekday, with a shared heatmap scale."""
    return build_speed_change_agg_spec(settings).of(traffic)


def build_speed_change_agg_spec(
    settings: Settings = DEFAULT_SETTINGS,
) -> AggregationSpec:
    means = _build_quarter_speed_columns(settings)
    return AggregationSpec(
        where=is_in_comparison_quarters(settings),
        keys=build_hour_weekday_keys(),
        means=means,
        finish=_with_speed_change,
    )


def _with_speed_change(cells: DataFrame) -> DataFrame:
    global_window = (
        Window.partitionBy()
    )  # A single partition is safe: there are at most 168 rows.
    return cells.withColumns(
        {
            "change_mph": F.col("after_mph") - F.col("before_mph"),
            "pct_change": percent_change("before_mph", "after_mph"),
            "scale_min": F.min(F.least("before_mph", "after_mph")).over(global_window),
            "scale_max": F.max(F.greatest("before_mph", "after_mph")).over(
                global_window
            ),
        }
    )


def compute_speed_change_vs_control(
    valid_trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each fleet's difference-in-differences in speed: toll vs. other trips, across the comparison quarters.

    Each day's speed difference between the two groups is one observation, so citywide effects on that day
    cancel out. ``effect_mph`` is the change in the mean difference, and ``std_error`` is its standard error.
    """
    is_toll_trip = F.col("touches_toll_zone")
    speed = F.col("speed_mph")
    daily_speeds = (
        with_toll_zone_columns(
            valid_trips.filter(is_in_comparison_quarters(settings)), toll_zone
        )
        .groupBy(
            "taxi_type",
            comparison_quarter_label(settings).alias("period"),
            pickup_date(),
        )
        .agg(
            F.avg(F.when(is_toll_trip, speed)).alias("toll"),
            F.avg(F.when(~is_toll_trip, speed)).alias("control"),
        )
        .filter(has("toll", "control"))
        .withColumn("lead", F.col("toll") - F.col("control"))
    )

    def value_in(period: str, name: str = "lead") -> Column:
        return F.when(F.col("period") == period, F.col(name))

    def mean_change(name: str) -> Column:
        return F.avg(value_in(AFTER, name)) - F.avg(value_in(BEFORE, name))

    variance = sum(
        F.try_divide(F.var_samp(value_in(period)), F.count(value_in(period)))
        for period in (BEFORE, AFTER)
    )
    return daily_speeds.groupBy("taxi_type").agg(
        F.count(value_in(BEFORE)).alias("before_days"),
        F.count(value_in(AFTER)).alias("after_days"),
        mean_change("toll").alias("toll_change_mph"),
        mean_change("control").alias("control_change_mph"),
        mean_change("lead").alias("effect_mph"),
        F.sqrt(variance).alias("std_error"),
    )


def estimate_speed_percentiles(
    traffic: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p10, p50 and p90 speeds per hour and weekday, using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "speed_mph", list(PERCENTILES.values()), int(1 / rank_error)
    )
    cells = _group_by_hour_and_weekday(traffic).agg(
        F.count("*").alias("trips"), quantiles.alias("quantiles")
    )
    percentile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(PERCENTILES)
    }
    return cells.withColumns(percentile_columns).drop("quantiles")


def compute_sliding_window_speed(
    traffic: DataFrame, window_duration: str = "1 hour", every: str = "15 minutes"
) -> DataFrame:
    """Compute the trip count and mean speed per sliding window of dropoff time. Supports batch and streaming."""
    windows = traffic.groupBy(F.window("dropoff_datetime", window_duration, every)).agg(
        F.count("*").alias("trips"), F.avg("speed_mph").alias("speed_mph")
    )
    return windows.select(
        F.col("window.start").alias("window_start"), "trips", "speed_mph"
    )


def compute_route_time_change(
    traffic: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare median travel times for the routes with trips in both comparison quarters."""
    comparison_trips = traffic.filter(
        has(*ROUTE_KEY) & is_in_comparison_quarters(settings)
    )
    labelled = comparison_trips.withColumn("period", comparison_quarter_label(settings))
    medians = exact_median(
        labelled, [*ROUTE_KEY, "period"], "seconds", MEDIAN_BUCKET_SECONDS
    )
    pivoted = medians.groupBy(*ROUTE_KEY).agg(
        *(
            F.max(F.when(F.col("period") == period, F.col(source))).alias(
                f"{period}_{name}"
            )
            for name, source in (("trips", "count"), ("seconds", "median"))
            for period in (BEFORE, AFTER)
        )
    )
    ratio = F.try_divide("after_seconds", "before_seconds")
    return pivoted.filter(has("before_trips", "after_trips")).withColumn(
        "time_ratio", ratio
    )


def build_hour_weekday_keys() -> dict[str, Column]:
    return {
        "hour": F.hour("pickup_datetime"),
        "day_of_week": F.weekday("pickup_datetime"),
    }


def _group_by_hour_and_weekday(traffic: DataFrame) -> GroupedData:
    return traffic.groupBy(*alias_columns(build_hour_weekday_keys()))


def _build_quarter_speed_columns(settings: Settings) -> dict[str, Column]:
    return {
        f"{name}_mph": F.when(picked_up_during(period), F.col("speed_mph"))
        for name, period in (
            (BEFORE, settings.quarter_before),
            (AFTER, settings.quarter_after),
        )
    }


def _build_quarter_speed_aggs(settings: Settings) -> list[Column]:
    return [
        F.avg(speed).alias(name)
        for name, speed in _build_quarter_speed_columns(settings).items()
    ]
