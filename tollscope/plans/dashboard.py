"""Precompute aggregate tables for the dashboard's four tabs, so it never reads trip-level data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column
from tollscope.functions.numeric import coalesce_zero, percent_change
from tollscope.functions.verdicts import RAIN_BADGE_SCALE, RAIN_DASHBOARD_SCALE
from tollscope.operators import dropoffs, rain, speed, tips
from tollscope.operators.file_quality import profile_tally
from tollscope.operators.tally import aggregate_in_single_scan
from tollscope.operators.toll_zone import with_zone_type
from tollscope.operators.zones import with_zone_columns
from tollscope.plans.weather_cache import load_available_weather
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import FILE_KEY_SCHEMA, WEATHER_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, GREEN, YELLOW, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFile, ResultFolder

HEADLINES_RESULT = ResultFile(
    "headlines.csv",
    {"tab": "string", "metric": "string", "value": "double", "note": "string"},
    order=("tab", "metric"),
)

# Sort columns for each table's output file.
TABLE_SORT_KEYS = {
    "status_files": ("taxi_type",),
    "map_zones": ("zone_id",),
    "map_top_zones": ("change_rank",),
    "flow_speeds": ("hour", "day_of_week"),
    "flow_grid": ("day_of_week",),
    "flow_before_after": ("hour", "day_of_week"),
    "economics_months": ("month",),
    "weather_days": ("date",),
    "weather_bands": ("band",),
    "weather_trendline": ("point",),
}


def build_dashboard(
    data: DataFolder, results: ResultFolder, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each table to ``<tab>_<table>.csv`` and return the stored headline metrics.

    Trips are scanned twice, by zone and by time; the other tables and the headlines derive from those aggregates.
    If no weather data is available, the weather tables are empty and the status metric reports it as missing.
    """
    weather = load_available_weather(
        data, str(results.path), settings
    ) or create_small_dataframe(data.spark, [], WEATHER_SCHEMA)
    tables = _save_tables(results, _build_trip_tables(data, weather, settings))
    tables |= _save_tables(results, _build_derived_tables(tables, settings))
    return results.save(
        HEADLINES_RESULT,
        reduce(DataFrame.unionByName, _build_headline_metrics(tables, settings)),
    )


def _save_tables(
    results: ResultFolder, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    result_files = [
        ResultFile(f"{name}.csv", dict(tables[name].dtypes), TABLE_SORT_KEYS[name])
        for name in tables
    ]
    return dict(zip(tables, results.save_all(zip(result_files, tables.values()))))


def _build_trip_tables(
    data: DataFolder, weather: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    files = data.trip_files.of_year(settings.audit_year)
    yellow_df = data.yellow_files.read(defaults=tips.SURCHARGE_DEFAULTS)
    green_df = files.of_fleet(GREEN).read(defaults=tips.SURCHARGE_DEFAULTS)
    file_keys_df = create_small_dataframe(
        data.spark, files.named_months(), FILE_KEY_SCHEMA
    )
    is_yellow = F.col("taxi_type") == YELLOW
    in_audit_year = F.year("source_month") == settings.audit_year
    is_yellow_toll_traffic = is_yellow & speed.is_toll_traffic(settings)
    demand_spec = rain.demand_tally(
        weather.filter(F.year("date") == settings.audit_year)
    )
    time_specs = {
        "status_files": profile_tally(file_keys_df).only(in_audit_year),
        "flow_speeds": speed.build_speed_agg_spec().only(
            is_yellow_toll_traffic & in_audit_year
        ),
        "flow_before_after": speed.build_speed_change_agg_spec(settings).only(
            is_yellow_toll_traffic
        ),
        "economics_months": tips.tip_tally().only(is_yellow & in_audit_year),
        "weather_days": demand_spec.only(is_yellow & in_audit_year),
    }
    trips = speed.with_traffic_columns(yellow_df.unionByName(green_df), data.toll_zone)
    tables = dict(
        zip(time_specs, aggregate_in_single_scan(trips, list(time_specs.values())))
    )
    dropoff_change_df = with_zone_type(
        dropoffs.dropoff_change(yellow_df, settings), data.toll_zone
    )
    return tables | {
        "map_zones": with_zone_columns(
            dropoff_change_df, data.zones, "zone_id", "zone", "borough"
        )
    }


def _build_derived_tables(
    tables: dict[str, DataFrame], settings: Settings
) -> dict[str, DataFrame]:
    map_zones_df = tables["map_zones"]
    labels_df = map_zones_df.select("zone_id", "zone", "borough", "zone_type")
    return {
        "map_top_zones": dropoffs.busiest_by_change(
            map_zones_df, settings=settings
        ).join(labels_df, "zone_id"),
        "flow_grid": speed.pivot_speed_by_hour(tables["flow_speeds"]),
        "weather_bands": rain.demand_by_rain_band(tables["weather_days"], settings),
        "weather_trendline": rain.trendline(tables["weather_days"]),
    }


def _build_headline_metrics(
    tables: dict[str, DataFrame], settings: Settings
) -> list[DataFrame]:
    def avg_over_peak_hours(column: str) -> Column:
        return F.avg(F.when(F.col("hour").isin(speed.DAYPARTS["peak"]), F.col(column)))

    def build_month_count_metric(fleet: str) -> Column:
        month_count = F.sum(F.when(F.col("taxi_type") == fleet, F.col("months")))
        return _build_metric_struct(f"{fleet}_months", coalesce_zero(month_count))

    availability = F.when(F.count("*") > 0, "Available").otherwise("Missing")
    return [
        _aggregate_tab_metrics(
            "status", tables["status_files"], *map(build_month_count_metric, FLEETS)
        ),
        _aggregate_tab_metrics(
            "status",
            tables["weather_days"],
            _build_metric_struct("days_with_weather", F.count("*"), availability),
        ),
        _aggregate_tab_metrics(
            "map",
            tables["map_zones"],
            _build_metric_struct(
                "total_dropoffs",
                coalesce_zero(F.sum(dropoffs.yearly_columns(settings)[1])),
            ),
            _build_metric_struct("avg_pct_change", F.avg("pct_change")),
        ),
        _aggregate_tab_metrics(
            "flow",
            tables["flow_speeds"],
            _build_metric_struct("avg_speed_mph", F.avg("speed_mph")),
        ),
        _aggregate_tab_metrics(
            "flow",
            tables["flow_before_after"],
            _build_metric_struct("before_mph", F.avg("before_mph")),
            _build_metric_struct("after_mph", F.avg("after_mph")),
            _build_metric_struct(
                "change_mph", F.avg("after_mph") - F.avg("before_mph")
            ),
            _build_metric_struct(
                "peak_pct_change",
                percent_change(
                    avg_over_peak_hours("before_mph"), avg_over_peak_hours("after_mph")
                ),
            ),
        ),
        _aggregate_tab_metrics(
            "economics",
            tips.summarize_tip_crowding_out(tables["economics_months"]),
            _build_metric_struct(
                "correlation", F.first("correlation"), F.first("verdict")
            ),
            _build_metric_struct("january_tip_pct", F.first("january_tip_pct")),
            _build_metric_struct("november_tip_pct", F.first("november_tip_pct")),
        ),
        _aggregate_tab_metrics(
            "weather",
            rain.elasticity_record(tables["weather_days"], settings),
            _build_metric_struct(
                "elasticity_score", "correlation", RAIN_BADGE_SCALE.read("correlation")
            ),
            _build_metric_struct(
                "correlation", "correlation", RAIN_DASHBOARD_SCALE.read("correlation")
            ),
            _build_metric_struct("avg_trips_dry_days", "avg_trips_dry_days"),
            _build_metric_struct("avg_trips_rainy_days", "avg_trips_rainy_days"),
            _build_metric_struct("pct_change_rainy", "pct_change_rainy"),
            _build_metric_struct("rainy_days", "num_rainy_days"),
        ),
    ]


def _build_metric_struct(
    metric: str, value: ColumnOrName, note: Column | None = None
) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        as_column(value).cast("double").alias("value"),
        F.lit(note).cast("string").alias("note"),
    )


def _aggregate_tab_metrics(tab: str, df: DataFrame, *metrics: Column) -> DataFrame:
    metrics_df = df.select(F.array(*metrics).alias("figures"))
    return metrics_df.select(F.lit(tab).alias("tab"), F.inline("figures"))
