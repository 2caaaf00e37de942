"""File names and schemas of the results shared between jobs."""

from __future__ import annotations

from tollscope.schemas import WEATHER_MEASURES_SCHEMA
from tollscope.sources.results import ResultFile

LEAKAGE_RESULT = ResultFile(
    "leakage_audit_results.json",
    {
        "total_congestion_trips": "bigint",
        "trips_with_surcharge": "bigint",
        "trips_missing_surcharge": "bigint",
        "compliance_rate": "double",
        "leakage_rate": "double",
        "top3_missing_locations": "array<struct<location_id: bigint, missing_count: bigint>>",
    },
)

FLEET_VOLUMES_RESULT = ResultFile(
    "yellow_green_comparison.csv",
    {
        "file_year": "int",
        "month": "int",
        "yellow_trips": "bigint",
        "green_trips": "bigint",
        "total_trips": "bigint",
        "yellow_pct": "double",
        "green_pct": "double",
        "month_name": "string",
    },
    order=("file_year", "month"),
    optional=("file_year",),
)

DROPOFFS_RESULT = ResultFile(
    "border_effect_data.csv",
    {
        "zone_id": "bigint",
        "dropoff_count": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
        "zone_type": "string",
    },
    order=("zone_id",),
)

SPEEDS_RESULT = ResultFile(
    "velocity_data.csv",
    {"hour": "int", "day_of_week": "int", "speed_mph": "double"},
    order=("hour", "day_of_week"),
)

TIPS_RESULT = ResultFile(
    "tip_surcharge_analysis.csv",
    {
        "file_year": "int",
        "month": "int",
        "avg_tip_pct": "double",
        "avg_surcharge": "double",
        "avg_tip_amount": "double",
        "avg_fare": "double",
        "month_name": "string",
    },
    order=("file_year", "month"),
    optional=("file_year",),
)

DAILY_DEMAND_RESULT = ResultFile(
    "weather_trip_correlation.csv",
    {"date": "date", "trip_count": "bigint"}
    | WEATHER_MEASURES_SCHEMA
    | {"month": "int"},
    order=("date",),
)

RAIN_ELASTICITY_RESULT = ResultFile(
    "rain_elasticity_results.json",
    {
        "correlation": "double",
        "elasticity_interpretation": "string",
        "avg_trips_dry_days": "double",
        "avg_trips_rainy_days": "double",
        "pct_change_rainy": "double",
        "num_dry_days": "bigint",
        "num_rainy_days": "bigint",
        "wettest_month": "string",
        "wettest_month_precipitation_mm": "double",
    },
)
