"""The table schemas that readers produce and operators expect."""

from __future__ import annotations

from collections.abc import Mapping

from tollscope.settings import GREEN, YELLOW

SURCHARGE_COLUMN = "congestion_surcharge"

# The ten trip columns common to all fleets.
TRIP_SCHEMA = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
    "tip_amount": "double",
    SURCHARGE_COLUMN: "double",
    "vendor_id": "bigint",
}

# Per-fleet mapping from unified to raw column names, for the columns whose names differ.
RAW_COLUMN_NAMES = {
    fleet: {
        "pickup_datetime": f"{prefix}_pickup_datetime",
        "dropoff_datetime": f"{prefix}_dropoff_datetime",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
        "vendor_id": "VendorID",
    }
    for fleet, prefix in ((YELLOW, "tpep"), (GREEN, "lpep"))
}

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# Key for matching a charge to its refund; the two must also have opposite amounts.
RIDE_KEY = ("taxi_type", "vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEY)

# Keys that identify a monthly file and a delivery (one published version of that file).
FILE_KEY_SCHEMA = {"taxi_type": "string", "source_month": "date"}
DELIVERY_KEY_SCHEMA = FILE_KEY_SCHEMA | {"issued_at": "timestamp_ntz"}

RULE_FLAGS_SCHEMA = {
    "is_impossible_physics": "boolean",
    "is_teleporter": "boolean",
    "is_stationary": "boolean",
}
GHOST_FLAGS_SCHEMA = RULE_FLAGS_SCHEMA | {"is_ghost_trip": "boolean"}

ZONE_SCHEMA = {
    "location_id": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

# Nested as polygons, rings, points, then x and y. A polygon's first ring is its exterior; the others are holes.
GEOMETRY_TYPE = "array<array<array<array<double>>>>"
SHAPE_PROPERTIES_SCHEMA = {
    "objectid": "bigint",
    "locationid": "bigint",
    "zone": "string",
    "borough": "string",
}
SHAPE_SCHEMA = SHAPE_PROPERTIES_SCHEMA | {"geometry": GEOMETRY_TYPE}

WEATHER_MEASURES_SCHEMA = {
    "precipitation_mm": "double",
    "temperature_mean_c": "double",
    "temperature_max_c": "double",
    "temperature_min_c": "double",
}
WEATHER_SCHEMA = {"date": "date"} | WEATHER_MEASURES_SCHEMA
WEATHER_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "site_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
