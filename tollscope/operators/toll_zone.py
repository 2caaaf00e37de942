"""Classify trips and zones relative to the toll zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import direction, since_toll, surcharge_status
from tollscope.operators.zone_set import ZoneSet
from tollscope.operators.zones import with_display_name
from tollscope.schemas import ROUTE_KEY
from tollscope.settings import DEFAULT_SETTINGS, Settings


def with_toll_zone_columns(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Add ``starts_inside``, ``ends_inside``, ``touches_toll_zone`` and ``direction``."""
    flagged = toll_zone.mark(
        trips, starts_inside="pickup_location_id", ends_inside="dropoff_location_id"
    )
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    return flagged.withColumns(
        {
            "touches_toll_zone": starts_inside | ends_inside,
            "direction": direction(starts_inside, ends_inside),
        }
    )


def toll_trips(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Return the trips subject to the surcharge: those that start or end in the toll zone."""
    return with_toll_zone_columns(trips, toll_zone).filter("touches_toll_zone")


def entering_trips(
    trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the trips that entered the toll zone from outside since the toll started."""
    return with_toll_zone_columns(trips, toll_zone).filter(is_entering(settings))


def is_entering(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the predicate used by ``entering_trips``. Requires the columns from ``with_toll_zone_columns``."""
    return since_toll(settings) & F.col("ends_inside") & ~F.col("starts_inside")


def with_zone_type(
    df: DataFrame, toll_zone: ZoneSet, id_column: str = "zone_id"
) -> DataFrame:
    """Add ``zone_type``: ``Congestion Zone`` or ``Other``."""
    flagged = toll_zone.mark(df, zone_type=id_column)
    return flagged.withColumn(
        "zone_type", F.when(F.col("zone_type"), "Congestion Zone").otherwise("Other")
    )


def enrich_trips(trips: DataFrame, toll_zone: ZoneSet, zones: DataFrame) -> DataFrame:
    """Return each trip with its direction, surcharge status, and pickup and dropoff zone names."""
    classified = with_toll_zone_columns(trips, toll_zone).select(
        "taxi_type",
        "pickup_datetime",
        *ROUTE_KEY,
        "direction",
        surcharge_status().alias("surcharge_status"),
    )
    with_pickup_name = with_display_name(
        classified, zones, "pickup_location_id", "pickup_name"
    )
    return with_display_name(
        with_pickup_name, zones, "dropoff_location_id", "dropoff_name"
    )
