"""Column expressions for the duration, speed, surcharge and tip of normalized trip records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column
from tollscope.functions.clock import (
    as_date,
    is_in_period,
    month_start,
    seconds_between,
    timestamp_ntz_literal,
)
from tollscope.functions.numeric import clip, percent
from tollscope.schemas import SURCHARGE_COLUMN
from tollscope.settings import Period, Settings

SECONDS_PER_HOUR = 3600

BEFORE = "before"
AFTER = "after"


def has(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def trip_seconds() -> Column:
    return seconds_between("pickup_datetime", "dropoff_datetime")


def speed_mph(
    miles: ColumnOrName = "trip_distance", seconds: ColumnOrName = "seconds"
) -> Column:
    """Return the speed in miles per hour: null for a zero duration, negative for a negative duration."""
    return F.try_divide(as_column(miles), as_column(seconds) / SECONDS_PER_HOUR)


def exceeds_speed_threshold(speed: ColumnOrName, settings: Settings) -> Column:
    return as_column(speed) > settings.ghost_speed_mph


def is_teleporter(
    seconds: ColumnOrName, fare: ColumnOrName, settings: Settings
) -> Column:
    """A high fare for next to no time. Zero and negative durations qualify."""
    return (as_column(seconds) < settings.teleport_seconds) & (
        as_column(fare) > settings.teleport_fare
    )


def is_stationary(
    miles: ColumnOrName, fare: ColumnOrName, settings: Settings
) -> Column:
    return (as_column(miles) == settings.stationary_miles) & (
        as_column(fare) > settings.stationary_fare
    )


def pickup_date() -> Column:
    return as_date("pickup_datetime")


def picked_up_during(period: Period) -> Column:
    return is_in_period("pickup_datetime", period)


def is_in_source_month() -> Column:
    """Return whether the pickup time falls in the month of the trip's source file."""
    return month_start("pickup_datetime") == F.col("source_month")


def since_toll(settings: Settings) -> Column:
    return F.col("pickup_datetime") >= timestamp_ntz_literal(settings.toll_start)


def toll_period_label(settings: Settings) -> Column:
    """Label a trip ``before`` or ``after`` the toll start, or null if the pickup time is null."""
    return F.when(since_toll(settings), AFTER).when(has("pickup_datetime"), BEFORE)


def comparison_quarter_label(settings: Settings) -> Column:
    """Label a trip ``before`` in Q1 of the base year, ``after`` in Q1 of the audit year, and null otherwise."""
    in_base_quarter = picked_up_during(settings.quarter_before)
    in_audit_quarter = picked_up_during(settings.quarter_after)
    return F.when(in_base_quarter, BEFORE).when(in_audit_quarter, AFTER)


def is_in_comparison_quarters(settings: Settings) -> Column:
    return picked_up_during(settings.quarter_before) | picked_up_during(
        settings.quarter_after
    )


def is_surcharge_paid() -> Column:
    return F.col(SURCHARGE_COLUMN) > 0


def is_surcharge_unpaid() -> Column:
    """Return whether the surcharge is null or zero. A refunded (negative) surcharge is neither paid nor unpaid."""
    return F.col(SURCHARGE_COLUMN).isNull() | (F.col(SURCHARGE_COLUMN) == 0)


def surcharge_status() -> Column:
    return (
        F.when(is_surcharge_paid(), "paid")
        .when(is_surcharge_unpaid(), "unpaid")
        .otherwise("negative")
    )


def surcharge_collected() -> Column:
    return F.when(is_surcharge_paid(), F.col(SURCHARGE_COLUMN))


def has_positive_fare() -> Column:
    return F.col("fare_amount") > 0


def tip_percent() -> Column:
    """Return the tip as a percentage of the fare, clipped to [0, 100] to limit the effect of data entry errors."""
    return clip(percent("tip_amount", "fare_amount"), 0.0, 100.0)


def direction(starts_inside: Column, ends_inside: Column) -> Column:
    """Classify a trip as ``internal``, ``entering``, ``exiting`` or ``external`` relative to an area."""
    return (
        F.when(starts_inside & ends_inside, "internal")
        .when(ends_inside, "entering")
        .when(starts_inside, "exiting")
        .otherwise("external")
    )
