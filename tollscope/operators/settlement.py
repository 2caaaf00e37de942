"""Compute what each vendor owes for toll trips on which no surcharge was charged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.clock import month_start
from tollscope.functions.numeric import sum_money
from tollscope.functions.trips import (
    has_positive_fare,
    is_surcharge_unpaid,
    picked_up_during,
    surcharge_collected,
)
from tollscope.operators.bloom import bloom_join
from tollscope.operators.ghosts import split_ghosts
from tollscope.operators.toll_zone import toll_trips
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import broadcast_if_small
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    FILE_KEY_SCHEMA,
    RIDE_KEY,
    TRIP_SCHEMA,
)
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Period, Settings


def get_latest_trips(originals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows of each month's latest delivery, falling back to its original file."""
    latest_keys = broadcast_if_small(
        deliveries.groupBy(*FILE_KEY_SCHEMA).agg(F.max("issued_at").alias("issued_at"))
    )
    current_originals = originals.join(latest_keys, list(FILE_KEY_SCHEMA), "left_anti")
    return current_originals.unionByName(
        deliveries.join(latest_keys, list(DELIVERY_KEY_SCHEMA), "left_semi").drop(
            "issued_at"
        )
    )


def get_billable_trips(
    trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return deduplicated toll trips through the end of the audit year, excluding ghost and refunded trips."""
    billing_period = Period(settings.toll_start, date(settings.audit_year, 12, 31))
    liable_trips = toll_trips(trips.filter(picked_up_during(billing_period)), toll_zone)
    fare = F.col("fare_amount")
    refunds = (
        liable_trips.filter(fare < 0)
        .select(*RIDE_KEY, (-fare).alias("fare_amount"))
        .distinct()
    )
    charges = split_ghosts(liable_trips.filter(has_positive_fare()), settings)[
        0
    ].select("taxi_type", *TRIP_SCHEMA)
    unrefunded_charges = bloom_join(
        charges, refunds, refunds.columns, "left_anti"
    ).distinct()
    return unrefunded_charges.withColumn("pickup_month", month_start("pickup_datetime"))


def build_monthly_statements(
    billable_trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute liable and unpaid trip counts and the dollars collected and owed per fleet, vendor and month."""
    rate_by_fleet = F.map_from_arrays(
        F.lit(list(FLEETS)), F.lit([float(rate) for rate in settings.surcharge_rates])
    )
    totals = billable_trips.groupBy("taxi_type", "vendor_id", "pickup_month").agg(
        F.count("*").alias("liable_trips"),
        F.count_if(is_surcharge_unpaid()).alias("unpaid_trips"),
        sum_money(surcharge_collected()).alias("collected"),
    )
    return totals.withColumn(
        "owed", F.col("unpaid_trips") * rate_by_fleet[F.col("taxi_type")]
    )
