"""Detect ghost trips: records whose values are implausible for a real ride."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_false, coalesce_zero, percent
from tollscope.functions.trips import (
    has,
    has_positive_fare,
    is_surcharge_paid,
    is_stationary,
    is_teleporter,
    exceeds_speed_threshold,
    tip_percent,
)
from tollscope.operators.ranking import fill_missing_fleets, top_k, totals_with_top_k
from tollscope.operators.timing import with_duration_and_speed
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.zone_set import ZoneSet
from tollscope.schemas import RULE_FLAGS_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings

RULE_INPUTS = ("pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount")
RULES = {flag.removeprefix("is_"): flag for flag in RULE_FLAGS_SCHEMA}
NUM_SUSPICIOUS_VENDORS = 5


def flag_ghosts(trips: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``seconds``, ``speed_mph``, a flag per rule and ``is_ghost_trip``.

    A rule that evaluates to null is not a violation. Flags are never null, so splitting on one
    does not drop rows.
    """
    rules = {
        "is_impossible_physics": exceeds_speed_threshold("speed_mph", settings),
        "is_teleporter": is_teleporter("seconds", "fare_amount", settings),
        "is_stationary": is_stationary("trip_distance", "fare_amount", settings),
    }
    return (
        with_duration_and_speed(trips)
        .withColumns(
            {flag: coalesce_false(condition) for flag, condition in rules.items()}
        )
        .withColumn("is_ghost_trip", F.expr(" OR ".join(rules)))
    )


def split_ghosts(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Split trips into clean trips and ghost trips, both with the flag columns."""
    flagged_trips = flag_ghosts(trips, settings)
    return flagged_trips.filter("NOT is_ghost_trip"), flagged_trips.filter(
        "is_ghost_trip"
    )


def ghost_statistics(flagged_trips: DataFrame) -> DataFrame:
    """Count ghost trips and violations of each rule per fleet. A trip can violate several rules."""
    return fill_missing_fleets(_count_ghosts(flagged_trips, ["taxi_type"])).select(
        "taxi_type", *_statistics_columns()
    )


def ghost_counts() -> list[Column]:
    """Return aggregate expressions that count all trips, ghost trips and violations of each rule."""
    rule_counts = (F.count_if(flag).alias(rule) for rule, flag in RULES.items())
    return [
        F.count("*").alias("total_trips"),
        F.count_if("is_ghost_trip").alias("ghost_trips"),
        *rule_counts,
    ]


def cleaning_report(
    counts: DataFrame,
    ghost_trips: DataFrame,
    by: Sequence[str],
    num_vendors: int = NUM_SUSPICIOUS_VENDORS,
) -> DataFrame:
    """Derive statistics from each group's :func:`ghost_counts` and add its ``top_vendors`` by ghost trip count."""
    vendor_counts = ghost_trips.groupBy(*by, "vendor_id").count()
    vendor_rankings = totals_with_top_k(
        vendor_counts, by, "vendor_id", "count", num_vendors, F.col("vendor_id")
    )
    top_vendors = F.coalesce("leaders", F.array()).alias("top_vendors")
    return counts.join(vendor_rankings, list(by), "left").select(
        *by, *_statistics_columns(), top_vendors
    )


def vendors_with_most_ghosts(
    flagged_trips: DataFrame, k: int = NUM_SUSPICIOUS_VENDORS
) -> DataFrame:
    ghost_trips = flagged_trips.filter(has("vendor_id") & F.col("is_ghost_trip"))
    counts = ghost_trips.groupBy("taxi_type", "vendor_id").agg(
        F.count("*").alias("ghost_trips")
    )
    ranked = top_k(
        counts, k, [F.desc("ghost_trips"), "vendor_id"], within=["taxi_type"]
    )
    return ranked.select("taxi_type", "rank", "vendor_id", "ghost_trips")


def ghost_rates_by_vendor(flagged_trips: DataFrame) -> DataFrame:
    """Compare each vendor's ghost rate with the rest of its fleet, using a two-proportion z-score."""
    counts = _count_ghosts(
        flagged_trips.filter(has("vendor_id")), ["taxi_type", "vendor_id"]
    )
    trip_count = F.col("total_trips")
    ghost_count = F.col("ghost_trips")
    fleet_window = Window.partitionBy("taxi_type")
    fleet_trips = F.sum(trip_count).over(fleet_window)
    fleet_ghosts = F.sum(ghost_count).over(fleet_window)
    vendor_pct = percent(ghost_count, trip_count)
    others_pct = percent(fleet_ghosts - ghost_count, fleet_trips - trip_count)
    pooled_pct = percent(fleet_ghosts, fleet_trips)
    variance = F.try_divide(
        pooled_pct * (100 - pooled_pct) * fleet_trips / trip_count,
        fleet_trips - trip_count,
    )
    return counts.select(
        "taxi_type",
        "vendor_id",
        trip_count,
        ghost_count,
        vendor_pct.alias("ghost_pct"),
        others_pct.alias("other_vendors_pct"),
        F.try_divide(vendor_pct - others_pct, F.sqrt(variance)).alias("z_score"),
    )


def findings_by_basis(flagged_trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Compute each fleet's summary metrics over its ``raw``, ``clean`` and ``ghost`` trips.

    The raw metrics are rolled up from the clean and ghost aggregates, so each trip is aggregated once.
    """
    fare = F.when(has_positive_fare(), F.col("fare_amount"))
    tip_pct = F.when(has_positive_fare(), tip_percent())
    is_toll_trip = F.col("touches_toll_zone")
    partial_aggs = (
        with_toll_zone_columns(flagged_trips, toll_zone)
        .groupBy("taxi_type", "is_ghost_trip")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_toll_trip).alias("toll_trips"),
            F.count_if(is_toll_trip & is_surcharge_paid()).alias("paid_trips"),
            F.sum(fare).alias("fare_sum"),
            F.count(fare).alias("fares"),
            F.sum(tip_pct).alias("tip_sum"),
            F.count(tip_pct).alias("tips"),
        )
    )
    basis_labels = F.array(
        F.lit("raw"), F.when(F.col("is_ghost_trip"), "ghost").otherwise("clean")
    )
    return (
        partial_aggs.withColumn("basis", F.explode(basis_labels))
        .groupBy("taxi_type", "basis")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("toll_trips").alias("toll_trips"),
            coalesce_zero(percent(F.sum("paid_trips"), F.sum("toll_trips"))).alias(
                "compliance_rate"
            ),
            F.try_divide(F.sum("fare_sum"), F.sum("fares")).alias("avg_fare"),
            F.try_divide(F.sum("tip_sum"), F.sum("tips")).alias("avg_tip_pct"),
        )
    )


def _count_ghosts(flagged_trips: DataFrame, by: Sequence[str]) -> DataFrame:
    return flagged_trips.groupBy(*by).agg(*ghost_counts())


def _statistics_columns() -> list[Column | str]:
    return [
        "total_trips",
        (F.col("total_trips") - F.col("ghost_trips")).alias("clean_trips"),
        "ghost_trips",
        coalesce_zero(percent("ghost_trips", "total_trips")).alias("ghost_percentage"),
        *RULES,
    ]
