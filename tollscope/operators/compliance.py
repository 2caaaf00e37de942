"""Surcharge compliance and revenue leakage metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero, percent, sum_money
from tollscope.functions.trips import (
    has,
    is_surcharge_paid,
    is_surcharge_unpaid,
    pickup_date,
    surcharge_collected,
)
from tollscope.operators.ranking import (
    fill_missing_fleets,
    totals_with_top_k,
    with_rank,
)
from tollscope.operators.tally import AggregationSpec
from tollscope.operators.toll_zone import (
    entering_trips,
    with_toll_zone_columns,
    toll_trips,
)
from tollscope.operators.zone_set import ZoneSet
from tollscope.operators.zones import coalesce_unknown, with_zone_columns
from tollscope.runtime import checkpoint
from tollscope.schemas import ROUTE_KEY, SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, Settings

NUM_WORST_ZONES = 3


def leakage_record(liable_trips: DataFrame) -> DataFrame:
    """Return one row with the compliance of liable trips and the top three pickup zones by unpaid trips.

    A refunded surcharge counts as missing in the total, but not in its pickup zone's ``missing_count``.
    """
    return leakage_tally().of(liable_trips)


def leakage_tally() -> AggregationSpec:
    return _pickup_tally().then(_as_leakage_record)


def _as_leakage_record(counts: DataFrame) -> DataFrame:
    entry = F.struct("location_id", "missing_count")
    return totals_with_top_k(
        counts, [], "location_id", "missing_count", NUM_WORST_ZONES, entry
    ).select(
        F.col("trips").alias("total_congestion_trips"),
        F.col("paid_trips").alias("trips_with_surcharge"),
        (F.col("trips") - F.col("paid_trips")).alias("trips_missing_surcharge"),
        _compliance_rate().alias("compliance_rate"),
        (100 - _compliance_rate()).alias("leakage_rate"),
        F.col("leaders").alias("top3_missing_locations"),
    )


def entering_compliance(
    trips: DataFrame,
    toll_zone: ZoneSet,
    zones: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute per-fleet compliance and top leakage zones for trips entering the toll zone since the toll began."""
    return fleet_compliance_tally(zones).of(entering_trips(trips, toll_zone, settings))


def fleet_compliance_tally(zones: DataFrame) -> AggregationSpec:
    return _pickup_tally("taxi_type").then(
        lambda counts: _as_fleet_compliance(counts, zones)
    )


def _as_fleet_compliance(counts: DataFrame, zones: DataFrame) -> DataFrame:
    totals = totals_with_top_k(
        counts,
        by=["taxi_type"],
        member="location_id",
        score="missing_count",
        k=NUM_WORST_ZONES,
        entry=F.struct(
            "location_id", coalesce_unknown("zone").alias("zone"), "missing_count"
        ),
        describe=lambda top_zones: with_zone_columns(
            top_zones, zones, "location_id", "zone"
        ),
    )
    return fill_missing_fleets(totals).select(
        "taxi_type",
        F.col("trips").alias("entering_trips"),
        "paid_trips",
        _compliance_rate().alias("compliance_rate"),
        F.coalesce("leaders", F.array()).alias("top_leakage_zones"),
    )


def enforcement_list(
    trips: DataFrame, toll_zone: ZoneSet, zones: DataFrame
) -> DataFrame:
    """Return all pickup zones with unpaid toll trips, with zone names, ranked by unpaid trip count."""
    unpaid_trips = toll_trips(trips, toll_zone).filter(
        has("pickup_location_id") & is_surcharge_unpaid()
    )
    enriched = with_zone_columns(
        _pickup_tally().of(unpaid_trips), zones, "location_id", "zone"
    )
    zone_counts = enriched.select(
        "location_id", coalesce_unknown("zone").alias("zone"), "missing_count"
    )
    return with_rank(zone_counts, [F.desc("missing_count"), "location_id"])


def hourly_compliance(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Compute compliance per pickup hour and direction. Supports batch and streaming DataFrames."""
    counts = (
        toll_trips(trips, toll_zone)
        .groupBy(F.window("pickup_datetime", "1 hour"), "direction")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_surcharge_paid()).alias("paid_trips"),
            F.count_if(is_surcharge_unpaid()).alias("unpaid_trips"),
        )
    )
    return counts.select(
        F.col("window.start").alias("hour_start"),
        "direction",
        "trips",
        "paid_trips",
        "unpaid_trips",
        _compliance_rate().alias("compliance_rate"),
    )


def vendor_trend(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Compute rolling compliance per vendor and day over the last 7 days and the 28 days before those."""
    daily_counts = (
        toll_trips(trips, toll_zone)
        .filter(has("vendor_id", "pickup_datetime"))
        .groupBy("vendor_id", pickup_date().alias("date"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_surcharge_paid()).alias("paid_trips"),
        )
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy(F.unix_date("date"))

    def rolling_rate(days: int, offset_days: int) -> Column:
        frame = vendor_window.rangeBetween(1 - days - offset_days, -offset_days)
        return percent(F.sum("paid_trips").over(frame), F.sum("trips").over(frame))

    return daily_counts.withColumns(
        {"rate_7d": rolling_rate(7, 0), "rate_prior_28d": rolling_rate(28, 7)}
    )


def lost_revenue_by_route(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Estimate lost revenue per route at its fleet's most common surcharge, ranked by unpaid trip count."""
    counts = checkpoint(
        toll_trips(trips, toll_zone)
        .filter(has(*ROUTE_KEY))
        .groupBy("taxi_type", *ROUTE_KEY, surcharge_collected().alias("surcharge"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_surcharge_unpaid()).alias("unpaid_trips"),
        )
    )
    modal_surcharges = (
        counts.filter(has("surcharge"))
        .groupBy("taxi_type", "surcharge")
        .agg(F.sum("trips").alias("trips"))
        .groupBy("taxi_type")
        .agg(
            F.min_by("surcharge", F.struct(-F.col("trips"), "surcharge")).alias(
                "usual_surcharge"
            )
        )
    )
    routes = (
        counts.groupBy("taxi_type", *ROUTE_KEY)
        .agg(F.sum("trips").alias("trips"), F.sum("unpaid_trips").alias("unpaid_trips"))
        .filter(F.col("unpaid_trips") > 0)
    )
    fleet_window = Window.partitionBy("taxi_type")
    rank_window = fleet_window.orderBy(F.desc("unpaid_trips"), *ROUTE_KEY)
    unpaid_sum = F.sum("unpaid_trips")
    return routes.join(modal_surcharges, "taxi_type", "left").select(
        *routes.columns,
        (F.col("unpaid_trips") * coalesce_zero("usual_surcharge")).alias(
            "lost_revenue"
        ),
        F.row_number().over(rank_window).alias("rank"),
        percent(unpaid_sum.over(rank_window), unpaid_sum.over(fleet_window)).alias(
            "cumulative_pct"
        ),
    )


def heavy_unpaid_routes(
    trips: DataFrame, toll_zone: ZoneSet, min_share: float = 0.002
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all unpaid toll trips.

    Partial aggregation before the shuffle makes exact counts as cheap as a heavy-hitters sketch.
    """
    unpaid_trips = toll_trips(trips, toll_zone).filter(
        has(*ROUTE_KEY) & is_surcharge_unpaid()
    )
    routes = checkpoint(
        unpaid_trips.groupBy(*ROUTE_KEY).agg(F.count("*").alias("unpaid_estimate"))
    )
    with_total = routes.withColumn(
        "total_unpaid", routes.agg(F.sum("unpaid_estimate")).scalar()
    )
    return with_total.filter(
        F.try_divide("unpaid_estimate", "total_unpaid") >= min_share
    )


def summarize_overcharges(
    trips: DataFrame, toll_zone: ZoneSet, known_zones: ZoneSet
) -> DataFrame:
    """Summarize surcharges on trips between two known zones outside the toll zone, per fleet and vendor.

    Trips with a null or unknown zone are excluded because they may have been liable.
    """
    flagged_trips = known_zones.mark(
        with_toll_zone_columns(trips, toll_zone),
        pickup_known="pickup_location_id",
        dropoff_known="dropoff_location_id",
    )
    exempt_trips = flagged_trips.filter(
        "pickup_known AND dropoff_known AND NOT touches_toll_zone"
    )
    return exempt_trips.groupBy("taxi_type", "vendor_id").agg(
        F.count("*").alias("exempt_trips"),
        F.count_if(is_surcharge_paid()).alias("charged_trips"),
        percent(F.count_if(is_surcharge_paid()), F.count("*")).alias("charged_pct"),
        sum_money(SURCHARGE_COLUMN).alias("net_charged"),
    )


def _pickup_tally(*group_cols: str) -> AggregationSpec:
    return AggregationSpec(
        where=F.lit(True),
        keys={name: F.col(name) for name in group_cols}
        | {"location_id": F.col("pickup_location_id")},
        counts={
            "trips": F.lit(True),
            "paid_trips": is_surcharge_paid(),
            "missing_count": is_surcharge_unpaid(),
        },
    )


def _compliance_rate() -> Column:
    return coalesce_zero(percent("paid_trips", "trips"))
