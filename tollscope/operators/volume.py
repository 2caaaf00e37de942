"""Trip volumes and market shares by fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import month_index, month_start, short_month_name
from tollscope.functions.numeric import percent, percent_change, sum_cents
from tollscope.functions.trips import (
    has,
    is_in_comparison_quarters,
    is_surcharge_paid,
    picked_up_during,
    pickup_date,
)
from tollscope.operators.ranking import fill_missing_fleets
from tollscope.operators.tally import AggregationSpec
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.zone_set import ZoneSet
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Settings


def build_reporting_month_keys() -> dict[str, Column]:
    """Build the file year and pickup month grouping keys. A trip dated in another year counts in its file's year."""
    return {"file_year": F.year("source_month"), "month": F.month("pickup_datetime")}


def compute_monthly_volumes(trips: DataFrame) -> DataFrame:
    """Compute each fleet's trip count and share for every month in which either fleet has trips."""
    return build_volume_agg_spec().of(trips)


def build_volume_agg_spec() -> AggregationSpec:
    fleet_conditions = {
        f"{fleet}_trips": F.col("taxi_type") == fleet for fleet in FLEETS
    }
    counts = fleet_conditions | {"total_trips": F.lit(True)}
    return AggregationSpec(
        where=has("pickup_datetime"),
        keys=build_reporting_month_keys(),
        counts=counts,
        finish=_with_fleet_shares,
    )


def _with_fleet_shares(counts: DataFrame) -> DataFrame:
    shares = {
        f"{fleet}_pct": percent(f"{fleet}_trips", "total_trips") for fleet in FLEETS
    }
    return counts.withColumns(shares | {"month_name": short_month_name("month")})


def roll_up_fleet_shares(volumes: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_monthly_volumes`` to quarters and years. Shares are ratios of sums."""
    quarter = F.format_string("Q%d", F.ceil(F.col("month") / 3))
    totals = {fleet: F.sum(f"{fleet}_trips") for fleet in FLEETS}
    return (
        volumes.withColumn("period", F.explode(F.array(quarter, F.lit("year"))))
        .groupBy("file_year", "period")
        .agg(
            *(total.alias(f"{fleet}_trips") for fleet, total in totals.items()),
            *(
                percent(totals[fleet], F.sum("total_trips")).alias(f"{fleet}_share")
                for fleet in FLEETS
            ),
        )
    )


def compute_first_quarter_change(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each fleet's first-quarter trip counts between the base year and the audit year."""
    return build_first_quarter_agg_spec(settings).of(trips)


def build_first_quarter_agg_spec(
    settings: Settings = DEFAULT_SETTINGS,
) -> AggregationSpec:
    before_column = f"q1_{settings.base_year}_trips"
    after_column = f"q1_{settings.audit_year}_trips"
    quarters = {
        before_column: settings.quarter_before,
        after_column: settings.quarter_after,
    }
    return AggregationSpec(
        where=is_in_comparison_quarters(settings),
        keys={"taxi_type": F.col("taxi_type")},
        counts={name: picked_up_during(quarter) for name, quarter in quarters.items()},
        finish=lambda counts: fill_missing_fleets(counts).withColumn(
            "pct_change", percent_change(before_column, after_column)
        ),
    )


def compute_direction_flows(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Compute trip count, share, surcharge payment rate and YoY change per fleet, calendar month and direction."""
    flows = (
        with_toll_zone_columns(trips.filter(has("pickup_datetime")), toll_zone)
        .groupBy(
            "taxi_type",
            month_start("pickup_datetime").alias("pickup_month"),
            "direction",
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_surcharge_paid()).alias("paid_trips"),
        )
    )
    month_window = Window.partitionBy("taxi_type", "pickup_month")
    direction_window = Window.partitionBy("taxi_type", "direction").orderBy(
        month_index("pickup_month")
    )
    prior_year_window = direction_window.rangeBetween(-12, -12)
    return flows.select(
        "taxi_type",
        "pickup_month",
        "direction",
        "trips",
        percent("trips", F.sum("trips").over(month_window)).alias("share_pct"),
        percent("paid_trips", "trips").alias("paid_pct"),
        percent_change(F.sum("trips").over(prior_year_window), "trips").alias(
            "yoy_pct"
        ),
    )


def compute_zone_day_totals(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Compute trip counts and fares per fleet, pickup date and pickup zone. All measures are additive across files."""
    is_toll_trip = F.col("touches_toll_zone")
    return (
        with_toll_zone_columns(
            trips.filter(has("pickup_datetime", "pickup_location_id")), toll_zone
        )
        .groupBy("taxi_type", pickup_date().alias("pickup_date"), "pickup_location_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_toll_trip).alias("toll_trips"),
            F.count_if(is_toll_trip & is_surcharge_paid()).alias("paid_trips"),
            sum_cents("fare_amount").alias("fare_cents"),
        )
    )
