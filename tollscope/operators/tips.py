"""Measure whether the surcharge crowds out tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.clock import short_month_name
from tollscope.functions.numeric import pearson, percent
from tollscope.functions.trips import (
    AFTER,
    BEFORE,
    has,
    has_positive_fare,
    since_toll,
    tip_percent,
)
from tollscope.functions.verdicts import TIP_CROWDING_SCALE
from tollscope.operators.tally import AggregationSpec
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.volume import build_reporting_month_keys
from tollscope.operators.zone_set import ZoneSet
from tollscope.schemas import SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, Settings

# Files that predate the surcharge lack this column. No surcharge was paid, so it defaults to zero.
SURCHARGE_DEFAULTS = {SURCHARGE_COLUMN: 0.0}


def compute_monthly_tips(trips: DataFrame) -> DataFrame:
    """Compute the monthly mean tip percentage, surcharge, tip and fare for trips with a positive fare."""
    return tip_tally().of(trips)


def tip_tally() -> AggregationSpec:
    return AggregationSpec(
        where=has_positive_fare() & has("pickup_datetime"),
        keys=build_reporting_month_keys(),
        means={
            "avg_tip_pct": tip_percent(),
            "avg_surcharge": F.col(SURCHARGE_COLUMN),
            "avg_tip_amount": F.col("tip_amount"),
            "avg_fare": F.col("fare_amount"),
        },
        finish=lambda means: means.withColumn("month_name", short_month_name("month")),
    )


def summarize_tip_crowding_out(monthly_tips: DataFrame) -> DataFrame:
    """Summarize ``compute_monthly_tips`` by year: the tip-surcharge correlation and the January and November tips."""

    def tip_pct_for_month(month: int) -> Column:
        return F.max(F.when(F.col("month") == month, F.col("avg_tip_pct")))

    correlation = pearson("avg_surcharge", "avg_tip_pct")
    return monthly_tips.groupBy("file_year").agg(
        F.regr_count("avg_tip_pct", "avg_surcharge").alias("months"),
        correlation.alias("correlation"),
        TIP_CROWDING_SCALE.read(correlation).alias("verdict"),
        tip_pct_for_month(1).alias("january_tip_pct"),
        tip_pct_for_month(11).alias("november_tip_pct"),
    )


def compute_tipping_change(
    trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare tipping before and after the toll start. Trips outside the toll zone serve as the control group."""
    periods = {BEFORE: ~since_toll(settings), AFTER: since_toll(settings)}
    is_untipped = F.col("tip_amount") <= 0
    measures = {
        "trips": F.count_if,
        "tip_pct": lambda in_period: F.avg(F.when(in_period, tip_percent())),
        "untipped_pct": lambda in_period: percent(
            F.count_if(in_period & is_untipped), F.count_if(in_period)
        ),
    }
    comparison = (
        with_toll_zone_columns(
            trips.filter(has_positive_fare() & has("tip_amount", "pickup_datetime")),
            toll_zone,
        )
        .groupBy("taxi_type", "touches_toll_zone")
        .agg(
            *(
                agg_fn(periods[period]).alias(f"{period}_{name}")
                for name, agg_fn in measures.items()
                for period in periods
            )
        )
    )
    return comparison.withColumn(
        "change_points", F.col("after_tip_pct") - F.col("before_tip_pct")
    )
