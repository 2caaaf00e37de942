"""Bootstrap confidence interval for the change in traffic speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import (
    AFTER,
    BEFORE,
    comparison_quarter_label,
    is_in_comparison_quarters,
    pickup_date,
)
from tollscope.settings import DEFAULT_SETTINGS, Settings


def speed_change_interval(
    traffic: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each fleet's change in mean daily speed between the comparison quarters, with a bootstrap interval.

    Whole days are resampled because trips on the same day share weather and congestion. A quarter has at
    most 91 days, so each resample fits in one row. Sampling is hash-based, so results are deterministic.
    """
    daily = (
        traffic.filter(is_in_comparison_quarters(settings))
        .groupBy(
            "taxi_type",
            comparison_quarter_label(settings).alias("period"),
            pickup_date().alias("date"),
        )
        .agg(F.avg("speed_mph").alias("mph"))
    )
    period_filters = {period: F.col("period") == period for period in (BEFORE, AFTER)}
    fleet_stats = (
        daily.groupBy("taxi_type")
        .agg(
            *(
                F.count_if(in_period).alias(f"{period}_days")
                for period, in_period in period_filters.items()
            ),
            (
                _mean_speed(period_filters[AFTER]) - _mean_speed(period_filters[BEFORE])
            ).alias("change_mph"),
            *(
                _daily_speeds(in_period).alias(period)
                for period, in_period in period_filters.items()
            ),
        )
        .filter("before_days > 0 AND after_days > 0")
    )
    low = F.percentile("change", (1 - confidence) / 2)
    high = F.percentile("change", (1 + confidence) / 2)
    return (
        fleet_stats.withColumn(
            "resample", F.explode(F.sequence(F.lit(1), F.lit(resamples)))
        )
        .withColumn(
            "change", _resampled_mean(AFTER, seed) - _resampled_mean(BEFORE, seed)
        )
        .groupBy("taxi_type", "before_days", "after_days", "change_mph")
        .agg(low.alias("low_mph"), high.alias("high_mph"))
    )


def _mean_speed(in_period: Column) -> Column:
    return F.avg(F.when(in_period, F.col("mph")))


def _daily_speeds(in_period: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(in_period, F.struct("date", "mph"))))[
        "mph"
    ]


def _resampled_mean(period: str, seed: int) -> Column:
    num_days = F.size(period)

    def add_draw(acc: Column, draw_idx: Column) -> Column:
        draw_hash = F.xxhash64(
            F.lit(seed), "taxi_type", F.lit(period), "resample", draw_idx
        )
        return acc + F.get(period, F.pmod(draw_hash, num_days).cast("int"))

    return F.aggregate(F.sequence(F.lit(1), num_days), F.lit(0.0), add_draw) / num_days
