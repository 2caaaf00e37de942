"""Profiling, completeness and data quality checks for the monthly source files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import month_index
from tollscope.functions.numeric import percent, sum_money
from tollscope.functions.trips import (
    has,
    has_positive_fare,
    is_surcharge_paid,
    pickup_date,
    surcharge_collected,
)
from tollscope.operators.tally import AggregationSpec, Total
from tollscope.operators.zone_set import ZoneSet
from tollscope.schemas import FILE_KEY_SCHEMA, SURCHARGE_COLUMN


def profile_files(files: DataFrame, trips: DataFrame) -> DataFrame:
    """Return file count, row count and pickup range per fleet and year, including empty files from ``files``."""
    return profile_tally(files).of(trips)


def profile_tally(files: DataFrame) -> AggregationSpec:
    pickup = F.col("pickup_datetime")
    return AggregationSpec(
        where=F.lit(True),
        keys={name: F.col(name) for name in FILE_KEY_SCHEMA},
        counts={"trips": F.lit(True)},
        totals={
            "first_pickup": Total(pickup, F.min, F.min),
            "last_pickup": Total(pickup, F.max, F.max),
        },
        finish=lambda file_stats: _summarize_by_year(files, file_stats),
    )


def _summarize_by_year(files: DataFrame, file_stats: DataFrame) -> DataFrame:
    return (
        files.join(file_stats, list(FILE_KEY_SCHEMA), "full")
        .fillna(0, ["trips"])
        .groupBy("taxi_type", F.year("source_month").alias("file_year"))
        .agg(
            F.count("*").alias("months"),
            F.sum("trips").alias("trips"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
        )
    )


def file_status(
    expected_files: DataFrame, trips: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Classify each expected fleet-month as ``missing_input``, ``processed`` or ``pending``."""
    key = list(FILE_KEY_SCHEMA)
    row_counts = trips.groupBy(*key).agg(F.count("*").alias("trips"))
    processed = processed_files.select(*key, F.lit(True).alias("done")).distinct()
    joined = (
        expected_files.join(row_counts, key, "left")
        .join(processed, key, "left")
        .fillna(0, ["trips"])
    )
    status = F.when(F.col("trips") == 0, "missing_input").when(
        F.col("done"), "processed"
    )
    return joined.select(*key, "trips", status.otherwise("pending").alias("status"))


def fault_counts(trips: DataFrame, known_zones: ZoneSet) -> DataFrame:
    """Count rows per file that fail each quality check not covered by the ghost rules. Counts can overlap."""
    flagged_trips = known_zones.mark(
        trips, pickup_known="pickup_location_id", dropoff_known="dropoff_location_id"
    )
    fault_conditions = {
        "missing_time": ~has("pickup_datetime", "dropoff_datetime"),
        "before_month": pickup_date() < F.col("source_month"),
        "after_month": pickup_date() > F.last_day("source_month"),
        "reversed_times": F.col("dropoff_datetime") < F.col("pickup_datetime"),
        "unknown_zone": ~(F.col("pickup_known") & F.col("dropoff_known")),
        "missing_measure": ~has("trip_distance", "fare_amount"),
        "negative_fare": F.col("fare_amount") < 0,
    }
    return flagged_trips.groupBy(*FILE_KEY_SCHEMA).agg(
        F.count("*").alias("trips"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in fault_conditions.items()
        ),
        F.count_if(reduce(or_, fault_conditions.values())).alias("faulty_trips"),
    )


def arrival_delays(trips: DataFrame) -> DataFrame:
    """Count trips per fleet by the lag in months from pickup to source file, with a cumulative percentage."""
    months_late = (month_index("source_month") - month_index("pickup_datetime")).alias(
        "months_late"
    )
    counts = (
        trips.filter(has("pickup_datetime"))
        .groupBy("taxi_type", months_late)
        .agg(
            F.count("*").alias("trips"),
            sum_money(surcharge_collected()).alias("gross_revenue"),
        )
    )
    fleet_window = Window.partitionBy("taxi_type")
    running_total = F.sum("trips").over(fleet_window.orderBy("months_late"))
    return counts.withColumn(
        "cumulative_pct", percent(running_total, F.sum("trips").over(fleet_window))
    )


def surcharge_coverage(trips: DataFrame) -> DataFrame:
    """Report per month whether the source file has a surcharge column, along with surcharge statistics.

    ``trips`` must be read with a default surcharge value, which flags the files that lack the column.
    """
    has_surcharge = F.bool_or(f"has_{SURCHARGE_COLUMN}")
    return trips.groupBy("source_month").agg(
        F.count("*").alias("trips"),
        F.count_distinct("pickup_location_id").alias("pickup_zones"),
        has_surcharge.alias("has_surcharge"),
        F.when(has_surcharge, F.count_if(is_surcharge_paid())).alias("paid_trips"),
        F.avg(F.when(has_positive_fare(), F.col(SURCHARGE_COLUMN))).alias(
            "avg_surcharge"
        ),
    )
