"""Approximate distinct counts of routes and rides, using HyperLogLog sketches that merge across months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import has
from tollscope.schemas import FILE_KEY_SCHEMA, ROUTE_KEY

# 2^14 registers take at most 16 KB and give a standard error below 1%.
HLL_LG_CONFIG_K = 14

SKETCH_SUMMARY_SCHEMA = FILE_KEY_SCHEMA | {
    "trips": "bigint",
    "route_sketch": "binary",
    "ride_sketch": "binary",
}


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build one row of sketches per source file. A route is a zone pair; a ride is a route plus a pickup time."""
    return (
        trips.filter(has("pickup_datetime", *ROUTE_KEY))
        .groupBy(*FILE_KEY_SCHEMA)
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), HLL_LG_CONFIG_K).alias(
                "route_sketch"
            ),
            F.hll_sketch_agg(
                F.xxhash64(*ROUTE_KEY, "pickup_datetime"), HLL_LG_CONFIG_K
            ).alias("ride_sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct counts per month (``YYYY-MM``), per year (``YYYY``) and for ``all``."""
    year = F.year("source_month")
    month = F.month("source_month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("route_sketch")).alias("routes"),
            F.hll_sketch_estimate(F.hll_union_agg("ride_sketch")).alias("rides"),
        )
    )
