"""Reconcile records that have no primary key: duplicates, refunds and republished files.

Identical rows are grouped and counted rather than joined, which avoids a join explosion on heavily
duplicated records and treats nulls as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero, sum_money
from tollscope.operators.bloom import bloom_filter_rows
from tollscope.runtime import broadcast_if_small
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    FILE_KEY_SCHEMA,
    RIDE_KEY,
    SURCHARGE_COLUMN,
    TRIP_SCHEMA,
)


def find_duplicate_records(trips: DataFrame) -> DataFrame:
    """Return the records duplicated within a fleet, with their count and first and last source month."""
    record_counts = trips.groupBy("taxi_type", *TRIP_SCHEMA).agg(
        F.count("*").alias("copies"),
        F.min("source_month").alias("first_source_month"),
        F.max("source_month").alias("last_source_month"),
    )
    return record_counts.filter(F.col("copies") > 1)


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds one-to-one with charges for the same ride, and summarise per fleet and vendor.

    Refunds are rare, so charges are pre-filtered with a Bloom filter and only possible matches are shuffled.
    """
    fare = F.col("fare_amount")
    is_refund = F.col("is_refund")
    # Adding zero normalises -0.0 to 0.0.
    amounts = {
        "fare": F.abs(fare),
        "surcharge": F.signum(fare) * coalesce_zero(SURCHARGE_COLUMN) + 0.0,
    }
    transactions = trips.filter(fare != 0).withColumns(
        amounts | {"is_refund": fare < 0}
    )
    refunded_rides = (
        bloom_filter_rows(
            transactions, transactions.filter(is_refund), [*RIDE_KEY, *amounts]
        )
        .groupBy(*RIDE_KEY, *amounts)
        .agg(
            F.count_if(is_refund).alias("refunds"),
            F.count_if(~is_refund).alias("charges"),
        )
        .filter(F.col("refunds") > 0)
    )
    matched_count = F.least("refunds", "charges")
    return refunded_rides.groupBy("taxi_type", "vendor_id").agg(
        F.sum("refunds").alias("refunds"),
        F.sum(matched_count).alias("matched"),
        F.sum(F.col("refunds") - matched_count).alias("unmatched"),
        sum_money(matched_count * F.col("fare")).alias("cancelled_fare"),
        sum_money(matched_count * F.col("surcharge")).alias("cancelled_surcharge"),
    )


def compare_deliveries(deliveries: DataFrame, originals: DataFrame) -> DataFrame:
    """Diff each delivery against the previous one, or against the original file for a month's first delivery."""
    prev_issued_at = F.lag("issued_at").over(
        Window.partitionBy(*FILE_KEY_SCHEMA).orderBy("issued_at")
    )
    version_pairs = (
        deliveries.select(*DELIVERY_KEY_SCHEMA)
        .distinct()
        .withColumn("version", prev_issued_at)
    )
    all_versions = originals.unionByName(
        deliveries.withColumnRenamed("issued_at", "version"), allowMissingColumns=True
    )
    join_condition = [
        F.col(f"old.{name}").eqNullSafe(F.col(f"next.{name}"))
        for name in (*FILE_KEY_SCHEMA, "version")
    ]
    prev_records = (
        all_versions.alias("old")
        .join(broadcast_if_small(version_pairs).alias("next"), join_condition)
        .select(
            *(f"next.{name}" for name in DELIVERY_KEY_SCHEMA),
            *TRIP_SCHEMA,
            F.lit(False).alias("is_new"),
        )
    )
    record_counts = (
        deliveries.select(
            *DELIVERY_KEY_SCHEMA, *TRIP_SCHEMA, F.lit(True).alias("is_new")
        )
        .unionByName(prev_records)
        .groupBy(*DELIVERY_KEY_SCHEMA, *TRIP_SCHEMA)
        .agg(
            F.count_if("is_new").alias("now"),
            F.count_if(~F.col("is_new")).alias("earlier"),
        )
    )
    unchanged_count = F.least("now", "earlier")
    return record_counts.groupBy(*DELIVERY_KEY_SCHEMA).agg(
        F.sum(unchanged_count).alias("kept"),
        F.sum(F.col("now") - unchanged_count).alias("added"),
        F.sum(F.col("earlier") - unchanged_count).alias("removed"),
        sum_money((F.col("now") - F.col("earlier")) * F.col(SURCHARGE_COLUMN)).alias(
            "surcharge_change"
        ),
    )
