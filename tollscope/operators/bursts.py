"""Sessionization of ghost trips into bursts per vendor and zone, which suggest a faulty meter or fraud."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import seconds_between
from tollscope.functions.trips import has

MAX_GAP_SECONDS = 30 * 60
BURST_KEY = {"vendor_id": "bigint", "pickup_location_id": "bigint"}
BURST_SCHEMA = BURST_KEY | {
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "ghost_trips": "bigint",
}


def burst_fragments(
    ghost_trips: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate ghost trips per vendor and zone into tumbling windows of ``max_gap_seconds``.

    Trips in one window always belong to the same burst, so one row per window suffices at any trip volume.
    """
    return (
        ghost_trips.filter(has(*BURST_KEY, "pickup_datetime"))
        .groupBy(*BURST_KEY, F.window("pickup_datetime", f"{max_gap_seconds} seconds"))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.count("*").alias("ghost_trips"),
        )
        .select(*BURST_SCHEMA)
    )


def join_bursts(
    fragments: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Merge fragments or existing bursts that overlap or are at most ``max_gap_seconds`` apart."""
    key = [*BURST_KEY, *within]
    window = Window.partitionBy(*key).orderBy("first_pickup")
    max_previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = fragments.withColumn(
        "gap", seconds_between(max_previous_end, "first_pickup")
    )
    is_new_burst = F.col("gap").isNull() | (F.col("gap") > max_gap_seconds)
    return (
        with_gaps.withColumn(
            "first_pickup",
            F.max(F.when(is_new_burst, F.col("first_pickup"))).over(window),
        )
        .groupBy(*key, "first_pickup")
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("ghost_trips").alias("ghost_trips"),
        )
    )
