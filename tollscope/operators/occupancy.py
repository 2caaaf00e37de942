"""Concurrent trip counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollscope.functions.clock import hour_start, seconds_between
from tollscope.runtime import broadcast_if_small, checkpoint

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Each hourly row holds a map of up to 60 entries, so the broadcast row limit is lower than usual.
MAX_BROADCAST_HOURS = 100_000


def hourly_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute the number of active trips and the mean and peak concurrency per wall-clock hour.

    ``trips`` needs ``pickup_datetime`` and positive ``seconds``. A trip is active from pickup (inclusive)
    to drop-off (exclusive). The peak is the maximum running sum of +1 start and -1 end events.
    Per-minute aggregates give the other metrics and the concurrency at the end of each minute. An
    event-level sweep then runs only on minutes with enough starts to exceed the highest end-of-minute value.
    """
    events = _hourly_events(trips).withColumn(
        "minute", F.floor(F.col("instant") / MICROS_PER_MINUTE).cast("int")
    )
    hourly_stats = checkpoint(_aggregate_minutes_to_hours(events))
    candidate_hours = hourly_stats.filter(F.size("level_before") > 0).select(
        "hour_start", "level_before"
    )
    deltas = (
        events.join(
            broadcast_if_small(candidate_hours, MAX_BROADCAST_HOURS), "hour_start"
        )
        .withColumn("carried", F.col("level_before")[F.col("minute")])
        .filter(F.col("carried").isNotNull())
        .groupBy("hour_start", "minute", "carried", "instant")
        .agg(F.sum("step").alias("step"))
    )
    minute_window = Window.partitionBy("hour_start", "minute").orderBy("instant")
    concurrency = F.col("carried") + F.sum("step").over(minute_window)
    sweep_peaks = (
        deltas.withColumn("level", concurrency)
        .groupBy("hour_start")
        .agg(F.max("level").alias("swept_peak"))
    )
    peak = F.greatest("known_peak", "swept_peak").alias("peak_under_way")
    return hourly_stats.join(sweep_peaks, "hour_start", "left").select(
        "hour_start", "trips", "avg_under_way", peak
    )


def _aggregate_minutes_to_hours(events: DataFrame) -> DataFrame:
    """Aggregate events per hour. ``level_before`` maps each candidate peak minute to its initial concurrency."""
    minute_stats = events.groupBy("hour_start", "minute").agg(
        F.count_if(F.col("step") > 0).alias("trips"),
        F.sum("step").alias("step"),
        F.sum(-F.col("step") * F.col("instant").cast("double")).alias("microseconds"),
    )
    hour_window = Window.partitionBy("hour_start")
    minute_concurrency = minute_stats.withColumn(
        "level", F.sum("step").over(hour_window.orderBy("minute"))
    )
    initial_concurrency = F.col("level") - F.col("step")
    peak_candidate = F.when(
        initial_concurrency + F.col("trips") > F.max("level").over(hour_window),
        F.struct("minute", initial_concurrency),
    )
    return (
        minute_concurrency.withColumn("doubtful", peak_candidate)
        .groupBy("hour_start")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("microseconds") / MICROS_PER_HOUR).alias("avg_under_way"),
            F.max("level").alias("known_peak"),
            F.map_from_entries(F.collect_list("doubtful")).alias("level_before"),
        )
    )


def _hourly_events(trips: DataFrame) -> DataFrame:
    """Split trips at hour boundaries and emit each segment's start and end as microsecond offsets into its hour."""
    trips_with_hour = trips.withColumn("first_hour", hour_start("pickup_datetime"))
    offset = _to_microseconds(seconds_between("first_hour", "pickup_datetime"))
    intervals = trips_with_hour.withColumn("start", offset).withColumn(
        "end", F.col("start") + _to_microseconds(F.col("seconds"))
    )
    last_segment_index = F.floor((F.col("end") - 1) / MICROS_PER_HOUR).cast("int")
    segments = intervals.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_segment_index))
    )
    segment_offset = F.col("piece") * MICROS_PER_HOUR
    events = F.stack(
        F.lit(2),
        *(F.greatest(F.col("start") - segment_offset, F.lit(0)), F.lit(1)),
        *(F.least(F.col("end") - segment_offset, F.lit(MICROS_PER_HOUR)), F.lit(-1)),
    )
    segment_hour = F.col("first_hour") + F.make_dt_interval(F.lit(0), F.col("piece"))
    return segments.withColumn("hour_start", segment_hour).select(
        "hour_start", events.alias("instant", "step")
    )


def _to_microseconds(seconds: Column) -> Column:
    return F.rint(seconds * MICROS_PER_SECOND).cast("bigint")
