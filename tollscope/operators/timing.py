"""Trip duration and speed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import speed_mph, trip_seconds


def with_duration_and_speed(trips: DataFrame) -> DataFrame:
    """Add ``seconds`` and ``speed_mph``.

    Subtracting wall-clock times is the most expensive step in most scans. As a plain column, predicate
    pushdown would inline it into every downstream filter on duration or speed. Spark does not push such
    filters through a generator, so the duration is produced by exploding a single-element array.
    """
    with_duration = trips.withColumn("seconds", F.explode(F.array(trip_seconds())))
    return with_duration.withColumn("speed_mph", speed_mph())
