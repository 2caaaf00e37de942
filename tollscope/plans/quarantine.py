"""Validate trips against the zone geometries and quarantine those too short for their reported route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.operators.geofence import (
    route_counts,
    route_gaps,
    summarize_route_checks,
    find_too_short_trips,
)
from tollscope.runtime import broadcast_if_small, checkpoint
from tollscope.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA, to_ddl
from tollscope.sources.storage import StoragePath

QUARANTINED_TRIP_SCHEMA = TRIP_SCHEMA | {"gap_miles": "double"} | FILE_KEY_SCHEMA


class GeofenceQuarantine:
    """Stores failed trips by fleet and month. Each run writes an ``attempt=<number>``; the latest successful one is read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    def validate(self, trips: DataFrame, zone_shapes: DataFrame) -> DataFrame:
        """Quarantine failed trips and return validation results per fleet and route. Scans ``trips`` twice."""
        route_counts_df = checkpoint(route_counts(trips))
        route_gaps_df = broadcast_if_small(route_gaps(route_counts_df, zone_shapes))
        failed_df = (
            find_too_short_trips(trips, route_gaps_df)
            .select(*QUARANTINED_TRIP_SCHEMA)
            .hint("rebalance", *FILE_KEY_SCHEMA)
        )
        failed_df.write.partitionBy(*FILE_KEY_SCHEMA).parquet(
            str(self.path.next_numbered("attempt"))
        )
        return summarize_route_checks(route_counts_df, route_gaps_df, self.trips())

    def trips(self) -> DataFrame:
        success_marker = self.path.last("attempt=*/_SUCCESS")
        if success_marker is None:
            raise FileNotFoundError(f"No trips have been validated in {self.path}")
        return self.spark.read.schema(to_ddl(QUARANTINED_TRIP_SCHEMA)).parquet(
            str(success_marker.parent)
        )
