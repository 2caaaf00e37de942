"""Rollup tables updated incrementally as monthly files arrive, without rereading processed files.

Processed files are recorded in the same commit as their aggregates, so updates are idempotent:
a replay or restart never double-counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.functions.numeric import to_dollars
from tollscope.operators.sketches import (
    SKETCH_SUMMARY_SCHEMA,
    estimate_distinct_counts,
    build_monthly_sketches,
)
from tollscope.operators.volume import compute_zone_day_totals
from tollscope.operators.zone_set import ZoneSet
from tollscope.sources.manifest_table import ManifestTable
from tollscope.sources.trip_files import FleetMonth, TripFiles

ZONE_DAY_KEY_SCHEMA = {
    "taxi_type": "string",
    "pickup_date": "date",
    "pickup_location_id": "bigint",
    "year": "int",
}
ZONE_DAY_MEASURES_SCHEMA = {
    "trips": "bigint",
    "toll_trips": "bigint",
    "paid_trips": "bigint",
    "fare_cents": "double",
}


class ZoneDayTable:
    """Trip counts and fare totals per fleet, pickup date and pickup zone."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ManifestTable(
            spark, path, ZONE_DAY_KEY_SCHEMA | ZONE_DAY_MEASURES_SCHEMA, ["year"]
        )

    def merge(self, files: TripFiles, toll_zone: ZoneSet) -> list[FleetMonth]:
        """Merge unprocessed files and return their fleet-months. Late-arriving trips count toward their pickup date."""
        new_months = _list_unprocessed_months(files, self.table)
        if new_months:
            totals_df = compute_zone_day_totals(
                files.among(new_months).read(), toll_zone
            )
            self.table.merge(
                totals_df.withColumn("year", F.year("pickup_date")),
                _sum_by_zone_day,
                _build_processed_markers(new_months),
            )
        return new_months

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("fare_total", to_dollars("fare_cents"))
            .drop("year", "fare_cents")
        )


class RouteSketchTable:
    """Distinct-count sketches of routes and rides, with one row per monthly file."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ManifestTable(spark, path, SKETCH_SUMMARY_SCHEMA, ["taxi_type"])

    def add(self, files: TripFiles) -> list[FleetMonth]:
        """Append sketches for unprocessed files and return their fleet-months."""
        new_months = _list_unprocessed_months(files, self.table)
        if new_months:
            staged_load = self.table.stage(
                build_monthly_sketches(files.among(new_months).read())
            )
            self.table.commit(
                staged_load,
                extends={fleet for fleet, _ in new_months},
                notes=_build_processed_markers(new_months),
            )
        return new_months

    def estimates(self) -> DataFrame:
        return estimate_distinct_counts(self.table.read())


def _list_unprocessed_months(
    files: TripFiles, table: ManifestTable
) -> list[FleetMonth]:
    processed_markers = table.manifest().notes
    return [month for month in files.months() if str(month) not in processed_markers]


def _build_processed_markers(months: list[FleetMonth]) -> dict[str, str]:
    return {str(month): "counted" for month in months}


def _sum_by_zone_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ZONE_DAY_KEY_SCHEMA).agg(
        *(F.sum(name).alias(name) for name in ZONE_DAY_MEASURES_SCHEMA)
    )
