"""Display names, filters and counts for the taxi zone lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions import ColumnOrName, as_column
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import MAX_BROADCAST_ROWS, collect_small

UNKNOWN = "Unknown"


def coalesce_unknown(column: ColumnOrName) -> Column:
    return F.coalesce(as_column(column), F.lit(UNKNOWN))


def display_name() -> Column:
    return F.concat_ws(" - ", coalesce_unknown("borough"), coalesce_unknown("zone"))


def with_zone_columns(
    df: DataFrame, zones: DataFrame, id_column: str, *columns: str
) -> DataFrame:
    """Left join ``columns`` from the zone lookup on ``id_column``. Unmatched rows get nulls.

    A small lookup is broadcast regardless of the session's threshold: a shuffle join would be skewed, sorting
    all trips of a busy zone in one task, and a stateful streaming query never replans such a join.
    """
    lookup_df = zones.select(F.col("location_id").alias("listed_id"), *columns)
    # Don't checkpoint: a streaming query reads the lookup in every micro-batch and can outlive temporary files.
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, F.col(id_column) == F.col("listed_id"), "left").drop(
        "listed_id"
    )


def with_display_name(
    df: DataFrame, zones: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Add a ``Borough - Zone`` column, falling back to ``Unknown Zone <id>`` for IDs not in the lookup."""
    joined_df = with_zone_columns(
        df, zones.withColumn(output_column, display_name()), id_column, output_column
    )
    fallback_name = F.concat(F.lit(f"{UNKNOWN} Zone "), F.col(id_column).cast("string"))
    return joined_df.withColumn(output_column, F.coalesce(output_column, fallback_name))


def collect_display_names(zones: DataFrame) -> dict[int, str]:
    """Collect a mapping of location ID to display name, for labelling charts."""
    return dict(collect_small(zones.select("location_id", display_name()), "zones"))


def build_zone_directory(
    zones: DataFrame, toll_zone: ZoneSet, borough: str
) -> DataFrame:
    """Return the zone lookup with ``display_name``, ``in_toll_zone`` and ``in_borough`` columns added."""
    flagged_df = toll_zone.mark(
        zones.withColumn("display_name", display_name()), in_toll_zone="location_id"
    )
    return flagged_df.withColumn("in_borough", F.col("borough").eqNullSafe(borough))


def filter_zones_inside(zones: DataFrame, zone_set: ZoneSet) -> DataFrame:
    return zone_set.mark(zones, inside="location_id").filter("inside").drop("inside")


def filter_zones_outside(zones: DataFrame, zone_set: ZoneSet) -> DataFrame:
    return (
        zone_set.mark(zones, inside="location_id").filter("NOT inside").drop("inside")
    )


def filter_zones_by_borough(zones: DataFrame, borough: str) -> DataFrame:
    return zones.filter(F.col("borough") == borough)


def count_zones(
    zones: DataFrame, toll_zone: ZoneSet, boroughs: Sequence[str]
) -> DataFrame:
    """Count zones overall, in the toll zone, and in each of ``boroughs`` (matched by exact name)."""

    def build_count_struct(category: str, count: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), count.alias("zone_count"))

    borough_counts = [
        build_count_struct(borough, F.count_if(F.col("borough") == borough))
        for borough in boroughs
    ]
    lookup_counts_df = zones.agg(
        F.array(build_count_struct("Total Zones", F.count("*")), *borough_counts).alias(
            "lines"
        )
    )
    toll_zone_count_df = toll_zone.table.agg(
        F.array(build_count_struct("Congestion Zone", F.count("*"))).alias("lines")
    )
    return lookup_counts_df.unionByName(toll_zone_count_df).select(F.inline("lines"))
