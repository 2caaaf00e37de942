"""Queries for zone metadata, geometry, adjacency and the trip flow network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.models.zone_clusters import cluster_zones
from tollscope.operators.spatial import filter_shapes_in_zones, find_bordering_zones
from tollscope.operators.zone_network import (
    compute_flow_centrality,
    compute_shortest_travel_times,
)
from tollscope.operators.zones import build_zone_directory, count_zones
from tollscope.runtime import new_scratch_path
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.geojson import read_features, write_features


def zone_directory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all zones with display names and flags for toll zone and central borough membership."""
    data = DataFolder(spark, data_dir)
    return build_zone_directory(data.zones, data.toll_zone, settings.boroughs[0])


ZONE_DIRECTORY_SQL = """
SELECT locationid AS location_id, borough, zone, service_zone,
    coalesce(borough, 'Unknown') || ' - ' || coalesce(zone, 'Unknown') AS display_name,
    locationid IN (SELECT locationid FROM toll_zones) AS in_toll_zone,
    coalesce(borough = 'Calderune', false) AS in_borough
FROM zone_lookup"""


def zone_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count zones overall, in the toll zone and in each borough."""
    data = DataFolder(spark, data_dir)
    return count_zones(data.zones, data.toll_zone, settings.boroughs)


ZONE_STATISTICS_SQL = f"""
SELECT 'Total Zones' AS category, count(*) AS zone_count FROM zone_lookup
UNION ALL SELECT 'Congestion Zone', count(*) FROM toll_zones
UNION ALL SELECT wanted, count(locationid)
FROM (SELECT unnest({list(DEFAULT_SETTINGS.boroughs)}) AS wanted)
LEFT JOIN zone_lookup ON borough = wanted GROUP BY wanted"""


def export_toll_zone_geojson(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the toll zone's shapes to ``toll_zone.geojson`` and return the features read back from it."""
    data = DataFolder(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark)}/toll_zone.geojson"
    write_features(filter_shapes_in_zones(data.shapes, data.toll_zone), path)
    return read_features(spark, path)


TOLL_ZONE_FEATURES_SQL = """
SELECT objectid, locationid, zone, borough,
    if(len(geometry) = 1, 'Polygon', 'MultiPolygon') AS geometry_type, geometry
FROM zone_shapes WHERE locationid IN (SELECT locationid FROM toll_zones)"""


def bordering_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones outside the toll zone whose boundaries touch it."""
    data = DataFolder(spark, data_dir)
    return find_bordering_zones(data.shapes, data.toll_zone)


def zone_flow_rank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's centrality in the trip flow graph before and after the toll started."""
    return compute_flow_centrality(DataFolder(spark, data_dir).trips, settings)


def fastest_time_to_toll_zone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's shortest typical travel time to the toll zone before and after the toll started."""
    data = DataFolder(spark, data_dir)
    return compute_shortest_travel_times(data.trips, data.toll_zone, settings)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by daily demand profile, so toll effects can be compared within each."""
    return cluster_zones(DataFolder(spark, data_dir).trips)
