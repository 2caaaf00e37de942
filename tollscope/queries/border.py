"""Border effect queries: whether drop-offs shift to just outside the toll zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollscope.functions.geometry import point_count
from tollscope.operators import dropoffs
from tollscope.operators.spatial import find_bordering_zones
from tollscope.operators.zone_network import compute_hop_distances
from tollscope.operators.zone_set import ZoneSet
from tollscope.operators.zones import with_zone_columns
from tollscope.plans import published
from tollscope.plans.analysis import TripAnalysis
from tollscope.queries.shared_sql import WITH_TRIPS
from tollscope.runtime import new_scratch_path
from tollscope.schemas import SHAPE_SCHEMA, SHAPE_PROPERTIES_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.geojson import read_features, write_features

# Defines the `arrivals` CTE: yellow drop-off counts per zone, overall and for each year's comparison months.
_WITH_DROPOFFS = f"""{WITH_TRIPS},
arrivals AS (
    SELECT dropoff_location_id AS zone_id, if(ends_inside, 'Congestion Zone', 'Other') AS zone_type,
        count(*) AS dropoff_count,
        count(*) FILTER (year(pickup_date) = 2024 AND month(pickup_date) < 12) AS dropoffs_2024,
        count(*) FILTER (year(pickup_date) = 2025 AND month(pickup_date) < 12) AS dropoffs_2025,
        100 * (dropoffs_2025 - dropoffs_2024) / nullif(dropoffs_2024, 0) AS pct_change
    FROM yellow WHERE dropoff_location_id IS NOT NULL GROUP BY 1, 2
)"""

# Plain SQL cannot compute polygon adjacency, so bordering zones are passed in as the list parameter `$border_ids`.
_WITH_ZONE_CLASSES = f"""{_WITH_DROPOFFS},
classes AS (
    SELECT *, CASE WHEN zone_type <> 'Other' THEN 'inside'
        WHEN list_contains($border_ids, zone_id) THEN 'border' ELSE 'other' END AS zone_class
    FROM arrivals WHERE dropoffs_2024 + dropoffs_2025 > 0
)"""


def border_effect_dropoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count yellow drop-offs per zone, with zone names and whether the zone is tolled."""
    return TripAnalysis(DataFolder(spark, data_dir), output_dir).run(
        published.DROPOFFS_RESULT
    )


DROPOFFS_BY_ZONE_SQL = f"""{_WITH_DROPOFFS}
SELECT zone_id, dropoff_count, borough, zone, service_zone, zone_type
FROM arrivals LEFT JOIN zone_lookup ON locationid = zone_id"""


def zone_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and per-zone average yellow drop-offs inside and outside the toll zone."""
    data = DataFolder(spark, data_dir)
    return dropoffs.totals_by_zone_type(
        dropoffs.dropoff_counts(data.yellow_trips, data.toll_zone)
    )


ZONE_TYPE_SUMMARY_SQL = f"""{_WITH_DROPOFFS}
SELECT zone_type, sum(dropoff_count)::BIGINT AS total_dropoffs,
    round_even(avg(dropoff_count), 0)::BIGINT AS avg_per_zone, count(*) AS num_zones
FROM arrivals GROUP BY zone_type"""


def top_dropoff_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones by yellow drop-off count, with names truncated for chart labels."""
    data = DataFolder(spark, data_dir)
    counts_df = dropoffs.named_dropoff_counts(
        data.yellow_trips, data.toll_zone, data.zones
    )
    return dropoffs.busiest_zones(counts_df, k)


TOP_DROPOFF_ZONES_SQL = f"""{_WITH_DROPOFFS}
SELECT row_number() OVER (ORDER BY dropoff_count DESC, zone_id)::INT AS rank, zone_id,
    coalesce(left(zone, 30), 'Unknown') AS zone, coalesce(left(borough, 15), 'Unknown') AS borough,
    dropoff_count, zone_type
FROM arrivals LEFT JOIN zone_lookup ON locationid = zone_id QUALIFY rank <= 10"""


def top_zones_by_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the 20 busiest drop-off zones by year-over-year growth."""
    data = DataFolder(spark, data_dir)
    change_df = dropoffs.dropoff_change(data.yellow_trips, settings)
    return _with_zone_names(
        dropoffs.busiest_by_change(change_df, settings=settings), data
    )


TOP_ZONES_BY_CHANGE_SQL = f"""{_WITH_DROPOFFS},
busiest AS (
    SELECT *, row_number() OVER (ORDER BY dropoffs_2025 DESC, zone_id)::INT AS volume_rank
    FROM arrivals WHERE dropoffs_2025 > 0 QUALIFY volume_rank <= 20
)
SELECT zone_id, zone, borough, dropoffs_2025 AS dropoff_count, pct_change, volume_rank,
    row_number() OVER (ORDER BY round(pct_change, 9) DESC NULLS LAST, zone_id)::INT AS change_rank
FROM busiest LEFT JOIN zone_lookup ON locationid = zone_id"""


def border_effect_map_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export every zone shape with its drop-off change to ``border_effect.geojson`` and return one row per feature."""
    data = DataFolder(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark)}/border_effect.geojson"
    change_df = dropoffs.dropoff_change(data.yellow_trips, settings)
    layer_df = dropoffs.with_dropoff_change(
        data.shapes, change_df, "locationid", settings
    )
    write_features(layer_df, path)
    metrics_schema = {
        name: data_type
        for name, data_type in layer_df.dtypes
        if name not in SHAPE_SCHEMA
    }
    exported_df = read_features(spark, path, SHAPE_PROPERTIES_SCHEMA | metrics_schema)
    return exported_df.select(
        *SHAPE_PROPERTIES_SCHEMA,
        point_count("geometry").alias("points"),
        *metrics_schema,
    )


MAP_LAYER_SQL = f"""{_WITH_DROPOFFS}
SELECT objectid, locationid, zone, borough, len(flatten(flatten(geometry)))::INT AS points,
    coalesce(dropoffs_2024, 0) AS dropoffs_2024, coalesce(dropoffs_2025, 0) AS dropoffs_2025, pct_change
FROM zone_shapes LEFT JOIN arrivals ON zone_id = locationid"""


def border_dropoff_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the change in yellow drop-offs per zone, classified as inside, bordering or away from the toll zone."""
    data = DataFolder(spark, data_dir)
    return _with_zone_names(_compute_change_by_zone_class(data, settings), data)


CHANGE_BY_ZONE_CLASS_SQL = f"""{_WITH_ZONE_CLASSES}
SELECT zone_id, zone, borough, zone_class, dropoffs_2024, dropoffs_2025, pct_change
FROM classes LEFT JOIN zone_lookup ON locationid = zone_id"""


def border_change_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize drop-off growth inside the toll zone, on its border and elsewhere."""
    return dropoffs.change_by_class(
        _compute_change_by_zone_class(DataFolder(spark, data_dir), settings), settings
    )


CLASS_SUMMARY_SQL = f"""{_WITH_ZONE_CLASSES}
SELECT coalesce(zone_class, 'all') AS zone_class, count(*) AS zones,
    sum(dropoffs_2024)::BIGINT AS dropoffs_2024, sum(dropoffs_2025)::BIGINT AS dropoffs_2025,
    100 * (sum(dropoffs_2025) / nullif(sum(dropoffs_2024), 0) - 1) AS pooled_pct_change,
    avg(pct_change) AS avg_pct_change
FROM classes GROUP BY ROLLUP (classes.zone_class) HAVING count(*) > 0"""


def border_rings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's hop distance from the toll zone, with its drop-off counts for both years."""
    data = DataFolder(spark, data_dir)
    change_df = dropoffs.dropoff_change(data.yellow_trips, settings).drop("pct_change")
    hop_distances_df = compute_hop_distances(data.shapes, data.toll_zone)
    return dropoffs.with_dropoff_change(
        hop_distances_df, change_df, "location_id", settings
    )


def border_buffer_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the trips per bordering zone that would be affected by a drop-off fee or by tolling that zone."""
    data = DataFolder(spark, data_dir)
    border_zones_df = find_bordering_zones(data.shapes, data.toll_zone)
    return dropoffs.buffer_exposure(
        data.trips, data.toll_zone, border_zones_df, settings
    )


BUFFER_EXPOSURE_SQL = f"""{WITH_TRIPS}
SELECT location_id, count(*) FILTER (dropoff_location_id = location_id) AS dropoffs,
    count(*) FILTER (dropoff_location_id = location_id AND NOT starts_inside) AS dropoffs_from_outside,
    count(*) FILTER (NOT tolled) AS newly_liable_trips
FROM (SELECT unnest($border_ids) AS location_id)
LEFT JOIN trips ON since_toll AND location_id IN (pickup_location_id, dropoff_location_id)
GROUP BY location_id"""


def _compute_change_by_zone_class(data: DataFolder, settings: Settings) -> DataFrame:
    border_zones = ZoneSet(find_bordering_zones(data.shapes, data.toll_zone))
    change_df = dropoffs.dropoff_change(data.yellow_trips, settings)
    classified_df = dropoffs.with_zone_class(change_df, data.toll_zone, border_zones)
    return classified_df.select("zone_id", "zone_class", *change_df.columns[1:])


def _with_zone_names(zone_metrics_df: DataFrame, data: DataFolder) -> DataFrame:
    enriched_df = with_zone_columns(
        zone_metrics_df, data.zones, "zone_id", "zone", "borough"
    )
    return enriched_df.select(
        "zone_id", "zone", "borough", *zone_metrics_df.columns[1:]
    )
