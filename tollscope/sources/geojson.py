"""Read and write zone shapes as GeoJSON. Coordinates pass through unchanged; nothing is reprojected."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.runtime import new_scratch_path
from tollscope.schemas import GEOMETRY_TYPE, SHAPE_PROPERTIES_SCHEMA
from tollscope.sources.storage import StoragePath


def write_features(shapes_df: DataFrame, path: str) -> None:
    """Write a single GeoJSON file with one feature per row; every column but ``geometry`` becomes a property.

    The features are sorted and written as text in parallel, each prefixed with a comma. The part files
    are then streamed into ``path``, so no process holds the whole layer in memory.
    """
    spark = shapes_df.sparkSession
    features_df = shapes_df.select(
        _build_feature_json([name for name in shapes_df.columns if name != "geometry"])
    )
    staging_dir = StoragePath(spark, new_scratch_path(spark))
    features_df.orderBy("feature").select(F.concat(F.lit(","), "feature")).write.text(
        str(staging_dir)
    )
    header = '{"type":"FeatureCollection","features":['
    StoragePath(spark, path).publish(
        header, staging_dir.glob("part-*"), "]}\n", skip_bytes=len(",")
    )


def read_features(
    spark: SparkSession,
    path: str,
    properties: Mapping[str, str] = SHAPE_PROPERTIES_SCHEMA,
) -> DataFrame:
    """Read FeatureCollections as one row per feature: ``properties``, ``geometry_type`` and ``geometry``.

    Polygons and multipolygons are both normalized to an array of polygons. Property names are
    case-insensitive. Any other document or geometry type fails the job with an error that names the file.
    """
    StoragePath(spark, path).require("GeoJSON file")
    feature_type = "struct<properties: map<string, string>, geometry: struct<type: string, coordinates: string>>"
    documents_df = spark.read.json(
        path, f"features array<{feature_type}>", multiLine=True, mode="FAILFAST"
    )
    error_message = f"{path} is not a GeoJSON FeatureCollection"
    if documents_df.isEmpty():
        raise ValueError(error_message)
    features = F.coalesce("features", F.raise_error(error_message))
    geom_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    geometry = F.coalesce(
        F.when(geom_type == "MultiPolygon", F.from_json(coordinates, GEOMETRY_TYPE)),
        F.when(
            geom_type == "Polygon",
            F.from_json(F.concat(F.lit("["), coordinates, F.lit("]")), GEOMETRY_TYPE),
        ),
        F.raise_error(
            f"{path} holds a feature that is not a valid Polygon or MultiPolygon"
        ),
    )
    property_map = F.transform_keys("properties", lambda name, _: F.lower(name))
    return documents_df.select(F.inline(features)).select(
        *(
            property_map[name.lower()].cast(data_type).alias(name)
            for name, data_type in properties.items()
        ),
        geom_type.alias("geometry_type"),
        geometry.alias("geometry"),
    )


def _build_feature_json(properties: list[str]) -> Column:
    is_single_polygon = F.size("geometry") == 1
    return F.concat(
        F.lit('{"type":"Feature","properties":'),
        F.to_json(F.struct(*properties), {"ignoreNullFields": "false"}),
        F.lit(',"geometry":{"type":'),
        F.when(is_single_polygon, '"Polygon"').otherwise('"MultiPolygon"'),
        F.lit(',"coordinates":'),
        F.when(is_single_polygon, F.to_json(F.get("geometry", 0))).otherwise(
            F.to_json("geometry")
        ),
        F.lit("}}"),
    ).alias("feature")
