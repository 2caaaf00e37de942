"""Load the audit's input datasets from a directory with standard file names."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tollscope.operators.unify import normalize_deliveries
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    SHAPE_SCHEMA,
    WEATHER_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    ZONE_SCHEMA,
    to_ddl,
)
from tollscope.settings import DEFAULT_TOLL_ZONE_IDS, YELLOW
from tollscope.sources.geojson import read_features
from tollscope.sources.storage import StoragePath
from tollscope.sources.text_tables import read_weather, read_zone_lookup
from tollscope.sources.trip_files import TripFiles, stored_schema

log = logging.getLogger(__name__)

ZONE_FILE = "taxi_zone_lookup.csv"
WEATHER_FILE_GLOB = "weather_data_[0-9][0-9][0-9][0-9].csv"


class DataFolder:
    """Lazily loads each input from its Parquet table, falling back to its raw source format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path)

    @cached_property
    def trip_files(self) -> TripFiles:
        files = TripFiles.find(self.spark, str(self.path))
        if not files:
            raise FileNotFoundError(f"No trip files found in {self.path}")
        return files

    @cached_property
    def yellow_files(self) -> TripFiles:
        return self.trip_files.of_fleet(YELLOW)

    @cached_property
    def trips(self) -> DataFrame:
        """Raw trips from both fleets, in the unified schema."""
        return self.trip_files.read()

    @cached_property
    def yellow_trips(self) -> DataFrame:
        return self.yellow_files.read()

    @property
    def has_reissues(self) -> bool:
        return self._table("trip_reissues").exists()

    @cached_property
    def raw_reissues(self) -> DataFrame:
        path = self._table("trip_reissues").require("Reissued trip files")
        return self.spark.read.schema(stored_schema(path)).parquet(str(path))

    @cached_property
    def reissues(self) -> DataFrame:
        return normalize_deliveries(self.raw_reissues)

    @cached_property
    def toll_zone(self) -> ZoneSet:
        if not self._table("toll_zones").exists():
            log.info("%s has no toll zone table; using the default zones", self.path)
            return ZoneSet(
                create_small_dataframe(
                    self.spark, zip(DEFAULT_TOLL_ZONE_IDS), {"location_id": "bigint"}
                )
            )
        return ZoneSet(
            self._read("toll_zones", {"locationid": "bigint"}).toDF("location_id")
        )

    @property
    def has_zones(self) -> bool:
        return self._table("zone_lookup").exists() or (self.path / ZONE_FILE).exists()

    @cached_property
    def zones(self) -> DataFrame:
        if not self._table("zone_lookup").exists():
            return read_zone_lookup(self.spark, str(self.path / ZONE_FILE))
        raw_schema = {
            name.replace("location_id", "locationid"): data_type
            for name, data_type in ZONE_SCHEMA.items()
        }
        return self._read("zone_lookup", raw_schema).toDF(*ZONE_SCHEMA)

    @cached_property
    def shapes(self) -> DataFrame:
        if not self._table("zone_shapes").exists():
            return read_features(
                self.spark, str(self.path / "taxi_zones.geojson")
            ).select(*SHAPE_SCHEMA)
        return self._read("zone_shapes", SHAPE_SCHEMA)

    @property
    def has_weather(self) -> bool:
        return self._table("weather_daily").exists() or bool(
            self.path.glob(WEATHER_FILE_GLOB)
        )

    @cached_property
    def weather(self) -> DataFrame:
        if self._table("weather_daily").exists():
            return self._read("weather_daily", WEATHER_SCHEMA)
        if files := self.path.glob(WEATHER_FILE_GLOB):
            return read_weather(self.spark, *map(str, files))
        raise FileNotFoundError(f"Daily weather not found in {self.path}")

    @cached_property
    def weather_replies(self) -> DataFrame:
        self._table("weather_responses").require("Saved weather replies")
        return self._read("weather_responses", WEATHER_RESPONSE_SCHEMA)

    def _table(self, name: str) -> StoragePath:
        return self.path / f"{name}.parquet"

    def _read(self, name: str, schema: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(str(self._table(name)))
