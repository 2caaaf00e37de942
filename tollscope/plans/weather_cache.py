"""CSV cache of daily weather per site, rebuilt from saved weather API responses when needed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.operators.weather_replies import (
    VALIDATED_RESPONSE_SCHEMA,
    STATUS_REJECTED,
    validate_responses,
    get_latest_readings,
    reply_days,
)
from tollscope.schemas import WEATHER_SCHEMA, WEATHER_MEASURES_SCHEMA, to_ddl
from tollscope.settings import Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.storage import SPARK_ERRORS, StoragePath, get_bad_file_condition
from tollscope.sources.text_tables import CSV_OPTIONS, read_csv

log = logging.getLogger(__name__)

WEATHER_CACHE_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "response_id": "bigint",
} | WEATHER_MEASURES_SCHEMA
CACHE_FOLDER = "weather"


def load_available_weather(
    data: DataFolder, output_dir: str, settings: Settings
) -> DataFrame | None:
    """Load daily weather from the data folder, falling back to ``weather_site`` via a cache in ``output_dir``.

    Return None if the folder has no daily weather and ``weather_site`` is not set.
    """
    if data.has_weather:
        return data.weather
    if settings.weather_site is None:
        log.warning(
            "No rain analysis: %s holds no daily weather, and no weather_site is set",
            data.path,
        )
        return None
    cache = WeatherCache(data.spark, f"{output_dir}/{CACHE_FOLDER}")
    weather_df = cache.daily_weather(lambda: data.weather_replies)
    return weather_df.filter(F.col("site_id") == settings.weather_site).select(
        *WEATHER_SCHEMA
    )


def partition_responses_by_status(responses_df: DataFrame, path: str) -> DataFrame:
    """Parse the responses once, write them to a new directory partitioned by status, and read them back.

    The ``status=rejected`` partition serves as the quarantine.
    """
    validate_responses(responses_df).write.partitionBy("status").parquet(path)
    return responses_df.sparkSession.read.schema(
        to_ddl(VALIDATED_RESPONSE_SCHEMA)
    ).parquet(path)


class WeatherCache:
    """Versioned weather cache. Each build has its own directory, so a failed rebuild leaves the previous one usable."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = StoragePath(spark, path)

    def daily_weather(
        self, load_responses: Callable[[], DataFrame], rebuild: bool = False
    ) -> DataFrame:
        """Return the cached daily weather.

        ``load_responses`` is called only if the cache is missing or corrupt, or ``rebuild`` is set.
        """
        summary_path = None if rebuild else self.path.last("build=*/summary.json")
        if summary_path is None or not self._is_intact(summary_path):
            summary_path = self._build(load_responses())
        return self._days(summary_path.parent)

    def _build(self, responses_df: DataFrame) -> StoragePath:
        build_dir = self.path.next_numbered("build")
        validated_df = partition_responses_by_status(
            responses_df, str(build_dir / "replies")
        )
        latest_df = get_latest_readings(
            reply_days(validated_df), list(WEATHER_MEASURES_SCHEMA)
        )
        latest_df.select(*WEATHER_CACHE_SCHEMA).write.options(**CSV_OPTIONS).csv(
            str(build_dir / "days")
        )
        rejected_count = validated_df.filter(F.col("status") == STATUS_REJECTED).count()
        if rejected_count:
            log.warning(
                "Rejected %d weather replies; see %s/replies/status=%s",
                rejected_count,
                build_dir,
                STATUS_REJECTED,
            )
        summary_path = build_dir / "summary.json"
        summary_path.create_atomically(
            json.dumps(
                {"days": self._days(build_dir).count(), "rejected": rejected_count}
            )
        )
        return summary_path

    def _is_intact(self, summary_path: StoragePath) -> bool:
        """Return whether every cached field parses and the row count matches the build summary."""
        try:
            expected_count = json.loads(summary_path.read_text())["days"]
            actual_count, _ = (
                self._days(summary_path.parent)
                .agg(F.count("*"), F.max(F.hash(*WEATHER_CACHE_SCHEMA)))
                .first()
            )
            failure_reason = (
                None
                if actual_count == expected_count
                else f"{actual_count} of {expected_count} days"
            )
        except (FileNotFoundError, json.JSONDecodeError, KeyError) as error:
            failure_reason = repr(error)
        except SPARK_ERRORS as error:
            failure_reason = get_bad_file_condition(error)
            if failure_reason is None:
                raise
        if failure_reason:
            log.warning(
                "Rebuilding the unreadable weather store %s: %s",
                summary_path.parent,
                failure_reason,
            )
        return failure_reason is None

    @staticmethod
    def _days(build_dir: StoragePath) -> DataFrame:
        return read_csv(
            (build_dir / "days").require("Weather store"), WEATHER_CACHE_SCHEMA
        )
