"""Upsert daily precipitation from a stream of overlapping weather responses."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollscope.operators.weather_replies import (
    STATUS_REJECTED,
    validate_responses,
    get_latest_readings,
    reply_days,
)
from tollscope.runtime import checkpoint
from tollscope.schemas import WEATHER_RESPONSE_SCHEMA
from tollscope.sources.manifest_table import ManifestTable
from tollscope.streaming.job import (
    LAST_BATCH_KEY,
    StreamJob,
    get_partition_month,
    is_batch_committed,
)

READING_SCHEMA = {
    "site_id": "bigint",
    "date": "date",
    "precipitation_mm": "double",
    "response_id": "bigint",
    "fetched_at": "timestamp_ntz",
}


class PrecipitationUpsert(StreamJob):
    """Keep the most recently fetched value for each site and date, regardless of arrival order.

    A missing value in a newer response does not overwrite a stored value.
    """

    @cached_property
    def table(self) -> ManifestTable:
        schema = READING_SCHEMA | {"position": "int", "month": "date"}
        return ManifestTable(
            self.spark, f"{self.path}/precipitation", schema, ["month"]
        )

    @cached_property
    def quarantine(self) -> ManifestTable:
        """The table of rejected responses, including their raw bodies."""
        schema = WEATHER_RESPONSE_SCHEMA | {"status": "string"}
        return ManifestTable(self.spark, f"{self.path}/quarantine", schema, ["status"])

    def result(self) -> DataFrame:
        return self.table.read().select(*READING_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = checkpoint(validate_responses(batch_df))
        commit_metadata = {LAST_BATCH_KEY: batch_id}
        rejected_df = validated_df.filter(F.col("status") == STATUS_REJECTED)
        if (
            not is_batch_committed(self.quarantine, batch_id)
            and not rejected_df.isEmpty()
        ):
            self.quarantine.commit(
                self.quarantine.stage(rejected_df),
                extends=[STATUS_REJECTED],
                notes=commit_metadata,
            )
        if not is_batch_committed(self.table, batch_id):
            readings_df = reply_days(validated_df).dropna(subset=["precipitation_mm"])
            self.table.merge(
                _get_latest_precipitation(readings_df),
                _get_latest_precipitation,
                commit_metadata,
            )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)


def _get_latest_precipitation(readings: DataFrame) -> DataFrame:
    return get_latest_readings(readings, ["precipitation_mm"]).withColumn(
        "month", get_partition_month("date")
    )
