"""Running aggregates of a trip stream, upserted into a stored table after every batch."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollscope.operators.compliance import hourly_compliance
from tollscope.operators.rain import demand_by_borough, with_rain
from tollscope.operators.speed import compute_sliding_window_speed, get_toll_traffic
from tollscope.operators.zone_set import ZoneSet
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.manifest_table import ManifestTable
from tollscope.streaming.job import StreamJob, get_partition_month


class StreamingAggregation(StreamJob):
    """A streaming aggregation in update mode.

    The first key column must be a date or timestamp. It determines the month partition, and each batch
    rewrites only the affected partitions.
    """

    key: ClassVar[dict[str, str]]
    measures: ClassVar[dict[str, str]]

    @cached_property
    def table(self) -> ManifestTable:
        schema = self.key | self.measures | {"batch_id": "bigint", "month": "date"}
        return ManifestTable(self.spark, f"{self.path}/result", schema, ["month"])

    def result(self) -> DataFrame:
        return self.table.read().select(*self.key, *self.measures)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows updated by a batch. They contain running totals, so replays are idempotent."""
        month = get_partition_month(next(iter(self.key)))
        self.table.merge(
            batch_df.withColumns({"batch_id": F.lit(batch_id), "month": month}),
            self._newest,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct("batch_id", *self.measures)).alias("newest")
        return (
            df.groupBy("month", *self.key)
            .agg(latest_record)
            .select("month", *self.key, "newest.*")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._aggregate(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    @abstractmethod
    def _aggregate(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate trips into the key and measure columns."""


class TollZoneMonitor(StreamingAggregation):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        toll_zone: ZoneSet,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, path, settings)
        self.toll_zone = toll_zone


class HourlyCompliance(TollZoneMonitor):
    """Surcharge compliance per pickup hour and direction."""

    key = {"hour_start": "timestamp_ntz", "direction": "string"}
    measures = {
        "trips": "bigint",
        "paid_trips": "bigint",
        "unpaid_trips": "bigint",
        "compliance_rate": "double",
    }

    def _aggregate(self, trips_df: DataFrame) -> DataFrame:
        return hourly_compliance(trips_df, self.toll_zone)


class SlidingSpeed(TollZoneMonitor):
    """Toll-zone speed over a one-hour window that slides every 15 minutes."""

    key = {"window_start": "timestamp_ntz"}
    measures = {"trips": "bigint", "speed_mph": "double"}

    def _aggregate(self, trips_df: DataFrame) -> DataFrame:
        return compute_sliding_window_speed(
            get_toll_traffic(trips_df, self.toll_zone, self.settings)
        )


class DailyDemand(StreamingAggregation):
    """Pickup counts for each fleet by date and borough, enriched with daily rainfall.

    Weather is joined at read time, because a day's weather is published after its trips.
    """

    key = {"date": "date", "borough": "string"}
    measures = {"yellow_trips": "bigint", "green_trips": "bigint"}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        zones: DataFrame,
        weather: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(spark, path, settings)
        self.zones = zones
        self.weather = weather

    def result(self) -> DataFrame:
        return with_rain(super().result(), self.weather, self.settings)

    def _aggregate(self, trips_df: DataFrame) -> DataFrame:
        return demand_by_borough(trips_df, self.zones)
