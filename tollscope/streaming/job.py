"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollscope.functions import ColumnOrName
from tollscope.functions.clock import month_start
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.manifest_table import ManifestTable

LAST_BATCH_KEY = "last_batch"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# All timestamps outside this range are assigned to the partition of the nearest bound.
FIRST_MONTH = date(1970, 1, 1)
LAST_MONTH = date(2099, 12, 1)


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under one path. A new instance on that path resumes it."""

    def __init__(
        self, spark: SparkSession, path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.path = path
        self.settings = settings

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if none is given.

        ``state_partitions`` is fixed permanently at the first start and defaults to the session's shuffle
        partitions. Each partition writes a file per batch, while a monitor's state has only one row per
        time window. Keep the :meth:`session_settings` context open for as long as the query runs.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer(stream_df)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.path}/progress")
        )
        if state_partitions is None:
            return writer.start()
        # There is no per-query option for this; the query copies the session config when it starts.
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, state_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with self.session_settings():
            query = self.start(stream_df, state_partitions=state_partitions)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def session_settings(self) -> AbstractContextManager[None]:
        """Return a context that sets the session config the sink reads in each batch. Results are unaffected."""
        return nullcontext()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform ``stream_df`` and return a writer configured with the job's sink."""


def is_batch_committed(table: ManifestTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``. Spark replays interrupted batches."""
    return batch_id <= table.manifest().notes.get(LAST_BATCH_KEY, -1)


def get_partition_month(timestamp_col: ColumnOrName) -> Column:
    """Return a timestamp's partition month, clamped so outlier dates cannot create unbounded partitions."""
    return F.least(
        F.greatest(month_start(timestamp_col), F.lit(FIRST_MONTH)), F.lit(LAST_MONTH)
    )
