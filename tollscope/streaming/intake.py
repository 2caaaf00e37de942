"""Ingest landed trip files with varying schemas, so that one bad file cannot fail a stream."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollscope.operators.unify import normalize_trips
from tollscope.runtime import collect_small, map_concurrently
from tollscope.schemas import FILE_KEY_SCHEMA, TRIP_SCHEMA, to_ddl
from tollscope.settings import FLEETS
from tollscope.sources.storage import StoragePath, load_readable_files
from tollscope.sources.trip_files import extract_month_from_file_name, stored_schema
from tollscope.streaming.feeds import read_parquet_stream, read_trip_file_stream
from tollscope.streaming.job import StreamJob

NORMALIZED_TRIP_SCHEMA = TRIP_SCHEMA | FILE_KEY_SCHEMA
REJECTED_MARKER = "_rejected.txt"


class TripIngestionJob(StreamJob):
    """Read each landed file with its own schema and write its trips in the normalized schema.

    A streaming source requires a fixed schema, so downstream jobs read their trips from ``feed``. Each batch
    is written to a staging directory and moved into place atomically, which makes replays idempotent.
    """

    def feed(self, files_per_batch: int | None = None) -> DataFrame:
        """Return the ingested trips as a stream that any number of jobs can read."""
        if not self._admitted.exists():
            (self._admitted / "_OPEN").write_text("")
        return read_parquet_stream(
            self.spark, str(self._admitted), NORMALIZED_TRIP_SCHEMA, files_per_batch
        )

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(NORMALIZED_TRIP_SCHEMA))
        return reader.parquet(str(self._admitted), recursiveFileLookup=True)

    def rejected_files(self) -> list[str]:
        """Return the paths of unreadable files. A corrected file must be delivered under a new name."""
        markers = self._admitted.glob(f"*/{REJECTED_MARKER}")
        return [path for marker in markers for path in marker.read_text().split("\n")]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        target_dir = self._admitted / f"batch-{batch_id:09d}"
        files = sorted(collect_small(batch_df, "files in a batch"))
        if not files or target_dir.exists():
            return
        staging_dir = StoragePath(self.spark, f"{self.path}/drafts")
        batch_dir = staging_dir / uuid.uuid4().hex

        def stage_files(file_group: list[Row]) -> None:
            part_dir = staging_dir / uuid.uuid4().hex
            self._unified(file_group).write.parquet(str(part_dir))
            part_dir.move_to(batch_dir / part_dir.name)

        if rejected := set(files).difference(load_readable_files(files, stage_files)):
            (batch_dir / REJECTED_MARKER).write_text(
                "\n".join(sorted(file.path for file in rejected))
            )
        batch_dir.move_to(target_dir)

    @property
    def _admitted(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/trips")

    def _unified(self, files: list[Row]) -> DataFrame:
        """Read and normalize ``files``. A missing or null ``source_month`` falls back to the file name's month."""
        paths = [StoragePath(self.spark, file.path) for file in files]
        paths_by_schema = defaultdict(list)
        for file, schema in zip(
            files, map_concurrently(self.spark, stored_schema, paths)
        ):
            paths_by_schema[file.taxi_type, schema].append(file.path)
        normalized_dfs = []
        for (fleet, schema), group_paths in paths_by_schema.items():
            month_columns = [
                F.col(name).cast("date")
                for name in schema.names
                if name.lower() == "source_month"
            ]
            raw_df = self.spark.read.schema(schema).parquet(*group_paths)
            with_month_df = raw_df.withColumn(
                "source_month",
                F.coalesce(*month_columns, extract_month_from_file_name()),
            )
            normalized_dfs.append(normalize_trips(with_month_df, fleet))
        return reduce(DataFrame.unionByName, normalized_dfs)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)


def follow_landing(
    job: StreamJob,
    landing: str,
    fleets: Sequence[str] = FLEETS,
    every: str | None = None,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> TripIngestionJob:
    """Run ``job`` downstream of a dedicated ingestion job, and return the ingestion job.

    By default, process the available files and stop. With ``every``, run until either query terminates.
    """
    ingestion_job = TripIngestionJob(job.spark, f"{job.path}/intake")
    files_df = read_trip_file_stream(job.spark, landing, fleets, files_per_batch)
    if every is None:
        ingestion_job.catch_up(files_df)
        job.catch_up(ingestion_job.feed(files_per_batch), state_partitions)
        return ingestion_job
    with ExitStack() as stack:
        stack.enter_context(job.session_settings())
        ingestion_query = ingestion_job.start(files_df, every)
        stack.callback(ingestion_query.stop)
        job_query = job.start(
            ingestion_job.feed(files_per_batch), every, state_partitions
        )
        stack.callback(job_query.stop)
        while not (
            ingestion_query.awaitTermination(1) or job_query.awaitTermination(1)
        ):
            continue
    return ingestion_job
