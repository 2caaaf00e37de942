"""Streaming sources for landing directories. Files must appear atomically, for example via a move."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tollscope.schemas import WEATHER_RESPONSE_SCHEMA, to_ddl
from tollscope.settings import FLEETS

# Fixed schema of Spark's binaryFile source. File content is read only if that column is selected.
BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
FILES_PER_BATCH = 1000


def read_trip_file_stream(
    spark: SparkSession,
    landing_dir: str,
    fleets: Sequence[str] = FLEETS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the ``taxi_type`` and ``path`` of files arriving anywhere under ``<landing_dir>/<fleet>/``."""
    streams = []
    for fleet in fleets:
        reader = _build_stream_reader(
            spark, BINARY_FILE_SCHEMA, files_per_batch or FILES_PER_BATCH
        ).format("binaryFile")
        streams.append(
            reader.load(f"{landing_dir}/{fleet}").select(
                F.lit(fleet).alias("taxi_type"), "path"
            )
        )
    return reduce(DataFrame.unionByName, streams)


def read_response_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream weather responses from Parquet files arriving anywhere under ``landing_dir``."""
    return read_parquet_stream(
        spark, landing_dir, WEATHER_RESPONSE_SCHEMA, files_per_batch
    )


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    return _build_stream_reader(spark, schema, files_per_batch).parquet(directory)


def _build_stream_reader(
    spark: SparkSession, schema: Mapping[str, str], files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Moved files keep their old modification time, so the default maxFileAge could cause Spark to skip them.
    return reader.option("maxFileAge", "36500d")
