"""Read and write the zone lookup and daily weather as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.schemas import WEATHER_SCHEMA, ZONE_SCHEMA, to_ddl
from tollscope.sources.storage import StoragePath

# Follow RFC 4180. Spark's defaults escape quotes with a backslash and trim whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The zone lookup's header and null marker.
ZONE_HEADER = ("LocationID", "Borough", "Zone", "service_zone")
NOT_AVAILABLE = "N/A"


def read_csv(
    path: StoragePath, schema: Mapping[str, str], **options: object
) -> DataFrame:
    """Read CSV with an explicit schema. A header mismatch or a malformed field fails the job."""
    read_options = CSV_OPTIONS | {"mode": "FAILFAST", "enforceSchema": False} | options
    return path.spark.read.schema(to_ddl(schema)).options(**read_options).csv(str(path))


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup. Empty and ``N/A`` fields become null; all other strings are unchanged."""
    source_path = StoragePath(spark, path).require("Zone lookup")
    file_schema = dict(zip(ZONE_HEADER, ZONE_SCHEMA.values(), strict=True))
    zones_df = read_csv(
        source_path, file_schema, multiLine=True, nullValue=NOT_AVAILABLE
    ).toDF(*ZONE_SCHEMA)
    string_columns = [
        name for name, data_type in ZONE_SCHEMA.items() if data_type == "string"
    ]
    return zones_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_columns}
    )


def write_zone_lookup(zones_df: DataFrame, path: str) -> None:
    """Write the zone lookup to a new directory, in the format that ``read_zone_lookup`` expects."""
    writer = zones_df.select(*ZONE_SCHEMA).toDF(*ZONE_HEADER).write
    writer.options(**CSV_OPTIONS, quoteAll=True, nullValue=NOT_AVAILABLE).csv(path)


def read_weather(spark: SparkSession, *paths: str) -> DataFrame:
    """Read daily weather from one or more CSV files, such as one per year."""
    dfs = [
        read_csv(StoragePath(spark, path).require("Weather table"), WEATHER_SCHEMA)
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def write_weather(weather_df: DataFrame, path: str) -> None:
    """Write daily weather to a new directory, with ISO dates and nulls as empty fields."""
    weather_df.select(*WEATHER_SCHEMA).write.options(**CSV_OPTIONS).csv(path)
