"""Clean individual deliveries outside the trip store, so they can be inspected before ingestion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollscope.operators.ghosts import (
    RULE_INPUTS,
    cleaning_report,
    flag_ghosts,
    ghost_counts,
)
from tollscope.operators.unify import normalize_deliveries, normalize_trips
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    FILE_KEY_SCHEMA,
    GHOST_FLAGS_SCHEMA,
    TRIP_SCHEMA,
)
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.partitioned import folders_side_by_side
from tollscope.sources.storage import StoragePath
from tollscope.sources.trip_files import stored_schema
from tollscope.sources.trip_store import (
    AUDIT_OUTPUT,
    CLEAN_OUTPUT,
    OUTPUT_COLUMN,
    with_output_partition,
)


def clean_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fleet: str,
    month: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split one file into ``output=clean`` and ``output=audit``, and report on it.

    Each run writes to a new folder ``attempt=<number>``; the last one with a ``_SUCCESS`` file is current.
    A file without a column that the rules need is refused. Without vendors, none are ranked.
    The counts are observed during the write; only the vendor ranking reads the audit log.
    """
    source_path = StoragePath(spark, input_path).require("Trip file")
    raw_df = spark.read.schema(stored_schema(source_path)).parquet(input_path)
    trips = normalize_trips(raw_df, fleet, RULE_INPUTS, origin=input_path)
    month_start = month.replace(day=1)
    observation = Observation()
    flagged_df = flag_ghosts(
        trips.withColumn("source_month", F.lit(month_start)), settings
    )
    written_df = _write_clean_and_audit(
        flagged_df.observe(observation, *ghost_counts()),
        list(FILE_KEY_SCHEMA),
        output_path,
    )
    counts_schema = FILE_KEY_SCHEMA | dict.fromkeys(observation.get, "bigint")
    counts_df = create_small_dataframe(
        spark, [(fleet, month_start, *observation.get.values())], counts_schema
    )
    return cleaning_report(
        counts_df,
        written_df.filter(F.col(OUTPUT_COLUMN) == AUDIT_OUTPUT),
        list(FILE_KEY_SCHEMA),
    )


def clean_deliveries(
    deliveries: DataFrame, output_path: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean every delivery in ``deliveries`` as ``clean_file`` does, in a single pass.

    Observed metrics cannot be grouped, so rule counts come from the audit log and clean trip counts from the
    Parquet footers. Clean rows are never re-read.
    """
    key_columns = list(DELIVERY_KEY_SCHEMA)
    flagged_df = flag_ghosts(normalize_deliveries(deliveries, RULE_INPUTS), settings)
    written_df = _write_clean_and_audit(flagged_df, key_columns, output_path)
    audit_df = written_df.filter(F.col(OUTPUT_COLUMN) == AUDIT_OUTPUT)
    clean_keys_df = written_df.filter(F.col(OUTPUT_COLUMN) == CLEAN_OUTPUT).select(
        key_columns
    )
    counts_df = (
        audit_df.unionByName(clean_keys_df, allowMissingColumns=True)
        .groupBy(key_columns)
        .agg(*ghost_counts())
    )
    return cleaning_report(counts_df, audit_df, key_columns)


def _write_clean_and_audit(
    flagged_df: DataFrame, key_columns: Sequence[str], output_path: str
) -> DataFrame:
    output_df = with_output_partition(flagged_df).select(
        *TRIP_SCHEMA, *GHOST_FLAGS_SCHEMA, OUTPUT_COLUMN, *key_columns
    )
    attempt_path = str(
        StoragePath(flagged_df.sparkSession, output_path).next_numbered("attempt")
    )
    with folders_side_by_side(flagged_df.sparkSession):
        output_df.write.partitionBy(OUTPUT_COLUMN, *key_columns).parquet(
            attempt_path, compression="snappy"
        )
    return flagged_df.sparkSession.read.schema(output_df.schema).parquet(attempt_path)
