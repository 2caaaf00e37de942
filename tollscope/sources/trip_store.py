"""Storage for clean trips, the ghost trip audit log, and metadata on the committed monthly files."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    FILE_KEY_SCHEMA,
    GHOST_FLAGS_SCHEMA,
    TRIP_SCHEMA,
)
from tollscope.sources.manifest_table import ManifestTable, format_partition_name
from tollscope.sources.partitioned import folders_side_by_side
from tollscope.sources.trip_files import FleetMonth

OUTPUT_COLUMN = "output"
CLEAN_OUTPUT = "clean"
AUDIT_OUTPUT = "audit"

STORED_TRIP_SCHEMA = (
    TRIP_SCHEMA | GHOST_FLAGS_SCHEMA | {OUTPUT_COLUMN: "string"} | FILE_KEY_SCHEMA
)


class CommittedFile(NamedTuple):
    """The run that committed a file, and the publication time of its version (None for the original)."""

    run: int
    issued_at: datetime | None
    has_surcharge: bool = True


def with_output_partition(flagged_df: DataFrame) -> DataFrame:
    """Add the clean/audit partition column, so that both outputs can be written from a single scan."""
    return flagged_df.withColumn(
        OUTPUT_COLUMN,
        F.when(F.col("is_ghost_trip"), AUDIT_OUTPUT).otherwise(CLEAN_OUTPUT),
    )


class TripStore:
    """Snappy Parquet partitioned by output, fleet and month. Each month commits to both outputs atomically.

    Partitions use the source file's month. With the pickup month, a single misdated row could overwrite
    another month's partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = ManifestTable(
            spark, path, STORED_TRIP_SCHEMA, [OUTPUT_COLUMN, *FILE_KEY_SCHEMA]
        )

    def trips(self) -> DataFrame:
        """Return both clean and audit rows, distinguished by ``is_ghost_trip`` and ``output``."""
        return self.table.read()

    def clean_trips(self) -> DataFrame:
        return (
            self.trips()
            .filter(F.col(OUTPUT_COLUMN) == CLEAN_OUTPUT)
            .drop(OUTPUT_COLUMN)
        )

    def audit_log(self) -> DataFrame:
        return (
            self.trips()
            .filter(F.col(OUTPUT_COLUMN) == AUDIT_OUTPUT)
            .drop(OUTPUT_COLUMN)
        )

    def finished(self) -> dict[FleetMonth, CommittedFile]:
        committed_files = {}
        for partition_name, (
            run_id,
            issued_at,
            *optional_fields,
        ) in self.table.manifest().notes.items():
            fleet, month = partition_name.split("/")
            version = CommittedFile(
                run_id,
                issued_at and datetime.fromisoformat(issued_at),
                *optional_fields,
            )
            committed_files[FleetMonth(fleet, date.fromisoformat(month))] = version
        return committed_files

    def finished_table(self) -> DataFrame:
        rows = [
            (*file, version.issued_at, version.run)
            for file, version in self.finished().items()
        ]
        return create_small_dataframe(
            self.spark, rows, DELIVERY_KEY_SCHEMA | {"finished_in_run": "int"}
        )

    def stage(self, flagged_df: DataFrame) -> int:
        """Stage both outputs and return the load ID. Readers do not see the data until it is committed."""
        with folders_side_by_side(flagged_df.sparkSession):
            return self.table.stage(with_output_partition(flagged_df))

    def finish(
        self,
        load_id: int,
        files: Mapping[FleetMonth, datetime | None],
        run_id: int | None = None,
        files_without_surcharge: Collection[FleetMonth] = (),
    ) -> None:
        """Commit a staged load, overwriting the partitions of ``files`` and recording their publication times.

        ``run_id`` is the scheduler's run number, if there is one. It defaults to ``load_id``.
        """
        run_id = load_id if run_id is None else run_id
        self.table.commit(
            load_id,
            replaces=[
                format_partition_name(output, *file)
                for file in files
                for output in (CLEAN_OUTPUT, AUDIT_OUTPUT)
            ],
            notes={
                format_partition_name(*file): [
                    run_id,
                    issued_at and issued_at.isoformat(),
                    file not in files_without_surcharge,
                ]
                for file, issued_at in files.items()
            },
        )
