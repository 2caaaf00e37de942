"""Discover each fleet's Parquet files and read them as one DataFrame, handling schema drift.

A directory may contain one file per month (``yellow_tripdata_2025-01.parquet``), one multi-month table
per fleet with a ``source_month`` column (``yellow_tripdata.parquet``), or both. A monthly file overrides
the same month in the multi-month table. Each may be a single file or a directory of part files.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tollscope.operators.unify import normalize_trips
from tollscope.runtime import collect_small, map_concurrently, create_small_dataframe
from tollscope.schemas import FILE_KEY_SCHEMA, RAW_COLUMN_NAMES, TRIP_SCHEMA
from tollscope.settings import FLEETS, YELLOW
from tollscope.sources.storage import SPARK_ERRORS, StoragePath, get_bad_file_condition

log = logging.getLogger(__name__)

FILE_NAME_PATTERN = re.compile(
    rf"({'|'.join(FLEETS)})_tripdata(?:_([1-9]\d{{3}})-(0[1-9]|1[0-2]))?\.parquet"
)


class FleetMonth(NamedTuple):
    taxi_type: str
    source_month: date

    def __str__(self) -> str:
        return f"{self.taxi_type} {self.source_month:%Y-%m}"


def list_fleet_months(
    start_date: date, end_date: date, fleets: Iterable[str] = FLEETS
) -> list[FleetMonth]:
    """Return every fleet-month from the month of ``start_date`` to that of ``end_date``, inclusive."""
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [
        FleetMonth(fleet, date(n // 12, n % 12 + 1, 1))
        for fleet in fleets
        for n in month_indexes
    ]


def collect_fleet_months(trips_df: DataFrame) -> list[FleetMonth]:
    return [
        FleetMonth(*row)
        for row in collect_small(
            trips_df.select(*FILE_KEY_SCHEMA).distinct(), "monthly files"
        )
    ]


def stored_schema(path: StoragePath) -> StructType:
    """Return a file's schema with timestamps as TIMESTAMP_NTZ, to avoid session time zone conversion."""
    fields = path.spark.read.parquet(str(path)).schema
    return StructType(
        [
            (
                StructField(f.name, TimestampNTZType())
                if f.dataType == TimestampType()
                else f
            )
            for f in fields
        ]
    )


@dataclass
class _TripFileEntry:
    """Path and cached metadata of a monthly file, or of a fleet's multi-month table if ``month`` is None."""

    path: StoragePath
    fleet: str
    month: date | None
    replaced_months: frozenset[date] = frozenset()
    schema: StructType | None = None
    fault: str | None = None
    months: list[FleetMonth] | None = None

    def inspect(self) -> None:
        try:
            self.schema = stored_schema(self.path)
        except SPARK_ERRORS as error:
            self.fault = get_bad_file_condition(error)
            if self.fault is None:
                raise

    def stacked_months(self) -> list[FleetMonth]:
        if self.months is None:
            self.months = collect_fleet_months(
                TripFiles(self.path.spark, (self,)).read()
            )
        return self.months

    def may_hold(self, fleet_month: FleetMonth) -> bool:
        fleet, month = fleet_month
        covers_month = (
            month == self.month if self.month else month not in self.replaced_months
        )
        return covers_month and fleet == self.fleet

    def has(self, column: str) -> bool:
        file_columns = {name.lower() for name in self.schema.names}
        return (
            column in file_columns
            or RAW_COLUMN_NAMES[self.fleet].get(column, column).lower() in file_columns
        )


@dataclass(frozen=True)
class TripFiles:
    """A selection of trip files. Filtering by fleet or date uses file names only and opens no files."""

    spark: SparkSession
    entries: tuple[_TripFileEntry, ...]
    wanted: frozenset[FleetMonth] | None = None
    fleets: tuple[str, ...] = FLEETS

    @classmethod
    def find(cls, spark: SparkSession, directory: str) -> TripFiles:
        """Find the trip files directly under ``directory``, ignoring names that do not match the pattern."""
        entries = []
        for path in (
            StoragePath(spark, directory)
            .require("Trip folder")
            .glob("*_tripdata*.parquet")
        ):
            if match := FILE_NAME_PATTERN.fullmatch(path.name):
                fleet, year, month = match.groups()
                entries.append(
                    _TripFileEntry(
                        path, fleet, date(int(year), int(month), 1) if year else None
                    )
                )
        for multi_month_entry in (entry for entry in entries if not entry.month):
            overridden_months = {
                entry.month
                for entry in entries
                if entry.fleet == multi_month_entry.fleet
            } - {None}
            multi_month_entry.replaced_months = frozenset(overridden_months)
            if overridden_months:
                log.info(
                    "%d monthly files take precedence over %s",
                    len(overridden_months),
                    multi_month_entry.path,
                )
        return cls(spark, tuple(entries))

    def __bool__(self) -> bool:
        return bool(self.entries)

    def of_fleet(self, fleet: str) -> TripFiles:
        if fleet not in FLEETS:
            raise ValueError(
                f"Unknown fleet {fleet!r}; expected one of {', '.join(FLEETS)}"
            )
        entries = tuple(entry for entry in self.entries if entry.fleet == fleet)
        return replace(self, entries=entries, fleets=(fleet,))

    def of_year(self, year: int) -> TripFiles:
        return self.among(list_fleet_months(date(year, 1, 1), date(year, 12, 1)))

    def of_month(self, month: date) -> TripFiles:
        return self.among(list_fleet_months(month, month))

    def among(self, fleet_months: Iterable[FleetMonth]) -> TripFiles:
        selected_months = (
            frozenset(fleet_months)
            if self.wanted is None
            else self.wanted.intersection(fleet_months)
        )
        entries = tuple(
            entry for entry in self.entries if any(map(entry.may_hold, selected_months))
        )
        return replace(self, entries=entries, wanted=selected_months)

    def readable(self) -> TripFiles:
        """Exclude files that are not valid Parquet, logging a warning for each."""
        self._inspect()
        for entry in self.entries:
            if entry.fault:
                log.warning(
                    "Skipping unreadable trip file %s: %s", entry.path, entry.fault
                )
        return replace(
            self, entries=tuple(entry for entry in self.entries if not entry.fault)
        )

    def having(self, *columns: str) -> TripFiles:
        """Exclude files missing any of the normalized ``columns``, logging a warning for each."""
        valid_entries = []
        for entry in self._opened():
            if missing_columns := [
                column for column in columns if not entry.has(column)
            ]:
                log.warning(
                    "Skipping trip file %s: it has no %s",
                    entry.path,
                    ", ".join(missing_columns),
                )
            else:
                valid_entries.append(entry)
        return replace(self, entries=tuple(valid_entries))

    def lacking(self, column: str) -> TripFiles:
        """Select only the files missing the normalized ``column``."""
        return replace(
            self,
            entries=tuple(entry for entry in self._opened() if not entry.has(column)),
        )

    def may_hold(self, fleet_month: FleetMonth) -> bool:
        """Return whether a selected monthly file or multi-month table could contain ``fleet_month``."""
        return bool(self.among([fleet_month]))

    def months(self) -> list[FleetMonth]:
        """Return the available fleet-months. Scans the month column of each readable multi-month table once."""
        multi_month_files = replace(
            self, entries=tuple(entry for entry in self.entries if not entry.month)
        ).readable()
        available_months = set(self.named_months())
        available_months.update(
            *map_concurrently(
                self.spark, _TripFileEntry.stacked_months, multi_month_files.entries
            )
        )
        return sorted(
            available_months if self.wanted is None else available_months & self.wanted
        )

    def named_months(self) -> list[FleetMonth]:
        """Return the fleet-months that have a monthly file, even an empty one."""
        return [
            FleetMonth(entry.fleet, entry.month)
            for entry in self.entries
            if entry.month
        ]

    def expected_months(self) -> list[FleetMonth]:
        """Return every selected fleet-month from the earliest to the latest available month, including gaps."""
        available_months = [month for _, month in self.months()]
        span = (
            list_fleet_months(min(available_months), max(available_months), self.fleets)
            if available_months
            else []
        )
        return [
            fleet_month
            for fleet_month in span
            if self.wanted is None or fleet_month in self.wanted
        ]

    def months_table(self) -> DataFrame:
        return create_small_dataframe(self.spark, self.months(), FILE_KEY_SCHEMA)

    def read(
        self,
        required: Collection[str] = (),
        defaults: Mapping[str, float] | None = None,
    ) -> DataFrame:
        """Read the selected files as normalized trips. See ``normalize_trips`` for ``required`` and ``defaults``.

        Files with the same schema share a scan, so the query plan grows with the number of distinct
        schemas rather than the number of months.
        """
        entries_by_schema = defaultdict(list)
        for entry in self._opened():
            entries_by_schema[
                entry.fleet, entry.month is None, entry.schema.json()
            ].append(entry)
        normalized_dfs = [
            normalize_trips(
                self._scan(group),
                group[0].fleet,
                required,
                defaults,
                origin=str(group[0].path),
            )
            for group in entries_by_schema.values()
        ]
        if not normalized_dfs:
            return normalize_trips(
                create_small_dataframe(self.spark, [], TRIP_SCHEMA | FILE_KEY_SCHEMA),
                YELLOW,
                defaults=defaults,
            )
        return reduce(DataFrame.unionByName, normalized_dfs)

    def _inspect(self) -> None:
        pending_entries = [
            entry
            for entry in self.entries
            if entry.schema is None and entry.fault is None
        ]
        map_concurrently(self.spark, _TripFileEntry.inspect, pending_entries)

    def _opened(self) -> tuple[_TripFileEntry, ...]:
        self._inspect()
        for entry in self.entries:
            if entry.fault:
                raise OSError(f"Cannot read trip file {entry.path}: {entry.fault}")
        return self.entries

    def _scan(self, entries: list[_TripFileEntry]) -> DataFrame:
        first_entry = entries[0]
        raw_df = self.spark.read.schema(first_entry.schema).parquet(
            *(str(entry.path) for entry in entries)
        )
        if first_entry.month:
            return raw_df.withColumn("source_month", extract_month_from_file_name())
        if first_entry.replaced_months:
            raw_df = raw_df.filter(
                ~F.col("source_month").isin(sorted(first_entry.replaced_months))
            )
        if self.wanted is None:
            return raw_df
        months = sorted(
            month for fleet, month in self.wanted if fleet == first_entry.fleet
        )
        return raw_df.filter(F.col("source_month").isin(months))


def extract_month_from_file_name() -> Column:
    """Parse the month from each row's source file name, or return null if the name has no month."""
    path_suffix = F.substring_index("_metadata.file_path", "_tripdata_", -1)
    return F.substring(path_suffix, 1, len("YYYY-MM")).try_cast("date")
