"""Streaming jobs that separate ghost trips, deduplicate records, and detect ghost trip bursts."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date
from functools import cached_property, partial
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tollscope.functions.numeric import clip
from tollscope.functions.trips import pickup_date
from tollscope.operators.bursts import (
    BURST_SCHEMA,
    BURST_KEY,
    burst_fragments,
    join_bursts,
)
from tollscope.operators.ghosts import flag_ghosts
from tollscope.runtime import broadcast_if_small, checkpoint
from tollscope.schemas import FILE_KEY_SCHEMA, RULE_FLAGS_SCHEMA, TRIP_SCHEMA, to_ddl
from tollscope.sources.manifest_table import ManifestTable
from tollscope.sources.partitioned import folders_side_by_side
from tollscope.sources.trip_store import (
    AUDIT_OUTPUT,
    CLEAN_OUTPUT,
    OUTPUT_COLUMN,
    STORED_TRIP_SCHEMA,
    with_output_partition,
)
from tollscope.streaming.job import (
    LAST_BATCH_KEY,
    StreamJob,
    get_partition_month,
    is_batch_committed,
)

# Placeholder date used to partition records with a null pickup time.
NULL_PICKUP_DATE = date(1970, 1, 1)
# Days before 1970 or after 2099 are clamped to these bounds, so outliers cannot inflate a batch's day list.
TRACKED_EPOCH_DAY_RANGE = (-1, (date(2100, 1, 1) - date(1970, 1, 1)).days)
# Maximum number of gaps between a batch's days to skip in the stored table. Each adds a filter predicate.
MAX_GAPS = 64


class CleanAndAudit(StreamJob):
    """Write a clean table and an audit log, partitioned by fleet and month. ``result`` returns the audit log.

    Both are partitions of one file sink, so Spark commits each batch to both atomically and exactly once.
    """

    def result(self) -> DataFrame:
        return self._output(AUDIT_OUTPUT).select(
            *FILE_KEY_SCHEMA, *TRIP_SCHEMA, *RULE_FLAGS_SCHEMA
        )

    def clean_trips(self) -> DataFrame:
        return self._output(CLEAN_OUTPUT)

    def session_settings(self) -> AbstractContextManager[None]:
        return folders_side_by_side(self.spark)

    def _output(self, output: str) -> DataFrame:
        stored_df = self.spark.read.schema(to_ddl(STORED_TRIP_SCHEMA)).parquet(
            f"{self.path}/trips"
        )
        return stored_df.filter(F.col(OUTPUT_COLUMN) == output).drop(OUTPUT_COLUMN)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = with_output_partition(flag_ghosts(stream_df, self.settings)).select(
            *STORED_TRIP_SCHEMA
        )
        writer = output_df.writeStream.format("parquet").options(
            path=f"{self.path}/trips", compression="snappy"
        )
        return writer.partitionBy(OUTPUT_COLUMN, *FILE_KEY_SCHEMA)


class _BatchDateCoverage(NamedTuple):
    """The months and epoch days present in a batch."""

    months: list[str]
    days: list[int]
    first: int | None
    last: int | None

    def covers(self) -> Column:
        """Build a filter matching at least these days, using range predicates to allow Parquet page skipping."""
        gaps = nlargest(
            MAX_GAPS, pairwise(sorted(self.days)), key=lambda gap: gap[1] - gap[0]
        )
        gap_predicates = [
            f"(day <= {before} OR day >= {after})"
            for before, after in gaps
            if after - before > 1
        ]
        return F.expr(
            " AND ".join([f"day BETWEEN {self.first} AND {self.last}", *gap_predicates])
        )


def _checkpoint_with_date_coverage(
    df: DataFrame,
) -> tuple[DataFrame, _BatchDateCoverage]:
    """Checkpoint ``df`` and collect its date coverage in the same pass, avoiding a second scan."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.collect_set("month").alias("months"),
        F.collect_set(clip("day", *TRACKED_EPOCH_DAY_RANGE)).alias("days"),
        F.min("day").alias("first"),
        F.max("day").alias("last"),
    )
    return checkpoint(observed_df), _BatchDateCoverage(**observation.get)


class DistinctTrips(StreamJob):
    """Deduplicate trips across batches, no matter how late the duplicates arrive.

    Batches are checked against the output table, because a state store would need a second copy of every
    trip. Duplicates have the same pickup day, and the table is partitioned by month and sorted by day, so a
    batch reads little more than the days it contains. Each batch also compacts small directories of its
    months into its own output, which limits a month to about twenty directories even with a batch every
    minute. Late trips are compacted with each other, without rewriting the month's large directories.
    """

    @cached_property
    def table(self) -> ManifestTable:
        schema = TRIP_SCHEMA | {"day": "int", "month": "string"}
        return ManifestTable(self.spark, f"{self.path}/trips", schema, ["month"])

    def result(self) -> DataFrame:
        return self.table.read().select(*TRIP_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        day = F.coalesce(pickup_date(), F.lit(NULL_PICKUP_DATE))
        date_columns = {
            "day": F.unix_date(day),
            "month": get_partition_month(day).cast("string"),
        }
        distinct_df, coverage = _checkpoint_with_date_coverage(
            batch_df.distinct().withColumns(date_columns)
        )
        new_df = self._unseen(distinct_df, coverage)
        self.table.append(
            new_df, coverage.months, sort_by=["day"], notes={LAST_BATCH_KEY: batch_id}
        )

    def _unseen(self, batch_df: DataFrame, coverage: _BatchDateCoverage) -> DataFrame:
        existing_months = self.table.manifest().partitions.keys() & coverage.months
        if not existing_months:
            return batch_df
        in_existing_month = F.col("month").isin(sorted(existing_months))
        candidates_df = batch_df.filter(in_existing_month)
        stored_df = self.table.read(existing_months).filter(coverage.covers())
        # Prefilter stored rows with a semi join on the row hash before comparing full records, so that a
        # typical batch does not shuffle the stored data.
        hashes_df = broadcast_if_small(
            candidates_df.select(F.xxhash64(*TRIP_SCHEMA).alias("hash"))
        )
        hash_matches_df = stored_df.join(
            hashes_df, F.xxhash64(*TRIP_SCHEMA) == F.col("hash"), "left_semi"
        )
        is_duplicate = F.expr(
            " AND ".join(f"suspect.{name} <=> stored.{name}" for name in TRIP_SCHEMA)
        )
        new_df = candidates_df.alias("suspect").join(
            hash_matches_df.alias("stored"), is_duplicate, "left_anti"
        )
        return new_df.unionByName(batch_df.filter(~in_existing_month))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(*TRIP_SCHEMA).writeStream.foreachBatch(self.apply)


class GhostBursts(StreamJob):
    """Maintain a table of ghost trip bursts. A late ghost trip can extend a stored burst or merge two.

    Bursts are partitioned by month, so a batch rewrites only the affected months. Bursts that span a month
    boundary are merged on read.
    """

    @cached_property
    def table(self) -> ManifestTable:
        return ManifestTable(
            self.spark,
            f"{self.path}/bursts",
            BURST_SCHEMA | {"month": "date"},
            ["month"],
        )

    def result(self) -> DataFrame:
        return join_bursts(self.table.read())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.table, batch_id):
            return
        fragments_df = burst_fragments(batch_df).withColumn(
            "month", get_partition_month("first_pickup")
        )
        self.table.merge(
            fragments_df,
            partial(join_bursts, within=["month"]),
            {LAST_BATCH_KEY: batch_id},
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ghost_trips_df = flag_ghosts(stream_df, self.settings).filter("is_ghost_trip")
        return ghost_trips_df.select(
            *BURST_KEY, "pickup_datetime"
        ).writeStream.foreachBatch(self.apply)
