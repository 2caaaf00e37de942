"""Clean and load monthly trip files into the trip store, and keep it in sync with reissued files."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import sum_money
from tollscope.functions.trips import is_surcharge_paid
from tollscope.operators.ghosts import RULE_INPUTS, flag_ghosts
from tollscope.runtime import collect_small, create_small_dataframe
from tollscope.schemas import DELIVERY_KEY_SCHEMA, FILE_KEY_SCHEMA, SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, Settings
from tollscope.sources.storage import load_readable_files
from tollscope.sources.trip_files import FleetMonth, TripFiles
from tollscope.sources.trip_store import TripStore

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 48


class IngestReport(NamedTuple):
    ingested: list[FleetMonth]
    already_finished: list[FleetMonth]
    missing: list[FleetMonth]
    unreadable: list[FleetMonth]


def list_pending_months(files: TripFiles, store: TripStore) -> list[FleetMonth]:
    return sorted(set(files.months()) - store.finished().keys())


def ingest(
    files: TripFiles,
    store: TripStore,
    settings: Settings = DEFAULT_SETTINGS,
    expected_months: Iterable[FleetMonth] | None = None,
    run_id: int | None = None,
    files_per_commit: int = FILES_PER_COMMIT,
) -> IngestReport:
    """Load the files not yet committed to ``store`` into its clean table and audit log.

    Each batch of ``files_per_commit`` pending files takes one Spark job and one commit, so a failure late in a
    backfill preserves earlier batches and the run can be retried. Missing or unreadable files are reported and
    stay pending. Unless ``expected_months`` is given, every fleet not filtered out of ``files`` is expected
    to have a file for each month between the first and the last found.
    """
    committed = set(store.finished())
    available = set(files.months())
    missing = sorted(
        set(files.expected_months() if expected_months is None else expected_months)
        - available
        - committed
    )
    for month in missing:
        log.warning("No trip file for %s", month)
    pending = available - committed
    valid_files = files.among(pending).readable().having(*RULE_INPUTS)
    months_without_surcharge = set(
        filter(valid_files.lacking(SURCHARGE_COLUMN).may_hold, pending)
    )

    def load_batch(months: list[FleetMonth]) -> None:
        staged = store.stage(flag_ghosts(valid_files.among(months).read(), settings))
        store.finish(staged, dict.fromkeys(months), run_id, months_without_surcharge)

    months_to_load = sorted(filter(valid_files.may_hold, pending))
    ingested = []
    for offset in range(0, len(months_to_load), files_per_commit):
        ingested += load_readable_files(
            months_to_load[offset : offset + files_per_commit], load_batch
        )
    log.info("Ingested %d of %d pending trip files", len(ingested), len(pending))
    return IngestReport(
        ingested,
        sorted(committed & available),
        missing,
        sorted(pending - set(ingested)),
    )


def apply_reissues(
    deliveries: DataFrame, store: TripStore, settings: Settings = DEFAULT_SETTINGS
) -> list[FleetMonth]:
    """Overwrite each fleet-month with its latest delivery, unless the stored version is at least as recent."""
    stored_issued_at = {
        month: version.issued_at or datetime.min
        for month, version in store.finished().items()
    }
    latest_deliveries = collect_small(
        deliveries.groupBy(*FILE_KEY_SCHEMA).agg(F.max("issued_at")), "reissued files"
    )
    updates = {
        FleetMonth(fleet, month): issued_at
        for fleet, month, issued_at in latest_deliveries
        if issued_at > stored_issued_at.get((fleet, month), datetime.min)
    }
    if updates:
        update_keys_df = create_small_dataframe(
            store.spark,
            [(*month, issued_at) for month, issued_at in updates.items()],
            DELIVERY_KEY_SCHEMA,
        )
        reissued_df = deliveries.join(
            update_keys_df, list(DELIVERY_KEY_SCHEMA), "left_semi"
        )
        store.finish(store.stage(flag_ghosts(reissued_df, settings)), updates)
    return sorted(updates)


def summarize_store(store: TripStore) -> DataFrame:
    """Return one row per committed file with its version, plus trip counts and fare totals from the stored data."""
    is_ghost = F.col("is_ghost_trip")
    fare = F.col("fare_amount")
    stats_df = (
        store.trips()
        .groupBy(*FILE_KEY_SCHEMA)
        .agg(
            F.count_if(~is_ghost).alias("clean_trips"),
            F.count_if(is_ghost).alias("ghost_trips"),
            F.count_if(~is_ghost & is_surcharge_paid()).alias("paid_trips"),
            sum_money(F.when(~is_ghost, fare)).alias("clean_fare"),
            sum_money(F.when(is_ghost, fare)).alias("ghost_fare"),
        )
    )
    return (
        store.finished_table().join(stats_df, list(FILE_KEY_SCHEMA), "left").fillna(0)
    )
