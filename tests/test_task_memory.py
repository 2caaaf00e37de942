"""Peak task memory for trip writes and zone lookups must not grow with the number of input trips."""

import pytest

from tests.support import (
    NOON,
    peak_task_memory,
    get_executed_plan,
    rows,
    table,
    weather_table,
    write_mixed_months,
    zone_set,
)
from tollscope.operators.toll_zone import enrich_trips
from tollscope.operators.zones import with_zone_columns
from tollscope.plans.deliveries import clean_deliveries
from tollscope.plans.ingest import apply_reissues, ingest, summarize_store
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    FILE_KEY_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from tollscope.sources.partitioned import CONCURRENT_WRITER_CONF, folders_side_by_side
from tollscope.sources.trip_files import TripFiles
from tollscope.sources.trip_store import TripStore
from tollscope.streaming.cleaning import CleanAndAudit
from tollscope.streaming.intake import follow_landing
from tollscope.streaming.monitors import DailyDemand

COPIES = 4000
# Sorting a test's 96,000 trips would use several times this limit.
TASK_MEMORY_LIMIT_BYTES = 4 << 20


def test_ingest_memory_is_bounded(spark, tmp_path):
    write_mixed_months(
        tmp_path / "raw/yellow_tripdata.parquet", COPIES, TRIP_SCHEMA | FILE_KEY_SCHEMA
    )
    files = TripFiles.find(spark, str(tmp_path / "raw"))
    store = TripStore(spark, str(tmp_path / "store"))
    assert (
        peak_task_memory(spark, tmp_path, lambda: ingest(files, store))
        < TASK_MEMORY_LIMIT_BYTES
    )
    assert (
        rows(summarize_store(store), "clean_trips", "ghost_trips")
        == [(COPIES, COPIES)] * 12
    )


def test_session_conf_is_restored_after_overlapping_and_failed_writes(spark):
    def get_writer_conf():
        return {key: spark.conf.get(key, None) for key in CONCURRENT_WRITER_CONF}

    original_conf = get_writer_conf()
    first_context = folders_side_by_side(spark)
    first_context.__enter__()
    with pytest.raises(OSError), folders_side_by_side(spark):
        first_context.__exit__(None, None, None)
        assert get_writer_conf() == CONCURRENT_WRITER_CONF
        raise OSError
    assert get_writer_conf() == original_conf != CONCURRENT_WRITER_CONF


def test_apply_reissues_memory_is_bounded(spark, tmp_path):
    write_mixed_months(
        tmp_path / "reissues.parquet",
        COPIES,
        TRIP_SCHEMA | DELIVERY_KEY_SCHEMA,
        issued_at=NOON,
    )
    deliveries = spark.read.parquet(str(tmp_path / "reissues.parquet"))
    store = TripStore(spark, str(tmp_path / "store"))
    assert (
        peak_task_memory(spark, tmp_path, lambda: apply_reissues(deliveries, store))
        < TASK_MEMORY_LIMIT_BYTES
    )
    summary_rows = rows(
        summarize_store(store), "issued_at", "clean_trips", "ghost_trips"
    )
    assert summary_rows == [(NOON, COPIES, COPIES)] * 12


def test_clean_deliveries_memory_is_bounded(spark, tmp_path):
    write_mixed_months(
        tmp_path / "reissues.parquet",
        COPIES,
        TRIP_SCHEMA | DELIVERY_KEY_SCHEMA,
        issued_at=NOON,
    )
    deliveries = spark.read.parquet(str(tmp_path / "reissues.parquet"))
    output = str(tmp_path / "cleaned")
    assert (
        peak_task_memory(spark, tmp_path, lambda: clean_deliveries(deliveries, output))
        < TASK_MEMORY_LIMIT_BYTES
    )
    partition_counts = (
        spark.read.parquet(output).groupBy("output", "source_month").count()
    )
    assert rows(partition_counts, "count") == [(COPIES,)] * 24


def test_stream_cleaning_memory_is_bounded(spark, tmp_path):
    write_mixed_months(
        tmp_path / "landing/yellow/backfill.parquet",
        COPIES,
        TRIP_SCHEMA | FILE_KEY_SCHEMA,
    )
    job = CleanAndAudit(spark, str(tmp_path / "job"))
    landing = str(tmp_path / "landing")
    assert (
        peak_task_memory(
            spark, tmp_path, lambda: follow_landing(job, landing, ["yellow"])
        )
        < TASK_MEMORY_LIMIT_BYTES
    )
    for output_df in (job.clean_trips(), job.result()):
        assert (
            rows(output_df.groupBy("source_month").count(), "count") == [(COPIES,)] * 12
        )


@pytest.fixture
def hints_only(spark):
    """Return a session with automatic broadcast joins disabled, so only explicit hints trigger them."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_daily_demand_memory_is_bounded_with_skewed_zone(hints_only, tmp_path):
    write_mixed_months(
        tmp_path / "landing/yellow/backfill.parquet",
        COPIES,
        TRIP_SCHEMA | FILE_KEY_SCHEMA,
    )
    write_mixed_months(
        tmp_path / "landing/green/backfill.parquet",
        1,
        TRIP_SCHEMA | FILE_KEY_SCHEMA,
        pickup_location_id=9,
    )
    zones = table(hints_only, [{"location_id": 1, "borough": "North"}], ZONE_SCHEMA)
    job = DailyDemand(
        hints_only,
        str(tmp_path / "job"),
        zones,
        weather_table(hints_only, {NOON.date(): 2.0}),
    )

    def run_job():
        follow_landing(job, str(tmp_path / "landing"), state_partitions=2)

    assert peak_task_memory(hints_only, tmp_path, run_job) < TASK_MEMORY_LIMIT_BYTES
    assert rows(job.result()) == [
        (NOON.date(), "North", 24 * COPIES, 0, 2.0, True),
        (NOON.date(), "Unknown", 0, 24, 2.0, True),
    ]


def test_enrich_trips_memory_is_bounded_with_skewed_zone(hints_only, tmp_path):
    write_mixed_months(
        tmp_path / "trips.parquet", COPIES, TRIP_SCHEMA | FILE_KEY_SCHEMA
    )
    trips = hints_only.read.parquet(str(tmp_path / "trips.parquet"))
    output = str(tmp_path / "labelled")
    zones = table(
        hints_only,
        [{"location_id": 1, "borough": "North", "zone": "Quay"}],
        ZONE_SCHEMA,
    )
    enriched = enrich_trips(trips, zone_set(hints_only, 2), zones)
    assert (
        peak_task_memory(hints_only, tmp_path, lambda: enriched.write.parquet(output))
        < TASK_MEMORY_LIMIT_BYTES
    )
    route_counts = (
        hints_only.read.parquet(output).groupBy("pickup_name", "dropoff_name").count()
    )
    assert rows(route_counts) == [("North - Quay", "Unknown Zone 2", 24 * COPIES)]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(4, True), (3, False)])
def test_lookup_size_determines_broadcast_without_changing_results(
    hints_only, monkeypatch, max_rows, is_broadcast
):
    monkeypatch.setattr("tollscope.operators.zones.MAX_BROADCAST_ROWS", max_rows)
    zone_rows = [(1, "North"), (2, "East"), (2, "West"), (None, "Nowhere")]
    zones = table(
        hints_only,
        [{"location_id": zone, "borough": name} for zone, name in zone_rows],
        ZONE_SCHEMA,
    )
    visits = table(
        hints_only,
        [{"zone_id": zone} for zone in (1, 1, 2, 3, None)],
        {"zone_id": "bigint"},
    )
    joined = with_zone_columns(visits, zones, "zone_id", "borough")
    assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast
    assert rows(joined) == [
        (None, None),
        (3, None),
        (1, "North"),
        (1, "North"),
        (2, "East"),
        (2, "West"),
    ]
