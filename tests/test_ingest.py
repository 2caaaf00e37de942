from datetime import date, datetime

import pytest

from tests.support import (
    rows,
    table,
    trip,
    omit_columns,
    write_parquet,
    write_raw_trips,
    zone_set,
)
from tollscope.operators.unify import MissingColumnsError
from tollscope.plans.deliveries import clean_deliveries, clean_file
from tollscope.plans.ingest import apply_reissues, ingest, summarize_store
from tollscope.plans.rollups import RouteSketchTable, ZoneDayTable
from tollscope.schemas import DELIVERY_KEY_SCHEMA, GHOST_FLAGS_SCHEMA, TRIP_SCHEMA
from tollscope.sources.manifest_table import LATEST
from tollscope.sources.trip_files import FleetMonth, TripFiles
from tollscope.sources.trip_store import TripStore

GHOST_TRIP = trip(trip_distance=0)


def yellow(*months):
    return [FleetMonth("yellow", date(2025, month, 1)) for month in months]


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def publish(spark, tmp_path):
    """Return a function that writes a raw yellow trip file for a month of 2025 and returns all raw files."""

    def write_month(month, trips, schema=TRIP_SCHEMA):
        write_raw_trips(
            tmp_path / f"raw/yellow_tripdata_2025-{month:02d}.parquet", trips, schema
        )
        return TripFiles.find(spark, str(tmp_path / "raw"))

    return write_month


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "store"))


def test_ingest_reports_bad_files_and_loads_valid_ones(
    publish, store, tmp_path, caplog
):
    for month in (1, 3, 4):
        publish(month, [trip(), trip(), GHOST_TRIP])
    publish(5, [trip()], omit_columns(TRIP_SCHEMA, "fare_amount"))
    files = publish(6, [])
    # Deliberately corrupt the whole March file, and April's data while leaving its footer intact.
    march_path, april_path = (
        tmp_path / f"raw/yellow_tripdata_2025-0{month}.parquet" for month in (3, 4)
    )
    march_path.write_text("not Parquet")
    april_path.write_bytes(b"PAR1" + b"\xff" * 200 + april_path.read_bytes()[204:])

    report = ingest(files.of_fleet("yellow"), store)
    assert (report.ingested, report.missing, report.unreadable) == (
        yellow(1, 6),
        yellow(2),
        yellow(3, 4, 5),
    )
    assert all(f"2025-0{month}" in caplog.text for month in (2, 3, 4, 5))
    assert rows(summarize_store(store), "clean_trips", "ghost_trips") == [
        (0, 0),
        (2, 1),
    ]
    assert rows(store.audit_log(), *GHOST_FLAGS_SCHEMA) == [(False, False, True, True)]
    assert all(
        path.name.endswith(".snappy.parquet")
        for path in tmp_path.glob("store/**/part-*")
    )

    assert ingest(publish(3, [trip()]).among(yellow(1, 3)), store).ingested == yellow(3)


def test_fleet_without_files_is_reported_missing(publish, store):
    publish(1, [trip()])
    missing = ingest(publish(2, [trip()]), store).missing
    assert list(map(str, missing)) == ["green 2025-01", "green 2025-02"]


def test_monthly_file_overrides_same_month_in_combined_file(publish, store, tmp_path):
    combined_trips = [trip(source_month=date(2025, month, 1)) for month in (1, 2, 2, 3)]
    write_raw_trips(
        tmp_path / "raw/yellow_tripdata.parquet",
        combined_trips,
        TRIP_SCHEMA | {"source_month": "date"},
    )
    # Deliberately corrupt the monthly file for March.
    (tmp_path / "raw/yellow_tripdata_2025-03.parquet").write_text("not Parquet")
    assert ingest(publish(2, [GHOST_TRIP]), store).unreadable == yellow(3)
    assert rows(
        summarize_store(store), "source_month", "clean_trips", "ghost_trips"
    ) == [
        (date(2025, 1, 1), 1, 0),
        (date(2025, 2, 1), 0, 1),
    ]


def test_backfill_commits_in_batches(publish, store):
    for month in (1, 2, 3):
        files = publish(month, [trip()])
    assert ingest(files, store, files_per_commit=2).ingested == yellow(1, 2, 3)
    assert [store.finished()[month].run for month in yellow(1, 2, 3)] == [1, 1, 2]


def test_only_replaced_partitions_are_eligible_for_expiry(
    spark, publish, store, tmp_path
):
    publish(2, [trip(), GHOST_TRIP])
    ingest(publish(3, [trip(), GHOST_TRIP]), store)
    assert store.table.superseded_folders() == []
    apply_reissues(
        table(
            spark,
            [trip(issued_at=datetime(2025, 6, 1))],
            DELIVERY_KEY_SCHEMA | TRIP_SCHEMA,
        ),
        store,
    )
    assert store.table.superseded_folders() == [
        f"{tmp_path}/store/load=1/output={output}/taxi_type=yellow/source_month=2025-03-01"
        for output in ("audit", "clean")
    ]
    assert store.trips().count() == len(store.trips().inputFiles()) == 3


def test_file_with_incompatible_column_types_is_unreadable(publish, store):
    publish(1, [trip(vendor_id="north")], TRIP_SCHEMA | {"vendor_id": "string"})
    files = publish(
        2, [trip(pickup_datetime=True)], TRIP_SCHEMA | {"pickup_datetime": "boolean"}
    )
    assert ingest(files, store).unreadable == yellow(1, 2)


def test_ingest_retries_interrupted_run_and_skips_completed_months(
    publish, store, tmp_path, monkeypatch
):
    ingest(publish(1, [trip(), GHOST_TRIP]), store)
    january_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path / "store").items()
        if LATEST not in path.name
    }
    files = publish(2, [trip(), trip(), GHOST_TRIP])

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(TripStore, "finish", raise_interrupt)
        ingest(files, store)
    assert store.trips().count() == 2

    assert ingest(files, store).ingested == yellow(2)
    final_mtimes = get_file_mtimes(tmp_path / "store")
    assert ingest(files, store).already_finished == yellow(1, 2)
    assert (
        january_mtimes.items()
        <= final_mtimes.items()
        == get_file_mtimes(tmp_path / "store").items()
    )
    summary = rows(
        summarize_store(store), "finished_in_run", "clean_trips", "ghost_trips"
    )
    assert summary == [(1, 1, 1), (3, 2, 1)]


def test_only_newer_delivery_replaces_month(spark, publish, store):
    def make_delivery(issued_at, *trips):
        return table(
            spark,
            [record | {"issued_at": issued_at} for record in trips],
            DELIVERY_KEY_SCHEMA | TRIP_SCHEMA,
        )

    files = publish(3, [trip(), GHOST_TRIP])
    ingest(files, store)
    newer_df = make_delivery(datetime(2026, 3, 8, 2, 30), trip(), trip())
    assert apply_reissues(newer_df, store) == yellow(3)
    assert apply_reissues(newer_df, store) == []
    assert apply_reissues(make_delivery(datetime(2025, 6, 1), GHOST_TRIP), store) == []
    assert ingest(files, store).ingested == []
    summary = rows(summarize_store(store), "issued_at", "clean_trips", "ghost_trips")
    assert summary == [(datetime(2026, 3, 8, 2, 30), 2, 0)]


def test_clean_file_requires_rule_columns_but_not_vendor_id(spark, tmp_path):
    def run_clean_file(name, schema):
        source_path = tmp_path / f"{name}.parquet"
        write_parquet(source_path, [trip(), GHOST_TRIP], schema)
        return clean_file(
            spark, str(source_path), str(tmp_path / name), "green", date(2025, 1, 1)
        )

    report_df = run_clean_file("anonymous", omit_columns(TRIP_SCHEMA, "vendor_id"))
    assert rows(report_df) == [("green", date(2025, 1, 1), 2, 1, 1, 50.0, 0, 0, 1, ())]
    assert rows(
        run_clean_file("anonymous", omit_columns(TRIP_SCHEMA, "vendor_id"))
    ) == rows(report_df)
    output_dirs = tmp_path.glob("anonymous/attempt=000002/output=*")
    assert {path.name for path in output_dirs} == {"output=audit", "output=clean"}
    with pytest.raises(MissingColumnsError, match="trip_distance"):
        run_clean_file("unmeasured", omit_columns(TRIP_SCHEMA, "trip_distance"))


@pytest.mark.parametrize(("clean", "ghosts"), [(3, 1), (2, 0), (0, 0)])
def test_clean_file_reports_counts_without_rereading_clean_output(
    spark, tmp_path, clean, ghosts
):
    write_parquet(
        tmp_path / "in.parquet", [trip()] * clean + [GHOST_TRIP] * ghosts, TRIP_SCHEMA
    )
    report_df = clean_file(
        spark,
        str(tmp_path / "in.parquet"),
        str(tmp_path / "out"),
        "green",
        date(2025, 1, 9),
    )
    for output_file in tmp_path.glob("out/*/output=clean/*/*/*.parquet"):
        output_file.write_bytes(b"deliberately corrupted for this test")
    counts = rows(report_df, "clean_trips", "ghost_trips", "stationary", "top_vendors")
    assert counts == [(clean, ghosts, ghosts, (1,) * ghosts)]


def test_clean_deliveries_preserves_timestamp_and_ranks_top_five_vendors(
    spark, tmp_path
):
    issued_at = datetime(2025, 3, 9, 2, 30, 0, 1500)
    vendor_ids = (None, None, 7, 7, 1, 2, 3, 4, 5, 6)
    ghost_trips = [
        GHOST_TRIP | {"vendor_id": vendor_id, "issued_at": issued_at}
        for vendor_id in vendor_ids
    ]
    report_df = clean_deliveries(
        table(spark, ghost_trips, DELIVERY_KEY_SCHEMA | TRIP_SCHEMA),
        str(tmp_path / "out"),
    )
    assert rows(report_df, "issued_at", "ghost_trips", "top_vendors") == [
        (issued_at, 10, (7, 1, 2, 3, 4))
    ]


def test_rollups_merge_late_arriving_trips_incrementally_and_idempotently(
    spark, publish, tmp_path
):
    zone_day_table = ZoneDayTable(spark, str(tmp_path / "days"))
    route_table = RouteSketchTable(spark, str(tmp_path / "routes"))
    toll_zone = zone_set(spark, 2)
    new_year_trip = trip(datetime(2025, 1, 1), fare_amount=1.004)
    files = publish(1, [new_year_trip, trip(None)])
    assert zone_day_table.merge(files, toll_zone) == route_table.add(files) == yellow(1)

    (tmp_path / "raw/yellow_tripdata_2025-01.parquet").write_text(
        "would fail if it were read again"
    )
    files = publish(
        2, [new_year_trip, trip(datetime(2024, 12, 31), dropoff_location_id=3)]
    )
    assert zone_day_table.merge(files, toll_zone) == route_table.add(files) == yellow(2)
    assert zone_day_table.merge(files, toll_zone) == route_table.add(files) == []
    assert rows(zone_day_table.read()) == [
        ("yellow", date(2024, 12, 31), 1, 1, 0, 0, 12.0),
        ("yellow", date(2025, 1, 1), 1, 2, 2, 2, 2.01),
    ]
    assert rows(route_table.estimates())[-1] == ("all", 3, 2, 2)
