"""Streaming job tests covering restarts, late and future-dated rows, and replayed micro-batches."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    body,
    capture_event_log,
    make_response,
    rows,
    table,
    trip,
    trips_table,
    weather_table,
    write_parquet,
    write_raw_trips,
    zone_set,
)
from tollscope import cli
from tollscope.schemas import TRIP_SCHEMA, WEATHER_RESPONSE_SCHEMA, ZONE_SCHEMA
from tollscope.sources.storage import StoragePath
from tollscope.streaming.cleaning import (
    MAX_GAPS,
    CleanAndAudit,
    DistinctTrips,
    GhostBursts,
)
from tollscope.streaming.feeds import read_response_stream
from tollscope.streaming.intake import TripIngestionJob, follow_landing
from tollscope.streaming.monitors import DailyDemand, HourlyCompliance, SlidingSpeed
from tollscope.streaming.weather import PrecipitationUpsert

FAR_FUTURE = datetime(2036, 7, 1)
DST_GAP_HOUR = datetime(2025, 3, 9, 2)


class StreamFixture:
    """Test harness with a landing directory and a working directory for one streaming job."""

    def __init__(self, spark, root):
        self.spark = spark
        self.landing = root / "landing"
        self.job = root / "job"
        for fleet in ("yellow", "green"):
            (self.landing / fleet).mkdir(parents=True)

    def land(self, month, trips, fleet="yellow", columns=TRIP_SCHEMA):
        path = self.landing / fleet / f"{fleet}_tripdata_2025-{month:02d}.parquet"
        write_raw_trips(path, trips, columns)
        return path

    def run(self, job_class, *job_args):
        job = job_class(self.spark, str(self.job), *job_args)
        if job_class is PrecipitationUpsert:
            job.catch_up(read_response_stream(self.spark, str(self.landing)))
        else:
            follow_landing(job, str(self.landing), state_partitions=2)
        return job

    def forget_last_batch(self, checkpoint_dir="progress"):
        """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
        last_commit = max(self.job.glob(f"{checkpoint_dir}/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def site(spark, tmp_path):
    return StreamFixture(spark, tmp_path)


def test_cleaning_writes_both_outputs_exactly_once(site):
    ghost_trip = trip(trip_distance=0)
    site.land(1, [trip(), ghost_trip, ghost_trip])
    cli.main(["stream", "clean", str(site.landing), str(site.job)])
    site.land(2, [trip(None), ghost_trip], "green")
    site.run(CleanAndAudit)
    site.forget_last_batch()
    job = site.run(CleanAndAudit)
    green = ("green", date(2025, 2, 1))
    yellow = ("yellow", date(2025, 1, 1))
    assert rows(job.clean_trips(), "taxi_type", "source_month") == [green, yellow]
    assert rows(job.result(), "taxi_type", "source_month") == [green, yellow, yellow]


def test_stream_tolerates_schema_drift_and_corrupt_files(spark, site):
    site.land(1, [trip()])
    site.run(CleanAndAudit)
    site.land(
        2,
        [trip(pickup_location_id=7.0)],
        columns=TRIP_SCHEMA | {"pickup_location_id": "double"},
    )
    # Deliberately corrupt two files: March entirely, and April's data while leaving its footer intact.
    march_path = site.land(3, [])
    april_path = site.land(4, [trip()] * 3)
    march_path.write_text("not Parquet")
    april_path.write_bytes(b"PAR1" + b"\xff" * 200 + april_path.read_bytes()[204:])
    site.land(5, [trip()])
    site.run(CleanAndAudit)
    site.forget_last_batch("intake/progress")
    clean_rows = rows(
        site.run(CleanAndAudit).clean_trips(), "source_month", "pickup_location_id"
    )
    assert [(month.month, zone_id) for month, zone_id in clean_rows] == [
        (1, 1),
        (2, 7),
        (5, 1),
    ]
    assert TripIngestionJob(spark, str(site.job / "intake")).rejected_files() == [
        f"file:{march_path}",
        f"file:{april_path}",
    ]


def test_running_job_ingests_files_until_any_query_stops(spark, site):
    site.land(1, [trip(trip_distance=0)])
    job = GhostBursts(spark, str(site.job))
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            follow_landing, job, str(site.landing), every="200 milliseconds"
        )
        while not (
            job.table.manifest().partitions
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active[:1]:
            query.stop()
        future.result()
    assert job.result().count() == 1 and not spark.streams.active


def test_writes_all_rows_of_batch_with_over_100k_pickup_dates(spark, site):
    pickup_dates = F.explode(
        F.sequence(
            F.lit(date(1600, 1, 1)), F.lit(date(1600, 1, 1) + timedelta(100_000))
        )
    )
    trips_df = trips_table(spark, [trip()]).withColumn("day", pickup_dates)
    batch_df = trips_df.withColumn(
        "pickup_datetime", F.col("day").cast("timestamp_ntz")
    ).select(*TRIP_SCHEMA)
    job = DistinctTrips(spark, str(site.job))
    for batch_id in (0, 1):
        job.apply(batch_df, batch_id)
    assert job.result().count() == 100_001


def test_drops_duplicates_regardless_of_lateness(site):
    records = [
        *map(trip, (NOON, None, FAR_FUTURE, datetime.min)),
        trip(tip_amount=None),
        trip(tip_amount=0),
    ]
    site.land(1, records * 2)
    site.run(DistinctTrips)
    site.land(
        9,
        [
            *records,
            trip(tip_amount=float("nan")),
            trip(tip_amount=-0.0),
            trip(tip_amount=9.0),
        ],
    )
    site.run(DistinctTrips)
    site.forget_last_batch()
    assert site.run(DistinctTrips).result().count() == len(records) + 1


def test_deduplication_avoids_batch_rescan_and_reads_only_matching_dates(
    spark, site, tmp_path
):
    numbered_df = trips_table(spark, [trip()]).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(180_000)))
    )
    pickup_time = F.expr(
        "TIMESTAMP_NTZ '2025-03-01 12:00:00' + make_dt_interval(n % 30)"
    )
    month_df = numbered_df.withColumns(
        {"pickup_datetime": pickup_time, "tip_amount": F.col("n").cast("double")}
    )
    job = DistinctTrips(spark, str(site.job))
    event_log = capture_event_log(
        spark, tmp_path, lambda: job.apply(month_df.select(*TRIP_SCHEMA), 0)
    )
    assert event_log.count("SparkListenerStageCompleted") <= 4
    late_df = (
        month_df.filter("n IN (29, 30)")
        .select(*TRIP_SCHEMA)
        .union(table(spark, [trip(NOON.replace(day=1))], TRIP_SCHEMA))
    )
    event_log = capture_event_log(spark, tmp_path, lambda: job.apply(late_df, 1))
    assert 0 < sum(map(int, re.findall(r'"Records Read":(\d+)', event_log))) < 60_000
    assert job.result().count() == 180_001


def test_deduplication_handles_sparse_outlier_and_null_dates_and_empty_batches(
    spark, site
):
    sparse_pickups = [NOON + timedelta(days=3 * i) for i in range(MAX_GAPS + 10)]
    outlier_pickups = [
        datetime.min,
        datetime(1960, 5, 5),
        datetime(1969, 12, 31),
        None,
        datetime(2100, 1, 1),
    ]
    records = [
        *map(
            trip,
            [
                *sparse_pickups,
                *outlier_pickups,
                datetime(2500, 1, 1),
                datetime(9000, 1, 1),
            ],
        )
    ]
    records.append(dict.fromkeys(TRIP_SCHEMA))
    job = DistinctTrips(spark, str(site.job))
    for batch_id, batch in enumerate([[], records[1:] * 2, [], records[::2], records]):
        job.apply(table(spark, batch, TRIP_SCHEMA), batch_id)
    assert job.result().count() == job.result().distinct().count() == len(records)


def test_compaction_bounds_partition_folder_count_across_batches_and_restarts(
    spark, site, monkeypatch
):
    job = DistinctTrips(spark, str(site.job))
    folder_counts = []

    def make_batch(batch_id):
        """Build a batch with one new record plus duplicates of an older record and the latest one."""
        tips = batch_id, batch_id // 3, max(batch_id - 1, 0)
        return table(spark, [trip(tip_amount=tip) for tip in tips], TRIP_SCHEMA)

    for batch_id in range(18):
        if batch_id == 15:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(
                    StoragePath, "create_atomically", Mock(side_effect=InterruptedError)
                )
                job.apply(make_batch(batch_id), batch_id)
            job = DistinctTrips(spark, str(site.job))
        job.apply(make_batch(batch_id), batch_id)
        folder_counts.append(len(job.table.manifest().partitions["2025-03-01"]))
    assert folder_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 1, 2, 3]
    assert rows(job.result(), "tip_amount") == [(tip,) for tip in range(18)]


def test_late_ghost_trip_merges_bursts_across_month_boundary(site):
    start = datetime(2025, 1, 31, 23, 20)

    def make_ghost_trips(*minute_offsets):
        return [
            trip(start + timedelta(minutes=offset), trip_distance=0)
            for offset in minute_offsets
        ]

    site.land(1, [*make_ghost_trips(0, 0, 60, 90.001), trip(start)])
    assert site.run(GhostBursts).result().count() == 3
    site.land(2, make_ghost_trips(30))
    site.run(GhostBursts)
    site.forget_last_batch()
    isolated_pickup = start + timedelta(minutes=90.001)
    bursts = rows(
        site.run(GhostBursts).result(), "first_pickup", "last_pickup", "ghost_trips"
    )
    assert bursts == [
        (start, start + timedelta(hours=1), 4),
        (isolated_pickup, isolated_pickup, 1),
    ]


def test_future_dated_trip_does_not_cause_late_trips_to_be_dropped(spark, site):
    toll_zone = zone_set(spark, 2)
    site.land(3, [trip(DST_GAP_HOUR), trip(FAR_FUTURE), trip(None)])
    site.run(HourlyCompliance, toll_zone)
    site.land(
        4,
        [
            trip(DST_GAP_HOUR.replace(minute=59), congestion_surcharge=fee)
            for fee in (0, None, -2.5)
        ],
    )
    site.run(HourlyCompliance, toll_zone)
    site.forget_last_batch()
    assert rows(site.run(HourlyCompliance, toll_zone).result()) == [
        (DST_GAP_HOUR, "entering", 4, 1, 2, 25.0),
        (FAR_FUTURE, "entering", 1, 1, 0, 100.0),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert {path.name for path in site.job.glob("progress/state/0/[0-9]*")} == {
        "0",
        "1",
    }


def test_batch_rewrites_only_affected_month_partitions(spark, site):
    for month in (3, 4):
        site.land(month, [trip(NOON.replace(month=month))])
        job = site.run(HourlyCompliance, zone_set(spark, 2))
    assert job.table.manifest().partitions == {"2025-03-01": [1], "2025-04-01": [2]}


def test_trip_is_counted_in_four_sliding_windows_containing_its_dropoff(spark, site):
    site.land(
        3, [trip(NOON, 900, trip_distance=2.5), trip(NOON, 1800, trip_distance=10)]
    )
    windows = rows(site.run(SlidingSpeed, zone_set(spark, 2)).result())
    assert [
        (f"{start:%H:%M}", trip_count, mph) for start, trip_count, mph in windows
    ] == [
        ("11:30", 1, 10.0),
        ("11:45", 2, 15.0),
        ("12:00", 2, 15.0),
        ("12:15", 2, 15.0),
        ("12:30", 1, 20.0),
    ]


def test_demand_keeps_unknown_boroughs_and_days_without_weather(spark, site):
    zones_df = table(spark, [{"location_id": 1, "borough": "North"}], ZONE_SCHEMA)
    site.land(3, [trip(), trip(FAR_FUTURE, pickup_location_id=None)])
    site.land(3, [trip()], "green")
    job = site.run(DailyDemand, zones_df, weather_table(spark, {NOON.date(): 1.0}))
    assert set(rows(job.result())) == {
        (NOON.date(), "North", 1, 1, 1.0, True),
        (FAR_FUTURE.date(), "Unknown", 1, 0, None, None),
    }


def test_weather_upsert_keeps_latest_non_null_value(site):
    def ingest_responses(file_stem, *responses):
        write_parquet(
            site.landing / f"{file_stem}.parquet",
            list(responses),
            WEATHER_RESPONSE_SCHEMA,
        )
        return site.run(PrecipitationUpsert)

    ingest_responses(
        "first",
        make_response(
            5, body([("2025-01-01", 5), ("2025-01-02", 5), ("2025-02-01", 5)])
        ),
    )
    older = make_response(9, body([("2025-01-01", 1)]), NOON - timedelta(days=1))
    newer = make_response(
        1, body([("2025-01-01", None), ("2025-01-02", 7)]), NOON + timedelta(days=1)
    )
    ingest_responses("second", older, newer, make_response(2, "<html>Busy</html>"))
    site.forget_last_batch()
    job = site.run(PrecipitationUpsert)
    assert rows(job.result(), "date", "precipitation_mm", "response_id") == [
        (date(2025, 1, 1), 5.0, 5),
        (date(2025, 1, 2), 7.0, 1),
        (date(2025, 2, 1), 5.0, 5),
    ]
    assert rows(job.quarantine.read(), "body") == [("<html>Busy</html>",)]
