"""Helpers for building small test tables and comparing DataFrames with DuckDB query results."""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tollscope.operators.weather_replies import RESPONSE_MEASURES
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    FILE_KEY_SCHEMA,
    RAW_COLUMN_NAMES,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
    to_ddl,
)

NOON = datetime(2025, 3, 3, 12)

DEFAULT_TRIP = {
    "pickup_location_id": 1,
    "dropoff_location_id": 2,
    "trip_distance": 2.0,
    "fare_amount": 12.0,
    "total_amount": 16.5,
    "tip_amount": 2.0,
    "congestion_surcharge": 2.5,
    "vendor_id": 1,
    "taxi_type": "yellow",
    "source_month": date(2025, 3, 1),
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def trip(
    at: datetime | None = NOON, seconds: float | None = 600, **changes: object
) -> dict:
    """Build a default ten-minute trip record with the given overrides."""
    dropoff_time = (
        None if at is None or seconds is None else at + timedelta(seconds=seconds)
    )
    return (
        {"pickup_datetime": at, "dropoff_datetime": dropoff_time}
        | DEFAULT_TRIP
        | changes
    )


def table(
    spark: SparkSession, records: list[dict], columns: dict[str, str]
) -> DataFrame:
    return create_small_dataframe(
        spark, [[record.get(name) for name in columns] for record in records], columns
    )


def trips_table(spark: SparkSession, trips: list[dict]) -> DataFrame:
    return table(spark, trips, TRIP_SCHEMA | FILE_KEY_SCHEMA)


def zone_set(spark: SparkSession, *ids: int, **options: int) -> ZoneSet:
    return ZoneSet(
        create_small_dataframe(spark, zip(ids), {"location_id": "bigint"}), **options
    )


def body(rain_by_day: list[tuple], **overrides: list | None) -> str:
    """Build a mock weather API response body."""
    daily = {"time": [day for day, _ in rain_by_day]}
    daily |= dict.fromkeys(RESPONSE_MEASURES, [mm for _, mm in rain_by_day])
    return json.dumps({"daily": daily | overrides})


def make_response(
    response_id: int, response_body: str | None, fetched_at: datetime = NOON
) -> dict:
    return {
        "response_id": response_id,
        "site_id": 1,
        "fetched_at": fetched_at,
        "body": response_body,
    }


def weather_table(
    spark: SparkSession, rain_by_day: dict[date, float | None]
) -> DataFrame:
    return table(
        spark,
        [{"date": day, "precipitation_mm": mm} for day, mm in rain_by_day.items()],
        WEATHER_SCHEMA,
    )


def write_parquet(path: Path, records: list[dict], columns: dict[str, str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        ),
        path,
    )


def write_raw_trips(
    path: Path, trips: list[dict], columns: dict[str, str] = TRIP_SCHEMA
) -> None:
    """Write trips using the raw column names of the taxi type in the file name prefix."""
    column_mapping = RAW_COLUMN_NAMES[path.name.partition("_")[0]]

    def rename_columns(record: dict) -> dict:
        return {column_mapping.get(name, name): value for name, value in record.items()}

    write_parquet(
        path, [rename_columns(record) for record in trips], rename_columns(columns)
    )


def write_mixed_months(
    path: Path, copies: int, columns: dict[str, str], **changes: object
) -> None:
    """Write interleaved trips for twelve source months, each with ``copies`` clean and ``copies`` ghost trips."""
    months = [date(2025, month, 1) for month in range(1, 13)]
    batch = [
        trip(source_month=month, trip_distance=miles, **changes)
        for month in months
        for miles in (0, 2)
    ]
    write_parquet(path, batch * copies, columns)


def omit_columns(columns: dict[str, str], *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (_normalize_value(row) for row in selected_df.collect()), key=_row_sort_key
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def peak_task_memory(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the peak execution memory in bytes of any task in ``action``, using an event log in ``log_dir``."""
    peaks = re.findall(
        r'"Peak (?:On Heap )?Execution Memory":(\d+)',
        capture_event_log(spark, log_dir, action),
    )
    return max(map(int, peaks))


def capture_event_log(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> str:
    """Run ``action`` and return its Spark event log as JSON lines. The log is also saved in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return (log_dir / log_name).read_text()


def connect_duckdb(data_path: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_path``."""
    connection = duckdb.connect()
    for path in Path(data_path).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_sort_key),
        sorted(map(_normalize_value, expected), key=_row_sort_key),
    ):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def assert_matches_sql(
    df: DataFrame, data_path: str, sql: str, **parameters: object
) -> None:
    with connect_duckdb(data_path) as connection:
        cursor = connection.execute(sql, parameters)
        assert df.columns == [column[0] for column in cursor.description]
        assert_same_rows(rows(df), cursor.fetchall())


def assert_survives_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> None:
    """Assert that a job's result is unchanged after simulating executor loss by dropping every other map output.

    Spark recomputes only the lost tasks, so their output must be consistent with the surviving shuffle output.
    """
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_manager_id = context.env().blockManager().shuffleServerId()
    first_shuffle_id = context.newShuffleId()
    result_df = job()
    expected = rows(result_df)
    statuses = map(
        tracker.shuffleStatuses().get, range(first_shuffle_id, context.newShuffleId())
    )
    shuffles = [status.get() for status in statuses if status.isDefined()]
    for shuffle in shuffles:
        for map_index in range(0, shuffle.numAvailableMapOutputs(), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
    tracker.incrementEpoch()
    remaining_counts = [shuffle.numAvailableMapOutputs() for shuffle in shuffles]
    assert_same_rows(rows(result_df), expected)
    assert expected and any(
        shuffle.numAvailableMapOutputs() > count
        for shuffle, count in zip(shuffles, remaining_counts)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort on non-float values before floats, so that floating-point error cannot reorder rows that have a key."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    type_names = [type(value).__name__ for value in row]
    return (
        type_names,
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(got: object, wanted: object) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(got, float)
        else got == wanted
    )
