import json
import random
from datetime import UTC, date, datetime
from math import log, nan

import pytest
from pyspark.sql import functions as F

from tests.support import rows, table, trip, omit_columns, write_raw_trips
from tollscope.operators.unify import MissingColumnsError
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import (
    SHAPE_SCHEMA,
    SURCHARGE_COLUMN,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
    ZONE_SCHEMA,
)
from tollscope.sources import manifest_table
from tollscope.sources.geojson import read_features, write_features
from tollscope.sources.manifest_table import ManifestTable
from tollscope.sources.results import ResultFile, ResultFolder
from tollscope.sources.storage import SPARK_ERRORS, StoragePath
from tollscope.sources.text_tables import (
    read_weather,
    read_zone_lookup,
    write_weather,
    write_zone_lookup,
)
from tollscope.sources.trip_files import TripFiles

EDGE_CASE_NAMES = [
    "Comma, Inc.",
    '"Quoted" start',
    'ends in a quote"',
    '"',
    "back\\slash\\",
    "  blanks  ",
    "two\nlines",
    "carriage\r\nreturn",
    "#hash",
    "Café and Café 港 \U0001f695",
    "N/A ",
]


class TestTripFiles:
    @pytest.fixture(scope="class")
    @classmethod
    def files(cls, spark, tmp_path_factory):
        raw_dir = tmp_path_factory.mktemp("raw files")
        write_raw_trips(
            raw_dir / "yellow_tripdata_2024-12.parquet",
            [trip()],
            omit_columns(TRIP_SCHEMA, SURCHARGE_COLUMN),
        )
        drifted_schema = TRIP_SCHEMA | {
            "pickup_location_id": "double",
            "vendor_id": "int",
            "pickup_datetime": "timestamp",
        }
        drifted_trip = trip(
            pickup_location_id=nan, pickup_datetime=datetime(2025, 1, 1, 8, tzinfo=UTC)
        )
        write_raw_trips(
            raw_dir / "yellow_tripdata_2025-01.parquet",
            [drifted_trip],
            dict(reversed(drifted_schema.items())),
        )
        write_raw_trips(
            raw_dir / "green_tripdata_2025-01.parquet", [trip(congestion_surcharge=nan)]
        )
        write_raw_trips(raw_dir / "green_tripdata_2025-02.parquet", [])
        for invalid_name in (
            "yellow_tripdata_2025-12_IMPUTED.txt",
            "yellow_tripdata_2025-13.parquet",
        ):
            (raw_dir / invalid_name).write_text("not a trip file")
        return TripFiles.find(spark, str(raw_dir))

    def test_filters_files_by_name(self, files):
        def get_month_labels(selection):
            return [str(month) for month in selection.months()]

        assert get_month_labels(files.of_fleet("yellow")) == [
            "yellow 2024-12",
            "yellow 2025-01",
        ]
        assert get_month_labels(files.of_year(2025).of_fleet("green")) == [
            "green 2025-01",
            "green 2025-02",
        ]
        assert get_month_labels(files.of_month(date(2025, 1, 1))) == [
            "green 2025-01",
            "yellow 2025-01",
        ]
        assert files.of_year(2020).read().dtypes == files.read().dtypes

    def test_unions_files_with_schema_drift(self, files):
        trips_df = files.read(defaults={SURCHARGE_COLUMN: 0.0})
        columns = (
            "pickup_location_id",
            SURCHARGE_COLUMN,
            f"has_{SURCHARGE_COLUMN}",
            F.hour("pickup_datetime"),
        )
        assert {
            row[:2]: row[2:]
            for row in rows(trips_df, "taxi_type", "source_month", *columns)
        } == {
            ("yellow", date(2024, 12, 1)): (1, 0.0, False, 12),
            ("yellow", date(2025, 1, 1)): (None, 2.5, True, 8),
            ("green", date(2025, 1, 1)): (1, None, True, 12),
        }

    def test_rejects_file_missing_required_column(self, files):
        with pytest.raises(
            MissingColumnsError,
            match=f"2024-12.parquet lacks required columns: {SURCHARGE_COLUMN}",
        ):
            files.read(required=[SURCHARGE_COLUMN])


@pytest.mark.parametrize(
    "read", [read_zone_lookup, read_weather, read_features, TripFiles.find]
)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_zone_lookup_round_trip(spark, tmp_path):
    names = [*EDGE_CASE_NAMES, None, "", "N/A"]
    path = str(tmp_path / "zones")
    write_zone_lookup(
        create_small_dataframe(
            spark, [(i, name, name, name) for i, name in enumerate(names)], ZONE_SCHEMA
        ),
        path,
    )
    expected = {
        i: (name,) * 3 for i, name in enumerate([*EDGE_CASE_NAMES, None, None, None])
    }
    assert {row[0]: row[1:] for row in rows(read_zone_lookup(spark, path))} == expected


def test_zone_lookup_parses_crlf_and_unquoted_fields(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        b'LocationID,Borough,Zone,service_zone\r\n1,"North",N/A,Core\r\n2,,"Bay","N/A"\r\n'
    )
    zones_df = read_zone_lookup(spark, str(path))
    assert set(rows(zones_df)) == {(1, "North", None, "Core"), (2, None, "Bay", None)}


def test_weather_round_trip(spark, tmp_path):
    records = [
        (date(2024, 2, 29), 0.1 + 0.2, None, 1e-7, -3.0),
        (date(2025, 3, 9), None, None, None, None),
    ]
    paths = [str(tmp_path / name) for name in ("first", "second")]
    for record, path in zip(records, paths):
        write_weather(create_small_dataframe(spark, [record], WEATHER_SCHEMA), path)
    assert set(rows(read_weather(spark, *paths))) == set(records)


def test_rejects_weather_with_reordered_columns(spark, tmp_path):
    path = tmp_path / "weather.csv"
    path.write_text(
        ",".join(["date", *reversed(list(WEATHER_SCHEMA)[1:])])
        + "\n2025-01-01,1,2,3,4\n"
    )
    with pytest.raises(SPARK_ERRORS):
        read_weather(spark, str(path)).collect()


class TestGeoJson:
    TRIANGLE = [[0.1, 1e-7], [1e21, 2 / 3], [-5.0, 123456.789012345], [0.1, 1e-7]]

    @pytest.fixture
    def shapes(self, spark):
        records = [
            {
                "objectid": i,
                "locationid": 7,
                "zone": name,
                "geometry": [[self.TRIANGLE]] * (1 + i % 2),
            }
            for i, name in enumerate([*EDGE_CASE_NAMES, None, "", "null", "12"])
        ]
        return table(spark, records, SHAPE_SCHEMA)

    def test_writes_small_layer_as_single_valid_document(self, spark, shapes, tmp_path):
        path = tmp_path / "layer.geojson"
        write_features(shapes, str(path))
        document = json.loads(path.read_text())
        assert document["type"] == "FeatureCollection"
        assert document["features"][0] == {
            "type": "Feature",
            "properties": {
                "objectid": 0,
                "locationid": 7,
                "zone": "Comma, Inc.",
                "borough": None,
            },
            "geometry": {"type": "Polygon", "coordinates": [self.TRIANGLE]},
        }
        assert rows(read_features(spark, str(path)), *SHAPE_SCHEMA) == rows(shapes)

    def test_writes_layer_over_one_million_points_as_single_document(
        self, spark, shapes, tmp_path
    ):
        ring_expr = (
            "transform(sequence(0, 1000), n -> array(double(n % 1000), double(id)))"
        )
        layer_df = spark.range(1001, numPartitions=4).selectExpr(
            "id", f"array(array({ring_expr})) AS geometry"
        )
        path = tmp_path / "layer.geojson"
        write_features(layer_df, str(path))
        features = json.loads(path.read_text())["features"]
        assert sorted(feature["properties"]["id"] for feature in features) == list(
            range(1001)
        )
        write_features(shapes, str(path))
        assert rows(read_features(spark, str(path)), *SHAPE_SCHEMA) == rows(shapes)

    def test_writes_empty_layer_as_empty_feature_collection(self, shapes, tmp_path):
        write_features(shapes.limit(0), str(tmp_path / "none.geojson"))
        assert json.loads((tmp_path / "none.geojson").read_text())["features"] == []

    # These malformed documents are synthetic test data.
    @pytest.mark.parametrize(
        "text",
        [
            "",
            '{"features": [',
            '{"error": true}',
            '{"features": [{"geometry": {"type": "Point"}}]}',
        ],
    )
    def test_rejects_invalid_documents(self, spark, tmp_path, text):
        (tmp_path / "bad.geojson").write_text(text)
        with pytest.raises((ValueError, *SPARK_ERRORS), match="bad.geojson"):
            read_features(spark, str(tmp_path / "bad.geojson")).collect()


def test_save_atomically_overwrites_single_sorted_file(spark, tmp_path):
    result_file = ResultFile(
        "names.csv", {"number": "int", "name": "string"}, order=("number",)
    )
    results = ResultFolder(spark, str(tmp_path))
    records = list(enumerate([*EDGE_CASE_NAMES, None, "", "N/A"]))
    assert set(
        rows(
            results.save(
                result_file, create_small_dataframe(spark, records, result_file.columns)
            )
        )
    ) == set(records)

    results.save(
        result_file,
        create_small_dataframe(spark, [(2, "b"), (1, "a")], result_file.columns),
    )
    with pytest.raises(SPARK_ERRORS):
        results.save(
            result_file,
            spark.range(1).selectExpr(
                "1 AS number", "string(raise_error('lost')) AS name"
            ),
        )
    assert (tmp_path / "names.csv").read_text() == "number,name\n1,a\n2,b\n"


@pytest.mark.parametrize(
    ("file_name", "note"),
    [
        ("fees.csv", "withdrawn,withdrawn_fees,name"),
        ("fees.json", '{"withdrawn": true, "withdrawn_fees": null, "name": null}'),
    ],
)
def test_withdrawn_result_keeps_columns_and_is_treated_as_missing(
    spark, tmp_path, file_name, note
):
    result_file = ResultFile(file_name, {"withdrawn_fees": "int", "name": "string"})
    results = ResultFolder(spark, str(tmp_path))
    fees_df = create_small_dataframe(spark, [(1, "a")], result_file.columns)
    results.save(result_file, fees_df)
    results.withdraw(result_file)
    assert (tmp_path / file_name).read_text().splitlines() == [note]
    assert not results.has(result_file) and rows(results.load(result_file)) == []
    assert rows(results.save(result_file, fees_df)) == [(1, "a")]


def test_failed_publish_preserves_existing_file(spark, tmp_path):
    output_dir = StoragePath(spark, tmp_path)
    (output_dir / "result.json").publish("{}")
    with pytest.raises(SPARK_ERRORS):
        (output_dir / "result.json").publish(
            '{"half": ', [output_dir / "a-part-that-was-lost"]
        )
    assert (tmp_path / "result.json").read_text() == "{}"
    with pytest.raises(IsADirectoryError):
        output_dir.publish("{}")


def test_staged_file_overwrites_existing_target(spark, tmp_path):
    staged = StoragePath(spark, tmp_path / "draft")
    target = StoragePath(spark, tmp_path / "target")
    staged.write_text("new")
    target.write_text("earlier")
    staged._take_place_of(target)
    assert target.read_text() == "new"


def test_finds_latest_manifest_without_directory_listing(spark, tmp_path, monkeypatch):
    target_table = ManifestTable(
        spark, str(tmp_path), {"value": "int", "year": "int"}, ["year"]
    )
    for load_id in (1, 4, 5):
        target_table.commit(load_id, notes={"batch": load_id})
    # Simulate two jobs crashing just before updating the latest-manifest pointer.
    (target_table.path / "_manifests/latest").publish("1")
    monkeypatch.delattr(StoragePath, "last")
    assert target_table.manifest().notes == {"batch": 5}


def test_staged_load_is_visible_only_after_commit(spark, tmp_path):
    target_table = ManifestTable(
        spark, str(tmp_path), {"value": "int", "year": "int"}, ["year"]
    )

    def stage(*records):
        return target_table.stage(
            create_small_dataframe(spark, records, target_table.columns)
        )

    target_table.commit(
        stage((1, 2024), (2, 2025)), replaces=["2024", "2025"], notes={"first": True}
    )
    uncommitted_id = stage((9, 2024))
    assert rows(target_table.read()) == [(1, 2024), (2, 2025)]

    target_table.commit(
        stage((3, 2025)), replaces=["2024"], extends=["2025"], notes={"second": True}
    )
    assert rows(target_table.read()) == [(2, 2025), (3, 2025)]
    assert target_table.manifest().notes == {"first": True, "second": True}
    assert target_table.superseded_folders() == [
        f"{tmp_path}/load={load_id}/year=2024" for load_id in (1, uncommitted_id)
    ]
    with pytest.raises(RuntimeError, match="Another job"):
        target_table.commit(uncommitted_id, replaces=["2024"])


def test_compaction_preserves_rows_and_metadata(spark, tmp_path):
    target_table = ManifestTable(
        spark, str(tmp_path), {"value": "int", "year": "int"}, ["year"]
    )
    for year in (2024, 2025, 2025):
        load_id = target_table.stage(
            create_small_dataframe(spark, [(7, year)], target_table.columns)
        )
        target_table.commit(load_id, extends=[str(year)], notes={"batch": load_id})
    target_table.compact()
    assert target_table.manifest() == (4, {"2024": [1], "2025": [4]}, {"batch": 3})
    assert rows(target_table.read()) == [(7, 2024), (7, 2025), (7, 2025)]


def test_append_compaction_cascades_across_tiers_and_skips_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest_table, "FOLDERS_PER_TIER", 2)
    target_table = ManifestTable(
        spark, str(tmp_path), {"value": "int", "year": "int"}, ["year"]
    )
    layouts = []
    target_table.append(
        create_small_dataframe(spark, [(0, 2024)], target_table.columns),
        ["2024", "2026"],
    )
    for load_id in range(2, 9):
        target_table.append(
            create_small_dataframe(spark, [(load_id, 2025)], target_table.columns),
            ["2025"],
        )
        layouts.append(target_table.manifest().partitions["2025"])
    assert layouts == [[2], [3], [3, 4], [5], [5, 6], [5, 7], [5, 7, 8]]
    assert target_table.manifest().partitions == {"2024": [1], "2025": [5, 7, 8]}
    assert rows(target_table.read()) == [
        (0, 2024),
        *((load_id, 2025) for load_id in range(2, 9)),
    ]


def test_large_folders_are_compacted_only_when_their_size_tier_fills(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest_table, "FOLDERS_PER_TIER", 2)
    monkeypatch.setattr(manifest_table, "TIER_BYTES", 2000)
    target_table = ManifestTable(
        spark, str(tmp_path), {"value": "bigint", "year": "int"}, ["year"]
    )
    layouts = []
    batch_sizes = enumerate([6000, 1, 1, 1, 1, 6000, 1])
    batches = [
        spark.range(size).select(F.xxhash64("id", F.lit(i)), F.lit(2025))
        for i, size in batch_sizes
    ]
    for batch_df in batches:
        target_table.append(batch_df.toDF(*target_table.columns), ["2025"])
        layouts.append(target_table.manifest().partitions["2025"])
    assert layouts == [[1], [1, 2], [1, 3], [1, 3, 4], [1, 5], [1, 5, 6], [7]]
    assert rows(target_table.read()) == sorted(
        row for batch_df in batches for row in rows(batch_df)
    )


@pytest.mark.parametrize(
    "choices", [[10**4], [10**9], [10**power for power in range(3, 12)]]
)
def test_compaction_bounds_folder_count_and_write_amplification(choices):
    append_sizes = random.Random(1).choices(choices, k=43_200)
    folder_sizes = {}
    folder_tiers = {}
    bytes_written = 0
    max_folders = 0
    for load_id, size in enumerate(append_sizes):
        tier, merged_loads, retained_tiers = manifest_table._CompactionPlan.of(
            folder_sizes, folder_tiers
        )
        folder_sizes[load_id] = size + sum(map(folder_sizes.pop, merged_loads))
        folder_tiers = {
            str(folder_id): folder_tier
            for folder_id, folder_tier in (retained_tiers | {load_id: tier}).items()
        }
        bytes_written = bytes_written + folder_sizes[load_id]
        max_folders = max(max_folders, len(folder_sizes))
    num_tiers = log(sum(append_sizes) / min(append_sizes), 4) + 1
    assert sum(folder_sizes.values()) == sum(append_sizes)
    assert max_folders <= 3 * num_tiers and bytes_written <= num_tiers * sum(
        append_sizes
    )


def test_first_line_is_not_truncated(spark, tmp_path):
    for line, rest in (("é," * 5000, "\r\nsecond"), ("only", ""), ("", "")):
        (tmp_path / "table.csv").write_bytes((line + rest).encode())
        assert StoragePath(spark, tmp_path / "table.csv").first_line() == line
