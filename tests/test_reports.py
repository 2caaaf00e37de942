"""End-to-end tests on a directory of files in their source formats, some run through the CLI."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import (
    body,
    make_response,
    rows,
    trip,
    trips_table,
    omit_columns,
    write_parquet,
    write_raw_trips,
)
from tollscope import cli
from tollscope.plans.analysis import TripAnalysis
from tollscope.plans.december import publish_december
from tollscope.plans.published import LEAKAGE_RESULT, RAIN_ELASTICITY_RESULT
from tollscope.plans.report import build_headline_metrics, build_report_metrics
from tollscope.plans.vendor_bills import VendorBills
from tollscope.queries import border, compliance, rain, reports, weather
from tollscope.schemas import (
    DELIVERY_KEY_SCHEMA,
    SURCHARGE_COLUMN,
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
)
from tollscope.settings import DEFAULT_TOLL_ZONE_IDS, DEFAULT_SETTINGS
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFolder

TOLL_ZONE_ID = DEFAULT_TOLL_ZONE_IDS[0]
TRIPS = [
    trip(datetime(2025, 3, 3, 8), dropoff_location_id=TOLL_ZONE_ID),
    trip(
        datetime(2025, 3, 4, 8),
        dropoff_location_id=TOLL_ZONE_ID,
        congestion_surcharge=0,
    ),
    trip(datetime(2025, 3, 4, 9), dropoff_location_id=TOLL_ZONE_ID, trip_distance=0),
    trip(datetime(2025, 3, 4, 9)),
]


@pytest.fixture
def data(spark, tmp_path):
    data_dir = tmp_path / "data"
    write_raw_trips(data_dir / "yellow_tripdata_2025-03.parquet", TRIPS)
    (data_dir / "yellow_tripdata_2024-03.parquet").write_text(
        "another year's file, which must not be opened"
    )
    (data_dir / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n2,North,Docks,Core\n"
    )
    (data_dir / "weather_data_2025.csv").write_text(
        ",".join(WEATHER_SCHEMA) + "\n2025-03-03,0,,,\n2025-03-04,5,,,\n"
    )
    return data_dir


def test_rerun_without_weather_or_surcharges_withdraws_dependent_results(
    spark, data, tmp_path, caplog
):
    def run_analysis(output_name="out"):
        published_df = reports.yearly_analysis_run(
            spark, str(data), str(tmp_path / output_name)
        )
        return dict(rows(published_df, "result", "row_count"))

    assert len(run_analysis()) == 7
    leakage = json.loads((tmp_path / "out/leakage_audit_results.json").read_text())
    assert leakage["top3_missing_locations"] == [{"location_id": 1, "missing_count": 1}]
    elasticity = json.loads((tmp_path / "out/rain_elasticity_results.json").read_text())
    assert elasticity["elasticity_interpretation"].startswith("INVERSE ELASTIC - ")
    metrics = dict(
        rows(
            build_report_metrics(ResultFolder(spark, str(tmp_path / "out"))),
            "figure",
            "text",
        )
    )
    formatted_values = [
        metrics[name] for name in ("Compliance", "Zone 1", "Yellow", "Change in rain")
    ]
    assert formatted_values == ["66.7%", "1", "100.0%", "+200.0%"]

    (data / "weather_data_2025.csv").unlink()
    write_raw_trips(
        data / "yellow_tripdata_2025-03.parquet",
        TRIPS,
        omit_columns(TRIP_SCHEMA, SURCHARGE_COLUMN),
    )
    remaining_results = run_analysis()
    assert len(remaining_results) == 4 and remaining_results == run_analysis("unused")
    tombstones = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("out/*.json"))
    ]
    assert tombstones == [
        {"withdrawn": True} | dict.fromkeys(previous)
        for previous in (leakage, elasticity)
    ]
    assert "No leakage audit" in caplog.text and "No rain analysis" in caplog.text
    assert (tmp_path / "out/tip_surcharge_analysis.csv").read_text().splitlines()[
        1
    ].split(",")[3] == "0.0"

    analysis = TripAnalysis(
        DataFolder(spark, str(data)), str(tmp_path / "fresh"), year=2025
    )
    assert (
        analysis.run(LEAKAGE_RESULT).isEmpty()
        and analysis.run(RAIN_ELASTICITY_RESULT).isEmpty()
        and not (tmp_path / "fresh").exists()
    )


def test_border_dropoffs_require_zone_lookup(spark, tmp_path):
    write_raw_trips(tmp_path / "yellow_tripdata_2025-03.parquet", TRIPS)
    with pytest.raises(FileNotFoundError, match="Zone lookup"):
        border.border_effect_dropoffs(spark, str(tmp_path))


def test_report_reads_multiline_json_and_tolerates_missing_results(spark, tmp_path):
    leakage = {"compliance_rate": 73.5, "trips_missing_surcharge": 1234567}
    (tmp_path / "leakage_audit_results.json").write_text(json.dumps(leakage, indent=2))
    metrics_df = build_headline_metrics(ResultFolder(spark, str(tmp_path)))
    assert rows(metrics_df) == [(73.5, "1,234,567", None, None, None, None)]


def test_phases_reuse_output_from_previous_runs(spark, data, tmp_path):
    output_dir = tmp_path / "out"
    summary_path = output_dir / "results/executive_summary.txt"
    cli.main(["audit", str(data), str(output_dir), "--phase", "report", "zone", "1"])
    assert "with rain: not available" in summary_path.read_text()

    (data / "yellow_tripdata_2025-03.parquet").unlink()
    metrics_df = reports.phased_audit_run(
        spark, str(data), str(output_dir), phases=["rain", "report"]
    )
    assert rows(metrics_df) == [(5.0, pytest.approx(1.0), 50.0, (1,))]
    assert "Surcharge revenue: $5.00" in summary_path.read_text()
    with pytest.raises(ValueError, match="Unknown phase charts"):
        reports.phased_audit_run(spark, str(data), str(output_dir), phases=["charts"])


def test_report_reads_columns_by_name_and_resolves_zone_names(spark, tmp_path):
    header = (
        "month,yellow_trips,green_trips,total_trips,yellow_pct,green_pct,month_name"
    )
    (tmp_path / "yellow_green_comparison.csv").write_text(
        f"{header}\n1,3,1,4,75,25,Jan\n2,5,0,5,100,0,Feb\n"
    )
    header = "zone,zone_id,dropoff_count,borough,service_zone,zone_type,remark"
    (tmp_path / "border_effect_data.csv").write_text(
        f"{header}\nDocks,2,1,North,Core,Other,-\n"
    )
    leakage = {"top3_missing_locations": [{"location_id": 2, "missing_count": 1500}]}
    (tmp_path / "leakage_audit_results.json").write_text(json.dumps(leakage))
    results = ResultFolder(spark, str(tmp_path))
    assert rows(build_headline_metrics(results), "yellow_trips", "green_trips") == [
        (8, 1)
    ]
    assert ("Zone 2: Docks", "1,500") in rows(
        build_report_metrics(results), "figure", "text"
    )


def test_summary_lists_data_gaps_and_excludes_files_without_surcharge_column(
    spark, data, tmp_path
):
    def run_audit():
        metrics_df = reports.phased_audit_run(
            spark, str(data), str(tmp_path), settings, ["ingestion", "zone", "report"]
        )
        return rows(metrics_df, "compliance_rate", "top_leakage_zones")

    settings = replace(DEFAULT_SETTINGS, last_published_month=2)
    write_raw_trips(
        data / "yellow_tripdata_2025-03.parquet",
        TRIPS,
        omit_columns(TRIP_SCHEMA, SURCHARGE_COLUMN),
    )
    (data / "yellow_tripdata_2025-01.parquet").write_text("damaged on purpose")
    assert run_audit() == [(None, None)]

    docks_pickups = [record | {"pickup_location_id": 2} for record in TRIPS]
    write_raw_trips(data / "green_tripdata_2025-02.parquet", docks_pickups)
    assert run_audit() == [(50.0, (2,))]
    assert (tmp_path / "results/executive_summary.txt").read_text().splitlines()[
        -5:
    ] == [
        "Pickup zones with the most unpaid trips: Docks (2)",
        "",
        "Missing files: green 2025-01, yellow 2025-02",
        "Unreadable files: yellow 2025-01",
        "Files without the surcharge column: yellow 2025-03",
    ]


def test_rain_analysis_uses_saved_responses_then_cache(spark, data, tmp_path):
    for file_name in ("weather_data_2025.csv", "yellow_tripdata_2024-03.parquet"):
        (data / file_name).unlink()
    payload = body(
        [
            ("2024-12-31", 90),
            ("2025-02-01", 1.5),
            ("2025-03-03", 0.5),
            ("2025-03-04", 1),
        ]
    )
    responses = [
        make_response(1, payload),
        make_response(2, body([("2025-03-03", None)])) | {"site_id": 2},
    ]
    write_parquet(
        data / "weather_responses.parquet", responses, WEATHER_RESPONSE_SCHEMA
    )
    output_dir = str(tmp_path / "out")
    assert [
        weather.weather_json_rows(spark, str(data), output_dir).count()
        for _ in range(2)
    ] == [5, 5]
    expected = [
        (2, 1, 3, 0.0, 0, None, 0.0, 0.0),
        (1, 3, 2, 1.5, 2, pytest.approx(1.0), 1.0, 3.0),
    ]
    assert rows(rain.rain_audit_from_replies(spark, str(data), output_dir)) == expected

    (data / "weather_responses.parquet").unlink()
    assert rows(rain.rain_audit_from_replies(spark, str(data), output_dir)) == expected
    cli.main(
        [
            "audit",
            str(data),
            output_dir,
            "--set",
            "weather_site=1",
            "--phase",
            "1",
            "rain",
            "report",
        ]
    )
    assert (
        "with rain: +1.000"
        in (tmp_path / "out/results/executive_summary.txt").read_text()
    )


def test_briefing_adds_prior_years_to_phased_audit(spark, data, tmp_path):
    for month, count in {"2023-12": 10, "2024-03": 4, "2024-12": 20}.items():
        trips = [trip(datetime.fromisoformat(f"{month}-02"))] * count
        write_raw_trips(data / f"yellow_tripdata_{month}.parquet", trips)
    write_raw_trips(data / "green_tripdata_2025-12.parquet", [trip(trip_distance=0)])
    reports.phased_audit_run(spark, str(data), str(tmp_path), phases=["ingestion"])
    (data / "yellow_tripdata_2025-03.parquet").write_text(
        "would fail if it were read again"
    )
    assert rows(reports.fleet_audit_briefing(spark, str(data), str(tmp_path))) == [
        ("green", None, False, 0.0, ()),
        ("yellow", -25.0, True, 17.0, ((1, "Unknown", 1),)),
    ]
    briefing = (tmp_path / "results/fleet_briefing.txt").read_text()
    assert (
        "Trips in December: 17.0 (imputed as 0.3 * 2023-12 + 0.7 * 2024-12)" in briefing
    )
    assert (
        "Trips in the fleet comparison: 3" in briefing and "yellow 2024-01" in briefing
    )


def test_reissue_replaces_vendor_statements_and_evidence(spark, data, tmp_path):
    def run_settlement():
        statements_df = compliance.vendor_surcharge_settlement(
            spark, str(data), str(tmp_path)
        )
        return rows(statements_df), rows(
            VendorBills(spark, str(tmp_path)).evidence(), "vendor_id", "tip_amount"
        )

    paid, unpaid, *ghost_and_untolled = TRIPS
    refunded = [
        unpaid | {"vendor_id": None, "fare_amount": fare} for fare in (9.0, -9.0)
    ]
    pre_toll_trip = trip(datetime(2025, 1, 4, 23, 59), dropoff_location_id=TOLL_ZONE_ID)
    records = [paid, unpaid, unpaid, *ghost_and_untolled, *refunded, pre_toll_trip]
    write_raw_trips(data / "yellow_tripdata_2025-03.parquet", records)
    write_raw_trips(data / "yellow_tripdata_2024-03.parquet", [paid])
    write_raw_trips(data / "green_tripdata_2025-03.parquet", refunded[:1])
    march = date(2025, 3, 1)
    green_statement = ("green", None, march, 1, 1, 0.0, 2.75)
    assert run_settlement() == (
        [green_statement, ("yellow", 1, march, 2, 1, 2.5, 2.5)],
        [(None, 2.0), (1, 2.0)],
    )

    reissues = [
        unpaid | {"issued_at": datetime(2025, 5, 1)},
        paid | {"issued_at": datetime(2025, 6, 1)},
    ]
    write_parquet(
        data / "trip_reissues.parquet", reissues, DELIVERY_KEY_SCHEMA | TRIP_SCHEMA
    )
    assert run_settlement() == (
        [green_statement, ("yellow", 1, march, 1, 0, 2.5, 0.0)],
        [(None, 2.0)],
    )


def test_imputation_records_formula_and_logs_missing_sources(spark, tmp_path, caplog):
    trips_df = trips_table(
        spark, [trip(datetime(2023, 12, 1), source_month=date(2023, 12, 1))]
    )
    settings = replace(DEFAULT_SETTINGS, audit_year=2024, december_weights=(1.0,))
    imputed_df = publish_december(
        trips_df, ResultFolder(spark, str(tmp_path)), settings
    )
    assert rows(imputed_df.dropna(), "taxi_type", "trips", "formula") == [
        ("yellow", 1.0, "1.0 * 2023-12")
    ]
    assert (
        "green fleet: no file for 2023-12" in caplog.text
        and "yellow" not in caplog.text
    )


def test_cli_runs_query_with_setting_overrides(spark, tmp_path):
    write_raw_trips(tmp_path / "yellow_tripdata_2025-03.parquet", TRIPS)
    output_path = str(tmp_path / "saved")
    cli.main(
        [
            "run",
            "ghost_rule_summary",
            str(tmp_path),
            "--set",
            "ghost_speed_mph=10",
            "--save",
            output_path,
        ]
    )
    assert dict(rows(spark.read.parquet(output_path), "taxi_type", "ghost_trips")) == {
        "green": 0,
        "yellow": 4,
    }


def test_cli_describes_queries_and_files(data, tmp_path, capsys):
    cli.main(["list"])
    cli.main(["profile", str(data)])
    cli.main(["status", str(data), str(tmp_path / "store")])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "leakage_audit" in stdout
    assert "|yellow|2025|1|4|" in stdout
    assert (
        "|yellow|2025-03-01|4|pending|" in stdout
        and "|green|2025-03-01|0|missing_input|" in stdout
    )


def test_cli_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "results", "--set", "speed=1"])
    assert "unknown setting 'speed'" in capsys.readouterr().err
