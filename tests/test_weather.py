import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    body,
    make_response,
    rows,
    table,
    trip,
    trips_table,
    weather_table,
)
from tollscope.functions import verdicts
from tollscope.operators import rain
from tollscope.operators.weather import (
    compute_monthly_precipitation,
    compute_weather_metrics,
)
from tollscope.operators.weather_replies import validate_responses, reply_days
from tollscope.plans.weather_cache import WeatherCache
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import WEATHER_RESPONSE_SCHEMA


def demand_table(spark, days):
    schema = {"precipitation_mm": "double", "trip_count": "bigint", "month": "int"}
    return create_small_dataframe(spark, [(*day, 3) for day in days], schema)


def test_rain_bands_count_heavy_days_as_rainy_and_exclude_null_precipitation(spark):
    demand = demand_table(
        spark, [(0, 100), (0.9, 100), (1, 110), (10, 130), (None, 999)]
    )
    expected = [
        ("dry", 2, 100.0, 0.0),
        ("heavy", 1, 130.0, 30.0),
        ("rainy", 2, 120.0, 20.0),
    ]
    assert rows(rain.demand_by_rain_band(demand)) == expected


def test_constant_precipitation_has_no_correlation_or_trendline(spark):
    demand = demand_table(spark, [(0.1, 100), (0.1, 200), (0.1, 150), (None, 5)])
    default_label = verdicts.RAIN_REPORT_SCALE.otherwise
    assert rows(rain.elasticity_record(demand)) == [
        (None, default_label, 150.0, 0.0, -100.0, 3, 0, "March", 0.3)
    ]
    assert rain.trendline(demand).isEmpty()


def test_elasticity_scales_differ_at_thresholds(spark):
    correlations = create_small_dataframe(
        spark, zip([-0.31, -0.3, -0.1, 0.1, 0.11, None]), {"r": "double"}
    )
    scales = (
        verdicts.RAIN_REPORT_SCALE,
        verdicts.RAIN_BY_FLEET_SCALE,
        verdicts.RAIN_DASHBOARD_SCALE,
    )
    label_rows = rows(correlations.select("r", *(scale.read("r") for scale in scales)))
    assert {r: [label.split()[0] for label in labels] for r, *labels in label_rows} == {
        -0.31: ["ELASTIC", "Elastic", "Elastic"],
        -0.3: ["MODERATELY", "Moderately", "Moderately"],
        -0.1: ["INELASTIC", "Inelastic", "Inelastic"],
        0.1: ["INELASTIC", "Positive", "Inelastic"],
        0.11: ["INVERSE", "Positive", "Inelastic"],
        None: ["INELASTIC", "Positive", "Inelastic"],
    }


def test_zone_sensitivity_zero_fills_days_without_pickups(spark):
    days = [NOON + timedelta(days=n) for n in range(4)]
    weather = weather_table(
        spark, {day.date(): mm for day, mm in zip(days, (0.0, 0.0, 6.0, None))}
    )
    trips = [trip(day, pickup_location_id=1) for day in days] + [
        trip(days[2], pickup_location_id=2)
    ] * 3
    by_zone = rain.sensitivity_by_zone(trips_table(spark, trips), weather)
    assert_same_rows(rows(by_zone), [(1, 3, 1.0, 1.0, None), (2, 3, 0.0, 3.0, 1.0)])


def test_wettest_month_tie_resolves_to_earliest(spark):
    days = {
        date(2025, 1, 1): None,
        date(2025, 2, 1): 0.3,
        date(2025, 3, 1): 0.1,
        date(2025, 3, 2): 0.2,
    }
    expected = [(2025, 1, 0.0, False), (2025, 2, 0.3, True), (2025, 3, 0.3, False)]
    assert rows(compute_monthly_precipitation(weather_table(spark, days))) == expected


def test_weather_metrics_handle_empty_input(spark):
    values = [
        row.value for row in compute_weather_metrics(weather_table(spark, {})).collect()
    ]
    assert values == [0.0, 0.0, 0.0, None, None, None, None, None]


def test_response_validation_is_all_or_nothing(spark):
    days = [("2024-02-29", 1), ("2024-03-01", None)]
    valid_body = body(days)
    # The malformed responses are synthetic.
    cases = {
        valid_body: "ok",
        json.dumps(
            {"note": [1]} | json.loads(valid_body), indent=2, sort_keys=True
        ): "ok",
        body([]): "empty",
    } | dict.fromkeys(
        [
            None,
            "",
            "<html>Busy</html>",
            '{"error": true}',
            valid_body[:-1],
            valid_body + "<html>Busy</html>",
            f"[{valid_body}]",
            valid_body.replace('"', "'"),
            body(days, precipitation_sum=[1]),
            body(days, precipitation_sum=None),
            body(days, precipitation_sum=[1, "2"]),
            body(days, precipitation_sum=[1, float("nan")]),
            *(
                body([(day, 1)])
                for day in ("2025-02-29", "2025-2-3", "2025-02-03T10:00", "2025", None)
            ),
        ],
        "rejected",
    )
    validated = validate_responses(
        table(
            spark,
            [make_response(*case) for case in enumerate(cases)],
            WEATHER_RESPONSE_SCHEMA,
        )
    )
    statuses = dict(rows(reply_days(validated), "response_id", "status"))
    assert {
        payload: statuses[response_id] for response_id, payload in enumerate(cases)
    } == cases


class TestWeatherCache:
    @pytest.fixture
    def replies(self, spark):
        responses = [
            make_response(
                9, body([("2025-01-01", 1), ("2025-01-02", 1)]), datetime(2025, 1, 3)
            ),
            make_response(1, body([("2025-01-01", 2)])),
            make_response(2, body([("2025-01-01", 3), ("2025-01-01", None)])),
            make_response(3, "<html>Busy</html>"),
        ]
        return lambda: table(spark, responses, WEATHER_RESPONSE_SCHEMA)

    def test_valid_cache_is_reused_unless_rebuild_is_requested(
        self, spark, replies, tmp_path, caplog
    ):
        cache = WeatherCache(spark, str(tmp_path))
        initial_rows = rows(cache.daily_weather(replies))
        assert {row[1].day: row[2:4] for row in initial_rows} == {
            1: (2, None),
            2: (9, 1.0),
        }
        assert "Rejected 1 weather replies" in caplog.text
        quarantine = spark.read.parquet(
            str(tmp_path / "build=000001/replies/status=rejected")
        )
        assert rows(quarantine, "body") == [("<html>Busy</html>",)]

        assert (
            rows(
                cache.daily_weather(lambda: pytest.fail("The replies were read again"))
            )
            == initial_rows
        )
        assert cache.daily_weather(
            lambda: table(spark, [], WEATHER_RESPONSE_SCHEMA), rebuild=True
        ).isEmpty()

    @pytest.mark.parametrize(
        "old, new", [("2025-01-02", "yesterday"), ("1,2025-01-01,2,,,,\n", "")]
    )
    def test_corrupt_cache_is_rebuilt(self, spark, replies, tmp_path, old, new):
        cache = WeatherCache(spark, str(tmp_path))
        initial_rows = rows(cache.daily_weather(replies))
        [part_file] = tmp_path.glob("build=000001/days/part-*")
        part_file.write_text(part_file.read_text().replace(old, new))
        part_file.with_name(f".{part_file.name}.crc").unlink()
        assert rows(cache.daily_weather(replies)) == initial_rows
        assert (tmp_path / "build=000002").exists()
