"""Run the six analyses of raw trips and publish their seven result files."""

from __future__ import annotations

import logging
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero
from tollscope.operators.compliance import leakage_tally
from tollscope.operators.dropoffs import named_dropoff_tally
from tollscope.operators.rain import demand_tally, elasticity_record
from tollscope.operators.speed import (
    is_toll_traffic,
    build_speed_agg_spec,
    with_traffic_columns,
)
from tollscope.operators.tally import AggregationSpec, aggregate_in_single_scan
from tollscope.operators.tips import SURCHARGE_DEFAULTS, tip_tally
from tollscope.operators.toll_zone import with_toll_zone_columns
from tollscope.operators.volume import build_volume_agg_spec
from tollscope.plans.published import (
    DAILY_DEMAND_RESULT,
    DROPOFFS_RESULT,
    FLEET_VOLUMES_RESULT,
    LEAKAGE_RESULT,
    RAIN_ELASTICITY_RESULT,
    SPEEDS_RESULT,
    TIPS_RESULT,
)
from tollscope.plans.weather_cache import load_available_weather
from tollscope.runtime import map_concurrently
from tollscope.schemas import SURCHARGE_COLUMN
from tollscope.settings import DEFAULT_SETTINGS, YELLOW, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFile, ResultFolder

log = logging.getLogger(__name__)

# Results grouped by zone share one scan; results grouped by time share another.
ZONE_BASED_RESULTS = (LEAKAGE_RESULT, DROPOFFS_RESULT)
TIME_BASED_RESULTS = (
    FLEET_VOLUMES_RESULT,
    SPEEDS_RESULT,
    TIPS_RESULT,
    DAILY_DEMAND_RESULT,
)

# The column summed as each result's control total, for quick reconciliation between runs.
CONTROL_TOTAL_COLUMNS = {
    LEAKAGE_RESULT: "total_congestion_trips",
    FLEET_VOLUMES_RESULT: "total_trips",
    DROPOFFS_RESULT: "dropoff_count",
    SPEEDS_RESULT: "speed_mph",
    TIPS_RESULT: "avg_fare",
    DAILY_DEMAND_RESULT: "trip_count",
    RAIN_ELASTICITY_RESULT: "num_rainy_days",
}


class TripAnalysis:
    """Analyses the trip files of one year or all years. Only the fleet comparison includes green trips."""

    def __init__(
        self,
        data: DataFolder,
        output_dir: str | None = None,
        year: int | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.data = data
        self.results = ResultFolder(data.spark, output_dir)
        self.year = year
        self.settings = settings
        self.files = data.trip_files if year is None else data.trip_files.of_year(year)
        self.yellow_files = self.files.of_fleet(YELLOW)

    def publish(self, *results: ResultFile) -> None:
        """Publish the given results (all seven by default) using at most two scans of the trips."""
        requested = set(results or CONTROL_TOTAL_COLUMNS)
        if RAIN_ELASTICITY_RESULT in requested:
            requested.add(DAILY_DEMAND_RESULT)
        for result in self._lacking_input(requested):
            self.results.withdraw(result)
            requested.remove(result)
        scans = [
            [result for result in group if result in requested]
            for group in (TIME_BASED_RESULTS, ZONE_BASED_RESULTS)
        ]
        map_concurrently(
            self.data.spark, self._publish_from_one_scan, filter(None, scans)
        )
        if RAIN_ELASTICITY_RESULT in requested:
            self.results.save(
                RAIN_ELASTICITY_RESULT,
                elasticity_record(
                    self.results.load(DAILY_DEMAND_RESULT), self.settings
                ),
            )

    def run(self, result: ResultFile) -> DataFrame:
        """Publish one result and read it back. The DataFrame is empty if the result was skipped."""
        self.publish(result)
        return self.results.load(result)

    def control_totals(self) -> DataFrame:
        """Read back each published file and return its ``row_count`` and control ``total``."""
        total_dfs = [
            self.results.load(result).agg(
                F.lit(result.name).alias("result"),
                F.count("*").alias("row_count"),
                coalesce_zero(F.sum(column)).cast("double").alias("total"),
            )
            for result, column in CONTROL_TOTAL_COLUMNS.items()
            if self.results.has(result)
        ]
        return reduce(DataFrame.unionByName, total_dfs)

    def _lacking_input(self, requested: set[ResultFile]) -> list[ResultFile]:
        skipped = []
        if (
            LEAKAGE_RESULT in requested
            and self.yellow_files
            and not self.yellow_files.having(SURCHARGE_COLUMN)
        ):
            log.warning(
                "No leakage audit: no trip file has the column %s", SURCHARGE_COLUMN
            )
            skipped.append(LEAKAGE_RESULT)
        if DAILY_DEMAND_RESULT in requested and self._weather is None:
            skipped += requested & {DAILY_DEMAND_RESULT, RAIN_ELASTICITY_RESULT}
        return skipped

    def _publish_from_one_scan(self, results: list[ResultFile]) -> None:
        trips = (
            self.files if FLEET_VOLUMES_RESULT in results else self.yellow_files
        ).read(defaults=SURCHARGE_DEFAULTS)
        if LEAKAGE_RESULT in results:
            trips = with_toll_zone_columns(trips, self.data.toll_zone)
        if SPEEDS_RESULT in results:
            trips = with_traffic_columns(trips, self.data.toll_zone)
        result_dfs = aggregate_in_single_scan(
            trips, [self._tally(result) for result in results]
        )
        self.results.save_all(zip(results, result_dfs))

    def _tally(self, result: ResultFile) -> AggregationSpec:
        if result is FLEET_VOLUMES_RESULT:
            return build_volume_agg_spec()
        spec_builders = {
            # Exclude files without the surcharge column, since their trips' payment status is unknown.
            LEAKAGE_RESULT: lambda: leakage_tally().only(
                F.col("touches_toll_zone") & F.col(f"has_{SURCHARGE_COLUMN}")
            ),
            DROPOFFS_RESULT: lambda: named_dropoff_tally(
                self.data.toll_zone, self.data.zones
            ),
            SPEEDS_RESULT: lambda: build_speed_agg_spec().only(
                is_toll_traffic(self.settings)
            ),
            TIPS_RESULT: tip_tally,
            DAILY_DEMAND_RESULT: lambda: demand_tally(self._weather),
        }
        return spec_builders[result]().only(F.col("taxi_type") == YELLOW)

    @cached_property
    def _weather(self) -> DataFrame | None:
        weather = load_available_weather(
            self.data, str(self.results.path), self.settings
        )
        return (
            weather
            if None in (self.year, weather)
            else weather.filter(F.year("date") == self.year)
        )
