"""Audit one year of clean trips in phases, from raw file ingestion to the executive summary."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.operators.compliance import leakage_tally
from tollscope.operators.dropoffs import dropoff_tally
from tollscope.operators.rain import demand_tally, elasticity_record
from tollscope.operators.revenue import build_revenue_agg_spec
from tollscope.operators.speed import (
    is_toll_traffic,
    build_speed_agg_spec,
    with_traffic_columns,
)
from tollscope.operators.tally import AggregationSpec, aggregate_in_single_scan
from tollscope.operators.tips import tip_tally
from tollscope.operators.toll_zone import is_entering
from tollscope.operators.volume import build_volume_agg_spec
from tollscope.operators.zones import UNKNOWN
from tollscope.plans.ingest import ingest
from tollscope.plans.published import (
    DAILY_DEMAND_RESULT,
    FLEET_VOLUMES_RESULT,
    LEAKAGE_RESULT,
    RAIN_ELASTICITY_RESULT,
    SPEEDS_RESULT,
    TIPS_RESULT,
)
from tollscope.plans.report import combine_as_structs
from tollscope.plans.weather_cache import load_available_weather
from tollscope.runtime import map_concurrently
from tollscope.settings import DEFAULT_SETTINGS, FLEETS, Settings
from tollscope.sources.data_folder import DataFolder
from tollscope.sources.results import ResultFile, ResultFolder
from tollscope.sources.trip_files import FleetMonth, TripFiles, list_fleet_months
from tollscope.sources.trip_store import TripStore

log = logging.getLogger(__name__)

PHASES = ("ingestion", "zone", "visual", "rain", "report")

ENTERING_LEAKAGE_RESULT = ResultFile(
    "entering_trip_leakage.json", LEAKAGE_RESULT.columns
)
REVENUE_RESULT = ResultFile(
    "surcharge_revenue.json",
    {"paid_trips": "bigint", "gross_revenue": "double", "net_revenue": "double"},
)
DROPOFF_COUNTS_RESULT = ResultFile(
    "dropoff_counts.csv",
    {"zone_id": "bigint", "dropoff_count": "bigint", "zone_type": "string"},
    order=("zone_id",),
)
SUMMARY_RESULT = ResultFile(
    "executive_summary.json",
    {
        "surcharge_revenue": "double",
        "rain_elasticity_score": "double",
        "compliance_rate": "double",
        "top_leakage_zones": "array<bigint>",
    },
)
ZONE_NAMES_RESULT = ResultFile(
    "zone_names.csv",
    {"location_id": "bigint", "zone": "string"},
    order=("location_id",),
)
SUMMARY_TEXT_FILE = "executive_summary.txt"
INPUT_GAPS_TEXT_FILE = "input_gaps.txt"

# Aggregations computed in a single scan of the clean table, keyed by result file.
ScanSpecs = dict[ResultFile, AggregationSpec]


class PhasedAudit:
    """Runs the audit phases. They exchange data via ``trips/`` and ``results/``, so each can run independently.

    Within a run, the zone, visual and rain phases share two scans of the clean table, by zone and by time.
    """

    def __init__(
        self, data: DataFolder, output_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.data = data
        self.output_dir = output_dir
        self.settings = settings
        self.store = TripStore(data.spark, f"{output_dir}/trips")
        self.results = ResultFolder(data.spark, f"{output_dir}/results")

    def run(self, phases: Iterable[str] = PHASES) -> DataFrame:
        """Run the selected phases in pipeline order and return the stored summary, if any."""
        selected_phases = set(phases)
        if unknown_phases := sorted(selected_phases.difference(PHASES)):
            raise ValueError(
                f"Unknown phase {', '.join(unknown_phases)}; expected any of {', '.join(PHASES)}"
            )
        log.info(
            "Running the phases %s",
            ", ".join(phase for phase in PHASES if phase in selected_phases),
        )
        if "ingestion" in selected_phases:
            self._ingest()
        if analysis_phases := selected_phases - {"ingestion", "report"}:
            self._analyse(analysis_phases)
        if "report" in selected_phases:
            self._report()
        return self._outcome()

    def _outcome(self) -> DataFrame:
        return self.results.load(SUMMARY_RESULT)

    def _files(self) -> TripFiles:
        return self.data.trip_files.of_year(self.settings.audit_year)

    def _clean_trips(self) -> DataFrame:
        return self.store.clean_trips().filter(self._in_audit_year())

    def _in_audit_year(self) -> Column:
        return F.year("source_month") == self.settings.audit_year

    def _without_surcharge(self) -> list[FleetMonth]:
        return sorted(
            fleet_month
            for fleet_month, version in self.store.finished().items()
            if not version.has_surcharge
        )

    def _is_audited_entry(self) -> Column:
        """Match entering trips, excluding files without the surcharge column, where payment status is unknown."""
        condition = is_entering(self.settings)
        excluded_months = self._without_surcharge()
        for fleet in FLEETS:
            if months := [
                fleet_month.source_month
                for fleet_month in excluded_months
                if fleet_month.taxi_type == fleet
            ]:
                condition &= ~(
                    (F.col("taxi_type") == fleet) & F.col("source_month").isin(months)
                )
        return condition

    def _ingest(self) -> None:
        files = self._files()
        published_range = self.settings.published_months(self.settings.audit_year)
        earlier_months = [
            fleet_month
            for fleet_month in files.expected_months()
            if fleet_month.source_month < published_range.first
        ]
        report = ingest(
            files,
            self.store,
            self.settings,
            earlier_months + list_fleet_months(*published_range),
        )
        input_gaps = {
            "Missing files": report.missing,
            "Unreadable files": report.unreadable,
            "Files without the surcharge column": self._without_surcharge(),
        }
        lines = [
            f"{label}: {', '.join(map(str, months)) or 'none'}\n"
            for label, months in input_gaps.items()
        ]
        (self.results.path / INPUT_GAPS_TEXT_FILE).publish("".join(lines))

    def _analyse(self, phases: Collection[str]) -> None:
        if not self.store.finished():
            log.warning(
                "The trip store %s is empty; has the ingestion phase run?",
                self.store.table.path,
            )
        trips = with_traffic_columns(self._clean_trips(), self.data.toll_zone)

        def publish_scan_results(specs: ScanSpecs) -> None:
            self.results.save_all(
                zip(specs, aggregate_in_single_scan(trips, list(specs.values())))
            )
            if DAILY_DEMAND_RESULT in specs:
                self.results.save(
                    RAIN_ELASTICITY_RESULT,
                    elasticity_record(
                        self.results.load(DAILY_DEMAND_RESULT), self.settings
                    ),
                )
            if ENTERING_LEAKAGE_RESULT in specs and self.data.has_zones:
                self.results.save(ZONE_NAMES_RESULT, self.data.zones)

        map_concurrently(
            self.data.spark, publish_scan_results, filter(None, self._scans(phases))
        )

    def _scans(self, phases: Collection[str]) -> list[ScanSpecs]:
        """Build the by-zone and by-time aggregation specs for ``phases``. Unpublish results whose input is missing."""
        zone_specs, time_specs, year = {}, {}, self.settings.audit_year
        if "zone" in phases:
            time_specs |= {
                REVENUE_RESULT: build_revenue_agg_spec(),
                FLEET_VOLUMES_RESULT: build_volume_agg_spec(),
            }
            committed_months = {
                fleet_month
                for fleet_month in self.store.finished()
                if fleet_month.source_month.year == year
            }
            if committed_months and committed_months.issubset(
                self._without_surcharge()
            ):
                log.warning(
                    "No leakage audit: no trip file of %d has the surcharge column",
                    year,
                )
                self.results.withdraw(ENTERING_LEAKAGE_RESULT)
            else:
                zone_specs[ENTERING_LEAKAGE_RESULT] = leakage_tally().only(
                    self._is_audited_entry()
                )
        if "visual" in phases:
            zone_specs[DROPOFF_COUNTS_RESULT] = dropoff_tally(self.data.toll_zone)
            time_specs |= {
                SPEEDS_RESULT: build_speed_agg_spec().only(
                    is_toll_traffic(self.settings)
                ),
                TIPS_RESULT: tip_tally(),
            }
        if "rain" in phases:
            weather = load_available_weather(self.data, self.output_dir, self.settings)
            if weather is None:
                self.results.withdraw(DAILY_DEMAND_RESULT)
                self.results.withdraw(RAIN_ELASTICITY_RESULT)
            else:
                time_specs[DAILY_DEMAND_RESULT] = demand_tally(
                    weather.filter(F.year("date") == year)
                )
        in_audit_year = self._in_audit_year()
        return [
            {result: spec.only(in_audit_year) for result, spec in specs.items()}
            for specs in (zone_specs, time_specs)
        ]

    def _report(self) -> None:
        load_result = self.results.load
        metrics_df = combine_as_structs(
            self.data.spark,
            revenue=load_result(REVENUE_RESULT),
            rain=load_result(RAIN_ELASTICITY_RESULT),
            leakage=load_result(ENTERING_LEAKAGE_RESULT),
        ).select(
            F.col("revenue.gross_revenue").alias("surcharge_revenue"),
            F.col("rain.correlation").alias("rain_elasticity_score"),
            "leakage.compliance_rate",
            F.col("leakage.top3_missing_locations.location_id").alias(
                "top_leakage_zones"
            ),
        )
        summary = self.results.save(SUMMARY_RESULT, metrics_df).first()
        top_zone_ids = summary.top_leakage_zones or []
        zone_names = dict(
            load_result(ZONE_NAMES_RESULT)
            .filter(F.col("location_id").isin(top_zone_ids))
            .collect()
        )
        (self.results.path / SUMMARY_TEXT_FILE).publish(
            f"Toll audit {self.settings.audit_year}: executive summary\n\n"
            f"Surcharge revenue: {format_optional(summary.surcharge_revenue, '${:,.2f}')}\n"
            f"Correlation of daily trips with rain: {format_optional(summary.rain_elasticity_score, '{:+.3f}')}\n"
            f"Entering trips that paid the surcharge: {format_optional(summary.compliance_rate, '{:.1f}%')}\n"
            f"Pickup zones with the most unpaid trips: {format_zone_list((zone_id, zone_names.get(zone_id)) for zone_id in top_zone_ids)}\n\n"
            f"{self._gaps_text()}"
        )

    def _gaps_text(self) -> str:
        gaps_path = self.results.path / INPUT_GAPS_TEXT_FILE
        return (
            gaps_path.read_text()
            if gaps_path.exists()
            else "The ingestion phase has not run.\n"
        )


def format_optional(value: object, template: str = "{}") -> str:
    return "not available" if value is None else template.format(value)


def format_zone_list(zones: Iterable[tuple[int, str | None]]) -> str:
    return format_optional(
        "; ".join(f"{name or UNKNOWN} ({location_id})" for location_id, name in zones)
        or None
    )
