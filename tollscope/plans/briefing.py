"""Run the phased audit over all years of trip files and write a per-fleet briefing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tollscope.operators.compliance import fleet_compliance_tally
from tollscope.operators.imputation import december_totals
from tollscope.operators.volume import build_first_quarter_agg_spec
from tollscope.plans.phased_audit import (
    PhasedAudit,
    ScanSpecs,
    format_optional,
    format_zone_list,
)
from tollscope.plans.report import compute_fleet_totals
from tollscope.runtime import create_small_dataframe
from tollscope.schemas import ZONE_SCHEMA
from tollscope.settings import FLEETS
from tollscope.sources.results import ResultFile
from tollscope.sources.trip_files import TripFiles

NAMED_ZONES_TYPE = (
    "array<struct<location_id: bigint, zone: string, missing_count: bigint>>"
)


def _define_fleet_result(file_name: str, **columns: str) -> ResultFile:
    return ResultFile(
        file_name, {"taxi_type": "string"} | columns, order=("taxi_type",)
    )


FLEET_DECEMBER_RESULT = _define_fleet_result(
    "fleet_december.csv",
    is_imputed="boolean",
    december_trips="double",
    formula="string",
)
FLEET_QUARTERS_RESULT = _define_fleet_result(
    "fleet_first_quarters.csv",
    base_year_trips="bigint",
    audit_year_trips="bigint",
    q1_pct_change="double",
)
FLEET_LEAKAGE_ZONES_RESULT = _define_fleet_result(
    "fleet_leakage_zones.csv", zones_json="string"
)
BRIEFING_TEXT_FILE = "fleet_briefing.txt"


class FleetBriefing(PhasedAudit):
    """Extends the audit with results that need earlier years: year-over-year Q1 change and December imputation.

    It can reuse the output folder of a ``PhasedAudit``, and ingests only the months not yet committed there.
    """

    def _files(self) -> TripFiles:
        return self.data.trip_files

    def _clean_trips(self) -> DataFrame:
        return self.store.clean_trips()

    def _ingest(self) -> None:
        super()._ingest()
        totals_df = december_totals(
            self._clean_trips(), self.store.finished_table(), self.settings
        )
        self.results.save(FLEET_DECEMBER_RESULT, totals_df)

    def _scans(self, phases: Collection[str]) -> list[ScanSpecs]:
        zone_specs, time_specs = super()._scans(phases)
        if "zone" in phases:
            zones = (
                self.data.zones
                if self.data.has_zones
                else create_small_dataframe(self.data.spark, [], ZONE_SCHEMA)
            )
            leakage_spec = fleet_compliance_tally(zones).only(self._is_audited_entry())
            zones_json = F.to_json("top_leakage_zones")
            zone_specs[FLEET_LEAKAGE_ZONES_RESULT] = leakage_spec.then(
                lambda df: df.withColumn("zones_json", zones_json)
            )
            first_quarter_spec = build_first_quarter_agg_spec(self.settings)
            zone_specs[FLEET_QUARTERS_RESULT] = first_quarter_spec.then(
                lambda df: df.toDF(*FLEET_QUARTERS_RESULT.columns)
            )
        return [zone_specs, time_specs]

    def _report(self) -> None:
        super()._report()
        totals = compute_fleet_totals(self.results).first()
        findings_by_fleet = {row.taxi_type: row for row in self._findings().collect()}
        sections = [
            _format_fleet_briefing(
                findings_by_fleet[fleet], totals and totals[f"{fleet}_trips"]
            )
            for fleet in FLEETS
        ]
        title = f"Toll audit {self.settings.audit_year}: fleet briefing\n"
        (self.results.path / BRIEFING_TEXT_FILE).publish(
            "\n".join([title, *sections, self._gaps_text()])
        )

    def _outcome(self) -> DataFrame:
        metric_columns = (
            "q1_pct_change",
            "is_imputed",
            "december_trips",
            "top_leakage_zones",
        )
        return self._findings().select("taxi_type", *metric_columns)

    def _findings(self) -> DataFrame:
        """Join the stored results into one row per fleet. Columns from phases that have not run are null."""
        findings_df = create_small_dataframe(
            self.data.spark, zip(FLEETS), {"taxi_type": "string"}
        )
        for result in (
            FLEET_QUARTERS_RESULT,
            FLEET_DECEMBER_RESULT,
            FLEET_LEAKAGE_ZONES_RESULT,
        ):
            findings_df = findings_df.join(
                self.results.load(result), "taxi_type", "left"
            )
        return findings_df.withColumn(
            "top_leakage_zones", F.from_json("zones_json", NAMED_ZONES_TYPE)
        )


def _format_fleet_briefing(findings: Row, trip_count: int | None) -> str:
    imputation_note = f" (imputed as {findings.formula})" if findings.is_imputed else ""
    top_zones_text = format_zone_list(
        (zone.location_id, zone.zone) for zone in findings.top_leakage_zones or ()
    )
    return (
        f"{findings.taxi_type.title()} fleet\n"
        f"Trips in the fleet comparison: {format_optional(trip_count, '{:,}')}\n"
        f"First quarter against a year earlier: {format_optional(findings.q1_pct_change, '{:+.1f}%')}\n"
        f"Trips in December: {format_optional(findings.december_trips, '{:,.1f}')}{imputation_note}\n"
        f"Pickup zones with the most unpaid entering trips: {top_zones_text}\n"
    )
