"""Audit report metrics, computed only from published result files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_zero, percent
from tollscope.functions.verdicts import extract_verdict_label
from tollscope.plans import published
from tollscope.settings import FLEETS
from tollscope.sources.results import ResultFolder


def combine_as_structs(spark: SparkSession, **named_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row of struct columns. An empty input yields a null struct."""
    structs = [
        df.select(F.struct("*")).scalar().alias(name) for name, df in named_dfs.items()
    ]
    return spark.range(1, numPartitions=1).select(*structs)


def compute_fleet_totals(results: ResultFolder) -> DataFrame:
    """Sum each fleet's trips in the fleet volumes result. Return one row, or none if the result is missing."""
    total_exprs = [
        coalesce_zero(F.sum(f"{fleet}_trips")).alias(f"{fleet}_trips")
        for fleet in FLEETS
    ]
    volumes_df = results.load(published.FLEET_VOLUMES_RESULT)
    return volumes_df.agg(*total_exprs).filter(
        F.lit(results.has(published.FLEET_VOLUMES_RESULT))
    )


def build_headline_metrics(results: ResultFolder) -> DataFrame:
    """Return the headline metrics as a single row. Metrics from a missing result are null."""
    leakage_df = results.load(published.LEAKAGE_RESULT).select(
        "compliance_rate",
        F.format_number("trips_missing_surcharge", 0).alias("missing_trips_text"),
    )
    rain_df = results.load(published.RAIN_ELASTICITY_RESULT).select(
        "correlation",
        extract_verdict_label("elasticity_interpretation").alias("demand_label"),
    )
    combined_df = combine_as_structs(
        results.spark,
        leakage=leakage_df,
        rain=rain_df,
        fleets=compute_fleet_totals(results),
    )
    return combined_df.select("leakage.*", "rain.*", "fleets.*")


def build_report_metrics(results: ResultFolder) -> DataFrame:
    """Return one row per report metric, with columns ``section``, ``figure`` and formatted ``text``.

    Sections whose result is missing are omitted. Zone names are looked up in the drop-off result.
    """
    leakage_df = results.load(published.LEAKAGE_RESULT)
    compliance_metrics = {
        "Trips that owed the surcharge": F.format_number("total_congestion_trips", 0),
        "Trips without it": F.format_number("trips_missing_surcharge", 0),
        "Compliance": F.format_string("%.1f%%", "compliance_rate"),
        "Leakage": F.format_string("%.1f%%", "leakage_rate"),
    }
    zone_names_df = results.load(published.DROPOFFS_RESULT).select(
        F.col("zone_id").alias("location_id"), "zone"
    )
    top_unpaid_df = leakage_df.select(F.inline("top3_missing_locations")).join(
        zone_names_df, "location_id", "left"
    )
    unpaid_section_df = top_unpaid_df.select(
        F.lit("Most unpaid trips"),
        F.concat_ws(": ", F.format_string("Zone %d", "location_id"), "zone"),
        F.format_number("missing_count", 0),
    )
    totals_df = results.load(published.FLEET_VOLUMES_RESULT).groupBy().sum().dropna()
    share_metrics = {
        fleet.title(): F.format_string(
            "%.1f%%", percent(f"sum({fleet}_trips)", "sum(total_trips)")
        )
        for fleet in FLEETS
    }
    rain_metrics = {
        "Correlation with demand": F.format_number("correlation", 2),
        "Demand": extract_verdict_label("elasticity_interpretation"),
        "Wettest month": F.col("wettest_month"),
        "Its precipitation (mm)": F.format_number("wettest_month_precipitation_mm", 1),
        "Trips on a dry day": F.format_number("avg_trips_dry_days", 0),
        "Trips on a rainy day": F.format_number("avg_trips_rainy_days", 0),
        "Change in rain": F.format_string("%+.1f%%", "pct_change_rainy"),
    }
    return (
        _build_report_section("Compliance", leakage_df, compliance_metrics)
        .union(unpaid_section_df)
        .union(_build_report_section("Market share", totals_df, share_metrics))
        .union(
            _build_report_section(
                "Rain", results.load(published.RAIN_ELASTICITY_RESULT), rain_metrics
            )
        )
    )


def _build_report_section(
    title: str, df: DataFrame, metrics: dict[str, Column]
) -> DataFrame:
    metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    return df.select(
        F.lit(title).alias("section"), F.explode(metric_map).alias("figure", "text")
    )
