"""Border effect analysis: drop-off counts by zone and their change since the toll began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import percent_change
from tollscope.functions.trips import picked_up_during, since_toll
from tollscope.operators.ranking import top_k, with_rank
from tollscope.operators.tally import AggregationSpec
from tollscope.operators.toll_zone import with_toll_zone_columns, with_zone_type
from tollscope.operators.zone_set import ZoneSet
from tollscope.operators.zones import coalesce_unknown, with_zone_columns
from tollscope.schemas import ROUTE_KEY
from tollscope.settings import DEFAULT_SETTINGS, Settings

ZONE_LABEL_WIDTH = 30
BOROUGH_LABEL_WIDTH = 15


def dropoff_counts(trips: DataFrame, toll_zone: ZoneSet) -> DataFrame:
    """Return ``zone_id``, ``dropoff_count`` and ``zone_type`` for every zone with a drop-off."""
    return dropoff_tally(toll_zone).of(trips)


def named_dropoff_counts(
    trips: DataFrame, toll_zone: ZoneSet, zones: DataFrame
) -> DataFrame:
    return named_dropoff_tally(toll_zone, zones).of(trips)


def dropoff_tally(toll_zone: ZoneSet) -> AggregationSpec:
    return _dropoff_tally_by_zone({"dropoff_count": F.lit(True)}).then(
        lambda counts: with_zone_type(counts, toll_zone)
    )


def named_dropoff_tally(toll_zone: ZoneSet, zones: DataFrame) -> AggregationSpec:
    def with_names(counts: DataFrame) -> DataFrame:
        zone_cols = ("borough", "zone", "service_zone")
        enriched = with_zone_columns(counts, zones, "zone_id", *zone_cols)
        return enriched.select("zone_id", "dropoff_count", *zone_cols, "zone_type")

    return dropoff_tally(toll_zone).then(with_names)


def totals_by_zone_type(counts: DataFrame) -> DataFrame:
    """Aggregate ``dropoff_counts`` inside and outside the toll zone. Averages are rounded half to even."""
    return counts.groupBy("zone_type").agg(
        F.sum("dropoff_count").alias("total_dropoffs"),
        F.bround(F.avg("dropoff_count")).cast("bigint").alias("avg_per_zone"),
        F.count("*").alias("num_zones"),
    )


def busiest_zones(named_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` zones from ``named_dropoff_counts``, with names truncated for chart labels."""
    return top_k(named_counts, k, [F.desc("dropoff_count"), "zone_id"]).select(
        "rank",
        "zone_id",
        coalesce_unknown(F.substring("zone", 1, ZONE_LABEL_WIDTH)).alias("zone"),
        coalesce_unknown(F.substring("borough", 1, BOROUGH_LABEL_WIDTH)).alias(
            "borough"
        ),
        "dropoff_count",
        "zone_type",
    )


def yearly_columns(settings: Settings) -> list[str]:
    return [f"dropoffs_{settings.base_year}", f"dropoffs_{settings.audit_year}"]


def dropoff_change(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count drop-offs per zone in the same months of the base and audit years, and add ``pct_change``."""
    base_col, audit_col = yearly_columns(settings)
    in_base_year = picked_up_during(settings.published_months(settings.base_year))
    in_audit_year = picked_up_during(settings.published_months(settings.audit_year))
    period_trips = trips.filter(in_base_year | in_audit_year)
    counts = _dropoff_tally_by_zone(
        {base_col: in_base_year, audit_col: in_audit_year}
    ).of(period_trips)
    return counts.withColumn("pct_change", percent_change(base_col, audit_col))


def with_dropoff_change(
    df: DataFrame,
    change: DataFrame,
    id_column: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Left join ``dropoff_change`` onto zones or shapes, filling missing counts with zero."""
    joined = df.join(change, F.col(id_column) == F.col("zone_id"), "left").drop(
        "zone_id"
    )
    return joined.fillna(0, yearly_columns(settings))


def busiest_by_change(
    change: DataFrame, k: int = 20, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the audit year's ``k`` busiest zones from ``dropoff_change``, ranked by volume and by growth."""
    volumes = change.select(
        "zone_id",
        F.col(yearly_columns(settings)[1]).alias("dropoff_count"),
        "pct_change",
    ).filter(F.col("dropoff_count") > 0)
    top_zones = top_k(
        volumes, k, [F.desc("dropoff_count"), "zone_id"], name="volume_rank"
    )
    return with_rank(
        top_zones,
        [F.round("pct_change", 9).desc_nulls_last(), "zone_id"],
        name="change_rank",
    )


def with_zone_class(
    change: DataFrame, toll_zone: ZoneSet, border_zones: ZoneSet
) -> DataFrame:
    """Add ``zone_class``: ``inside`` the toll zone, on its ``border``, or ``other``."""
    flagged = border_zones.mark(
        toll_zone.mark(change, inside="zone_id"), bordering="zone_id"
    )
    zone_class = (
        F.when(F.col("inside"), "inside")
        .when(F.col("bordering"), "border")
        .otherwise("other")
    )
    return flagged.withColumn("zone_class", zone_class).drop("inside", "bordering")


def change_by_class(
    classified_zones: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the pooled and unweighted mean percent change per zone class and for ``all`` zones."""
    base_col, audit_col = yearly_columns(settings)
    return (
        classified_zones.withColumn(
            "zone_class", F.explode(F.array("zone_class", F.lit("all")))
        )
        .groupBy("zone_class")
        .agg(
            F.count("*").alias("zones"),
            F.sum(base_col).alias(base_col),
            F.sum(audit_col).alias(audit_col),
            percent_change(F.sum(base_col), F.sum(audit_col)).alias(
                "pooled_pct_change"
            ),
            F.avg("pct_change").alias("avg_pct_change"),
        )
    )


def buffer_exposure(
    trips: DataFrame,
    toll_zone: ZoneSet,
    candidates: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the trips per candidate zone that a drop-off fee or a toll zone extension would have affected."""
    routes = (
        trips.filter(since_toll(settings))
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"))
    )
    endpoints = with_toll_zone_columns(routes, toll_zone).withColumn(
        "location_id", F.explode(F.array_distinct(F.array(*ROUTE_KEY)))
    )
    is_dropoff = F.col("location_id") == F.col("dropoff_location_id")
    conditions = {
        "dropoffs": is_dropoff,
        "dropoffs_from_outside": is_dropoff & ~F.col("starts_inside"),
        "newly_liable_trips": ~F.col("touches_toll_zone"),
    }
    zone_counts = endpoints.groupBy("location_id").agg(
        *(
            F.sum(F.when(condition, F.col("trips"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return candidates.join(zone_counts, "location_id", "left").fillna(
        0, list(conditions)
    )


def _dropoff_tally_by_zone(count_conditions: dict[str, Column]) -> AggregationSpec:
    zone_id = F.col("dropoff_location_id")
    return AggregationSpec(
        where=zone_id.isNotNull(), keys={"zone_id": zone_id}, counts=count_conditions
    )
