"""Risk model for unpaid toll trips by vendor, pickup zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import clip
from tollscope.functions.trips import has, is_surcharge_paid, is_surcharge_unpaid
from tollscope.models.additive import fit_additive
from tollscope.operators.toll_zone import toll_trips
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import checkpoint
from tollscope.settings import DEFAULT_SETTINGS, Settings

FEATURES = ("vendor_id", "pickup_location_id", "hour")
FACTORS = (("vendor_id",), ("pickup_location_id",), ("vendor_id", "hour"))
PRIOR_TRIPS = 50


def score_unpaid_risk(
    trips: DataFrame, toll_zone: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on files before the audit year and score each vendor, zone and hour in the remaining files."""
    counts = checkpoint(
        toll_trips(trips, toll_zone)
        .filter(
            has("vendor_id", "pickup_location_id", "pickup_datetime")
            & (is_surcharge_paid() | is_surcharge_unpaid())
        )
        .withColumn("hour", F.hour("pickup_datetime"))
        .groupBy(
            *FEATURES,
            (F.year("source_month") < settings.audit_year).alias("is_training"),
        )
        .agg(
            F.count("*").alias("rows"), F.count_if(is_surcharge_unpaid()).alias("total")
        )
    )
    model = fit_additive(
        counts.filter("is_training"), FACTORS, PRIOR_TRIPS, default=0.5
    )
    return model.predict(counts.filter("NOT is_training")).select(
        *FEATURES,
        F.col("rows").alias("trips"),
        F.col("total").alias("unpaid_trips"),
        clip("prediction", 0.0, 1.0).alias("risk"),
    )
