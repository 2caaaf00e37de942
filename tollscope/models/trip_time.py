"""Counterfactual model of trip durations without the toll."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.clock import timestamp_ntz_literal
from tollscope.functions.numeric import clip
from tollscope.functions.trips import since_toll
from tollscope.models.additive import AdditiveModel, fit_additive
from tollscope.operators.speed import build_hour_weekday_keys
from tollscope.runtime import checkpoint
from tollscope.schemas import ROUTE_KEY
from tollscope.settings import DEFAULT_SETTINGS, Settings

# Trips are aggregated once per factor group. Grouping by all factors at once would produce a row for
# every route, distance band and hour of the week, which would barely reduce the data.
FACTOR_GROUPS = (
    (("distance_band",), ("hour", "day_of_week")),
    (("pickup_location_id",), ("dropoff_location_id",)),
)
PRIOR_TRIPS = 10
BANDS_PER_DOUBLING = 3
DEFAULT_SECONDS_PER_MILE = 300
FIRST_HOLDOUT_MONTH = 10


def predict_times_without_toll(
    traffic_trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on trips through September of the base year and predict the duration of every later trip.

    Trips between the training cutoff and the toll start form the ``holdout`` set, which provides the
    baseline error to compare with the error on ``toll`` trips. The model predicts log seconds per mile
    from distance band, hour of the week, pickup zone and drop-off zone.
    """
    distance_band = F.floor(F.log2("trip_distance") * BANDS_PER_DOUBLING)
    features = traffic_trips.withColumns(
        {"distance_band": distance_band} | build_hour_weekday_keys()
    )
    is_training = F.col("pickup_datetime") < timestamp_ntz_literal(
        date(settings.base_year, FIRST_HOLDOUT_MONTH, 1)
    )
    residual = F.log("seconds") - F.log("trip_distance") - F.col("prediction")
    model = AdditiveModel(math.log(DEFAULT_SECONDS_PER_MILE))
    for factors in FACTOR_GROUPS:
        residual_totals = checkpoint(
            model.predict(features.filter(is_training))
            .groupBy(*(column for factor in factors for column in factor))
            .agg(F.count("*").alias("rows"), F.sum(residual).alias("total"))
        )
        model += fit_additive(residual_totals, factors, PRIOR_TRIPS, default=0.0)
    seconds = F.col("trip_distance") * F.exp("prediction")
    return model.predict(features.filter(~is_training)).select(
        "pickup_datetime",
        *ROUTE_KEY,
        "trip_distance",
        "seconds",
        F.when(since_toll(settings), "toll").otherwise("holdout").alias("period"),
        clip(seconds, settings.traffic_min_seconds, settings.traffic_max_seconds).alias(
            "predicted_seconds"
        ),
    )
