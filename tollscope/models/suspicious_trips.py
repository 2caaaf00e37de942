"""Anomaly scoring for trips that pass the ghost rules but deviate from their route's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollscope.functions.numeric import coalesce_false, coalesce_zero
from tollscope.functions.trips import has, has_positive_fare
from tollscope.operators.dimensions import with_dimension
from tollscope.operators.speed import has_valid_speed
from tollscope.runtime import broadcast_if_small, checkpoint
from tollscope.schemas import FILE_KEY_SCHEMA, ROUTE_KEY, TRIP_SCHEMA
from tollscope.settings import DEFAULT_SETTINGS, Settings

MEASURES = ("fare", "miles", "seconds")
SUSPICIOUS_SCORE_THRESHOLD = 4.0

# Prior strength, in trips, for shrinking a route's variance toward its fleet's within-route variance.
PRIOR_TRIPS = 10
# Variance floor: flat-fare routes have zero variance, but a difference of a few cents is not an anomaly.
MIN_VARIANCE = 0.05**2


def score_trips(
    clean_trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the clean trips from ``split_ghosts`` against their route's baseline fare, miles and seconds.

    ``score`` is the largest absolute z-score of the three measures on a log scale, and ``reason`` gives
    that measure and its direction. Baselines are leave-one-out estimates from valid trips only, shrunk
    toward the fleet baseline for sparse or unknown routes. Refunds are scored by their absolute fare.
    The score is null if all three measures are null.
    """
    log_trips = clean_trips.withColumns(
        {
            "log_fare": _clamped_log1p(F.abs("fare_amount")),
            "log_miles": _clamped_log1p(F.col("trip_distance")),
            "log_seconds": _clamped_log1p(F.col("seconds")),
            "is_example": coalesce_false(
                has(*ROUTE_KEY) & has_positive_fare() & has_valid_speed(settings)
            ),
        }
    )
    route_stats = checkpoint(_route_moments(log_trips.filter("is_example")))
    fleet_stats = broadcast_if_small(_fleet_moments(route_stats))
    baselines = _route_baselines(route_stats.join(fleet_stats, "taxi_type"))
    with_z_scores = (
        with_dimension(log_trips, baselines, ["taxi_type", *ROUTE_KEY, "is_example"])
        .join(fleet_stats, "taxi_type", "left")
        .withColumns(
            {
                f"expected_{measure}": _expected_log_value(measure)
                for measure in MEASURES
            }
        )
        .withColumns({f"z_{measure}": _z_score(measure) for measure in MEASURES})
    )
    score = F.greatest(*(F.abs(f"z_{measure}") for measure in MEASURES))
    reasons = [
        F.when(F.col(f"z_{measure}") == sign * F.col("score"), f"{direction} {measure}")
        for measure in MEASURES
        for sign, direction in ((1, "high"), (-1, "low"))
    ]
    return with_z_scores.withColumn("score", score).select(
        *FILE_KEY_SCHEMA,
        *TRIP_SCHEMA,
        *(
            F.expm1(f"expected_{measure}").alias(f"usual_{measure}")
            for measure in MEASURES
        ),
        "score",
        F.coalesce(*reasons).alias("reason"),
        coalesce_false(F.col("score") >= SUSPICIOUS_SCORE_THRESHOLD).alias(
            "is_suspicious"
        ),
    )


def _clamped_log1p(value: Column) -> Column:
    return F.log1p(F.when(value < 0, 0.0).otherwise(value))


def _route_moments(training_trips: DataFrame) -> DataFrame:
    return training_trips.groupBy("taxi_type", *ROUTE_KEY).agg(
        F.count("*").alias("examples"),
        *(F.avg(f"log_{measure}").alias(f"mean_{measure}") for measure in MEASURES),
        *(
            (F.var_pop(f"log_{measure}") * F.count("*")).alias(f"squares_{measure}")
            for measure in MEASURES
        ),
    )


def _fleet_moments(route_stats: DataFrame) -> DataFrame:
    """Compute the mean of route means and the within- and between-route variance per fleet and measure."""
    moments = []
    for measure in MEASURES:
        within_var = F.try_divide(
            F.sum(f"squares_{measure}"), F.sum(F.col("examples") - 1)
        )
        moments += [
            F.avg(f"mean_{measure}").alias(f"fleet_{measure}"),
            F.greatest(within_var, F.lit(MIN_VARIANCE)).alias(f"within_{measure}"),
            F.greatest(F.var_pop(f"mean_{measure}"), F.lit(MIN_VARIANCE)).alias(
                f"between_{measure}"
            ),
        ]
    return route_stats.groupBy("taxi_type").agg(*moments)


def _route_baselines(route_stats: DataFrame) -> DataFrame:
    """Compute each route's mean and variance, shrunk toward its fleet's, with leave-one-out coefficients.

    Each route has two rows: one for training trips, whose own contribution must be subtracted, and one
    for all other trips.
    """
    self_count = F.col("is_example").cast("int")
    sample_count = F.col("examples")
    other_count = sample_count - self_count
    degrees_of_freedom = F.greatest(other_count - 1, F.lit(0)) + PRIOR_TRIPS
    baseline_cols = {}
    for measure in MEASURES:
        mean = F.col(f"mean_{measure}")
        within_var = F.col(f"within_{measure}")
        fleet_weight = within_var / F.col(f"between_{measure}")
        weight = other_count + fleet_weight
        scale = (1 + 1 / weight) / degrees_of_freedom
        baseline_cols |= {
            f"mean_{measure}": mean,
            f"centre_{measure}": (
                sample_count * mean + fleet_weight * F.col(f"fleet_{measure}")
            )
            / weight,
            f"variance_{measure}": scale
            * (F.col(f"squares_{measure}") + PRIOR_TRIPS * within_var),
            f"own_in_centre_{measure}": self_count / weight,
            f"own_in_variance_{measure}": scale
            * coalesce_zero(F.try_divide(self_count * sample_count, other_count)),
        }
    exploded = route_stats.withColumn("is_example", F.explode(F.lit([True, False])))
    return exploded.withColumns(baseline_cols).select(
        "taxi_type", *ROUTE_KEY, "is_example", *baseline_cols
    )


def _expected_log_value(m: str) -> Column:
    return F.expr(
        f"coalesce(centre_{m} - own_in_centre_{m} * log_{m}, centre_{m}, fleet_{m})"
    )


def _z_score(m: str) -> Column:
    route_variance = f"variance_{m} - own_in_variance_{m} * (log_{m} - mean_{m}) * (log_{m} - mean_{m})"
    variance = f"greatest(coalesce({route_variance}, within_{m} + between_{m}), {MIN_VARIANCE}D)"
    return F.expr(f"(log_{m} - expected_{m}) / sqrt({variance})")
