"""K-means clustering of zones by their hourly pickup distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import has
from tollscope.runtime import checkpoint, collect_small, create_small_dataframe

CLUSTERED_ZONE_SCHEMA = {
    "location_id": "bigint",
    "trips": "bigint",
    "cluster": "int",
    "distance": "double",
}
MAX_ITERATIONS = 1000
MAX_STARTS = 20


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each pickup zone's ``trips`` count and ``profile``, the share of its trips in each of the 24 hours."""
    hourly_counts = (
        trips.filter(has("pickup_datetime", "pickup_location_id"))
        .groupBy(
            F.col("pickup_location_id").alias("location_id"),
            F.hour("pickup_datetime").alias("hour"),
        )
        .count()
    )
    zone_counts = hourly_counts.groupBy("location_id").agg(
        F.sum("count").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trips"),
    )
    return zone_counts.select("location_id", "trips", shares.alias("profile"))


def cluster_zones(trips: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster zones by hourly profile using k-means, weighted by trip count and run to convergence.

    Clusters are numbered by their lowest zone id; ``distance`` is the Euclidean distance to the centroid.
    Fewer than ``num_clusters`` clusters are returned only if there are fewer distinct profiles.
    """
    profiles = hourly_profiles(trips).sortWithinPartitions("location_id")
    zones = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    k = min(num_clusters, zones.select("profile").distinct().count())
    if k <= 1:
        return zones.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)}).select(
            *CLUSTERED_ZONE_SCHEMA
        )

    # K-means can converge with an empty cluster, so retry with new seeds until all are non-empty.
    for attempt_seed in range(seed, seed + MAX_STARTS):
        model = KMeans(
            k=k, weightCol="trips", tol=1e-12, maxIter=MAX_ITERATIONS, seed=attempt_seed
        ).fit(zones)
        assignments = model.transform(zones)
        cluster_rows = collect_small(
            assignments.groupBy("prediction").agg(F.min("location_id")), "clusters"
        )
        if len(cluster_rows) == k:
            break
    else:
        raise RuntimeError(
            f"Found no split into {k} non-empty clusters in {MAX_STARTS} starts"
        )

    centroids = model.clusterCenters()
    labels = [label for label, _ in sorted(cluster_rows, key=lambda row: row[1])]
    cluster_lookup = create_small_dataframe(
        trips.sparkSession,
        [
            (label, cluster_id, centroids[label].tolist())
            for cluster_id, label in enumerate(labels)
        ],
        {"prediction": "int", "cluster": "int", "centre": "array<double>"},
    )
    diffs = F.zip_with(
        "profile", "centre", lambda share, centroid_share: share - centroid_share
    )
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return (
        assignments.join(cluster_lookup, "prediction")
        .withColumn("distance", distance)
        .select(*CLUSTERED_ZONE_SCHEMA)
    )
