"""Graph analysis of zones, with edges defined by shared borders or by trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollscope.functions.trips import has, toll_period_label
from tollscope.operators.graphs import least_costs, pagerank
from tollscope.operators.medians import exact_median
from tollscope.operators.spatial import find_adjacent_zone_pairs
from tollscope.operators.speed import MEDIAN_BUCKET_SECONDS, filter_valid_speed_trips
from tollscope.operators.zone_set import ZoneSet
from tollscope.runtime import checkpoint
from tollscope.schemas import ROUTE_KEY
from tollscope.settings import DEFAULT_SETTINGS, Settings

ROUTE_TO_EDGE_COLUMNS = {
    "pickup_location_id": "source",
    "dropoff_location_id": "target",
}


def compute_hop_distances(shapes: DataFrame, destination: ZoneSet) -> DataFrame:
    """Compute each zone's ``ring``: the fewest border crossings to ``destination``, or null if unreachable."""
    edges = (
        find_adjacent_zone_pairs(shapes)
        .toDF("source", "target")
        .withColumn("cost", F.lit(1))
    )
    nodes = shapes.select(F.col("locationid").alias("node")).distinct()
    return _compute_shortest_path_costs(destination, nodes, edges).toDF(
        "location_id", "ring"
    )


def compute_shortest_travel_times(
    trips: DataFrame, destination: ZoneSet, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each zone's shortest time to ``destination`` before and after the toll start, from median route times."""
    interzone_trips = trips.filter(
        F.col("pickup_location_id") != F.col("dropoff_location_id")
    )
    valid_trips = filter_valid_speed_trips(interzone_trips, settings).withColumn(
        "period", toll_period_label(settings)
    )
    medians = exact_median(
        valid_trips, ["period", *ROUTE_KEY], "seconds", MEDIAN_BUCKET_SECONDS
    )
    edges = checkpoint(
        medians.withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS | {"median": "cost"})
    )
    nodes = edges.select(
        "period", F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    travel_times = _compute_shortest_path_costs(destination, nodes, edges, "period")
    return travel_times.toDF("period", "location_id", "seconds_to_toll_zone")


def compute_flow_centrality(
    trips: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank before and after the toll start. Each period's scores sum to 1."""
    edges = (
        trips.filter(has("pickup_datetime", *ROUTE_KEY))
        .groupBy(toll_period_label(settings).alias("period"), *ROUTE_KEY)
        .agg(F.count("*").alias("weight"))
        .withColumnsRenamed(ROUTE_TO_EDGE_COLUMNS)
    )
    return pagerank(edges, ["period"]).withColumnRenamed("node", "location_id")


def _compute_shortest_path_costs(
    destination: ZoneSet, nodes: DataFrame, edges: DataFrame, *group_keys: str
) -> DataFrame:
    destination_nodes = destination.mark(nodes, inside="node").filter("inside")
    return nodes.join(
        least_costs(edges, destination_nodes, group_keys), [*group_keys, "node"], "left"
    )
