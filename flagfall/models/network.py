"""Graph algorithms on the zone network, with zones as nodes and valid trips as edges.

Trips are scanned once and aggregated to one row per route. Iterations join those rows and checkpoint
periodically, so losing an executor only recomputes from the last checkpoint and never rescans the trips.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.analytics.routes import median_valid_seconds
from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.rules import duration_seconds, is_valid_trip
from flagfall.operators.combine import union_all
from flagfall.operators.zones import ROUTE_KEYS, join_pickup_dropoff_zones
from flagfall.session import checkpoint

_STEPS_PER_CHECKPOINT = 8


def filter_to_known_zones(routes: DataFrame, zones: DataFrame) -> DataFrame:
    return join_pickup_dropoff_zones(routes, zones.select("location_id"), "left_semi")


def count_trips_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count valid trips per route, keeping only routes with both zones in the lookup table."""
    return filter_to_known_zones(
        trips.filter(is_valid_trip())
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("trips")),
        zones,
    )


def compute_zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank, along with its outbound and inbound trip counts.

    Teleportation goes through a virtual node that links uniformly to all zones. This gives a plain Markov
    chain, so each iteration is one join and one sum, with no separate pass for dangling nodes.
    """
    routes = checkpoint(count_trips_by_route(trips, zones))
    endpoints = union_all(
        [
            zones.select("location_id"),
            routes.select(
                F.col("pu_location_id").alias("location_id"),
                F.col("trips").alias("trips_out"),
            ),
            routes.select(
                F.col("do_location_id").alias("location_id"),
                F.col("trips").alias("trips_in"),
            ),
        ]
    )
    totals = (
        coalesce_zero(F.sum(name)).alias(name) for name in ("trips_out", "trips_in")
    )
    nodes = checkpoint(
        endpoints.groupBy("location_id")
        .agg(*totals)
        .withColumn("node", F.col("location_id").cast("string"))
    )

    teleport_node = F.lit("jump")
    uniform_prob = F.lit(1 / max(nodes.count(), 1))
    route_prob = (
        F.col("trips")
        / F.sum("trips").over(Window.partitionBy("pu_location_id"))
        * damping
    )
    edge_dfs = (
        routes.select(*(F.col(key).cast("string") for key in ROUTE_KEYS), route_prob),
        nodes.select(
            "node",
            teleport_node,
            F.when(F.col("trips_out") > 0, 1 - damping).otherwise(1.0),
        ),
        nodes.select(teleport_node, "node", uniform_prob),
    )
    transitions = checkpoint(
        union_all(df.toDF("node", "next_node", "chance") for df in edge_dfs)
    )
    ranks = _compute_stationary_distribution(
        transitions, nodes.select("node", uniform_prob.alias("share")), tolerance
    )
    total_zone_rank = (
        ranks.filter(F.col("node") != teleport_node).agg(F.sum("share")).scalar()
    )
    return nodes.join(ranks, "node").select(
        "location_id",
        "trips_out",
        "trips_in",
        (F.col("share") / total_zone_rank).alias("flow_rank"),
    )


def compute_airport_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest-path travel times over observed routes from each airport to every reachable zone.

    Each route is weighted by its median duration. Iteration k extends only the paths improved in iteration
    k - 1, which are exactly the shortest paths with k - 1 legs. The search ends when this frontier is empty.
    """
    valid_trips = trips.withColumn("seconds", duration_seconds()).filter(
        is_valid_trip()
        & (F.col("seconds") > 0)
        & (F.col("pu_location_id") != F.col("do_location_id"))
    )
    edges = checkpoint(
        filter_to_known_zones(
            valid_trips.groupBy(*ROUTE_KEYS).agg(
                median_valid_seconds().alias("seconds")
            ),
            zones,
        )
    )
    path_keys = ["airport_location_id", "location_id"]
    cost_cols = ["travel_seconds", "leg_count"]
    airports = zones.filter("is_airport_zone")
    paths = airports.select(
        "location_id", "location_id", F.lit(0).cast("bigint"), F.lit(0)
    ).toDF(*path_keys, *cost_cols)
    for leg_count in count():
        frontier = paths.filter(F.col("leg_count") == leg_count)
        if frontier.isEmpty():
            break
        extended_paths = frontier.join(
            edges, F.col("location_id") == F.col("pu_location_id")
        ).select(
            "airport_location_id",
            "do_location_id",
            F.col("travel_seconds") + F.col("seconds"),
            F.col("leg_count") + 1,
        )
        min_costs = (
            paths.union(extended_paths)
            .groupBy(*path_keys)
            .agg(F.min(F.struct(*cost_cols)).alias("cost"))
        )
        paths = checkpoint(min_costs.select(*path_keys, "cost.*"))
    return paths.join(
        edges.select(*ROUTE_KEYS, "seconds").toDF(*path_keys, "direct_seconds"),
        path_keys,
        "left",
    )


def _compute_stationary_distribution(
    transitions: DataFrame, distribution: DataFrame, tolerance: float
) -> DataFrame:
    """Run power iteration until every ``share`` is within the relative ``tolerance`` of the previous checkpoint."""
    dst_node = F.col("next_node").alias("node")
    inflow = F.sum(F.col("share") * F.col("chance")).alias("share")
    while True:
        updated = distribution
        for _ in range(_STEPS_PER_CHECKPOINT):
            # The aggregated result is already partitioned by node, so a hash join needs no extra shuffle.
            updated = (
                transitions.join(updated.hint("shuffle_hash"), "node")
                .groupBy(dst_node)
                .agg(inflow)
            )
        updated = checkpoint(updated)
        comparison = updated.join(
            distribution.withColumnRenamed("share", "before"), "node"
        )
        if comparison.filter(
            F.abs(F.col("share") / F.col("before") - 1) > tolerance
        ).isEmpty():
            return updated
        distribution = updated
