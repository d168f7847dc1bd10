"""Community detection: find groups of zones with far more trips among themselves than to other zones.

Uses a parallel variant of the Louvain method (Blondel et al., 2008), alternating between moving individual zones
and merging communities. Each iteration joins and aggregates the edges between zones, and collects only two values
to the driver: the current modularity and the node with the largest remaining gain.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_where
from flagfall.models.network import count_trips_by_route
from flagfall.operators.zones import ROUTE_KEYS
from flagfall.session import checkpoint, run_in_parallel
from flagfall.sources.workspace import Workspace

# Minimum modularity gain required to move a node.
_MIN_GAIN = 1e-7
_DRAWS = 1024


class _CommunityAssignment(NamedTuple):
    """Each ``node`` with its ``degree``, ``community`` and the modularity ``gain`` of moving to its best ``target``."""

    nodes: DataFrame
    modularity: float
    best_mover: int | None


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign a community to each zone with inter-zone trips. A community's ID is its smallest zone ID.

    The search runs from two initializations, boroughs and singleton communities, and keeps the better result. Its
    ``modularity`` is therefore at least that of the boroughs, and no single-zone move improves it beyond a small
    tolerance. Sampling is hash-based, so the result is deterministic.
    """
    spark = trips.sparkSession
    routes = count_trips_by_route(trips, zones).filter(
        F.col("pu_location_id") != F.col("do_location_id")
    )
    directions = (
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in (ROUTE_KEYS, ROUTE_KEYS[::-1])
    )
    with Workspace(spark, "communities") as scratch:
        edges = scratch.store(
            _sum_edge_weights(routes.select(F.inline(F.array(*directions)), "trips"))
        )
        singletons = _init_singleton_communities(edges)
        boroughs = singletons.join(zones, F.col("node") == F.col("location_id")).select(
            "node",
            "degree",
            F.min("node").over(Window.partitionBy("borough")).alias("community"),
        )
        search = _CommunitySearch(scratch, edges.agg(F.sum("trips")).first()[0] or 1)
        results = run_in_parallel(
            spark,
            [partial(search.run, edges, initial) for initial in (boroughs, singletons)],
        )
        best = max(results, key=lambda assignment: round(assignment.modularity, 9))
        membership = best.nodes.select(
            F.col("node").alias("location_id"),
            F.col("degree").alias("trip_count"),
            F.min("node").over(Window.partitionBy("community")).alias("community_id"),
            F.lit(best.modularity).alias("modularity"),
        )
        return checkpoint(membership)


class _CommunitySearch(NamedTuple):
    """Louvain search over edges that count every trip in both directions. ``ends`` is their total weight (2m)."""

    scratch: Workspace
    ends: int

    def run(self, edges: DataFrame, membership: DataFrame) -> _CommunityAssignment:
        """Alternate moving zones and merging communities on the contracted graph until modularity stops improving."""
        while True:
            current = self._climb(edges, membership)
            labels = current.nodes.select("node", "community")
            src = labels.toDF("node", "node_in")
            dst = labels.toDF("neighbour", "neighbour_in")
            community_edges = (
                edges.join(src, "node")
                .join(dst, "neighbour")
                .select("node_in", "neighbour_in", "trips")
            )
            contracted = self.scratch.store(
                _sum_edge_weights(community_edges.toDF(*edges.columns))
            )
            merged = self._climb(contracted, _init_singleton_communities(contracted))
            if not _improves_modularity(merged, current):
                return current
            merge_mapping = merged.nodes.select("node", "community").toDF(
                "before", "community"
            )
            previous_membership = current.nodes.select(
                "node", "degree", F.col("community").alias("before")
            )
            membership = previous_membership.join(merge_mapping, "before").drop(
                "before"
            )

    def _climb(self, edges: DataFrame, membership: DataFrame) -> _CommunityAssignment:
        """Run the local moving phase until no move improves modularity.

        Simultaneous moves can cancel out each other's gains. Such an iteration is discarded, and the next samples
        fewer nodes. The node with the largest gain always moves, and moving it alone is guaranteed to improve
        modularity, so the search cannot oscillate or stall.
        """
        current = self._appraise(edges, membership)
        sample_buckets = _DRAWS // 2
        for iteration in count():
            if current.best_mover is None:
                return current
            is_sampled = (
                F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(_DRAWS))
                < sample_buckets
            )
            should_move = (F.col("gain") > _MIN_GAIN) & (
                is_sampled | (F.col("node") == current.best_mover)
            )
            community = (
                F.when(should_move, F.col("target"))
                .otherwise(F.col("community"))
                .alias("community")
            )
            candidate = self._appraise(
                edges, current.nodes.select("node", "degree", community)
            )
            if _improves_modularity(candidate, current):
                current = candidate
                sample_buckets = min(2 * sample_buckets + 1, _DRAWS)
            else:
                sample_buckets //= 3

    def _appraise(
        self, edges: DataFrame, membership: DataFrame
    ) -> _CommunityAssignment:
        with_sizes = membership.withColumn(
            "size", F.sum("degree").over(Window.partitionBy("community"))
        )
        targets = with_sizes.select("node", "community", "size").toDF(
            "neighbour", "target", "target_size"
        )
        is_self_loop = F.col("node") == F.col("neighbour")
        is_internal = F.col("target") == F.col("community")
        # A node's affinity to a community is the edge weight between them minus that expected under the null model.
        degree_share = F.col("degree") / self.ends
        affinity = F.struct(
            (F.col("trips") - degree_share * F.col("target_size")).alias("pull"),
            "target",
        )
        current_affinity = F.col("inside") - degree_share * (
            F.col("size") - F.col("degree")
        )
        nodes = self.scratch.store(
            edges.join(targets, "neighbour")
            .join(with_sizes, "node")
            .repartition("node")
            .groupBy(*with_sizes.columns, "target", "target_size")
            .agg(
                sum_where(~is_self_loop, "trips").alias("trips"),
                sum_where(is_self_loop, "trips").alias("loops"),
            )
            .groupBy(*with_sizes.columns)
            .agg(
                sum_where(is_internal, "trips").alias("inside"),
                F.sum("loops").alias("loops"),
                F.max(F.when(~is_internal, affinity)).alias("best"),
            )
            .select(
                *membership.columns,
                "best.target",
                ((F.col("best.pull") - current_affinity) * 2 / self.ends).alias("gain"),
                (
                    (F.col("inside") + F.col("loops") - degree_share * F.col("size"))
                    / self.ends
                ).alias("modularity"),
            )
        )
        best_move = F.max(F.when(F.col("gain") > _MIN_GAIN, F.struct("gain", "node")))
        modularity, best_node = nodes.agg(
            F.sum("modularity"), best_move["node"]
        ).first()
        return _CommunityAssignment(nodes, modularity or 0.0, best_node)


def _improves_modularity(
    candidate: _CommunityAssignment, current: _CommunityAssignment
) -> bool:
    return candidate.modularity > current.modularity + _MIN_GAIN / 2


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "neighbour").agg(F.sum("trips").alias("trips"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.sum("trips").alias("degree"))
        .withColumn("community", F.col("node"))
    )
