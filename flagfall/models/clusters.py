"""Behavioural clusters: zones grouped by when their pickups happen, such as business or nightlife areas."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import is_weekend
from flagfall.functions.rules import is_valid_trip
from flagfall.session import checkpoint, run_in_parallel

# A profile has one share per hour of the day: 24 for Monday to Friday, then 24 for the weekend.
PROFILE_SLOTS = 48
_SEEDS = (1, 2, 3, 4)
# K-means draws its first centres per partition. A fixed layout makes them the same on any cluster.
_NUM_PARTITIONS = 2


def build_pickup_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int = 20
) -> DataFrame:
    """The ``profile`` of each zone with at least ``min_trips`` valid pickups."""
    slot = (F.hour("pickup_ts") + is_weekend("pickup_ts").cast("int") * 24).alias(
        "slot"
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(PROFILE_SLOTS - 1)),
        lambda each: coalesce_zero(F.try_element_at("pickups", each))
        / F.col("trip_count"),
    )
    return (
        trips.filter(is_valid_trip())
        .groupBy(F.col("pu_location_id").alias("location_id"), slot)
        .count()
        .groupBy("location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "pickups"
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
        .join(zones, "location_id", "left_semi")
        .select("location_id", "trip_count", profile.alias("profile"))
    )


def cluster_zones(
    profiles: DataFrame, clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Each zone's cluster with its distance from the centre, and each cluster's mean profile.

    K-means runs to convergence from several seeds. The split with the most non-empty clusters and,
    among those, the least scatter is kept; with too few distinct profiles, each is a cluster.
    A cluster is named by its smallest zone id.
    """
    points = checkpoint(
        profiles.repartition(_NUM_PARTITIONS, "location_id")
        .sortWithinPartitions("location_id")
        .withColumn("features", array_to_vector("profile"))
    )
    if points.select("profile").distinct().count() <= clusters:
        assigned = points.withColumn("prediction", F.col("profile"))
    else:
        fits = [
            partial(KMeans(k=clusters, seed=seed, tol=1e-9, maxIter=1_000).fit, points)
            for seed in _SEEDS
        ]
        assigned = min(
            run_in_parallel(points.sparkSession, fits), key=_model_selection_key
        ).transform(points)
    centres = checkpoint(
        assigned.groupBy("prediction").agg(
            F.min("location_id").alias("cluster_id"),
            F.count("*").alias("zone_count"),
            vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_profile"),
        )
    )
    squares = F.zip_with(
        "profile", "mean_profile", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
    )
    mapping = assigned.join(centres, "prediction").select(
        "location_id", "trip_count", "cluster_id", distance.alias("centre_distance")
    )
    return mapping, centres.drop("prediction")


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
