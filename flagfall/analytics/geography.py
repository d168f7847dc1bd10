"""Pickup demand by zone, borough and analyst-defined cluster, based on valid trips.

Trips are aggregated by zone id before joining the lookup table, so a high-volume zone cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_where
from flagfall.functions.dates import day_part_of, pickup_month_start, trip_month
from flagfall.functions.logic import first_match
from flagfall.functions.rules import is_valid_trip
from flagfall.operators.zones import TRIP_END_PREFIXES, join_pickup_dropoff_zones

UNASSIGNED_CLUSTER = "unassigned"


def build_borough_zone_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up monthly pickups and revenue by zone, borough and city, with each row's share of its parent's trips."""
    level = first_match(
        {"city": F.grouping("borough") == 1, "borough": F.grouping("location_id") == 1},
        default="zone",
    )
    group_cols = ("month_start", "borough", "location_id")
    parent_window = Window.partitionBy(
        "month_start",
        "geo_level",
        F.when(F.col("geo_level") == "zone", F.col("borough")),
    )
    return (
        trips.filter(is_valid_trip())
        .groupBy(pickup_month_start(), F.col("pu_location_id").alias("location_id"))
        .agg(*_partial_agg_exprs())
        .join(zones, "location_id", "left")
        .groupingSets([group_cols[:1], group_cols[:2], group_cols], *group_cols)
        .agg(level.alias("geo_level"), *_final_agg_exprs())
        .select(
            trip_month(),
            "geo_level",
            "borough",
            "location_id",
            "trip_count",
            "total_amount_sum",
            "avg_trip_distance",
            (F.col("trip_count") / F.sum("trip_count").over(parent_window)).alias(
                "parent_share"
            ),
        )
    )


def rank_zone_demand_changes(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` zones by absolute month-over-month change in pickups.

    A month is ranked only if both it and the previous month have pickups.
    """
    is_previous = F.col("months_later") == 1
    window = Window.partitionBy("month_start")
    both_have_pickups = (F.sum("trip_count").over(window) > 0) & (
        F.sum("previous_trip_count").over(window) > 0
    )
    change = F.col("trip_count") - F.col("previous_trip_count")
    return (
        trips.filter(is_valid_trip())
        .groupBy(pickup_month_start(), F.col("pu_location_id").alias("location_id"))
        .count()
        .join(zones, "location_id")
        # Emit each count for its own month and the next, so a zone that drops to zero pickups still has a row.
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("month_start", "months_later").alias("month_start"),
            "location_id",
            "zone_name",
        )
        .agg(
            sum_where(~is_previous, "count").alias("trip_count"),
            sum_where(is_previous, "count").alias("previous_trip_count"),
        )
        .withColumn("is_comparable", both_have_pickups)
        .filter(F.col("is_comparable") & (change != 0))
        .withColumn(
            "shift_rank",
            F.row_number().over(window.orderBy(F.abs(change).desc(), "location_id")),
        )
        .filter(F.col("shift_rank") <= top_n)
        .select(
            trip_month(),
            "shift_rank",
            "location_id",
            "zone_name",
            "trip_count",
            "previous_trip_count",
            change.alias("trip_change"),
        )
    )


def parse_zone_clusters(zone_lookup: DataFrame) -> DataFrame:
    """Normalize and deduplicate each zone's analyst-assigned tags into ``clusters``, dropping untagged zones."""
    tags = F.array_compact(
        F.transform("cluster_tags", lambda tag: F.lower(F.trim(tag)))
    )
    clusters = F.array_distinct(F.array_remove(tags, ""))
    zone_clusters = zone_lookup.select(
        F.col("locationid").alias("location_id"), clusters.alias("clusters")
    )
    return zone_clusters.filter(F.size("clusters") > 0)


def build_business_cluster_rollup(
    trips: DataFrame, zone_clusters: DataFrame
) -> DataFrame:
    """Aggregate flows between clusters by day part. A trip counts in full for each pickup/dropoff cluster pair."""
    flows = join_pickup_dropoff_zones(
        trips.filter(is_valid_trip())
        .groupBy(
            "pu_location_id",
            "do_location_id",
            day_part_of(F.hour("pickup_ts")).alias("day_part"),
        )
        .agg(*_partial_agg_exprs()),
        zone_clusters,
    )
    for prefix in TRIP_END_PREFIXES:
        flows = flows.withColumn(
            f"{prefix}_cluster",
            F.explode(F.coalesce(f"{prefix}_clusters", F.lit([UNASSIGNED_CLUSTER]))),
        )
    return flows.groupBy("pu_cluster", "do_cluster", "day_part").agg(
        *_final_agg_exprs()
    )


def _partial_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.sum("trip_distance").alias("miles"),
    ]


def _final_agg_exprs() -> list[Column]:
    return [
        F.sum("trips").alias("trip_count"),
        F.sum("amount").alias("total_amount_sum"),
        (F.sum("miles") / F.sum("trips")).alias("avg_trip_distance"),
    ]
