"""Origin-destination demand. The first aggregation reduces trips to at most zones x zones rows per period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import share_of_total
from flagfall.functions.dates import (
    MORNING_RUSH,
    is_rush_hour,
    pickup_month_start,
    trip_month,
)
from flagfall.functions.rules import duration_seconds, is_valid_trip
from flagfall.operators.labels import label_pickup_month
from flagfall.operators.zones import ROUTE_KEYS


def median_valid_seconds() -> Column:
    """Return the exact lower median of the ``seconds`` column.

    The aggregation buffer stores and merges one count per distinct value, so for valid durations it is
    bounded at 86,401 entries regardless of a route's trip count.
    """
    return F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("bigint")


def build_zone_flow_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate valid trips per month and route: count, average amount, median duration, origin share and reverse flow."""
    count = F.col("trip_count")
    pair_total = F.sum(count).over(
        Window.partitionBy("month_start", F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    )
    reverse_count = F.when(
        F.col("pu_location_id") == F.col("do_location_id"), count
    ).otherwise(pair_total - count)
    return (
        trips.filter(is_valid_trip())
        .dropna(subset=ROUTE_KEYS)
        .withColumn("seconds", duration_seconds())
        .groupBy(pickup_month_start(), *ROUTE_KEYS)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("total_amount").alias("avg_total_amount"),
            median_valid_seconds().alias("median_duration_seconds"),
        )
        .withColumn(
            "origin_share",
            share_of_total("trip_count", "month_start", "pu_location_id"),
        )
        .withColumn("reverse_trip_count", reverse_count)
        .transform(label_pickup_month)
    )


def rank_commuter_corridors(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` zone pairs by valid weekday rush-hour trips, split by rush period and direction."""
    is_a_to_b = F.col("pu_location_id") < F.col("do_location_id")
    is_morning = F.hour("pickup_ts").between(*MORNING_RUSH)
    flow_filters = {
        f"{period}_{direction}": in_period & in_direction
        for period, in_period in (("morning", is_morning), ("evening", ~is_morning))
        for direction, in_direction in (("a_to_b", is_a_to_b), ("b_to_a", ~is_a_to_b))
    }
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("trip_count"), "location_a", "location_b"
    )
    return (
        trips.filter(
            is_valid_trip()
            & is_rush_hour("pickup_ts")
            & (F.col("pu_location_id") != F.col("do_location_id"))
        )
        .groupBy(
            pickup_month_start(),
            F.least(*ROUTE_KEYS).alias("location_a"),
            F.greatest(*ROUTE_KEYS).alias("location_b"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            *(F.count_if(cond).alias(name) for name, cond in flow_filters.items()),
        )
        .withColumn("corridor_rank", F.row_number().over(rank_window))
        .filter(F.col("corridor_rank") <= top_n)
        .select(
            trip_month(),
            "corridor_rank",
            "location_a",
            "location_b",
            "trip_count",
            *flow_filters,
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Find the (route, pickup hour) combinations that account for at least ``min_share`` of a service's trips.

    Key cardinality is at most zones x zones x 24, so a plain count uses bounded memory and gives exact
    results in a single scan without a sketch.
    """
    route_counts = (
        trips.dropna(subset=["pickup_ts", *ROUTE_KEYS])
        .groupBy("service_type", *ROUTE_KEYS, F.hour("pickup_ts").alias("pickup_hour"))
        .agg(F.count("*").alias("approx_trip_count"))
    )
    service_totals = route_counts.groupBy("service_type").agg(
        F.sum("approx_trip_count").alias("service_trip_count")
    )
    is_heavy_hitter = (
        F.col("approx_trip_count") >= F.col("service_trip_count") * min_share
    )
    return route_counts.join(service_totals, "service_type").filter(is_heavy_hitter)
