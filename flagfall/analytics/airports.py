"""Airport trip share and demand relative to passenger arrivals, based on valid trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero, sum_where
from flagfall.functions.dates import pickup_month_start
from flagfall.functions.rules import is_valid_trip
from flagfall.operators.combine import latest_per_key
from flagfall.operators.labels import label_pickup_month
from flagfall.operators.zones import enrich_zones, route_flags


def compute_airport_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute airport pickups, dropoffs and the airport share of trips and revenue per service and month."""
    airport_trip_count = F.count_if("is_airport_trip")
    airport_revenue = sum_where(F.col("is_airport_trip"), "total_amount")
    return (
        trips.filter(is_valid_trip())
        .select(
            "service_type",
            pickup_month_start(),
            "pu_location_id",
            "do_location_id",
            "total_amount",
        )
        .transform(enrich_zones, zones)
        .transform(route_flags)
        .groupBy("service_type", "month_start")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if("pu_is_airport_zone").alias("airport_pickups"),
            F.count_if("do_is_airport_zone").alias("airport_dropoffs"),
            airport_trip_count.alias("airport_trip_count"),
            (airport_trip_count / F.count("*")).alias("trip_share"),
            F.try_divide(airport_revenue, F.sum("total_amount")).alias("revenue_share"),
        )
        .transform(label_pickup_month)
    )


def compute_airport_demand_index(trips: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute pickups per 1,000 arriving passengers per airport and day, indexed to a calendar-year baseline of 100.

    Uses the latest published passenger count for each day. Days without passengers get a null ratio and are
    excluded from the baseline.
    """
    key_cols = ["airport_code", "traffic_date"]
    order_cols = ["published_at", "arriving_passengers", "locationid"]
    daily_pickups = (
        trips.filter(is_valid_trip())
        .groupBy(
            F.col("pu_location_id").alias("locationid"),
            F.to_date("pickup_ts").alias("traffic_date"),
        )
        .count()
    )
    has_passengers = F.col("arriving_passengers") > 0
    passengers = F.when(has_passengers, F.col("arriving_passengers"))
    eligible_pickups = F.when(has_passengers, F.col("pickup_count"))
    year_window = Window.partitionBy("airport_code", F.year("traffic_date"))
    pickup_rate = eligible_pickups * 1000 / passengers
    baseline_rate = (
        F.sum(eligible_pickups).over(year_window)
        * 1000
        / F.sum(passengers).over(year_window)
    )
    return (
        latest_per_key(traffic.select(*key_cols, *order_cols), key_cols, order_cols)
        .join(daily_pickups, ["locationid", "traffic_date"], "left")
        .select(
            *key_cols,
            "arriving_passengers",
            coalesce_zero("count").alias("pickup_count")
        )
        .withColumns(
            {
                "pickups_per_1000": pickup_rate,
                "demand_index": F.try_divide(pickup_rate * 100, baseline_rate),
            }
        )
    )
