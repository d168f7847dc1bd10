"""Monthly fare, payment and tipping trends, based on valid trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import share_of_total
from flagfall.functions.dates import pickup_month_start
from flagfall.functions.rules import DEFAULT_THRESHOLDS, is_valid_trip, is_zero_or_null
from flagfall.operators.labels import label_pickup_month
from flagfall.operators.zones import ROUTE_KEYS


def compute_chained_fare_index(trips: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres fare index per service, controlling for changes in route mix.

    Each month's link ratio reprices the previous month's trips at the current month's average fare for the same route.
    """
    fare = F.col("fare_amount")
    route_window = Window.partitionBy("service_type", *ROUTE_KEYS).orderBy(
        "month_start"
    )
    is_consecutive = F.lag("month_start").over(route_window) == F.add_months(
        "month_start", -1
    )
    route_totals = (
        trips.filter(
            is_valid_trip() & (fare > 0) & (fare <= DEFAULT_THRESHOLDS.max_fare)
        )
        .dropna(subset=ROUTE_KEYS)
        .groupBy("service_type", pickup_month_start(), *ROUTE_KEYS)
        .agg(F.count("*").alias("trips"), F.sum(fare).alias("fares"))
        .withColumn(
            "before",
            F.when(
                is_consecutive, F.lag(F.struct("trips", "fares")).over(route_window)
            ),
        )
    )
    repriced_fares = F.col("before.trips") * F.col("fares") / F.col("trips")
    chained_ratio = F.product("link_ratio").over(
        Window.partitionBy("service_type").orderBy("month_start")
    )
    return (
        route_totals.groupBy("service_type", "month_start")
        .agg(
            (F.sum("fares") / F.sum("trips")).alias("avg_fare_amount"),
            F.count("before").alias("matched_routes"),
            (F.sum(repriced_fares) / F.sum("before.fares")).alias("link_ratio"),
        )
        .withColumn("fare_index", F.coalesce(chained_ratio, F.lit(1.0)) * 100)
        .transform(label_pickup_month)
    )


def compute_payment_tip_trends(trips: DataFrame) -> DataFrame:
    """Compute trip share, tip metrics and average passenger count per service, pickup month and payment type."""
    fare = F.col("fare_amount")
    return (
        trips.filter(is_valid_trip())
        .groupBy(
            "service_type",
            pickup_month_start(),
            F.col("payment_type").cast("double").alias("payment_type"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(F.when(fare > 0, F.col("tip_amount") / fare)).alias("avg_tip_pct"),
            F.avg(is_zero_or_null("tip_amount").cast("int")).alias("zero_tip_rate"),
            F.avg("passenger_count").alias("avg_passenger_count"),
        )
        .select(
            "service_type",
            "month_start",
            "payment_type",
            "trip_count",
            share_of_total("trip_count", "service_type", "month_start").alias(
                "trip_share"
            ),
            "avg_tip_pct",
            "zero_tip_rate",
            "avg_passenger_count",
        )
        .transform(label_pickup_month)
    )
