"""Aggregate tables for the lake, computed over all trips, including invalid and duplicate ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import approx_quantiles, rate
from flagfall.functions.logic import coalesce_false
from flagfall.functions.rules import is_zero_or_null
from flagfall.operators.combine import broadcast_if_small
from flagfall.operators.zones import prefix_zone_columns

PERCENTILES = {"median": 50, "p90": 90, "p95": 95}

_DAILY_KEYS = ("service_type", "pickup_year", "pickup_month", "pickup_date")
_HOURLY_ZONE_KEYS = ("service_type", "pickup_date", "pickup_hour", "pu_location_id")


def _percentiles(
    column: str, percentiles: Mapping[str, int] = PERCENTILES
) -> list[Column]:
    """Return named approximate percentiles of ``column``. Spark computes the shared sketch only once."""
    quantiles = approx_quantiles(
        column, [percent / 100 for percent in percentiles.values()]
    )
    return [
        quantiles[index].alias(f"{name}_{column}")
        for index, name in enumerate(percentiles)
    ]


def _mean_valid_duration() -> Column:
    valid_minutes = F.when(F.col("is_valid_duration"), F.col("trip_duration_minutes"))
    return F.avg(valid_minutes).alias("avg_trip_duration_minutes")


def _rates(**conditions: Column) -> list[Column]:
    return [
        rate(condition).alias(f"{name}_rate") for name, condition in conditions.items()
    ]


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate demand, fare, distance, duration and data quality metrics by service and pickup date.

    Average speed and tip percentage are means of per-trip ratios. Invalid durations are excluded from the
    mean duration but included in the percentiles, which are robust to outliers.
    """
    has_unmapped_zone = F.col("has_unmapped_pu_zone") | F.col("has_unmapped_do_zone")
    return fact.groupBy(*_DAILY_KEYS, "season_name").agg(
        F.count("*").alias("trip_count"),
        F.count_if("is_valid_trip").alias("valid_trip_count"),
        F.count_if("is_weekend").alias("weekend_trip_count"),
        F.count_if("is_peak_commute").alias("peak_commute_trip_count"),
        F.count_if("is_airport_trip").alias("airport_trip_count"),
        F.count_if("is_inter_borough_trip").alias("inter_borough_trip_count"),
        F.count_if("is_intra_borough_trip").alias("intra_borough_trip_count"),
        F.count_if(has_unmapped_zone).alias("unmapped_zone_trip_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("total_amount").alias("avg_total_amount"),
        *_percentiles("total_amount"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        *_percentiles("trip_distance"),
        _mean_valid_duration(),
        *_percentiles("trip_duration_minutes"),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
        F.avg("tip_pct").alias("avg_tip_pct"),
        F.sum("dq_warning_count").alias("dq_warning_count_sum"),
        *_rates(
            invalid_trip=~F.col("is_valid_trip"),
            zero_tip=F.col("is_zero_tip"),
            zero_distance=F.col("is_zero_distance"),
            implausible_fare=F.col("has_implausible_fare"),
            airport_trip=F.col("is_airport_trip"),
            inter_borough_trip=F.col("is_inter_borough_trip"),
            intra_borough_trip=F.col("is_intra_borough_trip"),
            unmapped_zone=has_unmapped_zone,
        ),
    )


def hourly_zone_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate demand, fare and data quality metrics by service, date, hour and pickup zone, omitting empty hours.

    ``trips`` must have the fare flags but needs no zone attributes, which are joined after aggregation.
    """
    metrics_df = trips.groupBy(*_HOURLY_ZONE_KEYS).agg(
        F.count("*").alias("trip_count"),
        F.sum("total_amount").alias("total_amount_sum"),
        F.avg("total_amount").alias("avg_total_amount"),
        *_percentiles("total_amount", {"median": 50}),
        F.avg("trip_distance").alias("avg_trip_distance"),
        _mean_valid_duration(),
        F.avg("avg_speed_mph").alias("avg_speed_mph"),
        *_rates(
            invalid_trip=~F.col("is_valid_trip"),
            zero_tip=F.col("is_zero_tip"),
            implausible_fare=F.col("has_implausible_fare"),
        ),
    )
    return metrics_df.join(
        broadcast_if_small(prefix_zone_columns(zones, "pu")), "pu_location_id", "left"
    ).select(
        "service_type",
        F.year("pickup_date").alias("pickup_year"),
        F.month("pickup_date").alias("pickup_month"),
        *_HOURLY_ZONE_KEYS[1:],
        "pu_zone_name",
        "pu_borough",
        "pu_service_zone",
        coalesce_false(F.col("pu_is_airport_zone")).alias("pu_is_airport_zone"),
        *metrics_df.columns[len(_HOURLY_ZONE_KEYS) :],
    )


def partition_quality(silver: DataFrame) -> DataFrame:
    """Compute row counts and null, invalid and outlier rates by service and source month."""
    month_cols = (
        F.col("source_year").alias("metric_year"),
        F.col("source_month").alias("metric_month"),
    )
    return silver.groupBy("service_type", *month_cols, "dataset_month").agg(
        F.count("*").alias("row_count"),
        *_rates(
            null_pickup_ts=F.isnull("pickup_ts"),
            null_pu_location=F.isnull("pu_location_id"),
            null_do_location=F.isnull("do_location_id"),
            invalid_duration=~F.col("is_valid_duration"),
            invalid_distance=~F.col("is_valid_distance"),
            invalid_total_amount=~F.col("is_valid_total_amount"),
            outlier_trip_duration=F.col("is_outlier_trip_duration"),
            outlier_trip_distance=F.col("is_outlier_trip_distance"),
            outlier_total_amount=F.col("is_outlier_total_amount"),
            zero_distance=is_zero_or_null("trip_distance"),
            zero_tip=is_zero_or_null("tip_amount"),
            negative_amount=F.least("fare_amount", "total_amount") < 0,
        ),
        F.max("ingested_at").alias("last_ingested_at"),
    )
