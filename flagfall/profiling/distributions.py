"""Percentiles and ranges of trip measures. Invalid trips are included because these profiles aim to detect them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import approx_quantiles, sum_where
from flagfall.functions.dates import dataset_month, pickup_date, source_ordinal
from flagfall.functions.rules import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    duration_minutes,
    duration_seconds,
)
from flagfall.operators.metrics import PERCENTILES
from flagfall.operators.quantiles import exact_percentiles, value_histogram
from flagfall.schemas import SERVICE_MONTH_KEYS

MEASURE_KEYS = ("service_type", "measure_name")

# Number of evenly spaced quantiles per monthly summary, which resolves any rank to within 1/400.
NUM_QUANTILE_POINTS = 200


def unpivot_measures(
    trips: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per trip and measure, with ``keys``, ``measure_name`` and ``value`` as a double."""
    durations = {
        "duration_seconds": duration_seconds().cast("double"),
        "trip_duration_minutes": duration_minutes(),
    }
    return trips.withColumns(durations).unpivot(
        list(keys), list(measures), "measure_name", "value"
    )


def daily_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of total amount, distance and duration per service and pickup date."""
    measures = ("total_amount", "trip_distance", "trip_duration_minutes")
    daily_keys = ("service_type", "pickup_date")
    keys = (*daily_keys, "measure_name")
    values = unpivot_measures(
        trips.withColumn("pickup_date", pickup_date()), daily_keys, measures
    )
    pivot_columns = (
        F.max(F.when(F.col("measure_name") == measure, F.col(name))).alias(
            f"{name}_{measure}"
        )
        for measure in measures
        for name in PERCENTILES
    )
    percentiles_df = exact_percentiles(
        value_histogram(values, keys), keys, PERCENTILES, F.sum("copies").alias("trips")
    )
    return percentiles_df.groupBy(*daily_keys).agg(
        F.max("trips").alias("trip_count"), *pivot_columns
    )


def range_distribution(
    trips: DataFrame, thresholds: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the range, exact percentiles and out-of-range percentages per service and measure over all history."""
    upper_bounds = {
        "fare_amount": thresholds.max_fare,
        "total_amount": thresholds.max_total,
        "trip_distance": thresholds.max_distance,
        "duration_seconds": thresholds.max_seconds,
    }
    upper_bound = F.coalesce(
        *(
            F.when(F.col("measure_name") == name, limit)
            for name, limit in upper_bounds.items()
        )
    )
    value = F.col("value")
    histogram = value_histogram(
        unpivot_measures(trips, ["service_type"], upper_bounds).filter(
            value.isNotNull()
        ),
        MEASURE_KEYS,
    )
    conditions = {
        "negative_pct": value < 0,
        "zero_pct": value == 0,
        "over_limit_pct": value > upper_bound,
    }
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return exact_percentiles(
        histogram,
        MEASURE_KEYS,
        percentiles,
        F.sum("copies").alias("value_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *(
            (sum_where(condition, "copies") * 100 / F.sum("copies")).alias(name)
            for name, condition in conditions.items()
        ),
    ).select(
        *MEASURE_KEYS,
        "value_count",
        "min_value",
        "max_value",
        *percentiles,
        *conditions,
    )


def monthly_quantile_summaries(
    trips: DataFrame, measures: Sequence[str] = ("total_amount", "trip_distance")
) -> DataFrame:
    """Build a fixed-size summary (``value_count`` and quantile ``points``) per service, source month and measure."""
    midpoints = [
        (step + 0.5) / NUM_QUANTILE_POINTS for step in range(NUM_QUANTILE_POINTS)
    ]
    return (
        unpivot_measures(trips, SERVICE_MONTH_KEYS, measures)
        .groupBy(*SERVICE_MONTH_KEYS, "measure_name")
        .agg(
            F.count("value").alias("value_count"),
            approx_quantiles("value", midpoints).alias("points"),
        )
    )


def rolling_percentiles(
    summaries: DataFrame, percentiles: Mapping[str, int], window_months: int = 3
) -> DataFrame:
    """Estimate percentiles over a trailing window of calendar months using only ``monthly_quantile_summaries``.

    Each point represents an equal share of its month's values, so points are weighted by that month's value count.
    """
    trailing_window = (
        Window.partitionBy(*MEASURE_KEYS)
        .orderBy(source_ordinal())
        .rangeBetween(1 - window_months, 0)
    )
    group_keys = ("service_type", "dataset_month", "measure_name", "value_count")
    points = (
        summaries.select(
            *MEASURE_KEYS,
            dataset_month(),
            F.sum("value_count").over(trailing_window).alias("value_count"),
            F.collect_list(F.struct(F.col("value_count").alias("weight"), "points"))
            .over(trailing_window)
            .alias("months"),
        )
        .select(*group_keys, F.inline("months"))
        .select(*group_keys, "weight", F.explode_outer("points").alias("point"))
        .withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy(*group_keys).orderBy("point"))
            / NUM_QUANTILE_POINTS,
        )
    )
    percentile_columns = (
        F.min(
            F.when(
                F.col("reached") >= F.col("value_count") * percentile / 100,
                F.col("point"),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return points.groupBy(*group_keys).agg(*percentile_columns)
