"""Demand over time: period-over-period comparisons, rolling trends and anomaly detection.

Trips are pre-aggregated to daily or hourly grain, so window sizes are bounded by the date range
rather than by trip volume.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import (
    explode_date_range,
    is_pickup_in_source_month,
    is_weekend,
    pickup_date,
    season_of,
)
from flagfall.functions.logic import first_match
from flagfall.functions.rules import is_valid_trip
from flagfall.months import Month
from flagfall.operators.editions import collect_source_months
from flagfall.operators.zones import with_pickup_borough
from flagfall.schemas import SERVICES
from flagfall.session import create_local_df


def compute_period_over_period(trips: DataFrame) -> DataFrame:
    """Compare each service's valid trip count and average fare with the previous calendar day, week and month."""
    day = F.col("pickup_date")
    week = F.trunc(day, "week")
    month = F.trunc(day, "month")
    period_starts = {
        "day": (day, F.date_sub(day, 1)),
        "week": (week, F.date_sub(week, 7)),
        "month": (month, F.add_months(month, -1)),
    }
    grains = (
        F.struct(
            F.lit(grain).alias("grain"),
            start.alias("period_start"),
            previous_start.alias("previous_start"),
        )
        for grain, (start, previous_start) in period_starts.items()
    )
    periods = (
        trips.filter(is_valid_trip())
        .groupBy("service_type", pickup_date())
        .agg(
            F.count("*").alias("trips"),
            F.sum("fare_amount").alias("fares"),
            F.count("fare_amount").alias("priced"),
        )
        .select("*", F.inline(F.array(*grains)))
        .groupBy("service_type", "grain", "period_start", "previous_start")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.try_divide(F.sum("fares"), F.sum("priced")).alias("avg_fare_amount"),
        )
    )
    period_window = Window.partitionBy("service_type", "grain").orderBy("period_start")
    is_consecutive = F.lag("period_start").over(period_window) == F.col(
        "previous_start"
    )
    previous_trips = coalesce_zero(
        F.when(is_consecutive, F.lag("trip_count").over(period_window))
    )
    previous_fare = F.when(is_consecutive, F.lag("avg_fare_amount").over(period_window))
    return periods.withColumns(
        {
            "previous_trip_count": previous_trips,
            "previous_avg_fare_amount": previous_fare,
            "trip_ratio": F.try_divide("trip_count", previous_trips),
            "fare_ratio": F.try_divide("avg_fare_amount", previous_fare),
        }
    ).drop("previous_start")


def compute_rolling_trends(trips: DataFrame, lookback_months: int = 3) -> DataFrame:
    """Compute rolling demand, fare and invalid rate per service and day for the last ``lookback_months`` source months.

    The date range comes from the source files rather than pickup timestamps, so future-dated trips cannot shift it.
    """
    latest_month = max(collect_source_months(trips), default=None)
    start_date, end_date = _month_range_to_dates(
        latest_month and latest_month.shift(1 - lookback_months), latest_month
    )
    warmup_start = F.date_sub(start_date, 27)
    services = create_local_df(
        trips.sparkSession, [(service,) for service in SERVICES], "service_type string"
    )
    date_spine = services.withColumn(
        "pickup_date", explode_date_range(warmup_start, end_date)
    )
    valid_fare = F.when(is_valid_trip(), F.col("fare_amount"))
    recent_trips = trips.filter(
        (F.col("pickup_ts") >= warmup_start)
        & (F.col("pickup_ts") < F.date_add(end_date, 1))
    )
    daily_totals = recent_trips.groupBy("service_type", pickup_date()).agg(
        F.count("*").alias("trips"),
        F.count_if(is_valid_trip()).alias("valid"),
        F.sum(valid_fare).alias("fares"),
        F.count(valid_fare).alias("priced"),
    )

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(column).over(
            Window.partitionBy("service_type")
            .orderBy("pickup_date")
            .rowsBetween(1 - days, 0)
        )

    metrics = {
        "trip_count": coalesce_zero("trips"),
        "avg_trips_7d": coalesce_zero(rolling_sum("trips", 7)) / 7,
        "avg_trips_28d": coalesce_zero(rolling_sum("trips", 28)) / 28,
        "avg_fare_7d": F.try_divide(rolling_sum("fares", 7), rolling_sum("priced", 7)),
        "invalid_rate_7d": (rolling_sum("trips", 7) - rolling_sum("valid", 7))
        / rolling_sum("trips", 7),
    }
    return (
        date_spine.join(daily_totals, ["service_type", "pickup_date"], "left")
        .withColumns(metrics)
        .filter(F.col("pickup_date") >= start_date)
        .select("service_type", "pickup_date", *metrics)
    )


def build_demand_time_cube(trips: DataFrame) -> DataFrame:
    """Build a demand cube per service over season, weekend flag and hour. A null dimension marks a subtotal.

    Only valid trips picked up in their source month are included.
    """
    hourly_totals = (
        trips.filter(is_valid_trip() & is_pickup_in_source_month())
        .groupBy(
            "service_type", pickup_date(), F.hour("pickup_ts").alias("pickup_hour")
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("amount"),
            F.sum("trip_distance").alias("miles"),
        )
        .withColumns(
            {
                "season_name": season_of("pickup_date"),
                "is_weekend": is_weekend("pickup_date"),
            }
        )
    )
    dimensions = ("season_name", "is_weekend", "pickup_hour")
    subsets = (
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    )
    grouping_sets = [("service_type", *subset) for subset in subsets]
    trip_count = F.sum("trips")
    active_days = F.count_distinct("pickup_date")
    return hourly_totals.groupingSets(grouping_sets, "service_type", *dimensions).agg(
        trip_count.alias("trip_count"),
        active_days.alias("active_days"),
        (trip_count / active_days).alias("trips_per_active_day"),
        (F.sum("amount") / trip_count).alias("avg_total_amount"),
        (F.sum("miles") / trip_count).alias("avg_trip_distance"),
    )


def detect_demand_anomalies(
    trips: DataFrame, zones: DataFrame, baseline_weeks: int = 5
) -> DataFrame:
    """Classify each borough's daily pickups against the same-weekday median of the previous ``baseline_weeks`` weeks.

    Demand below 0.5x the baseline is a ``drop`` and above 1.5x is a ``surge``. Days without trips count as 0.
    """
    source_months = collect_source_months(trips)
    start_date, end_date = _month_range_to_dates(
        min(source_months, default=None), max(source_months, default=None)
    )
    date_spine = (
        zones.select("borough")
        .distinct()
        .withColumn("pickup_date", explode_date_range(start_date, end_date))
    )
    daily_pickups = (
        with_pickup_borough(trips, zones).groupBy("borough", pickup_date()).count()
    )
    weekday_window = Window.partitionBy("borough", F.weekday("pickup_date")).orderBy(
        "pickup_date"
    )
    previous_counts = F.collect_list("trip_count").over(
        weekday_window.rowsBetween(-baseline_weeks, -1)
    )
    demand = F.col("trip_count")
    baseline = F.col("baseline")
    state_conditions = {"drop": demand < baseline / 2, "surge": demand > baseline * 1.5}
    return (
        date_spine.join(daily_pickups, ["borough", "pickup_date"], "left")
        .select("borough", "pickup_date", coalesce_zero("count").alias("trip_count"))
        .withColumn(
            "baseline", F.get(F.sort_array(previous_counts), (baseline_weeks - 1) // 2)
        )
        .filter(F.col("pickup_date") >= F.date_add(start_date, baseline_weeks * 7))
        .withColumn("demand_state", first_match(state_conditions, default="normal"))
    )


def _month_range_to_dates(
    start: Month | None, end: Month | None
) -> tuple[Column, Column]:
    """Return the first day of ``start`` and the last day of ``end``.

    With no trips, both months are ``None`` and the dates are null, which yields an empty date range.
    """
    return F.lit(start and start.first_day).cast("date"), F.lit(
        end and end.last_day
    ).cast("date")
