"""Peak demand, congestion and trip concurrency, based on valid trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, is_weekend
from flagfall.functions.rules import duration_seconds, has_valid_speed, is_valid_trip
from flagfall.operators.zones import with_pickup_borough

# Inclusive hour range used for the free-flow speed baseline.
FREE_FLOW_HOURS = (0, 4)


def find_peak_demand_periods(
    trips: DataFrame, zones: DataFrame, peak_factor: float = 1.5
) -> DataFrame:
    """Find consecutive hours in which a borough's pickups are at least ``peak_factor`` times that day's hourly average.

    A period may cross midnight; each hour is compared with the average for its own date.
    """
    hour, pickups = F.col("hour"), F.col("count")
    day_window = Window.partitionBy("borough", F.floor(hour / 24))
    return (
        trips.filter(is_valid_trip())
        .transform(with_pickup_borough, zones)
        .groupBy(
            "borough",
            F.floor(F.unix_seconds("pickup_ts") / SECONDS_PER_HOUR).alias("hour"),
        )
        .count()
        .withColumn(
            "is_peak", pickups * 24 >= F.sum(pickups).over(day_window) * peak_factor
        )
        .filter("is_peak")
        # Gaps and islands: hour minus row number is constant across consecutive hours.
        .withColumn(
            "run",
            hour - F.row_number().over(Window.partitionBy("borough").orderBy(hour)),
        )
        .groupBy("borough", "run")
        .agg(
            F.timestamp_seconds(F.min(hour) * SECONDS_PER_HOUR).alias("period_start"),
            F.timestamp_seconds((F.max(hour) + 1) * SECONDS_PER_HOUR).alias(
                "period_end"
            ),
            F.count("*").cast("int").alias("hour_count"),
            F.sum(pickups).alias("trip_count"),
            F.max(pickups).alias("max_hourly_trips"),
        )
        .drop("run")
    )


def compute_congestion_index(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the ratio of free-flow (overnight) speed to observed speed per borough, weekend flag and hour.

    Speed is total miles divided by total hours, so a few very short trips cannot distort it.
    """

    def free_flow_sum(column: str) -> Column:
        value = F.when(F.col("pickup_hour").between(*FREE_FLOW_HOURS), F.col(column))
        return F.sum(value).over(Window.partitionBy("borough"))

    speed = F.col("miles") / F.col("hours")
    free_flow_speed = free_flow_sum("miles") / free_flow_sum("hours")
    return (
        trips.filter(is_valid_trip() & has_valid_speed())
        .transform(with_pickup_borough, zones)
        .groupBy(
            "borough",
            is_weekend("pickup_ts").alias("is_weekend"),
            F.hour("pickup_ts").alias("pickup_hour"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("trip_distance").alias("miles"),
            (F.sum(duration_seconds()) / SECONDS_PER_HOUR).alias("hours"),
        )
        .withColumns({"speed_mph": speed, "free_flow_mph": free_flow_speed})
        .withColumn("congestion_index", F.try_divide("free_flow_mph", "speed_mph"))
        .drop("miles", "hours")
    )


def compute_peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips, the time the peak was first reached and total trip seconds per service and day.

    Uses a sweep line: each trip emits +1 at pickup and -1 at dropoff. A valid trip crosses midnight at most
    once and emits another +1 there, so days can be processed independently. Deltas are summed per second
    first, so each day's running total covers at most 86,400 rows regardless of trip volume.
    """
    start = F.unix_seconds("pickup_ts")
    end = F.unix_seconds("dropoff_ts")
    dropoff_day_start = end - F.pmod(end, F.lit(SECONDS_PER_DAY))
    deltas = (
        (start, F.lit(1)),
        (end, F.lit(-1)),
        (dropoff_day_start, (dropoff_day_start > start).cast("int")),
    )
    delta_structs = F.array(
        *(
            F.struct(second.alias("second"), delta.alias("step"))
            for second, delta in deltas
        )
    )
    second = F.col("second")
    net_delta = F.col("change")
    group_cols = ("service_type", "trip_date")
    return (
        trips.filter(is_valid_trip() & (end > start))
        .select("service_type", F.inline(delta_structs))
        .filter(F.col("step") != 0)
        .groupBy("service_type", "second")
        .agg(F.sum("step").alias("change"))
        .withColumn("trip_date", F.to_date(F.timestamp_seconds(second)))
        .withColumn(
            "under_way",
            F.sum(net_delta).over(Window.partitionBy(*group_cols).orderBy(second)),
        )
        .groupBy(*group_cols)
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.timestamp_seconds(F.max_by(second, F.struct("under_way", -second))).alias(
                "peak_at"
            ),
            F.sum(
                net_delta * (SECONDS_PER_DAY - F.pmod(second, F.lit(SECONDS_PER_DAY)))
            ).alias("busy_seconds"),
        )
        .filter(F.col("peak_trips") > 0)
    )
