"""Daily city weather from raw station readings, station coverage gaps and weather impact on trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import (
    SECONDS_PER_HOUR,
    explode_date_range,
    is_pickup_in_source_month,
    is_weekend,
)
from flagfall.functions.logic import first_match
from flagfall.functions.rules import duration_seconds, is_valid_trip
from flagfall.operators.combine import latest_per_key

# Sentinel for missing readings, and the (output column, unit divisor) for each observation type.
MISSING_VALUE = -9999
MEASURES = {
    "TMAX": ("tmax_c", 10),
    "TMIN": ("tmin_c", 10),
    "PRCP": ("precipitation_mm", 10),
    "SNOW": ("snow_mm", 1),
}

# Inclusive thresholds on daily averages for classifying a day as severe or rainy.
SEVERE_PRECIPITATION_MM = 25
SEVERE_SNOW_MM = 100
SEVERE_HEAT_C = 35
SEVERE_FROST_C = -10
RAIN_MM = 1

UNKNOWN_WEATHER = "unknown"
_SERIES_KEY = ("station_id", "obs_type")


def clean_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per station, observation type and date."""
    return latest_per_key(
        readings.filter(_invalid_reason().isNull()),
        [*_SERIES_KEY, "obs_date"],
        ["received_at", "obs_value"],
    )


def get_dropped_readings(readings: DataFrame) -> DataFrame:
    """Return the readings dropped by ``clean_readings``, each with its ``drop_reason``."""
    reason = F.coalesce(_invalid_reason(), F.lit("superseded"))
    return readings.exceptAll(clean_readings(readings)).withColumn(
        "drop_reason", reason
    )


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Average readings across stations and derive ``weather_condition`` for each day in the readings' date range.

    Days without readings still get a row; their measures are not imputed.
    """
    avg_exprs = (
        (
            F.avg(F.when(F.col("obs_type") == obs_type, F.col("obs_value"))) / scale
        ).alias(name)
        for obs_type, (name, scale) in MEASURES.items()
    )
    daily_averages = (
        clean_readings(readings.filter(F.col("obs_type").isin(*MEASURES)))
        .groupBy(F.col("obs_date").alias("weather_date"))
        .agg(*avg_exprs, F.count_distinct("station_id").alias("station_count"))
    )
    rain = F.col("precipitation_mm")
    snow = F.col("snow_mm")
    is_extreme_temp = (F.col("tmax_c") >= SEVERE_HEAT_C) | (
        F.col("tmin_c") <= SEVERE_FROST_C
    )
    conditions = {
        "severe": (rain >= SEVERE_PRECIPITATION_MM)
        | (snow >= SEVERE_SNOW_MM)
        | is_extreme_temp,
        "snow": snow > 0,
        "rain": rain >= RAIN_MM,
        "dry": rain.isNotNull(),
    }
    return (
        _get_date_range(readings)
        .select(
            explode_date_range(F.col("first_day"), F.col("last_day")).alias(
                "weather_date"
            )
        )
        .join(daily_averages, "weather_date", "left")
        .withColumn("station_count", coalesce_zero("station_count").cast("int"))
        .withColumn(
            "weather_condition", first_match(conditions, default=UNKNOWN_WEATHER)
        )
    )


def find_weather_coverage_gaps(
    readings: DataFrame, trips: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find gaps of at least ``min_days`` days in valid readings per station and type, with each gap's trip count."""
    start_date, end_date = (
        F.lit(day).cast("date") for day in _get_date_range(readings).first()
    )
    # Treat the days just outside the date range as covered, so leading and trailing gaps are detected.
    covered = F.array(
        F.date_sub(start_date, 1),
        F.when(_invalid_reason().isNull(), F.col("obs_date")),
        F.date_add(end_date, 1),
    )
    gaps = (
        readings.select(*_SERIES_KEY, F.explode(F.array_compact(covered)).alias("day"))
        .distinct()
        .select(
            *_SERIES_KEY,
            F.date_add(
                F.lag("day").over(Window.partitionBy(*_SERIES_KEY).orderBy("day")), 1
            ).alias("gap_start"),
            F.date_sub("day", 1).alias("gap_end"),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= min_days)
    )
    return (
        gaps.withColumn("day", explode_date_range(F.col("gap_start"), F.col("gap_end")))
        .join(trips.groupBy(F.to_date("pickup_ts").alias("day")).count(), "day", "left")
        .groupBy(*gaps.columns)
        .agg(coalesce_zero(F.sum("count")).alias("trip_count"))
    )


def aggregate_daily_trips_with_weather(
    trips: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate valid trips per service and day, then join the daily weather.

    Only trips picked up in their source month are included, so misdated trips do not create false low-demand days.
    """
    return (
        trips.filter(is_valid_trip() & is_pickup_in_source_month())
        .groupBy("service_type", F.to_date("pickup_ts").alias("weather_date"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("amount"),
            F.sum("trip_distance").alias("miles"),
            F.sum(duration_seconds()).alias("seconds"),
        )
        .join(weather, "weather_date", "left")
    )


def compute_weather_impact(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute demand, fares and speed by weather condition, with a dry-day baseline per service and weekend flag."""

    def ratio_to_dry(column: str) -> Column:
        dry_value = F.when(F.col("weather_condition") == "dry", F.col(column))
        return F.try_divide(
            column,
            F.max(dry_value).over(Window.partitionBy("service_type", "is_weekend")),
        )

    condition = F.coalesce("weather_condition", F.lit(UNKNOWN_WEATHER)).alias(
        "weather_condition"
    )
    return (
        aggregate_daily_trips_with_weather(trips, weather)
        .groupBy(
            "service_type", is_weekend("weather_date").alias("is_weekend"), condition
        )
        .agg(
            F.sum("trips").alias("trip_count"),
            F.count("*").alias("day_count"),
            F.avg("trips").alias("trips_per_day"),
            (F.sum("amount") / F.sum("trips")).alias("avg_total_amount"),
            F.try_divide(F.sum("miles"), F.sum("seconds") / SECONDS_PER_HOUR).alias(
                "speed_mph"
            ),
        )
        .withColumns(
            {
                "demand_ratio": ratio_to_dry("trips_per_day"),
                "amount_ratio": ratio_to_dry("avg_total_amount"),
            }
        )
    )


def _invalid_reason() -> Column:
    """Return the reason a reading is invalid, or null if it is valid."""
    is_missing = F.isnull("obs_value") | (F.col("obs_value") == MISSING_VALUE)
    return first_match(
        {
            "missing_value": is_missing,
            "failed_quality_check": F.isnotnull("quality_flag"),
        }
    )


def _get_date_range(readings: DataFrame) -> DataFrame:
    return readings.agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day")
    )
