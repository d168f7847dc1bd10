"""Star schema: a narrow trip fact table with surrogate keys referencing six dimensions.

Each key is derived only from its dimension member, so keys are stable across builds and need no global
sequence. Each dimension has an unknown member, so foreign keys in the fact table are never null.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.analytics.weather import UNKNOWN_WEATHER
from flagfall.functions.dates import (
    day_part_of,
    is_rush_hour,
    is_weekend,
    pickup_date,
    season_of,
)
from flagfall.functions.logic import coalesce_false
from flagfall.functions.rules import duration_seconds, is_valid_trip
from flagfall.operators.combine import broadcast_if_small, union_all
from flagfall.operators.zones import TRIP_END_PREFIXES, join_pickup_dropoff_zones
from flagfall.plans.lake import Lake
from flagfall.plans.run import DataQualityError
from flagfall.quality.constraints import check_relationship, check_unique
from flagfall.schemas import SERVICE_MONTH_KEYS, SOURCE_MONTH_KEYS
from flagfall.session import run_in_parallel

UNKNOWN_KEY = -1

# Maps each foreign key in the fact table to the dimension it references.
FACT_FOREIGN_KEYS = {
    "time_key": "time",
    **{
        f"{prefix}_{dimension}_key": dimension
        for dimension in ("zone", "borough", "airport")
        for prefix in TRIP_END_PREFIXES
    },
    "weather_key": "weather",
    "event_key": "event",
}
FACT_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


class StarSchema:
    """The fact and dimension tables of a lake's star schema."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.dimensions = {
            name: lake.table(f"gold/star/dim_{name}")
            for name in dict.fromkeys(FACT_FOREIGN_KEYS.values())
        }
        self.fact = lake.table("gold/star/fact_trips", *SOURCE_MONTH_KEYS)

    def build(
        self, trips: DataFrame, zones: DataFrame, weather: DataFrame, events: DataFrame
    ) -> None:
        """Overwrite the dimension and fact tables, then validate key uniqueness and referential integrity."""
        dimension_dfs = {
            "time": build_time_dimension(trips, events),
            **build_location_dimensions(zones),
            "weather": build_weather_dimension(weather),
            "event": build_event_dimension(events),
        }
        run_in_parallel(
            self.spark,
            [
                partial(self.dimensions[name].replace, df)
                for name, df in dimension_dfs.items()
            ],
        )
        stored_dimensions = {
            name: table.read() for name, table in self.dimensions.items()
        }
        self.fact.replace(
            build_star_fact(trips, stored_dimensions).hint(
                "rebalance", *SOURCE_MONTH_KEYS
            )
        )
        validate_keys(self.fact.read(), stored_dimensions)

    def daily_summary(self) -> DataFrame:
        """Aggregate trips and revenue by service, date and pickup borough, with the holiday flag and weather."""
        time, borough, weather = (
            self.dimensions[name].read() for name in ("time", "borough", "weather")
        )
        is_airport_trip = F.greatest("pu_airport_key", "do_airport_key") != UNKNOWN_KEY
        aggregations = {
            "trip_count": F.count("*"),
            "airport_trip_count": F.count_if(is_airport_trip),
            "total_amount_sum": F.sum("total_amount"),
        }
        return (
            self.fact.read()
            .groupBy(
                "service_type",
                "time_key",
                F.col("pu_borough_key").alias("borough_key"),
                "weather_key",
            )
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .join(time, "time_key")
            .join(borough, "borough_key")
            .join(weather, "weather_key")
            .withColumnsRenamed(
                {"calendar_date": "pickup_date", "borough": "pu_borough"}
            )
            .groupBy(
                "service_type",
                "pickup_date",
                "pu_borough",
                "is_holiday",
                "weather_condition",
            )
            .agg(*(F.sum(name).alias(name) for name in aggregations))
        )


def build_time_dimension(trips: DataFrame, events: DataFrame) -> DataFrame:
    """Build an hourly time dimension for all pickup dates. A date is a holiday if a holiday event starts on it."""
    holidays = events.groupBy(F.to_date("starts_at").alias("calendar_date")).agg(
        F.bool_or(F.col("event_kind") == "holiday").alias("is_holiday")
    )
    day, hour = F.col("calendar_date"), F.col("hour")
    hour_start = day.cast("timestamp") + F.make_dt_interval(hours=hour)
    hours = (
        trips.select(F.to_date("pickup_ts").alias("calendar_date"))
        .dropna()
        .distinct()
        .join(holidays, "calendar_date", "left")
        .withColumn("hour", F.explode(F.lit(list(range(24)))))
        .select(
            _hour_key(hour_start).alias("time_key"),
            day,
            hour,
            F.year(day).alias("year"),
            F.quarter(day).alias("quarter"),
            F.month(day).alias("month"),
            F.weekofyear(day).alias("iso_week"),
            F.dayofweek(day).alias("dow"),
            season_of(day).alias("season_name"),
            day_part_of(hour).alias("day_part"),
            is_weekend(day).alias("is_weekend"),
            is_rush_hour(hour_start).alias("is_peak_commute"),
            coalesce_false(F.col("is_holiday")).alias("is_holiday"),
        )
    )
    return _with_unknown_member(hours, time_key=UNKNOWN_KEY, is_holiday=False)


def build_location_dimensions(zones: DataFrame) -> dict[str, DataFrame]:
    """Build the zone, borough and airport dimensions. Each zone includes its borough and airport keys."""
    keys = {
        "zone_key": _hash_key("location_id"),
        "borough_key": _hash_key("borough"),
        "airport_key": F.when(
            F.col("is_airport_zone"), _hash_key("location_id")
        ).otherwise(UNKNOWN_KEY),
    }
    keyed_zones = _with_unknown_member(
        zones.withColumns(keys), **dict.fromkeys(keys, UNKNOWN_KEY)
    )
    airports = keyed_zones.filter(
        F.col("is_airport_zone") | (F.col("zone_key") == UNKNOWN_KEY)
    )
    return {
        "zone": keyed_zones.select(*keys, *zones.columns),
        "borough": keyed_zones.select("borough_key", "borough").distinct(),
        "airport": airports.select(
            "airport_key", "location_id", F.col("zone_name").alias("airport_name")
        ),
    }


def build_weather_dimension(weather: DataFrame) -> DataFrame:
    keyed_weather = weather.select(_date_key("weather_date").alias("weather_key"), "*")
    return _with_unknown_member(
        keyed_weather, weather_key=UNKNOWN_KEY, weather_condition=UNKNOWN_WEATHER
    )


def build_event_dimension(events: DataFrame) -> DataFrame:
    keyed_events = events.select(
        _hash_key("event_id").alias("event_key"),
        "event_id",
        "event_name",
        "event_kind",
        "starts_at",
        "ends_at",
        F.col("locationid").alias("location_id"),
    )
    return _with_unknown_member(keyed_events.distinct(), event_key=UNKNOWN_KEY)


def build_star_fact(trips: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build one fact row per trip, linked to the day's first event in its pickup zone, or else the first citywide.

    Every lookup is unique on its join key, so overlapping events cannot duplicate a trip.
    """
    zone_lookup = dimensions["zone"].select(
        "location_id", "zone_key", "borough_key", "airport_key"
    )
    weather_lookup = dimensions["weather"].select(
        F.col("weather_date").alias("pickup_date"), "weather_key"
    )
    first_events = (
        dimensions["event"]
        .groupBy(
            F.to_date("starts_at").alias("pickup_date"),
            F.col("location_id").alias("pu_location_id"),
        )
        .agg(
            F.min_by("event_key", F.struct("starts_at", "event_id")).alias("event_key")
        )
    )
    citywide_events = first_events.filter(F.isnull("pu_location_id")).selectExpr(
        "pickup_date", "event_key AS citywide"
    )
    return (
        join_pickup_dropoff_zones(
            trips.withColumn("pickup_date", pickup_date()),
            broadcast_if_small(zone_lookup),
        )
        .join(broadcast_if_small(weather_lookup), "pickup_date", "left")
        .join(
            broadcast_if_small(first_events), ["pickup_date", "pu_location_id"], "left"
        )
        .join(broadcast_if_small(citywide_events), "pickup_date", "left")
        .withColumns(
            {
                "time_key": _hour_key(F.col("pickup_ts")),
                "event_key": F.coalesce("event_key", "citywide"),
            }
        )
        .select(
            *SERVICE_MONTH_KEYS,
            *(
                F.coalesce(key, F.lit(UNKNOWN_KEY)).alias(key)
                for key in FACT_FOREIGN_KEYS
            ),
            *FACT_MEASURES,
            duration_seconds().alias("duration_seconds"),
            coalesce_false(is_valid_trip()).alias("is_valid_trip"),
        )
    )


def validate_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``DataQualityError`` if a dimension has duplicate keys or ``fact`` has an orphaned foreign key."""

    def member_struct(dimension: str, key: str) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"), F.col(key).alias("key")
        ).alias("member")

    dimension_keys = union_all(
        df.select(member_struct(name, f"{name}_key")) for name, df in dimensions.items()
    )
    reference = F.coalesce(
        *(
            F.when(F.col("column") == key, member_struct(name, "key"))
            for key, name in FACT_FOREIGN_KEYS.items()
        )
    )
    fact_keys = (
        fact.unpivot([], list(FACT_FOREIGN_KEYS), "column", "key")
        .distinct()
        .select(reference.alias("member"))
    )
    violations = union_all(
        [
            check_unique(dimension_keys, "member"),
            check_relationship(fact_keys, "member", dimension_keys, "member"),
        ]
    )
    if violation := violations.first():
        raise DataQualityError(
            f"key {violation.member.key} does not lead to exactly one {violation.member.dimension} member"
        )


def _hash_key(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 1)


def _date_key(day: Column | str) -> Column:
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def _hour_key(timestamp: Column) -> Column:
    return _date_key(timestamp) * 100 + F.hour(timestamp)


def _with_unknown_member(dimension_df: DataFrame, **values: object) -> DataFrame:
    """Append an unknown member row with the given values and nulls in all other columns."""
    one_row = dimension_df.sparkSession.range(1, numPartitions=1)
    unknown_member = one_row.select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return union_all([dimension_df, unknown_member])
