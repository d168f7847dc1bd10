"""Gold trip fact table: silver trips enriched with zone attributes, time attributes and fare flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import day_part_of, is_rush_hour, is_weekend
from flagfall.functions.logic import coalesce_false
from flagfall.functions.rules import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    is_zero_or_null,
)
from flagfall.operators.combine import union_all
from flagfall.operators.evolution import align
from flagfall.operators.silver import calendar_parts
from flagfall.operators.zones import enrich_zones, route_flags
from flagfall.schemas import FACT_COLUMNS, UNIFIED_COLUMNS


def week_position(trips: DataFrame) -> DataFrame:
    """Add the pickup day of week (1 is Sunday) and flags for weekend and weekday rush-hour pickups."""
    return trips.withColumns(
        {
            "dow": F.dayofweek("pickup_ts"),
            "is_weekend": is_weekend("pickup_ts"),
            "is_peak_commute": is_rush_hour("pickup_ts"),
        }
    )


def day_part(trips: DataFrame) -> DataFrame:
    return trips.withColumn("day_part", day_part_of(F.col("pickup_hour")))


def fare_flags(
    trips: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag null or zero tips and distances, and fares or totals that are negative or exceed ``limits``."""
    in_range = F.col("fare_amount").between(0, limits.max_fare) & F.col(
        "total_amount"
    ).between(0, limits.max_total)
    return trips.withColumns(
        {
            "is_zero_tip": is_zero_or_null("tip_amount"),
            "is_zero_distance": is_zero_or_null("trip_distance"),
            "has_implausible_fare": coalesce_false(~in_range),
        }
    )


def enrich_trips(
    silver: DataFrame, zones: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add all gold-layer columns to silver trips from one or both services."""
    return (
        enrich_zones(silver, zones)
        .transform(route_flags)
        .transform(calendar_parts)
        .transform(week_position)
        .transform(day_part)
        .transform(fare_flags, limits)
    )


def build_trip_fact(
    silver: DataFrame,
    zones: DataFrame,
    service: str,
    limits: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the fact table for ``service``, with one row per silver row provided zone IDs are unique."""
    return enrich_trips(silver, zones, limits).select(*FACT_COLUMNS[service])


def union_trip_facts(*facts: DataFrame) -> DataFrame:
    """Union the per-service fact tables without deduplicating, filling missing columns with null."""
    return union_all(align(fact, UNIFIED_COLUMNS) for fact in facts)
