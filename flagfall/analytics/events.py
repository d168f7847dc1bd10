"""Impact of holidays and local events on pickup demand.

A range join of trips to event periods would duplicate a trip for every overlapping event. Instead, the period
boundaries split each location's timeline into disjoint intervals. Each trip is counted once for its zone and
once citywide, and a period's trip count is the difference between the running totals at its end and start.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero, sum_where
from flagfall.functions.rules import is_valid_trip
from flagfall.operators.combine import broadcast_if_small, join_null_safe, union_all
from flagfall.session import checkpoint

# Holds a zone id, or null for citywide rows.
_LOCATION_KEY = "locationid"


def compute_event_demand_uplift(
    trips: DataFrame,
    events: DataFrame,
    baseline_weeks: int = 4,
    post_event_buffer: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compare valid pickups during each event with the same hours in the previous ``baseline_weeks`` weeks.

    Each event is extended by ``post_event_buffer``. Events without a zone are citywide. Events with a null start
    or end, or a non-positive duration, are excluded.
    """
    offset = F.make_dt_interval(F.col("weeks_back") * 7)
    boundary_structs = F.array(
        F.struct(
            (F.col("starts_at") - offset).alias("moment"), F.lit(-1).alias("sign")
        ),
        F.struct(
            (F.col("ends_at") + F.lit(post_event_buffer) - offset).alias("moment"),
            F.lit(1).alias("sign"),
        ),
    )
    boundaries = checkpoint(
        events.filter(F.col("ends_at") > F.col("starts_at"))
        .select("event_id", "event_kind", _LOCATION_KEY, "starts_at", "ends_at")
        .distinct()
        .withColumn("weeks_back", F.explode(F.lit(list(range(baseline_weeks + 1)))))
        .select(
            "event_id",
            "event_kind",
            _LOCATION_KEY,
            "weeks_back",
            F.inline(boundary_structs),
        )
    )
    # On timestamp ties, a boundary sorts before the interval that starts at it.
    window = (
        Window.partitionBy(_LOCATION_KEY)
        .orderBy("moment", F.isnull("sign"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    signed_total = F.col("sign") * F.col("pickups_before")
    is_event = F.col("weeks_back") == 0
    return (
        union_all([boundaries, _count_pickups_per_interval(trips, boundaries)])
        .withColumn("pickups_before", coalesce_zero(F.sum("pickups").over(window)))
        .filter(F.isnotnull("sign"))
        .groupBy("event_id", "event_kind")
        .agg(
            sum_where(is_event, signed_total).alias("trip_count"),
            (sum_where(~is_event, signed_total) / baseline_weeks).alias(
                "baseline_trips"
            ),
        )
        .withColumn("uplift", F.try_divide("trip_count", "baseline_trips"))
    )


def _count_pickups_per_interval(trips: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Count valid ``pickups`` per location and interval. Intervals start at a boundary's ``moment`` or at midnight."""
    daily_bounds = boundaries.groupBy(
        _LOCATION_KEY, F.to_date("moment").alias("day")
    ).agg(F.collect_set("moment").alias("cuts"))
    pickups = (
        trips.filter(is_valid_trip())
        .select(
            "pickup_ts",
            F.explode(F.array_distinct(F.array("pu_location_id", F.lit(None)))).alias(
                _LOCATION_KEY
            ),
        )
        .withColumn("day", F.to_date("pickup_ts"))
    )
    latest_boundary = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("pickup_ts"))
    )
    return (
        join_null_safe(
            pickups, broadcast_if_small(daily_bounds), [_LOCATION_KEY, "day"], "left"
        )
        .groupBy(
            _LOCATION_KEY,
            F.coalesce(latest_boundary, F.col("day").cast("timestamp")).alias("moment"),
        )
        .agg(F.count("*").alias("pickups"))
    )
