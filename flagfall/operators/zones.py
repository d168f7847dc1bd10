"""Zone dimension and zone enrichment for trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import coalesce_false
from flagfall.operators.combine import broadcast_if_small

# Lowercased sentinel values that the lookup uses for unknown or out-of-city locations.
UNKNOWN_BOROUGHS = ("unknown", "n/a")
OUT_OF_CITY_BOROUGH = "ewr"
UNKNOWN_ZONE_NAME = "n/a"

TRIP_END_PREFIXES = ("pu", "do")
ROUTE_KEYS = ("pu_location_id", "do_location_id")


def build_zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension with one row per lookup row, flagging in-city airports and mapped zones."""
    borough = F.lower("borough")
    name = F.lower("zone_name")
    has_borough = ~borough.isin(*UNKNOWN_BOROUGHS)
    return lookup.select(
        F.col("locationid").alias("location_id"),
        "borough",
        "zone_name",
        "service_zone",
        coalesce_false(
            has_borough & (borough != OUT_OF_CITY_BOROUGH) & name.contains("airport")
        ).alias("is_airport_zone"),
        coalesce_false(has_borough & (name != UNKNOWN_ZONE_NAME)).alias(
            "is_mapped_zone"
        ),
    )


def zone_edition(zones: DataFrame) -> str:
    """Return a fingerprint of the zone dimension for change detection, independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    return "{}:{}".format(*zones.agg(F.count("*"), F.sum(row_hash)).first())


def prefix_zone_columns(zones: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column of a table keyed by ``location_id`` with ``pu`` (pickup) or ``do`` (dropoff)."""
    return zones.toDF(*(f"{prefix}_{name}" for name in zones.columns))


def join_pickup_dropoff_zones(
    trips: DataFrame, zones: DataFrame, how: str = "left"
) -> DataFrame:
    """Join trips to a table keyed by ``location_id``, once for the pickup zone and once for the dropoff zone."""
    for prefix in TRIP_END_PREFIXES:
        trips = trips.join(
            prefix_zone_columns(zones, prefix), f"{prefix}_location_id", how
        )
    return trips


def with_pickup_borough(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the pickup zone's ``borough``. The default inner join drops trips with a null or unmatched zone ID."""
    boroughs = zones.select(F.col("location_id").alias("pu_location_id"), "borough")
    return trips.join(broadcast_if_small(boroughs), "pu_location_id", how)


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone attributes. Null or unmatched IDs are unmapped, non-airport and have null names."""
    flags = {}
    for prefix in TRIP_END_PREFIXES:
        flags[f"{prefix}_is_airport_zone"] = coalesce_false(
            F.col(f"{prefix}_is_airport_zone")
        )
        flags[f"has_unmapped_{prefix}_zone"] = ~coalesce_false(
            F.col(f"{prefix}_is_mapped_zone")
        )
    joined_df = join_pickup_dropoff_zones(trips, broadcast_if_small(zones))
    return joined_df.withColumns(flags).drop("pu_is_mapped_zone", "do_is_mapped_zone")


def route_flags(enriched: DataFrame) -> DataFrame:
    """Flag airport, intra-borough and inter-borough trips. Both borough flags are false if either borough is null."""
    same_borough = F.col("pu_borough") == F.col("do_borough")
    return enriched.withColumns(
        {
            "is_airport_trip": F.col("pu_is_airport_zone")
            | F.col("do_is_airport_zone"),
            "is_intra_borough_trip": coalesce_false(same_borough),
            "is_inter_borough_trip": coalesce_false(~same_borough),
        }
    )
