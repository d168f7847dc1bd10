"""Sessionization of pickups into busy spells: sequences of pickups in a zone without a long gap.

Pickups are pre-aggregated into time buckets no longer than the maximum gap, so a bucket never spans two spells.
A zone has at most a few thousand buckets per month, so busy zones do not skew the sort.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.dates import (
    dataset_month,
    is_pickup_in_source_month,
    month_ordinal,
)
from flagfall.operators.combine import union_all
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.streaming.jobs import BatchwiseJob
from flagfall.streaming.state import RunningTotals

MAX_PICKUP_GAP = timedelta(minutes=15)
SPELL_COLUMNS = ("pu_location_id", "first_pickup_ts", "last_pickup_ts", "trip_count")
_BOUNDARY_PARTITION = "borders"


def bucket_pickups(
    trips_df: DataFrame, max_pause: timedelta = MAX_PICKUP_GAP
) -> DataFrame:
    """Aggregate pickups that fall in their source month into one partial spell per zone and ``max_pause`` time bucket."""
    pickup_micros = F.unix_micros("pickup_ts")
    bucket_width = max_pause // timedelta(microseconds=1)
    return (
        trips_df.filter(is_pickup_in_source_month() & F.isnotnull("pu_location_id"))
        .groupBy(
            "pu_location_id",
            *SOURCE_MONTH_KEYS,
            (pickup_micros - F.pmod(pickup_micros, F.lit(bucket_width))).alias("cell"),
        )
        .agg(
            *_pickup_range_aggs("pickup_ts", "pickup_ts"),
            F.count("*").alias("trip_count"),
        )
        .drop("cell")
    )


def join_spells(
    spells: DataFrame, keys: Sequence[str], max_pause: timedelta = MAX_PICKUP_GAP
) -> DataFrame:
    """Merge spells with the same key that overlap or are at most ``max_pause`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_pickup_ts")
    max_previous_end = F.max("last_pickup_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "follows_pause",
            F.col("first_pickup_ts") > max_previous_end + F.lit(max_pause),
        )
        .withColumn("spell", F.count_if("follows_pause").over(window))
        .groupBy(*keys, "spell")
        .agg(
            *_pickup_range_aggs("first_pickup_ts", "last_pickup_ts"),
            F.sum("trip_count").alias("trip_count"),
        )
        .drop("spell")
    )


class ZoneBusySpells(BatchwiseJob):
    """Maintains a table of each zone's spells of two or more pickups. A late pickup may extend or merge spells.

    A batch recomputes only the affected months. Spells near a month boundary, at most two per zone and
    month, are stored separately and merged across months into a dedicated partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_pause: timedelta = MAX_PICKUP_GAP
    ):
        super().__init__(spark, folder)
        self.max_pause = max_pause
        merge_within_month = partial(
            join_spells,
            keys=["pu_location_id", *SOURCE_MONTH_KEYS],
            max_pause=max_pause,
        )
        self.monthly = RunningTotals(
            spark, f"{self.folder}/monthly_spells", merge_within_month
        )
        self.border_spells = self.table("border_spells", *SOURCE_MONTH_KEYS)
        self.spells = self.table("spells", "segment")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        monthly_df, months = self.monthly.add(
            bucket_pickups(batch_df, self.max_pause), batch_id
        )
        max_gap = F.lit(self.max_pause)
        is_near_boundary = month_ordinal(
            F.col("first_pickup_ts") - max_gap
        ) != month_ordinal(F.col("last_pickup_ts") + max_gap)

        self.border_spells.replace_partitions(
            monthly_df.filter(is_near_boundary).hint("rebalance", *SOURCE_MONTH_KEYS)
        )
        interior_df = monthly_df.filter(~is_near_boundary).select(
            *SPELL_COLUMNS, dataset_month().alias("segment")
        )
        boundary_df = join_spells(
            self.border_spells.read(), ["pu_location_id"], self.max_pause
        )
        spells_df = union_all(
            [interior_df, boundary_df.withColumn("segment", F.lit(_BOUNDARY_PARTITION))]
        ).filter(F.col("trip_count") > 1)
        self.spells.replace_partitions(
            spells_df.hint("rebalance", "segment"), [(month.label,) for month in months]
        )

    def result(self) -> DataFrame:
        return self.spells.read().select(*SPELL_COLUMNS)


def _pickup_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("first_pickup_ts"),
        F.max(end_col).alias("last_pickup_ts"),
    ]
