"""Incremental refresh of daily aggregates after source months are replaced.

A source file can contain pickups from other months, and stored percentiles cannot be merged. Every date
in the old or new revision is therefore recomputed from all source months that contain it.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import in_pickup_dates
from flagfall.functions.logic import coalesce_false
from flagfall.functions.rules import is_valid_trip
from flagfall.operators.combine import union_all
from flagfall.operators.quantiles import exact_percentiles, value_histogram
from flagfall.quality.constraints import FailureCounter
from flagfall.schemas import PICKUP_MONTH_KEYS
from flagfall.sources.tables import Table

DAILY_KEYS = ["pickup_date"]

# Aggregates trips so that each output row belongs to a single pickup date.
Aggregator = Callable[[DataFrame], DataFrame]


def collect_affected_dates(*trip_dfs: DataFrame) -> list[date | None]:
    """Return the distinct pickup dates in ``trip_dfs``, including null. Dates are few enough to collect safely."""
    return [
        day
        for (day,) in union_all(trips.select(*DAILY_KEYS) for trips in trip_dfs)
        .distinct()
        .collect()
    ]


def refresh_daily_aggregates(
    table: Table,
    trips: DataFrame,
    dates: Collection[date | None],
    aggregate: Aggregator,
    tally: FailureCounter | None = None,
) -> None:
    """Recompute the rows for ``dates`` in ``table`` by applying ``aggregate`` to the trips on those dates.

    Dates with trips are upserted, and dates left without trips are deleted. Other rows are preserved.
    If the table is partitioned by pickup month, only the affected partitions are read and rewritten.
    If given, ``tally`` counts constraint failures in all written rows, including unchanged ones.
    """
    recomputed_df = aggregate(trips.filter(in_pickup_dates(dates)))
    unchanged_df = table.read().filter(~coalesce_false(in_pickup_dates(dates)))
    if table.partition_by == PICKUP_MONTH_KEYS:
        months = pickup_months(dates)
        output_df = repartition_by_pickup_month(
            unchanged_df.filter(table.within(months)).unionByName(recomputed_df)
        )
        table.replace_partitions(tally.watch(output_df) if tally else output_df, months)
    else:
        output_df = unchanged_df.unionByName(recomputed_df)
        table.replace(tally.watch(output_df) if tally else output_df)


def pickup_months(dates: Collection[date | None]) -> set[tuple[int | None, int | None]]:
    return {(day and day.year, day and day.month) for day in dates}


def repartition_by_pickup_month(metrics_df: DataFrame) -> DataFrame:
    """Repartition aggregates to write one file per month. File size is bounded by the number of hours and zones.

    A fixed partition count stops Spark from coalescing partitions, which would leave one task writing every small file.
    Months are assigned round-robin because hashing so few keys would distribute them unevenly.
    """
    num_partitions = metrics_df.sparkSession.sparkContext.defaultParallelism
    year, month = map(F.col, PICKUP_MONTH_KEYS)
    return metrics_df.repartitionById(
        num_partitions, F.pmod(coalesce_zero(year * 12 + month), F.lit(num_partitions))
    )


def daily_totals(trips: DataFrame) -> DataFrame:
    """Compute the trip count, valid trip count, and sum and exact median of ``total_amount`` per pickup date."""
    return exact_percentiles(
        value_histogram(
            trips, DAILY_KEYS, "total_amount", valid=F.count_if(is_valid_trip())
        ),
        DAILY_KEYS,
        {"median_total_amount": 50},
        F.sum("copies").alias("trip_count"),
        F.sum("valid").alias("valid_trip_count"),
        F.sum(F.col("value") * F.col("copies")).alias("total_amount_sum"),
    )
