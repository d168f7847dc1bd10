"""Streaming jobs that consume trips from ``read_trip_stream``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.aggregates import share_of_total
from flagfall.functions.dates import (
    is_pickup_in_source_month,
    month_ordinal,
    in_pickup_dates,
    pickup_date,
    source_ordinal,
)
from flagfall.functions.logic import first_match
from flagfall.operators.combine import join_null_safe
from flagfall.operators.evolution import align
from flagfall.operators.facts import enrich_trips
from flagfall.operators.quarantine import quarantine_rules, quarantine_trips
from flagfall.operators.silver import add_derived_columns
from flagfall.quality.duplicates import IDENTITY
from flagfall.schemas import SOURCE_MONTH_KEYS, UNIFIED_SILVER_COLUMNS, to_ddl
from flagfall.session import checkpoint, run_in_parallel
from flagfall.streaming.jobs import BatchwiseJob, StreamJob, file_under_batch
from flagfall.streaming.state import BATCH_ID_COLUMN, AppendOnlyTable, RunningTotals


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


class SilverIngest(StreamJob):
    """Appends every incoming trip to a unified silver table for both services, partitioned by source month.

    The job is stateless. Spark's file sink logs each batch's files, so readers see each trip exactly once.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        silver_df = align(add_derived_columns(stream_df), UNIFIED_SILVER_COLUMNS)
        return (
            silver_df.writeStream.format("parquet")
            .partitionBy(*SOURCE_MONTH_KEYS)
            .option("path", f"{self.folder}/silver")
        )

    def result(self) -> DataFrame:
        silver_df = self.spark.read.schema(to_ddl(UNIFIED_SILVER_COLUMNS)).parquet(
            f"{self.folder}/silver"
        )
        return silver_df.select(*UNIFIED_SILVER_COLUMNS)


class HourlyZoneDemand(BatchwiseJob):
    """Aggregates pickups and revenue per service, hour and zone. Trips outside their source month go to a side table."""

    KEYS = ("service_type", "hour_start", "pu_location_id", *SOURCE_MONTH_KEYS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = RunningTotals(
            spark, f"{self.folder}/totals", partial(_sum_by_keys, keys=self.KEYS)
        )
        self.hourly = self.table("hourly", *SOURCE_MONTH_KEYS)
        self.diverted = self.table("diverted", BATCH_ID_COLUMN)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        reasons = {
            "undated": F.isnull("pickup_ts"),
            "late": month_ordinal("pickup_ts") < source_ordinal(),
        }
        out_of_month_df = batch_df.filter(~is_pickup_in_source_month()).withColumn(
            "divert_reason", first_match(reasons, default="future")
        )
        run_in_parallel(
            self.spark,
            [
                partial(file_under_batch, self.diverted, out_of_month_df, batch_id),
                partial(
                    self._count, batch_df.filter(is_pickup_in_source_month()), batch_id
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.hourly.read().drop(*SOURCE_MONTH_KEYS)

    def _count(self, trips_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            trips_df.withColumn("hour_start", F.date_trunc("hour", "pickup_ts"))
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("trip_count"),
                F.sum("total_amount").alias("total_amount_sum"),
            )
        )
        self.hourly.replace_partitions(self.totals.add(batch_totals_df, batch_id).rows)


class QuarantineMonitor(BatchwiseJob):
    """Routes suspect trips to a quarantine table, and counts all trips per month and reason (``none`` for valid trips)."""

    KEYS = ("service_type", "dataset_month", "quarantine_reason", *SOURCE_MONTH_KEYS)

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones
        self.quarantine = self.table("quarantine", BATCH_ID_COLUMN)
        self.totals = RunningTotals(
            spark, f"{self.folder}/totals", partial(_sum_by_keys, keys=self.KEYS)
        )
        self.counts = self.table("counts", *SOURCE_MONTH_KEYS)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(enrich_trips(add_derived_columns(stream_df), self.zones))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = quarantine_trips(batch_df, F.col("ingested_at"))
        tasks = [
            partial(file_under_batch, self.quarantine, quarantined_df, batch_id),
            partial(self._count, batch_df, batch_id),
        ]
        run_in_parallel(self.spark, tasks)

    def result(self) -> DataFrame:
        return self.counts.read().drop(*SOURCE_MONTH_KEYS)

    def _count(self, trips_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            trips_df.withColumn(
                "quarantine_reason", first_match(quarantine_rules(), default="none")
            )
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("row_count"),
                F.sum("total_amount").alias("total_amount_sum"),
            )
        )
        month_share = share_of_total(
            "row_count", "service_type", "dataset_month"
        ).alias("month_share")
        totals_df = self.totals.add(batch_totals_df, batch_id).rows
        self.counts.replace_partitions(
            totals_df.select(*self.KEYS, "row_count", month_share, "total_amount_sum")
        )


class TripDedup(BatchwiseJob):
    """Deduplicates trips, appending only the first occurrence. A trip resent with a different total is not a duplicate.

    The output table also serves as the deduplication state, so arbitrarily late duplicates and rows from a retried
    batch are both detected. Duplicates share a pickup time, so a batch is compared only with stored trips from the
    same pickup dates. The table is partitioned by month and sorted by date, which lets the scan skip other dates.
    """

    COLUMNS = (*IDENTITY, "total_amount")
    _UNDATED = -1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.trips = AppendOnlyTable(
            spark, f"{self.folder}/trips", "pickup_period", ["pickup_date"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period = F.coalesce(month_ordinal("pickup_ts"), F.lit(self._UNDATED)).alias(
            "pickup_period"
        )
        new_trips_df = checkpoint(
            batch_df.select(*self.COLUMNS).distinct().select("*", pickup_date(), period)
        )
        periods, dates = new_trips_df.agg(
            F.collect_set("pickup_period"), F.collect_set("pickup_date")
        ).first()
        self.trips.prepare(periods)
        if self.trips.table.exists():
            existing_df = self.trips.read(periods).filter(
                in_pickup_dates([*dates, None])
            )
            new_trips_df = join_null_safe(
                new_trips_df,
                existing_df.select(*self.COLUMNS),
                self.COLUMNS,
                "left_anti",
            )
        self.trips.add(new_trips_df)

    def result(self) -> DataFrame:
        return self.trips.table.read().select(*self.COLUMNS)
