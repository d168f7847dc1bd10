"""Data quality gate that validates each month independently before it is published to silver."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import dataset_month, in_months
from flagfall.functions.logic import any_of
from flagfall.months import Month
from flagfall.operators.combine import broadcast_if_small, union_all
from flagfall.operators.zones import TRIP_END_PREFIXES, join_pickup_dropoff_zones
from flagfall.plans.run import RunContext
from flagfall.schemas import SERVICE_MONTH_KEYS, SOURCE_MONTH_KEYS
from flagfall.session import run_in_parallel, create_local_df

log = logging.getLogger(__name__)


def evaluate_quality_gate(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the ``gate_status`` and supporting row counts for each service and month.

    A null pickup time or a zone ID missing from the lookup blocks the whole month. Outliers are only warnings.
    """
    known_zones = broadcast_if_small(
        zones.select("location_id", F.lit(True).alias("is_known"))
    )
    has_unknown_zone = any_of(
        F.isnotnull(f"{prefix}_location_id") & F.isnull(f"{prefix}_is_known")
        for prefix in TRIP_END_PREFIXES
    )
    is_blocked = F.col("null_pickup_rows") + F.col("unknown_zone_rows") > 0
    return (
        join_pickup_dropoff_zones(silver, known_zones)
        .groupBy(*SERVICE_MONTH_KEYS)
        .agg(
            dataset_month(),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("pickup_ts")).alias("null_pickup_rows"),
            F.count_if(has_unknown_zone).alias("unknown_zone_rows"),
            F.count_if(F.col("dq_warning_count") > 0).alias("warning_rows"),
        )
        .withColumn("gate_status", F.when(is_blocked, "blocked").otherwise("published"))
    )


def publish_passing_months(
    run: RunContext, candidates: dict[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Write each service's passing candidate months to silver, and return the gate results for all months.

    A blocked month is not written or recorded as successful, keeps any existing data, and does not block other months.
    """
    lake = run.lake
    gate_df = evaluate_quality_gate(union_all(candidates.values()), zones)
    results = sorted(gate_df.collect())
    results_df = create_local_df(lake.spark, results, gate_df.schema)
    for result in results:
        level = logging.WARNING if result.gate_status == "blocked" else logging.INFO
        log.log(level, "quality gate: %s", result.asDict())

    def publish_service(service: str) -> None:
        passing_months = [
            Month(result.source_year, result.source_month)
            for result in results
            if (result.service_type, result.gate_status) == (service, "published")
        ]
        passing_df = candidates[service].filter(in_months(passing_months))
        lake.silver[service].replace_partitions(
            passing_df.hint("rebalance", *SOURCE_MONTH_KEYS)
        )
        run.record_success("silver", service, passing_months)

    lake.table("ops/gate_results").append(
        results_df.withColumn("run_id", F.lit(run.run_id)).hint("rebalance")
    )
    run_in_parallel(
        lake.spark, [partial(publish_service, service) for service in candidates]
    )
    return results_df
