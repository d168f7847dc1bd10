"""Jobs that each publish one layer of a lake, from the zone dimension to the quarantine table.

Each job builds its tables in a new lake. Data test failures are logged and stored but do not fail the job.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.dates import dataset_month
from flagfall.operators.combine import union_all
from flagfall.operators.editions import collect_source_months
from flagfall.operators.facts import fare_flags, build_trip_fact, union_trip_facts
from flagfall.operators.metrics import daily_metrics, hourly_zone_metrics
from flagfall.operators.quarantine import quarantine_trips
from flagfall.operators.silver import add_derived_columns, build_silver_trips
from flagfall.plans.ingestion import land_trips, load_zones
from flagfall.plans.replay import load_edition
from flagfall.plans.run import create_scratch_run
from flagfall.plans.stages import measure_quality, run_stage
from flagfall.quality.constraints import enforce_contract
from flagfall.schemas import (
    FACT_COLUMNS,
    FINGERPRINT_COLUMNS,
    SERVICE_MONTH_KEYS,
    SERVICES,
    SOURCE_MONTH_KEYS,
    UNIFIED_COLUMNS,
)
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.extracts import Extracts
from flagfall.sources.landing import landed_row_counts, relative_path, scan_month_range
from flagfall.sources.publication import SourceFeed

HISTORY_YEARS = (2013, 2023)


def zone_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the zone lookup as CSV, load it, and publish and test the zone dimension."""
    run = create_scratch_run(spark)
    load_zones(run, Extracts(spark, folder).table("zone_lookup"))
    return run.lake.zones.read()


def landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every listed dataset-month and report its path, row count and source listing fingerprint."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark)
    feed = extracts.listed_history()
    months_by_service = feed.months()
    land_trips(run, feed, months_by_service)

    join_keys = ["service", *SOURCE_MONTH_KEYS]
    paths = [
        (service, *month, relative_path(service, month))
        for service, months in months_by_service.items()
        for month in months
    ]
    return (
        create_local_df(
            spark,
            paths,
            "service string, source_year int, source_month int, landing_path string",
        )
        .join(feed.listing, join_keys)
        .join(landed_row_counts(spark, run.lake.root), join_keys, "left")
        .select(
            "service",
            dataset_month(),
            "landing_path",
            coalesce_zero("row_count").alias("row_count"),
            *(F.col(name).alias(f"source_{name}") for name in FINGERPRINT_COLUMNS),
        )
    )


def month_range_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the yellow files with each year's original schema and read the full range as one DataFrame."""
    run = create_scratch_run(spark)
    feed = SourceFeed({"yellow": Extracts(spark, folder).raw_history("yellow")})
    land_trips(run, feed, feed.months())
    return scan_month_range(spark, run.lake.root, "yellow", HISTORY_YEARS)


def bronze_yellow_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the yellow files and load them into bronze, adding only lineage columns."""
    return _build_bronze_table(Extracts(spark, folder), "yellow")


def bronze_green_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land the green files and load them into bronze, adding only lineage columns."""
    return _build_bronze_table(Extracts(spark, folder), "green")


def silver_yellow_build(spark: SparkSession, folder: str) -> DataFrame:
    """Conform yellow bronze into silver, adding date parts, ratios and quality flags."""
    return _build_silver_table(Extracts(spark, folder), "yellow")


def silver_green_build(spark: SparkSession, folder: str) -> DataFrame:
    """Conform green bronze into silver, adding date parts, ratios and quality flags."""
    return _build_silver_table(Extracts(spark, folder), "green")


def gold_yellow_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the yellow trip fact with zones, day-of-week attributes and fare flags, enforcing its schema contract."""
    return _build_fact_table(Extracts(spark, folder), "yellow")


def gold_green_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the green trip fact with zones, day-of-week attributes and fare flags, enforcing its schema contract."""
    return _build_fact_table(Extracts(spark, folder), "green")


def gold_unified_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the union of both services' trips as one fact table, without deduplicating."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark)
    zones = extracts.zones()
    facts = (
        build_trip_fact(_repartition_silver_by_month(extracts, service), zones, service)
        for service in SERVICES
    )
    trips = enforce_contract(union_trip_facts(*facts), UNIFIED_COLUMNS)
    run.publish({run.lake.unified_fact: trips})
    return run.lake.unified_fact.read()


def gold_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish demand, fare, distance, duration and quality metrics per service and day."""
    return _publish_metrics(
        "daily", daily_metrics(Extracts(spark, folder).described_trips())
    )


def gold_hourly_zone_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish demand, fare and quality metrics per service, hour and pickup zone."""
    extracts = Extracts(spark, folder)
    trips = fare_flags(add_derived_columns(extracts.trips()))
    return _publish_metrics("hourly", hourly_zone_metrics(trips, extracts.zones()))


def monthly_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the row count and the null, invalid and outlier rates of every dataset-month."""
    silver = Extracts(spark, folder).silver()
    run = create_scratch_run(spark)
    tasks = [
        partial(
            measure_quality,
            run,
            service,
            silver.filter(F.col("service_type") == service),
        )
        for service in SERVICES
    ]
    run_in_parallel(spark, tasks)
    return union_all(table.read() for table in run.lake.quality.values())


def quarantine_trip_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Copy anomalous trips into the quarantine table, with one reason per trip."""
    extracts = Extracts(spark, folder)
    run = create_scratch_run(spark)
    quarantined_trips = quarantine_trips(extracts.fact(), extracts.opened_at)
    run.publish(
        {run.lake.quarantine: quarantined_trips.hint("rebalance", *SERVICE_MONTH_KEYS)}
    )
    return run.lake.quarantine.read()


def _build_bronze_table(extracts: Extracts, service: str) -> DataFrame:
    run = create_scratch_run(extracts.spark)
    feed = SourceFeed({service: [extracts.raw_trips(service)]})
    months_by_service = feed.months()
    land_trips(run, feed, months_by_service)
    run_stage(run, "bronze", service, months_by_service[service])
    return run.lake.bronze[service].read()


def _build_silver_table(extracts: Extracts, service: str) -> DataFrame:
    run = create_scratch_run(extracts.spark, metrics=False)
    raw_trips = extracts.raw_trips(service)
    months = collect_source_months(raw_trips)
    load_tasks = [
        partial(load_zones, run, extracts.table("zone_lookup")),
        partial(load_edition, run, service, raw_trips, months),
    ]
    run_in_parallel(extracts.spark, load_tasks)
    run_stage(run, "silver", service, months)
    return run.lake.silver[service].read()


def _build_fact_table(extracts: Extracts, service: str) -> DataFrame:
    run = create_scratch_run(extracts.spark)
    load_zones(run, extracts.table("zone_lookup"))
    trips = build_trip_fact(
        _repartition_silver_by_month(extracts, service), run.lake.zones.read(), service
    )
    table = run.lake.fact[service]
    run.publish({table: enforce_contract(trips, FACT_COLUMNS[service])})
    return table.read()


def _repartition_silver_by_month(extracts: Extracts, service: str) -> DataFrame:
    """Build silver trips rebalanced by month for writing, shuffling before derived columns widen the rows."""
    return build_silver_trips(
        extracts.bronze(service).hint("rebalance", *SOURCE_MONTH_KEYS), service
    )


def _publish_metrics(name: str, metrics: DataFrame) -> DataFrame:
    """Materialize ``metrics`` once for both services, then filter the result into per-service tables.

    These tables are always fully overwritten, so they omit the monthly partitioning of a live lake.
    """
    run = create_scratch_run(metrics.sparkSession)
    unified_table = run.lake.table(f"gold/{name}").replace(metrics)
    unified_df = unified_table.read()
    outputs = {
        run.lake.table(f"gold/{name}_{service}"): unified_df.filter(
            F.col("service_type") == service
        )
        for service in SERVICES
    }
    run_in_parallel(
        run.lake.spark,
        [partial(run.verify, unified_table), partial(run.publish, outputs)],
    )
    return unified_df
