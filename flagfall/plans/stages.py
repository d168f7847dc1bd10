"""Pipeline stages from landing to gold.

Each stage reads only persisted tables, so it can run independently, and overwrites only the requested
months, so it is idempotent. A stage processes all months of a service in one Spark job. Landing
files are already partitioned by month, so trips reach gold without a shuffle.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from flagfall.control.queue import complete_requests
from flagfall.functions.dates import in_months
from flagfall.months import Month
from flagfall.operators.facts import build_trip_fact
from flagfall.operators.metrics import partition_quality
from flagfall.operators.silver import add_lineage_columns
from flagfall.plans.metrics import publish_metrics
from flagfall.plans.run import RunContext, MonthsByService
from flagfall.plans.versions import GOLD_SOURCE_VERSION, SilverVersion
from flagfall.quality.constraints import enforce_contract
from flagfall.schemas import FACT_COLUMNS, require_service
from flagfall.session import run_in_parallel
from flagfall.sources.landing import scan_landed
from flagfall.sources.parquet import regroup_scans_by_month


def load_bronze(run: RunContext, service: str, months: Sequence[Month]) -> None:
    """Load landing files into bronze, adding lineage columns and preserving each file's schema."""
    lake, bronze = run.lake, run.lake.bronze[service]
    scans = scan_landed(lake.spark, lake.root, service, months)
    for scan in regroup_scans_by_month(
        [
            scan._replace(rows=add_lineage_columns(scan.rows, datetime.now(UTC)))
            for scan in scans
        ]
    ):
        bronze.replace_partitions(*scan)
    if not bronze.exists():
        bronze.append(lake.no_bronze(service))


def build_silver(run: RunContext, service: str, months: Sequence[Month]) -> None:
    """Conform bronze months into each configured silver version, validate them and compute quality metrics."""
    versions = {
        version.number: version
        for version in run.silver_versions
        if version.service == service
    }
    failure_counter = run.tally(run.lake.silver[service])
    silver = versions.pop(GOLD_SOURCE_VERSION, SilverVersion(service)).write(
        run.lake, months, run.limits, failure_counter
    )
    written_df = silver.read().filter(in_months(months))
    metric_tasks = (
        [partial(measure_quality, run, service, written_df, months)]
        if run.metrics
        else []
    )
    rollout_tasks = [
        partial(roll_out, run, version, months) for version in versions.values()
    ]
    run.verify_before(
        [*metric_tasks, *rollout_tasks], silver, written_df, failure_counter
    )


def roll_out(
    run: RunContext, version: SilverVersion, months: Sequence[Month] | None = None
) -> None:
    """Backfill one silver version from bronze, for all months by default. Other tables are unchanged.

    The standard silver checks apply, except those on columns the version drops.
    """
    lake, service = run.lake, version.service
    months = lake.bronze[service].months() if months is None else months
    table = version.write(lake, months, run.limits)
    checks = [
        check
        for check in run.suite.get(lake.silver[service].name, ())
        if check.column in version.columns
    ]
    run.verify(table, table.read().filter(in_months(months)), checks)


def measure_quality(
    run: RunContext, service: str, silver: DataFrame, months: Sequence[Month] = ()
) -> None:
    """Overwrite the quality metrics for each month in ``silver``, clearing them for ``months`` with no trips."""
    run.verify(
        run.lake.quality[service].replace_partitions(partition_quality(silver), months)
    )


def build_gold(run: RunContext, service: str, months: Sequence[Month]) -> None:
    """Load silver months into the service's fact table, validate them and refresh its metrics."""
    lake, fact = run.lake, run.lake.fact[service]
    trips = build_trip_fact(
        lake.silver[service].read().filter(in_months(months)),
        lake.zones.read(),
        service,
        run.limits,
    )
    failure_counter = run.tally(fact)
    fact.replace_partitions(
        failure_counter.watch(enforce_contract(trips, FACT_COLUMNS[service])), months
    )
    metric_tasks = (
        [partial(publish_metrics, run, service, months)] if run.metrics else []
    )
    run.verify_before(
        metric_tasks, fact, fact.read().filter(in_months(months)), failure_counter
    )


STAGE_BUILDERS = {"bronze": load_bronze, "silver": build_silver, "gold": build_gold}


def run_stage(
    run: RunContext, stage: str, service: str, months: Sequence[Month]
) -> None:
    """Run one stage for the given service and months, then record its success."""
    STAGE_BUILDERS[stage](run, require_service(service), months)
    run.record_success(stage, service, months)


def run_stages(
    run: RunContext,
    months_by_service: MonthsByService,
    stages: Sequence[str] = tuple(STAGE_BUILDERS),
) -> None:
    """Run ``stages`` in order for each service's months, processing services in parallel."""

    def run_service(service: str) -> None:
        for stage in stages:
            run_stage(run, stage, service, months_by_service[service])

    run_in_parallel(
        run.lake.spark, [partial(run_service, service) for service in months_by_service]
    )
    if months_by_service and "gold" in stages:
        complete_requests(run.lake.reprocess_queue, run.lake.stage_log.read())
