"""Scheduled catch-up job that loads new months and reprocesses stale or republished ones."""

from collections.abc import Container, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flagfall.control.fingerprints import record_observations
from flagfall.control.queue import complete_requests, submit_requests
from flagfall.control.staleness import SOURCE_REPUBLISHED, find_stale_partitions
from flagfall.months import Month
from flagfall.plans.ingestion import ingest
from flagfall.plans.lake import Lake
from flagfall.plans.recovery import MonthState, month_states
from flagfall.plans.run import RunContext, MonthsByService
from flagfall.plans.stages import run_stages
from flagfall.plans.unify import unify
from flagfall.plans.versions import SilverVersion
from flagfall.schemas import (
    FINGERPRINT_COLUMNS,
    OBSERVATION_COLUMNS,
    SERVICES,
    SOURCE_MONTH_KEYS,
    to_ddl,
    require_service,
)
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.landing import list_landed_months
from flagfall.sources.publication import SourceFeed, filter_loadable_files


def catch_up(
    lake: Lake,
    publication: SourceFeed,
    *,
    start_year: int,
    end: Month,
    version: str,
    services: Sequence[str] = SERVICES,
    blocking: bool = True,
    silver_versions: Sequence[SilverVersion] = (),
) -> DataFrame:
    """Process all stale months in ``lake`` through to gold, update the control tables, and return the stale months.

    A month that is stale only because of a code change is rebuilt from its landed file, if that still exists.
    The run also resumes incomplete months from earlier runs and propagates zone lookup changes to gold.
    It is idempotent: an immediate rerun is a no-op.
    """
    listing = filter_loadable_files(publication.listing).filter(
        F.col("service").isin([*map(require_service, services)])
    )
    stale_df = _find_stale_months(lake, listing, start_year, end, version)
    stale_rows = sorted(stale_df.collect())
    plan_df = create_local_df(lake.spark, stale_rows, stale_df.schema)
    reasons = {
        (row.service, _month_from_row(row)): row.reprocess_reason for row in stale_rows
    }
    if any(reasons.values()):
        submit_requests(
            lake.reprocess_queue, _build_reprocess_requests(plan_df, listing, version)
        )

    landed = {
        (service, month)
        for service in services
        for month in list_landed_months(lake.spark, lake.root, service)
    }
    incomplete_states = _find_incomplete_months(lake, publication, services, landed)
    reasons = {
        (state.service, state.month): state.reason for state in incomplete_states
    } | reasons
    months_to_ingest = {
        (row.service, _month_from_row(row))
        for row in stale_rows
        if row.start_stage == "ingestion"
    }
    run = RunContext(
        lake, version, blocking, reasons=reasons, silver_versions=silver_versions
    )
    ingest(
        run,
        publication,
        _group_months_by_service(months_to_ingest | (reasons.keys() - landed)),
    )
    run_stages(run, _group_months_by_service(reasons))
    if not reasons:
        complete_requests(lake.reprocess_queue, lake.stage_log.read())
    unify(run)
    return plan_df


def import_control_records(
    lake: Lake, stage_log: DataFrame, observations: DataFrame, requests: DataFrame
) -> None:
    """Import the records from external control tables whose ``lake_root`` matches this lake's name."""
    matches_lake = F.col("lake_root") == lake.name

    def import_queue() -> None:
        submit_requests(lake.reprocess_queue, requests.filter(matches_lake))
        complete_requests(lake.reprocess_queue, stage_log.filter(matches_lake))

    run_in_parallel(
        lake.spark,
        [
            lambda: lake.stage_log.append(stage_log.filter(matches_lake)),
            lambda: record_observations(
                lake.source_audit,
                lake.source_current,
                observations.filter(matches_lake),
            ),
            import_queue,
        ],
    )


def _find_stale_months(
    lake: Lake, listing: DataFrame, start_year: int, end: Month, version: str
) -> DataFrame:
    lake_df = create_local_df(lake.spark, [(lake.name,)], "lake_root string")
    if lake.source_current.exists():
        observations = lake.source_current.read()
    else:
        observations = create_local_df(lake.spark, [], to_ddl(OBSERVATION_COLUMNS))
    stage_log = lake.stage_log.read()
    return find_stale_partitions(
        lake_df,
        listing,
        stage_log,
        observations,
        start_year=start_year,
        end=end,
        version=version,
    )


def _find_incomplete_months(
    lake: Lake,
    publication: SourceFeed,
    services: Sequence[str],
    landed: Container[tuple[str, Month]],
) -> list[MonthState]:
    """Return the months that were started under this lake root but never reached gold.

    A new revision stops looking stale once it has landed, so only the control records show that it is still pending.
    Records imported without their data are skipped, since there is nothing to resume.
    """
    incomplete_states = [
        state
        for state in month_states(lake)
        if state.service in services and not state.is_finished
    ]
    if not incomplete_states:
        return []
    available = publication.months(services)
    reloadable = {
        service: set(lake.bronze[service].months()) & set(available[service])
        for service in services
    }
    return [
        state
        for state in incomplete_states
        if (state.service, state.month) in landed
        or state.month in reloadable[state.service]
    ]


def _build_reprocess_requests(
    plan_df: DataFrame, listing: DataFrame, version: str
) -> DataFrame:
    """Build a request for each month to reprocess, using its fingerprint from the current source listing."""
    reason = F.col("reprocess_reason")
    return (
        plan_df.filter(reason.isNotNull())
        .join(listing, ["service", *SOURCE_MONTH_KEYS])
        .withColumns(
            {
                "requested_at": F.lit(datetime.now(UTC)),
                "reason": reason,
                "requested_by": F.when(
                    reason == SOURCE_REPUBLISHED, "source_audit"
                ).otherwise("version_audit"),
                "transformation_version": F.lit(version),
                **{f"source_{name}": F.col(name) for name in FINGERPRINT_COLUMNS},
            }
        )
    )


def _month_from_row(row: Row) -> Month:
    return Month(row.source_year, row.source_month)


def _group_months_by_service(
    service_months: Iterable[tuple[str, Month]],
) -> MonthsByService:
    months_by_service: dict[str, list[Month]] = {}
    for service, month in sorted(service_months):
        months_by_service.setdefault(service, []).append(month)
    return months_by_service
