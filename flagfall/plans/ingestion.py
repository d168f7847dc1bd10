"""Ingestion of the source zone lookup and monthly trip files into the lake."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.control.fingerprints import record_observations
from flagfall.months import Month
from flagfall.operators.evolution import align
from flagfall.operators.zones import build_zone_dimension, zone_edition
from flagfall.plans.lake import Lake
from flagfall.plans.run import RunContext, MonthsByService
from flagfall.schemas import (
    OBSERVATION_COLUMNS,
    SOURCE_MONTH_KEYS,
    Columns,
    to_ddl,
    require_service,
)
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.landing import ZONE_LOOKUP_PATH, land_months, landing_path
from flagfall.sources.publication import SourceFeed
from flagfall.sources.zone_csv import lookup_fields, scan_zone_csv, write_zone_csv


def ingest(run: RunContext, publication: SourceFeed, work: MonthsByService) -> None:
    """Load the source feed's zone lookup, if present, and land the months in ``work``."""
    tasks = [partial(land_trips, run, publication, work)]
    if publication.zones is not None:
        tasks.insert(0, partial(load_zones, run, publication.zones))
    run_in_parallel(run.lake.spark, tasks)


def load_zones(run: RunContext, lookup: DataFrame) -> None:
    """Land and load the zone lookup, then overwrite the zone dimension. Skip all steps if the dimension is unchanged.

    Data quality checks are always blocking and run before the dimension is written: a duplicate ID would fan out fact rows.
    """
    lake = run.lake
    if lake.zones.exists() and lake.zone_edition() == zone_edition(
        build_zone_dimension(lookup_fields(lookup))
    ):
        return
    path = f"{lake.root}/{ZONE_LOOKUP_PATH}"
    write_zone_csv(lookup, path)
    lake.raw_zones.replace(scan_zone_csv(lake.spark, path, datetime.now(UTC)))
    zones = build_zone_dimension(lake.raw_zones.read())
    replace(run, blocking=True).verify(lake.zones, zones)
    lake.zones.replace(zones)


def land_trips(run: RunContext, publication: SourceFeed, work: MonthsByService) -> None:
    """Land the months in ``work``, log the ingestion stage, and record their fingerprints from the source listing.

    Fingerprints are recorded last: after that, a month no longer looks stale and only the stage log shows it in progress.
    """
    lake = run.lake
    work = {
        require_service(service): months for service, months in work.items() if months
    }
    tasks = [
        partial(
            land_months,
            lake.spark,
            lake.root,
            service,
            publication.trips[service],
            months,
            publication.is_split,
        )
        for service, months in work.items()
    ]
    landed = dict(zip(work, run_in_parallel(lake.spark, tasks), strict=True))
    for service, months in work.items():
        run.record_success("ingestion", service, months)
    if landed and publication.listing is not None:
        record_observations(
            lake.source_audit,
            lake.source_current,
            _build_observations(lake, publication.listing, landed),
        )


def _build_observations(
    lake: Lake, listing: DataFrame, landed: Mapping[str, Mapping[Month, Columns]]
) -> DataFrame:
    """Build one observation per landed file, with its landed schema and its fingerprint from the source listing."""
    column_names = ("service", *SOURCE_MONTH_KEYS, "landing_uri", "file_columns")
    file_rows = [
        (
            service,
            *month,
            landing_path(lake.root, service, month),
            _to_source_types(columns),
        )
        for service, schemas_by_month in landed.items()
        for month, columns in schemas_by_month.items()
    ]
    audit_fields = {
        "lake_root": lake.name,
        "observed_at": datetime.now(UTC),
        "audit_reason": "landing_ingest",
    }
    return (
        create_local_df(
            lake.spark,
            file_rows,
            to_ddl({name: OBSERVATION_COLUMNS[name] for name in column_names}),
        )
        .join(listing, ["service", *SOURCE_MONTH_KEYS])
        .withColumns({name: F.lit(value) for name, value in audit_fields.items()})
        .transform(align, OBSERVATION_COLUMNS)
    )


def _to_source_types(columns: Columns) -> list[tuple[str, str]]:
    """Convert column types to the source's type names, which do not distinguish ``timestamp_ntz`` from ``timestamp``."""
    return [(name, dtype.removesuffix("_ntz")) for name, dtype in columns.items()]
