"""Read input tables from a directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.dates import dataset_month, in_months
from flagfall.operators.combine import union_all
from flagfall.operators.editions import get_latest_revisions
from flagfall.operators.facts import enrich_trips
from flagfall.operators.silver import conform, add_derived_columns, add_lineage_columns
from flagfall.operators.zones import build_zone_dimension
from flagfall.schemas import (
    SERVICE_MONTH_KEYS,
    SERVICES,
    UNIFIED_COLUMNS,
    require_service,
)
from flagfall.session import prepare
from flagfall.sources.files import normalize_root
from flagfall.sources.publication import SourceFeed

# Tables holding the files that predate a service's current schema.
ARCHIVE_TABLES = {"yellow": ("yellow_archive",)}


class Extracts:
    """The input tables, and the trip views built directly on them for reports.

    The views apply the same transformations as the lake's stages but are not materialized, so a report
    scans only the source columns that it uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = normalize_root(folder)
        self.opened_at = datetime.now(UTC)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def records(self, name: str) -> DataFrame:
        """Read a table, casting its ``timestamp_ntz`` columns to UTC timestamps."""
        df = self.table(name)
        return df.withColumns(
            {
                column: F.col(column).cast("timestamp")
                for column, dtype in df.dtypes
                if dtype == "timestamp_ntz"
            }
        )

    def raw_trips(self, service: str) -> DataFrame:
        """Read the original version of a service's files in their source schema."""
        return self.table(f"{require_service(service)}_trips")

    def raw_by_service(self) -> dict[str, DataFrame]:
        return {service: self.raw_trips(service) for service in SERVICES}

    def raw_history(self, service: str) -> list[DataFrame]:
        """Read the original version of all of a service's files as one DataFrame per schema, oldest first."""
        return [
            *map(self.table, ARCHIVE_TABLES.get(service, ())),
            self.raw_trips(service),
        ]

    def zones(self) -> DataFrame:
        return build_zone_dimension(self.table("zone_lookup"))

    def trips(self) -> DataFrame:
        """Union the trips of both services, conformed to canonical column names and types."""
        return union_all(
            conform(raw_df, service)
            for service, raw_df in self.raw_by_service().items()
        )

    def described_trips(self) -> DataFrame:
        """Return the trip fact without file lineage columns, which Spark would fetch for every row even if unused."""
        return enrich_trips(add_derived_columns(self.trips()), self.zones()).select(
            "*", dataset_month()
        )

    def bronze(self, service: str) -> DataFrame:
        return add_lineage_columns(self.raw_trips(service), self.opened_at)

    def silver(self, by_month: bool = False) -> DataFrame:
        """Return silver trips. ``by_month`` rebalances for a write by service and month while rows are still narrow."""
        trips_df = union_all(
            conform(self.bronze(service), service) for service in SERVICES
        )
        return add_derived_columns(
            trips_df.hint("rebalance", *SERVICE_MONTH_KEYS) if by_month else trips_df
        )

    def fact(self, by_month: bool = False) -> DataFrame:
        return enrich_trips(self.silver(by_month), self.zones()).select(
            *UNIFIED_COLUMNS
        )

    def first_editions(self, services: Sequence[str] = SERVICES) -> SourceFeed:
        """Return a source feed of the original trip tables and the zone lookup."""
        return SourceFeed(
            {service: [self.raw_trips(service)] for service in services},
            self.table("zone_lookup"),
        )

    def listed_history(self) -> SourceFeed:
        """Return a source feed of all original files, including archives, with the publisher's listing."""
        trips_by_service = {service: self.raw_history(service) for service in SERVICES}
        return SourceFeed(trips_by_service, listing=self.table("source_files"))

    def present_editions(self) -> SourceFeed:
        """Return the current source feed: each month's latest revision, or the original if never reissued."""
        original_feed = self.listed_history()
        reissued_df, reissued_months = get_latest_revisions(
            self.table("yellow_reissues")
        )
        yellow_dfs = [
            reissued_df,
            *(
                df.filter(~in_months(reissued_months))
                for df in original_feed.trips["yellow"]
            ),
        ]
        return SourceFeed(
            {**original_feed.trips, "yellow": yellow_dfs},
            self.table("zone_lookup"),
            original_feed.listing,
        )
