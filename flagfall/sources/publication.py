"""The publisher's source feed: trips by service and month, the zone lookup, and a file listing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.months import Month
from flagfall.operators.combine import union_all
from flagfall.schemas import SERVICES, SOURCE_MONTH_KEYS, require_service


def filter_loadable_files(listing_df: DataFrame) -> DataFrame:
    """Filter the listing to files with a known service and a valid month."""
    return listing_df.filter(
        F.col("service").isin(*SERVICES) & F.col("source_month").between(1, 12)
    )


@dataclass(frozen=True)
class SourceFeed:
    """The source data to ingest into a lake.

    ``trips`` maps each service to one DataFrame per source schema, with
    ``source_year`` and ``source_month`` added. ``listing`` is optional and gives each file's
    ``source_url`` and fingerprint, which is used to detect republished files. ``is_split`` indicates that
    the rows are already stored in one file per month, so landing them requires no shuffle.
    """

    trips: Mapping[str, Sequence[DataFrame]]
    zones: DataFrame | None = None
    listing: DataFrame | None = None
    is_split: bool = False

    def months(self, services: Sequence[str] | None = None) -> dict[str, list[Month]]:
        """Return the available months per service, from the listing if present, otherwise from the trip data."""
        services = [
            require_service(service)
            for service in (self.trips if services is None else services)
        ]
        if self.listing is not None:
            available_df = filter_loadable_files(self.listing)
        else:
            available_df = union_all(
                df.select(F.lit(service).alias("service"), *SOURCE_MONTH_KEYS)
                for service in services
                for df in self.trips[service]
            )
        month_rows = sorted(
            available_df.select("service", *SOURCE_MONTH_KEYS).distinct().collect()
        )
        return {
            service: [Month(*row[1:]) for row in month_rows if row.service == service]
            for service in services
        }
