"""Helpers for listing the source months in a trip table and selecting the latest revision of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import in_months
from flagfall.functions.logic import any_of
from flagfall.months import Month
from flagfall.schemas import SOURCE_MONTH_KEYS


def collect_source_months(df: DataFrame) -> list[Month]:
    """Return the distinct source months in ``df``, oldest first. Months are few enough to collect safely."""
    return sorted(
        Month(*row) for row in df.select(*SOURCE_MONTH_KEYS).distinct().collect()
    )


def group_months_by_revision(df: DataFrame) -> dict[int, list[Month]]:
    """Map each ``revision`` to its source months, in ascending revision order."""
    rows = df.select("revision", *SOURCE_MONTH_KEYS).distinct().collect()
    months_by_revision: dict[int, list[Month]] = {}
    for revision, year, month in sorted(rows):
        months_by_revision.setdefault(revision, []).append(Month(year, month))
    return months_by_revision


def get_latest_revisions(df: DataFrame) -> tuple[DataFrame, list[Month]]:
    """Return the rows from the latest revision of each republished month, and the list of those months.

    Revisions are selected with a scan filter rather than a join to avoid shuffling the trips.
    """
    latest = group_months_by_revision(
        df.groupBy(*SOURCE_MONTH_KEYS).agg(F.max("revision").alias("revision"))
    )
    is_latest = any_of(
        (F.col("revision") == revision) & in_months(months)
        for revision, months in latest.items()
    )
    return df.filter(is_latest).drop("revision"), sorted(
        month for months in latest.values() for month in months
    )
