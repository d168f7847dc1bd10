"""Calendar expressions for pickup times and source months."""

from collections.abc import Collection, Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of, first_match, coalesce_false
from flagfall.months import Month

# Business calendar: months per season, and inclusive hour ranges for day parts and rush hours.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}
DAY_PARTS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 21)}
MORNING_RUSH = (7, 9)
EVENING_RUSH = (16, 19)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def season_of(timestamp: Column | str) -> Column:
    month = F.month(timestamp)
    return first_match({name: month.isin(*months) for name, months in SEASONS.items()})


def day_part_of(hour: Column) -> Column:
    """Map an hour to its day part. Nulls and hours outside ``DAY_PARTS`` default to night."""
    return first_match(
        {name: hour.between(*hours) for name, hours in DAY_PARTS.items()},
        default="night",
    )


def is_weekend(timestamp: Column | str) -> Column:
    return coalesce_false(F.weekday(timestamp) >= _SATURDAY)


def is_rush_hour(timestamp: Column | str) -> Column:
    hour = F.hour(timestamp)
    return coalesce_false(
        ~is_weekend(timestamp)
        & (hour.between(*MORNING_RUSH) | hour.between(*EVENING_RUSH))
    )


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive date range into one row per date, or no rows if either bound is null."""
    return F.explode(F.sequence(start_date, end_date))


def pickup_date() -> Column:
    return F.to_date("pickup_ts").alias("pickup_date")


def pickup_month_start() -> Column:
    """Return the first day of the pickup month. A date is a cheaper grouping key than a string label."""
    return F.trunc(F.to_date("pickup_ts"), "month").alias("month_start")


def trip_month() -> Column:
    """Format ``month_start`` as ``YYYY-MM``."""
    return F.date_format("month_start", "yyyy-MM").alias("trip_month")


def month_ordinal(timestamp: Column | str) -> Column:
    """Return the ``Month.ordinal`` of a date or timestamp."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def source_ordinal() -> Column:
    """Return the ``Month.ordinal`` of a row's source month."""
    return F.col("source_year") * 12 + F.col("source_month") - 1


def dataset_month() -> Column:
    """Format a row's source month as ``YYYY-MM``."""
    return F.concat_ws(
        "-", F.lpad("source_year", 4, "0"), F.lpad("source_month", 2, "0")
    ).alias("dataset_month")


def in_months(months: Iterable[Month]) -> Column:
    """Build a source month filter that supports partition pruning and Parquet predicate pushdown."""
    return any_of(
        (F.col("source_year") == year)
        & F.col("source_month").isin([month.month for month in months_in_year])
        for year, months_in_year in groupby(
            sorted(months), key=lambda month: month.year
        )
    )


def in_pickup_dates(dates: Collection[date | None]) -> Column:
    """Build a pickup date filter that supports Parquet predicate pushdown. ``None`` matches null dates."""
    matches_date = F.col("pickup_date").isin([day for day in dates if day is not None])
    return matches_date | F.isnull("pickup_date") if None in dates else matches_date


def is_pickup_in_source_month() -> Column:
    """Check whether a trip's pickup falls in the month of its source file."""
    return coalesce_false(month_ordinal("pickup_ts") == source_ordinal())
