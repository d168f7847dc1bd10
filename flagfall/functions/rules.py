"""Data quality rules for trip validity, outliers and plausibility. Expressions expect conformed column names."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive upper bounds for data quality checks, in seconds, miles and currency units."""

    max_seconds: int = 86_400
    max_distance: float = 100
    max_total: float = 1_000
    max_fare: float = 750
    outlier_seconds: int = 14_400
    outlier_distance: float = 60
    outlier_total: float = 300


DEFAULT_THRESHOLDS = QualityThresholds()


def duration_seconds() -> Column:
    """Dropoff minus pickup, both cut to whole seconds. Faulty clocks make it negative."""
    return F.unix_seconds("dropoff_ts") - F.unix_seconds("pickup_ts")


def duration_minutes() -> Column:
    """Return the trip duration in minutes, rounded to six decimals.

    A second is 50,000/3 millionths of a minute, so rounding ties cannot occur and ``rint`` is
    exact. This avoids the per-row decimal arithmetic of ``round``.
    """
    return F.rint(duration_seconds() * 50_000 / 3) / 1_000_000


def validity_rules(
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Column]:
    """Return the trip validity conditions keyed by flag name. Null inputs produce null."""
    return {
        "is_valid_duration": duration_seconds().between(0, thresholds.max_seconds),
        "is_valid_distance": F.col("trip_distance").between(0, thresholds.max_distance),
        "is_valid_total_amount": F.col("total_amount").between(0, thresholds.max_total),
    }


def outlier_rules(
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> dict[str, Column]:
    """Return the outlier warning conditions keyed by flag name. Null inputs produce null."""
    return {
        "is_outlier_trip_duration": duration_seconds() > thresholds.outlier_seconds,
        "is_outlier_trip_distance": F.col("trip_distance")
        > thresholds.outlier_distance,
        "is_outlier_total_amount": F.col("total_amount") > thresholds.outlier_total,
    }


def is_valid_trip(thresholds: QualityThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return true for a valid trip, otherwise false or null. Nulls are preserved to allow predicate pushdown."""
    return all_of(validity_rules(thresholds).values())


def has_valid_speed(thresholds: QualityThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check that distance and duration are both positive and not outliers, so the trip's speed is usable."""
    distance = F.col("trip_distance")
    has_valid_distance = (distance > 0) & (distance <= thresholds.outlier_distance)
    return has_valid_distance & duration_seconds().between(
        1, thresholds.outlier_seconds
    )


def is_zero_or_null(column: str) -> Column:
    return F.coalesce(F.col(column) == 0, F.lit(True))
