"""Data tests for every table in a lake, declared separately from the code that builds the tables."""

from collections.abc import Mapping, Sequence

from flagfall.functions.dates import SEASONS
from flagfall.quality.constraints import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from flagfall.schemas import SERVICES

Suite = Mapping[str, Sequence[Check]]


def _not_null_checks(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


_ZONE_RELATIONSHIP_CHECKS = [
    Relationship(column, "zones", "location_id")
    for column in ("pu_location_id", "do_location_id")
]
_TRIP_CHECKS = [
    *_not_null_checks("pickup_ts", "pickup_date", "is_valid_trip", "dq_warning_count"),
    *_ZONE_RELATIONSHIP_CHECKS,
]
_DAILY_CHECKS = _not_null_checks("pickup_date", "trip_count")
_HOURLY_CHECKS = _not_null_checks("pickup_date", "pickup_hour", "pu_location_id")


def _build_service_checks(service: str) -> dict[str, list[Check]]:
    trip_checks = [*_TRIP_CHECKS, AcceptedValues("service_type", (service,))]
    return {
        f"silver_{service}": [
            *trip_checks,
            *_not_null_checks("source_year", "source_month", "dataset_month"),
            AcceptedValues("season_name", tuple(SEASONS)),
        ],
        f"quality_{service}": _not_null_checks(
            "metric_year", "metric_month", "dataset_month", "row_count"
        ),
        f"trips_{service}": [
            *trip_checks,
            *_not_null_checks("pickup_year", "pickup_month", "dow", "is_weekend"),
        ],
        f"daily_{service}": _DAILY_CHECKS,
        f"hourly_{service}": _HOURLY_CHECKS,
    }


DATA_TESTS: Suite = {
    "zones": [
        Unique("location_id"),
        *_not_null_checks(
            "location_id",
            "borough",
            "zone_name",
            "service_zone",
            "is_airport_zone",
            "is_mapped_zone",
        ),
    ],
    **{
        table: checks
        for service in SERVICES
        for table, checks in _build_service_checks(service).items()
    },
    "trips": _not_null_checks("service_type", "pickup_ts", "pickup_date"),
    "daily": _DAILY_CHECKS,
    "hourly": _HOURLY_CHECKS,
    "quarantine": _not_null_checks(
        "service_type",
        "dataset_month",
        "pickup_ts",
        "quarantine_reason",
        "quarantined_at",
    ),
}


def without_relationships(suite: Suite) -> Suite:
    """Return ``suite`` without its relationship checks, for a lake that has no zone dimension."""
    return {
        name: [check for check in checks if not isinstance(check, Relationship)]
        for name, checks in suite.items()
    }
