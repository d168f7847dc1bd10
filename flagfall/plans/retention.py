"""Retention for landing files, gold trips and gold metrics. Bronze and silver retain their full history."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from flagfall.months import Month
from flagfall.plans.lake import Lake
from flagfall.schemas import SERVICES
from flagfall.sources.landing import list_landed_months, landing_path


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods for landing files and gold. Trips expire by source month and metrics by pickup month."""

    landing: timedelta = timedelta(days=14)
    gold_months: int = 12


DEFAULT_RETENTION_POLICY = RetentionPolicy()


def oldest_retained_month(
    lake: Lake, policy: RetentionPolicy = DEFAULT_RETENTION_POLICY
) -> Month | None:
    """Return the oldest source month to retain in gold, relative to the latest month across all services."""
    latest_month = max(
        (month for table in lake.fact.values() for month in table.months()),
        default=None,
    )
    return latest_month and latest_month.shift(1 - policy.gold_months)


def find_expired_paths(
    lake: Lake, now: datetime, policy: RetentionPolicy = DEFAULT_RETENTION_POLICY
) -> list[str]:
    """Return the paths of expired gold partitions and landing files, using only directory listings.

    Metrics with a null or future pickup date are retained.
    """
    cutoff = oldest_retained_month(lake, policy)
    expired = []
    for service in SERVICES:
        for table, prefix in (
            (lake.fact[service], ()),
            (lake.unified_fact, (service,)),
        ):
            expired += [
                table.partition_path([*prefix, *month])
                for month in table.months(*prefix)
                if month < cutoff
            ]
        landed_paths = (
            landing_path(lake.root, service, month)
            for month in list_landed_months(lake.spark, lake.root, service)
        )
        expired += [
            path
            for path in landed_paths
            if now - lake.files.last_modified(path) > policy.landing
        ]
    for table in (
        *lake.daily.values(),
        *lake.hourly.values(),
        lake.unified_daily,
        lake.unified_hourly,
    ):
        expired += [
            table.partition_path(month)
            for month in table.months()
            if cutoff and month < cutoff
        ]
    return expired


def apply_retention(
    lake: Lake,
    now: datetime,
    remove: Callable[[str], None],
    policy: RetentionPolicy = DEFAULT_RETENTION_POLICY,
) -> list[str]:
    """Call ``remove`` on each expired path and return the paths. Retained data is not read or rewritten.

    The library does not delete from a lake it does not own, so the lake's owner supplies ``remove``:
    a storage client's delete function, or ``Workspace.remove`` for a lake created by the same run.
    """
    expired = find_expired_paths(lake, now, policy)
    for path in expired:
        remove(path)
    return expired
