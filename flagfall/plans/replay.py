"""Reprocess whole months when their source data is republished."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.control.staleness import SOURCE_REPUBLISHED
from flagfall.functions.dates import in_months
from flagfall.months import Month
from flagfall.operators.editions import group_months_by_revision
from flagfall.operators.silver import add_lineage_columns
from flagfall.plans.run import RunContext
from flagfall.plans.stages import run_stages
from flagfall.schemas import SOURCE_MONTH_KEYS


def load_edition(
    run: RunContext, service: str, edition: DataFrame, months: Sequence[Month]
) -> None:
    """Overwrite the bronze partitions for ``months`` with ``edition``, clearing any month it has no rows for.

    The rows already include their source month, so they can bypass the landing zone.
    """
    bronze_df = add_lineage_columns(
        edition.filter(in_months(months)), datetime.now(UTC)
    )
    run.lake.bronze[service].replace_partitions(
        bronze_df.hint("rebalance", *SOURCE_MONTH_KEYS), months
    )
    run.record_success("bronze", service, months)


def replay_revisions(
    run: RunContext,
    service: str,
    revisions_df: DataFrame,
    stages: Sequence[str] = ("silver", "gold"),
    months_by_revision: Mapping[int, Sequence[Month]] | None = None,
) -> None:
    """Apply ``revisions_df`` to bronze and the downstream ``stages`` in ascending ``revision`` order.

    Each revision overwrites its month partitions in full rather than upserting rows. Other months are unchanged.
    ``months_by_revision`` is only required when a revision has no rows for a month and should clear it.
    """
    for revision, months in sorted(
        (months_by_revision or group_months_by_revision(revisions_df)).items()
    ):
        reasons = {(service, month): SOURCE_REPUBLISHED for month in months}
        replay_run = replace(run, revision=revision, reasons=reasons)
        load_edition(
            replay_run,
            service,
            revisions_df.filter(F.col("revision") == revision).drop("revision"),
            months,
        )
        run_stages(replay_run, {service: months}, stages)
