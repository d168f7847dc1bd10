"""Pipeline run context: settings, data quality checks and stage success records."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.rules import DEFAULT_THRESHOLDS, QualityThresholds
from flagfall.months import Month
from flagfall.plans.lake import Lake
from flagfall.plans.versions import SilverVersion
from flagfall.quality.constraints import (
    Check,
    FailureCounter,
    ParentTables,
    Relationship,
    count_failures,
)
from flagfall.quality.suite import DATA_TESTS, Suite
from flagfall.session import run_in_parallel
from flagfall.sources.tables import Table
from flagfall.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Bump this when a transformation change requires rebuilding previously processed months.
VERSION = "v3"

# Logged after the four main stages, when gold is restated for revised zones or copied to the unified tables.
RESTATED_STAGE = "restated"
UNIFIED_STAGE = "unified"

# The months to process, by service.
MonthsByService = Mapping[str, Sequence[Month]]


class DataQualityError(Exception):
    """Raised when a table fails its data quality checks in a blocking run."""


@dataclass(frozen=True)
class RunContext:
    """Settings and state shared by the stages of a run.

    ``version`` identifies the transformation code; months built by another version are considered stale.
    A ``blocking`` run raises on a failed check, before building downstream tables or recording success;
    a non-blocking run only warns. If ``metrics`` is false, only the trip-level tables are built.
    ``reasons`` maps (service, month) to a reprocessing reason. ``revision`` is the source revision being loaded.
    ``silver_versions`` are updated alongside standard silver.
    """

    lake: Lake
    version: str
    blocking: bool = True
    metrics: bool = True
    limits: QualityThresholds = DEFAULT_THRESHOLDS
    suite: Suite = field(default_factory=lambda: DATA_TESTS)
    reasons: Mapping[tuple[str, Month], str | None] = field(default_factory=dict)
    silver_versions: Sequence[SilverVersion] = ()
    revision: int | None = None
    attempt: int = 1
    run_id: str = field(default_factory=lambda: uuid4().hex)

    def tally(self, table: Table) -> FailureCounter:
        """Create a failure counter for the checks on ``table``. Observe one write with it, then pass it to ``verify``."""
        checks = self.suite.get(table.name, ())
        return FailureCounter(checks, self._parents(checks))

    def verify(
        self,
        table: Table,
        df: DataFrame | None = None,
        checks: Sequence[Check] | None = None,
        tally: FailureCounter | None = None,
    ) -> None:
        """Run the checks for ``table`` on ``df`` (default: the whole table) and record the results.

        If given, ``tally`` must have observed the write of exactly those rows.
        """
        checks = self.suite.get(table.name, ()) if checks is None else checks
        df = table.read() if df is None else df
        failures = count_failures(
            df, checks, self._parents(checks), table.partition_by, tally
        )
        context = {
            "table_name": table.name,
            "run_id": self.run_id,
            "checked_at": datetime.now(UTC),
        }
        self.lake.check_results.record(
            {
                **context,
                "test_name": check.name,
                "column_name": check.column,
                "failures": count,
                "passed": count == 0,
            }
            for check, count in failures.items()
        )
        failed = ", ".join(
            f"{check.name}({check.column}): {count}"
            for check, count in failures.items()
            if count
        )
        if failed and self.blocking:
            raise DataQualityError(f"{table.name} failed {failed}")
        if failed:
            log.warning("%s failed %s", table.name, failed)

    def verify_before(
        self,
        downstream_tasks: Sequence[Callable[[], None]],
        table: Table,
        df: DataFrame,
        tally: FailureCounter | None = None,
    ) -> None:
        """Validate ``df`` and run ``downstream_tasks``, which wait for validation only in a blocking run."""
        if self.blocking:
            self.verify(table, df, tally=tally)
            run_in_parallel(self.lake.spark, downstream_tasks)
        else:
            run_in_parallel(
                self.lake.spark,
                [partial(self.verify, table, df, tally=tally), *downstream_tasks],
            )

    def publish(self, outputs: Mapping[Table, DataFrame]) -> None:
        """Overwrite and validate the given tables in parallel."""

        def replace_and_verify(table: Table, df: DataFrame) -> None:
            failure_counter = self.tally(table)
            self.verify(table.replace(failure_counter.watch(df)), tally=failure_counter)

        run_in_parallel(
            self.lake.spark,
            [partial(replace_and_verify, table, df) for table, df in outputs.items()],
        )

    def record_success(self, stage: str, service: str, months: Iterable[Month]) -> None:
        """Record that ``stage`` succeeded for ``months``. Call this only after the stage's data is written."""
        context = {
            "lake_root": self.lake.name,
            "service": service,
            "stage": stage,
            "recorded_at": datetime.now(UTC),
            "run_id": self.run_id,
            "task_id": f"{service}_{stage}",
            "transformation_version": self.version,
            "attempt": self.attempt,
            "revision": self.revision,
            "zone_edition": (
                self.lake.zone_edition() if stage in ("gold", RESTATED_STAGE) else None
            ),
        }
        self.lake.stage_log.record(
            {
                **context,
                "source_year": month.year,
                "source_month": month.month,
                "reprocess_reason": self.reasons.get((service, month)),
            }
            for month in months
        )

    def _parents(self, checks: Sequence[Check]) -> ParentTables:
        needs_zones = any(isinstance(check, Relationship) for check in checks)
        return {"zones": self.lake.zones.read()} if needs_zones else {}


def create_scratch_run(spark: SparkSession, **settings: object) -> RunContext:
    """Create a non-blocking run in a new, empty lake under the shared directory."""
    return RunContext(
        Lake(spark, Workspace(spark, "lake").root), VERSION, blocking=False, **settings
    )
