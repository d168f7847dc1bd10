"""Silver schema versioning. Breaking changes go into a new table so existing readers are unaffected."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import source_ordinal
from flagfall.functions.rules import DEFAULT_THRESHOLDS, QualityThresholds
from flagfall.months import Month
from flagfall.operators.combine import union_all
from flagfall.operators.silver import conform, add_derived_columns
from flagfall.plans.lake import Lake
from flagfall.quality.constraints import ContractError, FailureCounter, enforce_contract
from flagfall.schemas import SILVER_COLUMNS, SOURCE_MONTH_KEYS, Columns, require_service
from flagfall.sources.tables import Table

# The version that gold and the quality metrics are built from.
GOLD_SOURCE_VERSION = 1


@dataclass(frozen=True)
class SilverVersion:
    """A service's silver schema version: the standard columns minus ``dropped``, plus ``added`` source columns."""

    service: str
    number: int = GOLD_SOURCE_VERSION
    added: Columns = field(default_factory=dict)
    dropped: tuple[str, ...] = ()

    def __post_init__(self):
        base_columns = SILVER_COLUMNS[require_service(self.service)]
        if base_columns.keys() & self.added.keys() or set(self.dropped) - (
            base_columns.keys() - set(SOURCE_MONTH_KEYS)
        ):
            raise ValueError(
                "a version can add only new columns, and drop only standard ones but the source month"
            )
        if self.dropped and self.number == GOLD_SOURCE_VERSION:
            raise ContractError(
                f"gold needs every column of version {GOLD_SOURCE_VERSION}"
            )

    @property
    def columns(self) -> dict[str, str]:
        retained_columns = {
            name: dtype
            for name, dtype in SILVER_COLUMNS[self.service].items()
            if name not in self.dropped
        }
        return retained_columns | dict(self.added)

    def table(self, lake: Lake) -> Table:
        if self.number == GOLD_SOURCE_VERSION:
            return lake.silver[self.service]
        return lake.table(
            f"silver/silver_{self.service}_v{self.number}", *SOURCE_MONTH_KEYS
        )

    def write(
        self,
        lake: Lake,
        months: Sequence[Month],
        thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
        tally: FailureCounter | None = None,
    ) -> Table:
        """Overwrite ``months`` of this version from bronze. If given, ``tally`` counts failures during the write.

        Once the table exists, columns may be added, but dropping one or changing its type raises ``ContractError``.
        """
        table, columns = self.table(lake), self.columns
        existing_columns = table.columns() if table.exists() else {}
        if incompatible := [
            name
            for name, dtype in existing_columns.items()
            if columns.get(name) != dtype
        ]:
            raise ContractError(
                f"dropping or retyping {', '.join(incompatible)} breaks {table.name}; use a new version"
            )
        scans = [scan.rows for scan in lake.bronze[self.service].read_as_stored(months)]
        trips = union_all(
            self._rows(bronze, thresholds)
            for bronze in scans or [lake.no_bronze(self.service)]
        )
        trips = enforce_contract(trips, columns)
        return table.replace_partitions(tally.watch(trips) if tally else trips, months)

    def _rows(self, bronze: DataFrame, thresholds: QualityThresholds) -> DataFrame:
        """Conform trips and sort each partition by source month and pickup date before derived columns widen the rows.

        Gold inherits this order, which lets date-filtered scans skip most of a month with few matching rows.
        """
        sorted_df = conform(bronze, self.service, self.added).sortWithinPartitions(
            _month_date_sort_key()
        )
        return add_derived_columns(sorted_df, thresholds).select(*self.columns)


def _month_date_sort_key() -> Column:
    """Pack source month and pickup date (nulls first) into one bigint, which Spark sorts without comparing rows."""
    day = F.coalesce(F.unix_date(F.to_date("pickup_ts")), F.lit(-(2**31)))
    return source_ordinal().cast("bigint") * 2**32 + day
