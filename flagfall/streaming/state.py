"""Streaming job state, stored in partitioned tables that stay compact regardless of the number of batches.

Plain files are not transactional, so no operation here overwrites the only copy of a row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.dates import in_months
from flagfall.months import Month
from flagfall.operators.editions import collect_source_months
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.session import checkpoint
from flagfall.sources.parquet import Scan
from flagfall.sources.tables import Table

BATCH_ID_COLUMN = "batch_id"
MAX_APPENDS_BEFORE_COMPACTION = 8
_SLOT_COLUMN = "slot"


class RunningTotals:
    """Running totals per source month, updated exactly once per batch.

    Each month is double-buffered in two slots. A batch reads the slot with the latest totals from an earlier batch
    and writes to the other, so a retried batch starts from the same state.
    """

    def __init__(
        self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame]
    ):
        self.table = Table(spark, path, (*SOURCE_MONTH_KEYS, _SLOT_COLUMN))
        self.fold = fold

    def add(self, df: DataFrame, batch_id: int) -> Scan:
        """Aggregate a batch's rows into the monthly totals, and return the updated totals with the affected months."""
        df, latest_slots = checkpoint(df), []
        months = collect_source_months(df)
        if self.table.exists():
            previous_df = self.table.read().filter(
                in_months(months) & (F.col(BATCH_ID_COLUMN) < batch_id)
            )
            latest_slots = (
                previous_df.groupBy(*SOURCE_MONTH_KEYS)
                .agg(F.max_by(_SLOT_COLUMN, BATCH_ID_COLUMN))
                .collect()
            )
            df = df.unionByName(
                previous_df.filter(self.table.within(latest_slots)).drop(
                    BATCH_ID_COLUMN, _SLOT_COLUMN
                )
            )
        target_slot = in_months(
            Month(*month) for *month, slot in latest_slots if slot == 0
        ).cast("int")
        totals_df = self.fold(df).withColumns(
            {BATCH_ID_COLUMN: F.lit(batch_id).cast("bigint"), _SLOT_COLUMN: target_slot}
        )
        updated_df = self.table.replace_partitions(
            totals_df.hint("rebalance", *SOURCE_MONTH_KEYS)
        ).read()
        return Scan(
            updated_df.filter(
                in_months(months) & (F.col(_SLOT_COLUMN) == target_slot)
            ).drop(BATCH_ID_COLUMN, _SLOT_COLUMN),
            months,
        )


class AppendOnlyTable:
    """An append-only table partitioned by the ``key`` column, with each file sorted by ``order``.

    Each batch appends files. Once a partition has files from ``max_writes`` batches, it is compacted: copied to a
    staging table and then written back, so that a failure at any point leaves every row in at least one of the two.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        order: Sequence[str],
        max_writes: int = MAX_APPENDS_BEFORE_COMPACTION,
    ):
        self.table = Table(spark, path, [key])
        self._spare = Table(spark, f"{path}_spare", [key])
        self.key = key
        self.order = order
        self.max_writes = max_writes

    def prepare(self, partitions: Sequence) -> None:
        """Compact any of ``partitions`` that have reached ``max_writes``, and complete any interrupted compaction."""
        if partitions_to_compact := [
            value
            for value in partitions
            if self.table.writes([value]) >= self.max_writes
        ]:
            self._spare.append(self.read(partitions_to_compact))
        if self._spare.exists() and (
            staged_partitions := self.partitions_of(staged_df := self._spare.read())
        ):
            df = staged_df.unionByName(
                self.read(
                    [
                        value
                        for value in staged_partitions
                        if value not in partitions_to_compact
                    ]
                )
            )
            self.table.replace_partitions(self._arranged(df.distinct()))
            self._spare.replace(staged_df.limit(0))

    def add(self, df: DataFrame) -> None:
        self.table.append(self._arranged(df))

    def read(self, partitions: Sequence) -> DataFrame:
        return self.table.read().filter(F.col(self.key).isin(list(partitions)))

    def partitions_of(self, df: DataFrame) -> list:
        return [value for (value,) in df.select(self.key).distinct().collect()]

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.key).sortWithinPartitions(
            self.key, *self.order
        )
