"""Streaming jobs over the control records of any number of lakes.

A late-arriving record changes how adjacent records are interpreted. The full history is therefore retained, and each
micro-batch reapplies the batch logic of ``flagfall.control`` to the history of only the affected lake months.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.control.fingerprints import summarize_source_changes
from flagfall.control.stages import is_gold, match_landings_to_builds
from flagfall.operators.combine import broadcast_if_small, union_all
from flagfall.schemas import FINGERPRINT_COLUMNS, PARTITION_KEYS
from flagfall.session import checkpoint
from flagfall.streaming.jobs import BatchwiseJob
from flagfall.streaming.state import AppendOnlyTable

BUCKET_COLUMN = "lake_bucket"


class _HistoryJob(BatchwiseJob):
    """Maintains a summary of each partition's records. Duplicate records must not affect the summary.

    Records and summaries are hashed by lake into ``buckets`` buckets, and a batch accesses only those of its own lakes.
    Choose enough buckets to keep each one small; the count is fixed for the lifetime of the job's directory.
    """

    RECORD: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        super().__init__(spark, folder)
        self.buckets = buckets
        self.history = AppendOnlyTable(
            spark, f"{self.folder}/history", BUCKET_COLUMN, PARTITION_KEYS
        )
        self.current = self.table("current", BUCKET_COLUMN)

    @abstractmethod
    def summarize(self, records_df: DataFrame) -> DataFrame:
        """Compute the summary rows for a set of partitions from their full history."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket_col = F.pmod(F.hash("lake_root"), F.lit(self.buckets)).alias(
            BUCKET_COLUMN
        )
        records_df = checkpoint(
            batch_df.select(*PARTITION_KEYS, *self.RECORD, bucket_col).distinct()
        )
        affected_buckets = self.history.partitions_of(records_df)
        self.history.prepare(affected_buckets)
        self.history.add(records_df)

        # A bucket without summaries is either new or lost them in an interrupted overwrite.
        unsummarized_df = self.history.read(
            [bucket for bucket in affected_buckets if not self.current.writes([bucket])]
        )
        keys_df = broadcast_if_small(
            checkpoint(
                records_df.unionByName(unsummarized_df)
                .select(*PARTITION_KEYS)
                .distinct()
            )
        )
        summary_df = self.summarize(
            self.history.read(affected_buckets).join(
                keys_df, list(PARTITION_KEYS), "left_semi"
            )
        ).select("*", bucket_col)
        if self.current.exists():
            existing_df = self.current.read().filter(
                F.col(BUCKET_COLUMN).isin(affected_buckets)
            )
            summary_df = summary_df.unionByName(
                existing_df.join(keys_df, list(PARTITION_KEYS), "left_anti")
            )
        self.current.replace_partitions(summary_df.hint("rebalance", BUCKET_COLUMN))

    def result(self) -> DataFrame:
        return self.current.read().drop(BUCKET_COLUMN)


class SourceChangeMonitor(_HistoryJob):
    """Tracks each partition's current fingerprint and change count from a stream of observations."""

    RECORD = ("observed_at", *FINGERPRINT_COLUMNS)

    def summarize(self, records_df: DataFrame) -> DataFrame:
        return summarize_source_changes(records_df)


class StageHandoffMonitor(_HistoryJob):
    """Matches each landing to its gold build, using the ``handoff_events`` stream.

    A landing is reported as overdue until its build arrives. The two events may arrive in either order.
    """

    RECORD = ("observed_at", "recorded_at")

    def summarize(self, records_df: DataFrame) -> DataFrame:
        return match_landings_to_builds(
            records_df.filter(F.isnotnull("observed_at")),
            records_df.filter(F.isnotnull("recorded_at")),
        )


def handoff_events(observations_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Union landings and gold builds into one stream, so that a single checkpoint covers both."""
    landings_df = observations_df.select(*PARTITION_KEYS, "observed_at")
    builds_df = log_df.filter(is_gold()).select(*PARTITION_KEYS, "recorded_at")
    return union_all([landings_df, builds_df])
