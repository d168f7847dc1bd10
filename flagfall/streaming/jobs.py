"""Base classes and helpers for streaming jobs.

Rows can arrive months late or be dated years ahead, so no watermark is safe, and without one Spark's state store
would grow without bound. These jobs keep their state in partitioned tables instead (see ``state``). A micro-batch
processes only the affected partitions, and retrying it after a failure does not double-count rows.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagfall.session import prepare
from flagfall.sources.files import normalize_root
from flagfall.sources.tables import Table
from flagfall.streaming.state import BATCH_ID_COLUMN


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = normalize_root(folder)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume from the checkpoint. Without a ``trigger``, process all available data and then stop."""
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""


class BatchwiseJob(StreamJob):
    """A job that updates its tables once per micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""


def file_under_batch(table: Table, rows: DataFrame, batch_id: int) -> Table:
    """Write ``rows`` to a table partitioned by batch ID, overwriting any earlier attempt at the same batch."""
    return table.replace_partitions(
        rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))
    )
