"""Streaming file sources over inbox directories, and replay of stored tables through those directories."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.logic import coalesce_false
from flagfall.months import Month
from flagfall.operators.combine import union_all
from flagfall.operators.silver import conform, add_lineage_columns
from flagfall.schemas import SOURCE_COLUMNS, SOURCE_MONTH_KEYS, Columns, to_ddl
from flagfall.session import run_in_parallel
from flagfall.sources.landing import source_month_from_file_name
from flagfall.sources.workspace import Workspace
from flagfall.streaming.jobs import StreamJob


class SchemaGeneration(NamedTuple):
    """A legacy schema version: the column type overrides for files named for months up to and including ``until``."""

    until: Month
    types: Columns


# Legacy schema generations per service, oldest first.
SCHEMA_GENERATIONS = {
    "yellow": (
        SchemaGeneration(
            Month(2017, 12),
            {
                "passenger_count": "bigint",
                "ratecodeid": "bigint",
                "congestion_surcharge": "int",
                "airport_fee": "int",
            },
        ),
    ),
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    columns: Columns,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories. A backlog is processed in batches of bounded size."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_trip_stream(
    spark: SparkSession,
    inboxes: Mapping[str, str],
    generations: Mapping[str, Sequence[SchemaGeneration]] = SCHEMA_GENERATIONS,
) -> DataFrame:
    """Stream conformed trips with lineage columns from each service's inbox, which may be a lake's landing directory.

    A file is read with the schema generation covering the month in its name, or else with the current schema. Each
    generation is a separate streaming source, so adding one requires a new checkpoint. A missing source month is
    filled in from the file name.
    """
    file_month = source_month_from_file_name()
    ordinal = file_month["source_year"] * 12 + file_month["source_month"] - 1

    def read_generation(
        service: str, type_overrides: Columns, file_filter: Column
    ) -> DataFrame:
        columns = (
            SOURCE_COLUMNS[service]
            | dict(type_overrides)
            | dict.fromkeys(SOURCE_MONTH_KEYS, "int")
        )
        raw_df = read_file_stream(spark, inboxes[service], columns).filter(file_filter)
        with_month_df = raw_df.withColumns(
            {name: F.coalesce(name, fallback) for name, fallback in file_month.items()}
        )
        return conform(
            add_lineage_columns(with_month_df, F.current_timestamp()), service
        )

    streams = []
    for service in inboxes:
        in_earlier_generation = F.lit(False)
        for until, type_overrides in generations.get(service, ()):
            streams.append(
                read_generation(
                    service,
                    type_overrides,
                    ~in_earlier_generation & (ordinal <= until.ordinal),
                )
            )
            in_earlier_generation = coalesce_false(ordinal <= until.ordinal)
        streams.append(read_generation(service, {}, ~in_earlier_generation))
    return union_all(streams)


class Replay:
    """Replays stored tables through a streaming job in several deliveries, as in a backfill.

    Rows are assigned to deliveries by a hash of the ``together`` columns, or of all columns by default.
    In either case, deliveries are not ordered by event time.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        together: Sequence[str] = (),
        deliveries: int = 3,
    ):
        self.tables = tables
        self.together = together
        self.deliveries = deliveries
        self.workspace = Workspace(spark, "replay")
        self.inboxes = {
            name: self.workspace.make_folder(self.workspace.path(f"inbox/{name}"))
            for name in tables
        }

    def through(self, job: StreamJob, stream_df: DataFrame) -> DataFrame:
        """Run ``job`` on the inbox stream ``stream_df`` and return its result. Deliveries land while the job is stopped."""
        run_in_parallel(job.spark, [partial(self._split, name) for name in self.tables])
        for delivery in range(self.deliveries):
            for name in self.tables:
                self._land(name, delivery)
            job.start(stream_df).awaitTermination()
        return job.result()

    def _split(self, name: str) -> None:
        delivery = F.pmod(
            F.xxhash64(*self.together or self.tables[name].columns),
            F.lit(self.deliveries),
        )
        df = self.tables[name].withColumn("delivery", delivery)
        df.write.partitionBy("delivery").parquet(self.workspace.path(f"outbox/{name}"))

    def _land(self, name: str, delivery: int) -> None:
        staging_path = self.workspace.path(f"outbox/{name}/delivery={delivery}")
        inbox_path = f"{self.inboxes[name]}/{delivery}"
        if self.workspace.exists(staging_path):
            self.workspace.move(staging_path, inbox_path)
        else:
            self.tables[name].limit(0).write.parquet(inbox_path)
