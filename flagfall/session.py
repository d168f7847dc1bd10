"""Spark session configuration, the shared checkpoint directory, and helpers for running jobs."""

import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# Source timestamps have no time zone. Reading them as UTC keeps DST changes out of durations, and
# microsecond timestamps in Parquet have the statistics that time filters need for data skipping.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# Capturing the Python call site of every column expression would take longer than building the expression.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only where the session has not already set a value.
_TUNING_SETTINGS = {
    # Spark would list a date-partitioned table with one task per day, so task startup would outweigh the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Each task writes only one or two months. Concurrent writers let it skip sorting by month before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A stored trip takes 20 to 60 bytes. The default 128 MB would put millions of rows in each task and leave a stage
    # waiting on stragglers. The file open cost is lowered too, so that small files are still packed into one task.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
    # Whole-stage codegen on full silver or gold rows (44 to 68 columns) generates a loop so large that the JVM
    # JIT-compiles it late or never. Narrower rows still use whole-stage codegen.
    "spark.sql.codegen.maxFields": "40",
}
MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("flagfall").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return prepare((builder.master(master) if master else builder).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results, plus tuning defaults, to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in _TUNING_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then works in the folder that ``FLAGFALL_LOCAL_FOLDER`` names, or
    else in Spark's warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = (
            os.environ.get("FLAGFALL_LOCAL_FOLDER")
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/flagfall"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's stragglers do not leave the cluster idle.

    All tasks finish before the first failure is raised. They inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
