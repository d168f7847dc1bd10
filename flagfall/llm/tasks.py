"""Run Arrow functions on executors, slicing batches to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from flagfall.sources.workspace import Workspace

SLICE_BYTES = 1 << 19
# Spark's default 64 MB batch is held in memory several times across the JVM and Python, along with its results.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "flagfall-tasks.zip"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, and make this package importable on executors.

    If the package was imported from an archive, it has already been distributed with ``--py-files``.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "8m"))
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    workspace = Workspace(spark, "code")
    workspace.create_file(workspace.path(_ARCHIVE_NAME), buffer.getvalue())
    spark.sparkContext.addPyFile(workspace.path(_ARCHIVE_NAME))


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Split equal-length columns on row boundaries into slices of about ``slice_bytes`` each."""
    row_sizes = np.full(len(columns[0]), 64, np.int64)
    for column in columns:
        if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
            row_sizes += 4 * np.diff(column.offsets.to_numpy())
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += np.diff(byte_view(column)[1])
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // slice_bytes)) + 1
    )
    for start, end in pairwise([0, *split_points.tolist(), len(row_sizes)]):
        yield [column.slice(start, end - start) for column in columns]


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert strings to UTF-8 ``bytes``, whose case and whitespace methods are ASCII-only. Nulls become empty."""
    return values.cast(pa.large_binary()).fill_null(b"").to_pylist()


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that takes Arrow arrays and returns one value per row."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_arrow_array(func(*chunk), arrow_type)
                for chunk in iter_slices(columns)
            ]
        )

    return F.arrow_udf(process_batch, spark_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields batches of columns matching ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                arrays = [
                    _to_arrow_array(values, field.type)
                    for values, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df``. It must return columns matching ``schema``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        return (
            func(*chunk)
            for batch in batches
            for chunk in iter_slices(batch.columns, slice_bytes)
        )

    return map_partitions(df, process_partition, schema)


def _to_arrow_array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
