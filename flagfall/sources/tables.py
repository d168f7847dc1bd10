"""Table storage: directories of files written by Spark, and append-only JSON logs.

Plain files are not transactional. A table supports one writer at a time, and a run records success only
after its write has returned; every write here is idempotent, except ``append``.
Spark stages new data and commits it once it is complete, so a failed write leaves the existing data intact.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of, any_of
from flagfall.months import Month
from flagfall.operators.combine import latest_per_key, union_all
from flagfall.operators.evolution import align, merge_schemas
from flagfall.schemas import SOURCE_MONTH_KEYS, Columns, to_ddl, quoted
from flagfall.session import create_local_df
from flagfall.sources.files import HadoopFileSystem
from flagfall.sources.parquet import Scan, read_by_schema, write_job

# Duplicate rows compress to almost nothing, so file size alone would not split them across read tasks.
MAX_ROWS_PER_FILE = 5_000_000

# Min/max statistics on these string columns cost two comparisons per trip and rarely enable data skipping.
_STRING_COLUMNS_WITHOUT_STATS = (
    "source_file",
    "day_part",
    *(
        f"{end}_{name}"
        for end in ("pu", "do")
        for name in ("zone_name", "borough", "service_zone")
    ),
)
_PARQUET_OPTIONS = {
    # Row groups are not splittable. At the default size one holds a whole month, which a single task would then
    # have to process through every downstream stage.
    "parquet.block.row.count.limit": 120_000,
    **{
        f"parquet.column.statistics.enabled#{name}": False
        for name in _STRING_COLUMNS_WITHOUT_STATS
    },
}

# Spark's default JSON timestamp format truncates to milliseconds, which would reorder records that are close in time.
_JSON_WRITE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark only stages partition overwrites, so an unpartitioned table stores its rows in this placeholder partition.
_SOLE_KEY = "table_content"
_SOLE_VALUE = "current"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A table in one of Spark's file formats. Its schema is stored alongside the data, so columns are read back
    in the order written, even when the table is empty or older files lack a column that was added later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._files = HadoopFileSystem(spark, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return bool(self._column_lists())

    def columns(self) -> dict[str, str]:
        schema_files = self._column_lists()
        if not schema_files:
            raise FileNotFoundError(f"table {self.path} has not been written")
        return json.loads(self._files.read_text(schema_files[-1]))

    def read(self) -> DataFrame:
        columns = self.columns()
        return self.spark.read.load(
            self.path, self.file_format, to_ddl(columns)
        ).selectExpr(*map(quoted, columns))

    def replace(self, df: DataFrame) -> "Table":
        """Overwrite the table's data and schema with those of ``df``."""
        self._overwrite(
            df, self._files.glob(self.partition_path("*" * len(self.partition_by)))
        )
        self._record_columns(lambda existing: dict(df.dtypes))
        return self

    def append(self, df: DataFrame) -> "Table":
        self._admit_columns(df)
        self._add_files(df)
        return self

    def replace_partitions(
        self, df: DataFrame, expected: Iterable[Sequence] = ()
    ) -> "Table":
        """Overwrite the partitions present in ``df``, truncate the other ``expected`` ones, and leave the rest unchanged."""
        self._admit_columns(df)
        self._overwrite(df, list(map(self.partition_path, expected)))
        return self

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Table":
        """Merge ``updates_df`` into the table, keeping the latest row per key according to ``order_by``.

        Late or duplicate updates are therefore safe. ``keys`` must include the partition columns;
        only partitions with updates are read and rewritten.
        """
        if self.exists():
            affected_partitions = (
                updates_df.select(*self.partition_by).distinct().collect()
            )
            updates_df = union_all(
                [self.read().filter(self.within(affected_partitions)), updates_df]
            )
        return self.replace_partitions(latest_per_key(updates_df, keys, order_by))

    def within(self, partitions: Iterable[Sequence]) -> Column:
        """Build a filter for the given partitions. Those that differ only in the last column share one predicate."""
        *leading_cols, last_col = map(F.col, self.partition_by)
        values_by_prefix = defaultdict(list)
        for *prefix, value in partitions:
            values_by_prefix[tuple(prefix)].append(value)
        return any_of(
            all_of(
                key.eqNullSafe(value)
                for key, value in zip(leading_cols, prefix, strict=True)
            )
            & (last_col.isin(values) | (last_col.isNull() & F.lit(None in values)))
            for prefix, values in values_by_prefix.items()
        )

    def partition_path(self, values: Sequence) -> str:
        spec = list(zip(self.partition_by, values, strict=True)) or [
            (_SOLE_KEY, _SOLE_VALUE)
        ]
        return "/".join(
            [
                self.path,
                *(
                    f"{key}={_NULL_PARTITION if value is None else value}"
                    for key, value in spec
                ),
            ]
        )

    def months(self, *prefix: object) -> list[Month]:
        """List the stored, non-null months of a table whose last two partition columns are year and month.

        ``prefix`` gives the values of any preceding partition columns.
        """
        paths = self._files.glob(self.partition_path([*prefix, "*", "*"]))
        partition_dirs = (
            path.split("/")[-2:] for path in paths if not path.endswith(_NULL_PARTITION)
        )
        return sorted(
            Month(*(int(name.partition("=")[2]) for name in names))
            for names in partition_dirs
        )

    def writes(self, partition: Sequence) -> int:
        """Count the distinct write jobs that have files in a partition."""
        return len(
            set(
                map(
                    write_job,
                    self._files.glob(f"{self.partition_path(partition)}/part-*"),
                )
            )
        )

    def _add_files(self, df: DataFrame) -> None:
        self._writer(df).save(
            self.path if self.partition_by else self.partition_path(()), mode="append"
        )

    def _overwrite(self, df: DataFrame, partition_paths: Sequence[str]) -> None:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``partition_paths``.

        Dynamic partition overwrite skips partitions with no new rows. A partition that still contains its old
        files afterwards is therefore overwritten with an empty file.
        """
        old_files = {
            path: self._files.glob(f"{path}/part-*") for path in partition_paths
        }
        if self.partition_by:
            writer = self._writer(df)
        elif partition_paths:
            writer = self._writer(
                df.withColumn(_SOLE_KEY, F.lit(_SOLE_VALUE))
            ).partitionBy(_SOLE_KEY)
        else:
            self._add_files(df)
            return
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        for path, files in old_files.items():
            if files and self._files.exists(files[0]):
                df.drop(*self.partition_by).limit(0).write.save(
                    path, self.file_format, "overwrite"
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        if self.file_format == "parquet":
            writer = writer.options(**_PARQUET_OPTIONS)
        return writer.partitionBy(*self.partition_by)

    def _column_lists(self) -> list[str]:
        return self._files.glob(f"{self.path}/_columns-*.json")

    def _admit_columns(self, df: DataFrame) -> None:
        """Merge the columns of ``df`` into the stored schema. Columns it lacks are kept and read as null for its rows."""
        self._record_columns(
            lambda existing: self._merged_columns(existing, dict(df.dtypes))
        )

    def _record_columns(self, update_schema: Callable[[Columns], Columns]) -> None:
        version = len(self._column_lists())
        existing = self.columns() if version else {}
        columns = update_schema(existing)
        if list(columns.items()) != list(existing.items()):
            self._files.create_text(
                f"{self.path}/_columns-{version + 1:06d}.json", json.dumps(columns)
            )

    def _merged_columns(self, existing: Columns, incoming: Columns) -> dict[str, str]:
        type_conflicts = [
            name
            for name, dtype in incoming.items()
            if existing.get(name, dtype) != dtype
        ]
        if type_conflicts:
            raise TypeError(
                f"table {self.name} stores {', '.join(type_conflicts)} with another type"
            )
        return {**existing, **incoming}


class EvolvingTable(Table):
    """A table partitioned by source month, where each month keeps the schema it was published with."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path, SOURCE_MONTH_KEYS, file_format)

    def read(self) -> DataFrame:
        """Read all months with the merged schema: every column ever written, cast to its widest type."""
        columns = self.columns()
        dfs = [scan.rows for scan in self.read_as_stored()] or [
            create_local_df(self.spark, [], to_ddl(columns))
        ]
        return union_all(align(df, columns) for df in dfs)

    def read_as_stored(self, months: Container[Month] | None = None) -> list[Scan]:
        """Read all stored months, or only those in ``months``, with their original types. Return one scan per schema."""
        paths = {
            month: self.partition_path(month)
            for month in self.months()
            if months is None or month in months
        }
        return read_by_schema(self.spark, paths, self.file_format, basePath=self.path)

    def _merged_columns(self, existing: Columns, incoming: Columns) -> dict[str, str]:
        return merge_schemas([existing, incoming])


class JsonLog:
    """An append-only directory of JSON Lines files, read with an explicit schema; missing fields are null."""

    def __init__(self, spark: SparkSession, path: str, columns: Columns):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._files = HadoopFileSystem(spark, path)

    def read(self) -> DataFrame:
        if not self._files.exists(self.path):
            return create_local_df(self.spark, [], to_ddl(self.columns))
        return self.spark.read.json(
            self.path, schema=to_ddl(self.columns), mode="FAILFAST"
        )

    def append(self, df: DataFrame) -> "JsonLog":
        align(df, self.columns).write.json(
            self.path, mode="append", timestampFormat=_JSON_WRITE_TIME_FORMAT
        )
        return self

    def record(self, entries: Iterable[Mapping[str, object]]) -> None:
        """Atomically write a small number of entries from the driver as one file. Concurrent calls are safe."""
        lines = "".join(
            json.dumps(entry, default=datetime.isoformat) + "\n" for entry in entries
        )
        if lines:
            self._files.create_text(f"{self.path}/{uuid4().hex}.json", lines)
