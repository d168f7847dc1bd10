"""The landing area: one Parquet source per dataset-month, at a fixed path and in its published schema."""

import re
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from flagfall.functions.dates import dataset_month, in_months
from flagfall.months import Month, month_range
from flagfall.operators.combine import union_all
from flagfall.operators.evolution import union_with_schema_evolution
from flagfall.schemas import (
    FILE_COLUMNS,
    SERVICES,
    SOURCE_MONTH_KEYS,
    Columns,
    to_ddl,
    require_service,
)
from flagfall.session import run_in_parallel, create_local_df
from flagfall.sources.files import HadoopFileSystem, normalize_root
from flagfall.sources.parquet import Scan, read_by_schema, group_sources_by_schema
from flagfall.sources.tables import Table
from flagfall.sources.workspace import Workspace

ZONE_LOOKUP_PATH = "landing/reference/taxi_zone_lookup/taxi_zone_lookup.csv"
FILE_NAME_TEMPLATE = "{service}_tripdata_{year}-{month}.parquet"
_SERVICE_FOLDER_TEMPLATE = "landing/{service}"
_MONTH_PATH_TEMPLATE = (
    _SERVICE_FOLDER_TEMPLATE + "/year={year}/month={month}/" + FILE_NAME_TEMPLATE
)
_PARTITION_COLUMN_MAPPING = {"year": "source_year", "month": "source_month"}


class _StagedPartition(NamedTuple):
    """One month of one source table, written to the staging directory."""

    month: Month
    path: str
    columns: Columns


def relative_path(service: str, month: Month) -> str:
    """Return a dataset-month's landing path relative to the lake root. Rejects an invalid service or month."""
    year_str, month_str = Month.of(*month).label.split("-")
    return _MONTH_PATH_TEMPLATE.format(
        service=require_service(service), year=year_str, month=month_str
    )


def landing_path(root: str, service: str, month: Month) -> str:
    return f"{normalize_root(root)}/{relative_path(service, month)}"


def list_landed_months(spark: SparkSession, root: str, service: str) -> list[Month]:
    """List the months currently in the landing area for a service, oldest first."""
    root = normalize_root(root)
    pattern = _MONTH_PATH_TEMPLATE.format(
        service=require_service(service), year="????", month="??"
    )
    return sorted(
        parse_file_month(path)
        for path in HadoopFileSystem(spark, root).glob(f"{root}/{pattern}")
    )


def parse_file_month(path: str) -> Month:
    """Parse the month from the end of a source file name."""
    return Month.parse(re.sub(r".*_tripdata_|\.parquet$", "", path))


def land_months(
    spark: SparkSession,
    root: str,
    service: str,
    tables: Sequence[DataFrame],
    months: Sequence[Month],
    is_split: bool = False,
) -> dict[Month, Columns]:
    """Land ``months`` from tables that have source month columns, and return each month's schema.

    Each table is scanned once and written to a staging directory, partitioned by month. Unless its files are
    already split by month, the rows are rebalanced first. Each partition is then moved into place without copying.
    A month is only rewritten if it has landed before, has no rows, or has rows in several tables.
    """
    target_paths = {month: landing_path(root, service, month) for month in months}
    staging = Workspace(spark, "_staging", parent=f"{normalize_root(root)}/landing")
    empty_df = tables[-1].drop(*SOURCE_MONTH_KEYS).limit(0)

    def stage_table(index: int, source_df: DataFrame) -> list[_StagedPartition]:
        staging_table = Table(spark, staging.path(str(index)), SOURCE_MONTH_KEYS)
        filtered_df = source_df.filter(in_months(months))
        staging_table.replace(
            filtered_df
            if is_split
            else filtered_df.hint("rebalance", *SOURCE_MONTH_KEYS)
        )
        columns = dict(source_df.drop(*SOURCE_MONTH_KEYS).dtypes)
        return [
            _StagedPartition(month, staging_table.partition_path(month), columns)
            for month in staging_table.months()
        ]

    def commit_month(month: Month, partitions: list[_StagedPartition]) -> Columns:
        if len(partitions) == 1 and not staging.exists(target_paths[month]):
            staging.move(partitions[0].path, target_paths[month])
            return partitions[0].columns
        month_df = (
            union_with_schema_evolution(
                *(spark.read.parquet(p.path) for p in partitions)
            )
            if partitions
            else empty_df
        )
        month_df.write.parquet(target_paths[month], mode="overwrite")
        return dict(month_df.dtypes)

    with staging:
        partitions = list(
            chain(
                *run_in_parallel(
                    spark, [partial(stage_table, *args) for args in enumerate(tables)]
                )
            )
        )
        commit_tasks = [
            partial(commit_month, month, [p for p in partitions if p.month == month])
            for month in months
        ]
        return dict(zip(months, run_in_parallel(spark, commit_tasks), strict=True))


def scan_month(
    spark: SparkSession, root: str, service: str, year: int, month: int
) -> DataFrame:
    """Read one landed month, merging the schemas of all its files."""
    period = Month(year, month)
    return union_with_schema_evolution(
        *(
            scan.rows
            for scan in read_by_schema(
                spark, {period: landing_path(root, service, period)}
            )
        )
    )


def scan_landed(
    spark: SparkSession, root: str, service: str, months: Iterable[Month]
) -> list[Scan]:
    """Read landed files as one scan per schema, deriving each row's source month from its file path."""
    paths = {month: landing_path(root, service, month) for month in months}
    base_path = (
        f"{normalize_root(root)}/{_SERVICE_FOLDER_TEMPLATE.format(service=service)}"
    )
    groups = group_sources_by_schema(spark, paths)
    return [
        Scan(_read_with_source_month(spark, base_path, group_paths), group_months)
        for group_paths, group_months in groups
    ]


def scan_month_range(
    spark: SparkSession,
    root: str,
    service: str,
    years: tuple[int, int],
    months: Iterable[int] = range(1, 13),
) -> DataFrame:
    """Read the landed files of an inclusive year range as one DataFrame, with the source month in ``dataset``.

    Types that differ between files are widened, and months without a file are skipped.
    """
    available_months = set(month_range(*years, months)).intersection(
        list_landed_months(spark, root, service)
    )
    if not available_months:
        return create_local_df(
            spark, [], to_ddl({"dataset": "string", **FILE_COLUMNS[service]})
        )
    trips_df = union_with_schema_evolution(
        *(
            scan.rows
            for scan in scan_landed(spark, root, service, sorted(available_months))
        )
    )
    return trips_df.select(dataset_month().alias("dataset"), "*").drop(
        *SOURCE_MONTH_KEYS
    )


def landed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return ``row_count`` per service and non-empty landed month. No columns are read, so schemas may differ."""
    count_dfs = []
    for service in SERVICES:
        paths = (
            landing_path(root, service, month)
            for month in list_landed_months(spark, root, service)
        )
        df = with_source_month(spark.read.schema("_unread int").parquet(*paths))
        count_dfs.append(
            df.groupBy(F.lit(service).alias("service"), *SOURCE_MONTH_KEYS).agg(
                F.count("*").alias("row_count")
            )
        )
    return union_all(count_dfs)


def with_source_month(df: DataFrame) -> DataFrame:
    """Add source month columns to a file scan, parsed from each row's source file name."""
    return df.withColumns(source_month_from_file_name())


def source_month_from_file_name() -> dict[str, Column]:
    """Return ``source_year`` and ``source_month`` columns parsed from the file name; null if it does not match."""
    suffix = F.substring_index("_metadata.file_path", "_tripdata_", -1)
    year = F.substring(suffix, 1, len("YYYY"))
    month = F.substring(suffix, len("YYYY-") + 1, len("MM"))
    return {"source_year": year.try_cast("int"), "source_month": month.try_cast("int")}


def _read_with_source_month(
    spark: SparkSession, base_path: str, paths: list[str]
) -> DataFrame:
    """Read landed ``paths`` of one schema, taking the source month from the partitions under ``base_path``.

    Spark resolves partition values once per file, whereas a file name is parsed for every row. Partition columns
    would shadow data columns of the same name, so files with such columns fall back to file name parsing.
    """
    df = spark.read.parquet(*paths)
    if {*_PARTITION_COLUMN_MAPPING, *SOURCE_MONTH_KEYS}.intersection(
        map(str.lower, df.columns)
    ):
        return with_source_month(df)
    schema = StructType(
        [
            *df.schema,
            *(StructField(name, IntegerType()) for name in _PARTITION_COLUMN_MAPPING),
        ]
    )
    return spark.read.load(
        paths, "parquet", schema, basePath=base_path
    ).withColumnsRenamed(_PARTITION_COLUMN_MAPPING)
