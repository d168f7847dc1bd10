"""Profile the schemas of downloaded files from their Parquet footers, before ingestion."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero, sum_where
from flagfall.profiling.drift import column_types, concat_sorted_distinct
from flagfall.schemas import SERVICES
from flagfall.session import create_local_df, prepare
from flagfall.sources.files import HadoopFileSystem, normalize_root
from flagfall.sources.landing import parse_file_month
from flagfall.sources.parquet import group_files_by_schema

_FILE_METADATA_SCHEMA = "lake_root string, service string, dataset_month string, file string, columns map<string, string>"
# Matches the path suffix: the monthly file name, plus the part file name if the month is a directory.
_FILE_NAME_PATTERN = r"[^/]*_tripdata_[^/]*\.parquet(?:/[^/]+)?$"


def profile_downloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per data file under ``<service>_tripdata_YYYY-MM.parquet``, which may be a directory of parts.

    Each row has the ``file`` name, ``row_count`` and a ``columns`` map of Spark types. The ``drift`` functions
    accept these rows in place of recorded schemas, with ``folder`` as the lake root. File names with an
    invalid month are rejected. Only Parquet footers are read.
    """
    folder = normalize_root(folder)
    fs = HadoopFileSystem(prepare(spark), folder)
    service_by_path = {
        path: service
        for service in SERVICES
        for path in fs.glob(f"{folder}/{service}_tripdata_*.parquet")
    }
    dataset_by_file = {
        file: (service, parse_file_month(path).label)
        for path, service in service_by_path.items()
        for file in fs.data_files(path)
    }
    rows = []
    for files in group_files_by_schema(spark, list(dataset_by_file)):
        columns = spark.read.parquet(files[0]).dtypes
        rows += [
            (
                folder,
                *dataset_by_file[file],
                re.search(_FILE_NAME_PATTERN, file)[0],
                columns,
            )
            for file in files
        ]

    # With no columns to read, Spark gets row counts from the footers regardless of each file's schema.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    path_counts = (
        spark.read.schema("_unread int")
        .parquet(*service_by_path)
        .groupBy(F.col("_metadata.file_path"))
        .count()
    )
    row_counts = path_counts.select(
        F.regexp_extract(path, _FILE_NAME_PATTERN, 0).alias("file"), "count"
    )
    files = create_local_df(spark, rows, _FILE_METADATA_SCHEMA)
    return files.join(row_counts, "file", "left").select(
        *files.columns, coalesce_zero("count").alias("row_count")
    )


def schema_audit(files: DataFrame) -> DataFrame:
    """For each non-empty month and each column in any of the service's files, report the column's types that
    month, the row count of the files that contain it, and whether its type drifts across the service's files.
    """
    has_column = F.isnotnull("dtype")
    column_window = Window.partitionBy("service", "column_name")
    return (
        column_types(files, "row_count")
        .groupBy("service", F.col("dataset_month").alias("dataset"), "column_name")
        .agg(
            F.nullif(concat_sorted_distinct(F.col("dtype")), F.lit("")).alias("dtypes"),
            F.sum("row_count").alias("row_count"),
            sum_where(has_column, "row_count").alias("rows_with_column"),
            F.min("dtype").alias("least"),
            F.max("dtype").alias("greatest"),
        )
        .withColumn(
            "has_type_drift",
            F.min("least").over(column_window) != F.max("greatest").over(column_window),
        )
        .filter(F.col("row_count") > 0)
        .drop("least", "greatest")
    )
