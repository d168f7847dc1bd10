"""Read a directory of files downloaded from the publisher as a source feed."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.schemas import SERVICES
from flagfall.session import prepare
from flagfall.sources.files import HadoopFileSystem, normalize_root
from flagfall.sources.landing import (
    FILE_NAME_TEMPLATE,
    parse_file_month,
    with_source_month,
)
from flagfall.sources.parquet import read_by_schema
from flagfall.sources.publication import SourceFeed
from flagfall.sources.zone_csv import scan_zone_csv

ZONE_FILE_NAME = "taxi_zone_lookup.csv"


def read_mirror(spark: SparkSession, mirror_dir: str) -> SourceFeed:
    """Read the ``<service>_tripdata_YYYY-MM.parquet`` files and the optional zone lookup from ``mirror_dir``.

    A file's size and modification time are its fingerprint, so downloading it again counts as a new version.
    """
    mirror_dir = normalize_root(mirror_dir)
    fs = HadoopFileSystem(prepare(spark), mirror_dir)
    paths_by_service = {
        service: fs.glob(
            f"{mirror_dir}/{FILE_NAME_TEMPLATE.format(service=service, year='????', month='??')}"
        )
        for service in SERVICES
    }
    trips_by_service = {
        service: [
            with_source_month(scan.rows)
            for scan in read_by_schema(spark, {parse_file_month(p): p for p in paths})
        ]
        for service, paths in paths_by_service.items()
        if paths
    }
    if not trips_by_service:
        raise FileNotFoundError(f"no monthly trip files in {mirror_dir}")
    zone_file = f"{mirror_dir}/{ZONE_FILE_NAME}"
    zones_df = (
        scan_zone_csv(spark, zone_file, datetime.now(UTC))
        if fs.exists(zone_file)
        else None
    )
    listing_df = _build_listing(
        spark, [path for paths in paths_by_service.values() for path in paths]
    )
    return SourceFeed(trips_by_service, zones_df, listing_df, is_split=True)


def _build_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return one metadata row per monthly source (a file or directory of part files) without reading its content."""

    def extract_path_group(group: int) -> Column:
        return F.regexp_extract(
            "path", r"(.*/(\w+)_tripdata_(\d{4})-(\d{2})\.parquet)", group
        )

    return (
        spark.read.load(paths, format="binaryFile")
        .groupBy(
            extract_path_group(1).alias("source_url"),
            extract_path_group(2).alias("service"),
            extract_path_group(3).cast("int").alias("source_year"),
            extract_path_group(4).cast("int").alias("source_month"),
        )
        .agg(
            F.lit(None).cast("string").alias("etag"),
            F.max("modificationTime").cast("string").alias("last_modified"),
            F.sum("length").alias("content_length"),
        )
    )
