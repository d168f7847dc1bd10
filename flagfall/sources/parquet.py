"""Read monthly sources with schema drift, either across months or within a month."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.dates import in_months
from flagfall.months import Month
from flagfall.operators.evolution import union_with_schema_evolution
from flagfall.session import create_local_df
from flagfall.sources.files import HadoopFileSystem

# Spark includes the write job's ID in part file names, and all files from one job share a schema.
_WRITE_JOB_ID_PATTERN = re.compile(
    r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"
)


class Scan(NamedTuple):
    """A DataFrame and the source months it covers."""

    rows: DataFrame
    months: list[Month]


def write_job(file: str) -> str:
    """Return the ID of the Spark job that wrote ``file``, or its path if it is not a Spark part file."""
    match = _WRITE_JOB_ID_PATTERN.search(file)
    return match[1] if match else file


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str], file_format: str = "parquet"
) -> list[list[str]]:
    """Group ``files`` by schema, sampling one file footer per write job."""
    sample_files = {write_job(file): file for file in files}
    if len(sample_files) == 1:
        return [list(files)]
    schema_hashes = (
        _read_footer_schemas(spark, sample_files.values())
        if sample_files and file_format == "parquet"
        else {}
    )
    schema_by_job = {
        job_id: schema_hashes.get(file)
        or spark.read.load(file, file_format).schema.json()
        for job_id, file in sample_files.items()
    }
    files_by_schema = defaultdict(list)
    for file in files:
        files_by_schema[schema_by_job[write_job(file)]].append(file)
    return list(files_by_schema.values())


def read_by_schema(
    spark: SparkSession,
    paths: Mapping[Month, str],
    file_format: str = "parquet",
    **options: str
) -> list[Scan]:
    """Read monthly sources, each a file or a directory, as one scan per distinct schema.

    A single scan would miss the columns that its first file lacks, and fail where a column is an integer in
    one file and a double in another. A month with mixed schemas spans several scans; see ``regroup_scans_by_month``.
    """
    groups = group_sources_by_schema(spark, paths, file_format)
    return [
        Scan(spark.read.load(sources, file_format, **options), months)
        for sources, months in groups
    ]


def group_sources_by_schema(
    spark: SparkSession, paths: Mapping[Month, str], file_format: str = "parquet"
) -> list[tuple[list[str], list[Month]]]:
    """Group monthly sources by schema, returning the paths and months of each group."""
    files_by_month = {
        month: HadoopFileSystem(spark, path).data_files(path)
        for month, path in paths.items()
    }
    month_by_file = {
        file: month for month, files in files_by_month.items() for file in files
    }
    groups = []
    for group in group_files_by_schema(spark, list(month_by_file), file_format):
        group_files_by_month = defaultdict(list)
        for file in group:
            group_files_by_month[month_by_file[file]].append(file)
        sources = [
            [paths[month]] if files == files_by_month[month] else files
            for month, files in group_files_by_month.items()
        ]
        groups.append((sum(sources, []), list(group_files_by_month)))
    return groups


def regroup_scans_by_month(scans: Sequence[Scan]) -> list[Scan]:
    """Regroup scans that have source month columns, so that each month belongs to exactly one scan.

    A month that spanned several scans gets the union of their columns, with types widened.
    """
    months_by_scan_indices = defaultdict(list)
    for month in sorted({month for scan in scans for month in scan.months}):
        months_by_scan_indices[
            tuple(index for index, scan in enumerate(scans) if month in scan.months)
        ].append(month)
    if all(len(indices) == 1 for indices in months_by_scan_indices):
        return list(scans)
    return [
        Scan(
            union_with_schema_evolution(
                *(scans[index].rows.filter(in_months(months)) for index in indices)
            ),
            months,
        )
        for indices, months in months_by_scan_indices.items()
    ]


def _read_footer_schemas(
    spark: SparkSession, files: Iterable[str]
) -> dict[str, str | None]:
    """Read each file's Parquet footer on the executors and return a hash of its schema.

    The hash is None if Arrow cannot open the file, e.g. in a store accessible only through the Hadoop configuration.
    """

    def read_footer_schema(file: str) -> str | None:
        try:
            fs, path = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", file), safe=":/@")
            )
            schema = pq.read_metadata(path, filesystem=fs).schema
        except (OSError, pa.ArrowException):
            return None
        return repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in schema
            ]
        )

    def append_schema_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "columns",
                pa.array(
                    map(read_footer_schema, batch["file"].to_pylist()), pa.string()
                ),
            )

    footers_df = create_local_df(spark, zip(files), "file string").mapInArrow(
        append_schema_column, "file string, columns string"
    )
    return dict(footers_df.selectExpr("file", "sha2(columns, 256)").collect())
