"""Detect schema drift in each service's monthly files, across any number of lakes.

The input is the result of ``file_schemas``, which has one row per lake, service and month. The size of each
lake and service group is therefore bounded by the number of months, however often its files were observed.
The presence, type, drift and signature functions also accept the result of
``downloads.profile_downloaded_files``, which may have several rows per month.
"""

import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.dates import dataset_month
from flagfall.functions.logic import first_match
from flagfall.schemas import PARTITION_KEYS, SOURCE_COLUMNS

SERIES_KEYS = ("lake_root", "service")

# Readers can widen between these types, so changes among them are non-breaking.
NUMERIC_TYPES = ("int", "bigint", "double")


def file_schemas(observations: DataFrame) -> DataFrame:
    """Return each file's latest observed schema as a name-to-type ``columns`` map, excluding unreadable files.

    Entries with a null name or type are skipped, and duplicate names keep their first type. Names are case-sensitive.
    """
    complete_entries = F.filter(
        "listed",
        lambda entry: entry["col_name"].isNotNull() & entry["col_type"].isNotNull(),
    )
    names = F.col("entries.col_name")
    first_occurrences = F.filter(
        "entries",
        lambda entry, index: F.array_position(names, entry["col_name"]) == index + 1,
    )
    deduplicated = F.when(F.array_distinct(names) == names, F.col("entries")).otherwise(
        first_occurrences
    )
    return (
        observations.groupBy(*PARTITION_KEYS)
        .agg(F.max_by("file_columns", "observed_at").alias("listed"))
        .filter(F.isnotnull("listed"))
        .withColumn("entries", complete_entries)
        .select(
            *SERIES_KEYS,
            dataset_month(),
            F.map_from_entries(deduplicated).alias("columns"),
        )
    )


def column_types(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each file's ``dtype`` for every column ever seen in its lake and service, or null if it is absent."""
    name_lists = F.collect_set(F.map_keys("columns")).over(
        Window.partitionBy(*SERIES_KEYS)
    )
    return (
        files.withColumn("names", F.array_distinct(F.flatten(name_lists)))
        .withColumn("column_name", F.explode("names"))
        .withColumn("dtype", F.try_element_at("columns", "column_name"))
        .select(
            *SERIES_KEYS, "column_name", "dataset_month", "dtype", *passthrough_columns
        )
    )


def column_presence(files: DataFrame) -> DataFrame:
    """Count the files with and without each column, and report its first, last and missing months."""
    present_month = F.when(F.isnotnull("dtype"), F.col("dataset_month"))
    missing_month = F.when(F.isnull("dtype"), F.col("dataset_month"))
    return (
        column_types(files)
        .groupBy(*SERIES_KEYS, "column_name")
        .agg(
            F.count(present_month).cast("int").alias("present_count"),
            F.count(missing_month).cast("int").alias("missing_count"),
            F.min(present_month).alias("first_month"),
            F.max(present_month).alias("last_month"),
            concat_sorted_distinct(missing_month).alias("missing_months"),
        )
    )


def type_drift(files: DataFrame) -> DataFrame:
    """Return the columns that have had more than one type, with the month of the first type change."""
    type_ranges = (
        files.select(
            *SERIES_KEYS,
            "dataset_month",
            F.explode("columns").alias("column_name", "dtype"),
        )
        .groupBy(*SERIES_KEYS, "column_name", "dtype")
        .agg(
            F.min("dataset_month").alias("since"), F.max("dataset_month").alias("until")
        )
    )
    return (
        type_ranges.groupBy(*SERIES_KEYS, "column_name")
        .agg(
            F.count("*").cast("int").alias("type_count"),
            concat_sorted_distinct(F.col("dtype")).alias("dtypes"),
            F.min_by("dtype", F.struct("since", "dtype")).alias("first_dtype"),
            F.max_by("dtype", F.struct("until", "dtype")).alias("last_dtype"),
            F.get(F.sort_array(F.collect_list("since")), 1).alias("first_drift_month"),
        )
        .filter(F.col("type_count") > 1)
    )


def schema_signatures(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build a schema signature per file, ignoring column order. Files with the same signature can be read together.

    Schemas are numbered by first appearance, so a schema that reappears keeps its ``schema_version``.
    """
    entries = F.sort_array(F.map_entries("columns"))
    signature = F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws(":", entry["key"], entry["value"])
        ),
        ",",
    )
    signature_window = Window.partitionBy(*SERIES_KEYS, "signature")
    return (
        files.repartition(*SERIES_KEYS)
        .withColumns({"signature": signature, "column_count": F.size("columns")})
        .select(
            *SERIES_KEYS,
            "dataset_month",
            *passthrough_columns,
            "signature",
            "column_count",
        )
        .withColumn("since", F.min("dataset_month").over(signature_window))
        .withColumn(
            "schema_version",
            F.dense_rank().over(Window.partitionBy(*SERIES_KEYS).orderBy("since")),
        )
        .withColumn("file_count", F.count("*").over(signature_window).cast("int"))
        .drop("since")
    )


def schema_change_log(files: DataFrame) -> DataFrame:
    """List the columns added, removed or retyped since the previous available file, and flag breaking changes."""
    month_window = Window.partitionBy(*SERIES_KEYS).orderBy("dataset_month")
    old_dtype = F.col("old_dtype")
    new_dtype = F.col("new_dtype")
    both_numeric = old_dtype.isin(*NUMERIC_TYPES) & new_dtype.isin(*NUMERIC_TYPES)
    return (
        files.withColumn("previous_month", F.lag("dataset_month").over(month_window))
        .withColumn("previous_columns", F.lag("columns").over(month_window))
        .transform(_diff_schemas, F.col("previous_columns"), "old_dtype", "new_dtype")
        .select(
            *SERIES_KEYS,
            "dataset_month",
            "column_name",
            "previous_month",
            first_match(
                {"added": old_dtype.isNull(), "removed": new_dtype.isNull()},
                default="retyped",
            ).alias("change_kind"),
            old_dtype,
            new_dtype,
            (new_dtype.isNull() | (old_dtype.isNotNull() & ~both_numeric)).alias(
                "is_breaking"
            ),
        )
    )


def schema_contract_violations(files: DataFrame) -> DataFrame:
    """Return each file's missing, extra and mistyped columns relative to its service's declared schema."""
    expected_schema = F.coalesce(
        *(
            F.when(
                F.col("service") == service,
                F.map_from_arrays(F.lit(list(columns)), F.lit(list(columns.values()))),
            )
            for service, columns in SOURCE_COLUMNS.items()
        )
    )
    violation = first_match(
        {"missing": F.isnull("actual_dtype"), "extra": F.isnull("expected_dtype")},
        "mistyped",
    )
    return _diff_schemas(
        files, expected_schema, "expected_dtype", "actual_dtype"
    ).select(
        *SERIES_KEYS,
        "dataset_month",
        "column_name",
        violation.alias("violation"),
        "expected_dtype",
        "actual_dtype",
    )


def type_matrix(files: DataFrame, lake_root: str, service: str) -> DataFrame:
    """Pivot ``column_types`` of one lake and service for display: one row per column, one column per month."""
    service_files = files.filter(
        (F.col("lake_root") == lake_root) & (F.col("service") == service)
    )
    months = sorted(
        row.dataset_month
        for row in service_files.select("dataset_month").distinct().collect()
    )
    month_columns = (
        F.nullif(
            concat_sorted_distinct(
                F.when(F.col("dataset_month") == month, F.col("dtype"))
            ),
            F.lit(""),
        ).alias(header)
        for month, header in zip(months, sanitize_column_names(months), strict=True)
    )
    matrix = (
        column_types(service_files)
        .groupBy("column_name")
        .agg(F.count("*").alias("_files"), *month_columns)
    )
    return matrix.drop("_files").orderBy("column_name")


def presence_matrix(files: DataFrame, lake_root: str, service: str) -> DataFrame:
    """Return ``type_matrix`` with a boolean presence flag in place of each type."""
    matrix = type_matrix(files, lake_root, service)
    return matrix.withColumns(
        {month: F.isnotnull(month) for month in matrix.columns[1:]}
    )


def sanitize_column_names(labels: Iterable[str]) -> list[str]:
    """Convert labels to unique column names that need no quoting, such as ``2018-01`` to ``_2018_01``."""
    names: list[str] = []
    for label in labels:
        base_name = re.sub(
            r"^(?=\d)",
            "_",
            re.sub(r"\W", "_", label, flags=re.ASCII).strip("_") or "dataset",
        )
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names.append(next(name for name in candidates if name not in names))
    return names


def _diff_schemas(
    files: DataFrame, baseline: Column, before: str, after: str
) -> DataFrame:
    """Return one row per file and column whose type differs from the ``baseline`` map. A null map yields no rows."""
    type_pairs = F.map_zip_with(
        baseline,
        "columns",
        lambda _, old, new: F.struct(old.alias(before), new.alias(after)),
    )
    changed = F.map_filter(
        type_pairs, lambda _, pair: ~pair[before].eqNullSafe(pair[after])
    )
    return files.select("*", F.explode(changed).alias("column_name", "types")).select(
        "*", "types.*"
    )


def concat_sorted_distinct(value: Column) -> Column:
    """Aggregate a group's distinct values into a comma-separated string, in ascending order."""
    return F.array_join(F.sort_array(F.collect_set(value)), ",")
