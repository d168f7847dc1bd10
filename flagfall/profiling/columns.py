"""Source column profiling: null rates, cardinality and null patterns.

Each function takes a separate raw DataFrame per service because column names differ between services.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero, share_of_total, sum_where
from flagfall.functions.dates import dataset_month
from flagfall.operators.combine import union_all
from flagfall.operators.labels import label_source_month
from flagfall.operators.zones import with_pickup_borough
from flagfall.schemas import SERVICE_MONTH_KEYS, SOURCE_MONTH_KEYS, quoted
from flagfall.session import create_local_df

# 2**13 registers keep a sketch within a few kilobytes at a standard error of about 1%.
SKETCH_PRECISION = 13


def column_profile(raw_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source column's type, null percentage and exact distinct count, by service and descending null rate.

    Columns of the same type are unpivoted into (column, value) rows and counted. This reads each column once,
    distributes its distinct values across tasks and avoids the wide rows of multiple distinct aggregations.
    """
    group_keys = ("service_type", "column_name", "dtype")
    value_counts, schema_rows = [], []
    for service, raw in raw_by_service.items():
        types = _source_columns(raw)
        schema_rows += [(service, *entry) for entry in types.items()]
        for dtype in sorted(set(types.values())):
            value_counts.append(
                raw.unpivot(
                    [],
                    [quoted(name) for name in types if types[name] == dtype],
                    "column_name",
                    "value",
                )
                .groupBy("column_name", "value")
                .count()
                .select(
                    F.lit(service),
                    "column_name",
                    F.lit(dtype),
                    F.isnull("value"),
                    "count",
                )
                .toDF(*group_keys, "is_null", "copies")
            )
    schema_df = create_local_df(
        value_counts[0].sparkSession,
        schema_rows,
        ", ".join(f"{name} string" for name in group_keys),
    )
    null_pct = coalesce_zero(
        F.try_divide(sum_where(F.col("is_null"), "copies") * 100, F.sum("copies"))
    )
    return (
        union_all([*value_counts, schema_df])
        .groupBy(*group_keys)
        .agg(
            null_pct.alias("null_pct"), F.count_if(~F.col("is_null")).alias("n_unique")
        )
        .orderBy("service_type", F.desc("null_pct"), "column_name")
    )


def approx_column_profile(raw_by_service: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and approximate distinct counts for each source column, per month and overall (``all``).

    A single scan builds a HyperLogLog sketch per month and column; these are merged for the overall estimate.
    """
    monthly_profiles = []
    for service, raw in raw_by_service.items():
        column_stats = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(quoted(name)).alias("filled"),
                _hll_sketch(quoted(name)).alias("hll"),
            )
            for name in _source_columns(raw)
        )
        monthly_profiles.append(
            raw.groupBy(*SOURCE_MONTH_KEYS)
            .agg(F.count("*").alias("rows"), F.array(*column_stats).alias("columns"))
            .select(
                F.lit(service).alias("service_type"),
                dataset_month(),
                "rows",
                F.inline("columns"),
            )
        )
    return (
        union_all(monthly_profiles)
        .withColumn("dataset", F.explode(F.array("dataset_month", F.lit("all"))))
        .groupBy("service_type", "dataset", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("filled")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("approx_unique"),
        )
    )


def null_patterns(
    raw_by_service: Mapping[str, DataFrame], zones: DataFrame
) -> DataFrame:
    """Count rows for each combination of null source columns, by service, source month and pickup borough."""
    patterns = union_all(
        raw.select(
            F.lit(service).alias("service_type"),
            *SOURCE_MONTH_KEYS,
            F.col("pulocationid").alias("pu_location_id"),
            _null_column_names(sorted(_source_columns(raw))).alias("missing_columns"),
        )
        for service, raw in raw_by_service.items()
    )
    return (
        with_pickup_borough(patterns, zones, "left")
        .groupBy(
            *SERVICE_MONTH_KEYS, F.col("borough").alias("pu_borough"), "missing_columns"
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn("month_share", share_of_total("row_count", *SERVICE_MONTH_KEYS))
        .transform(label_source_month)
    )


def _source_columns(raw: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in raw.dtypes if name not in SOURCE_MONTH_KEYS}


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because sketches do not support doubles or timestamps."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
    )


def _null_column_names(names: list[str]) -> Column:
    return F.concat_ws(",", *(F.when(F.isnull(quoted(name)), name) for name in names))
