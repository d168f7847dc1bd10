"""Detect value distribution drift in columns whose type changes between files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import sum_where
from flagfall.functions.casts import cast_to_canonical
from flagfall.operators.combine import union_all
from flagfall.operators.labels import label_source_month
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.session import checkpoint
from flagfall.sources.publication import SourceFeed

# Numeric source columns that have been published with more than one type.
_SHARED_DRIFTING_COLUMNS = ("passenger_count", "ratecodeid", "congestion_surcharge")
DRIFTING_COLUMNS = {
    "yellow": (*_SHARED_DRIFTING_COLUMNS, "airport_fee"),
    "green": (*_SHARED_DRIFTING_COLUMNS, "ehail_fee", "payment_type", "trip_type"),
}

_DRIFT_KEYS = ["service", "dataset_month", "column_name"]


def value_drift(
    feed: SourceFeed, columns: Mapping[str, Sequence[str]] = DRIFTING_COLUMNS
) -> DataFrame:
    """Count null, unusable and numeric values and measure distribution shift per service, month and column.

    Numeric values are compared, regardless of source type, with ``previous_month``, the latest earlier month
    that had any. ``new_values`` counts the distinct values absent from that month. ``value_shift`` is the
    total variation distance: 0 for identical distributions, 1 for disjoint ones. Unparseable strings, NaN and
    infinities count as unusable. The trips are scanned once and aggregated to a count per distinct value.
    """
    unpivoted = union_all(
        df.select(
            F.lit(service).alias("service"),
            *SOURCE_MONTH_KEYS,
            F.inline(_parse_numeric_cells(df, columns[service]))
        )
        for service, dfs in feed.trips.items()
        for df in dfs
    )
    value_counts = checkpoint(
        label_source_month(unpivoted.groupBy(*unpivoted.columns).count())
    )

    number = F.col("number")
    has_numbers = F.col("number_count") > 0
    month_window = Window.partitionBy("service", "column_name").orderBy("dataset_month")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_stats = checkpoint(
        value_counts.groupBy(*_DRIFT_KEYS)
        .agg(
            sum_where(F.col("was_null"), "count").alias("null_count"),
            sum_where(~F.col("was_null") & number.isNull(), "count").alias(
                "unusable_count"
            ),
            sum_where(number.isNotNull(), "count").alias("number_count"),
            sum_where(number != F.rint(number), "count").alias("fractional_count"),
        )
        .withColumn(
            "previous_month",
            F.max(F.when(has_numbers, F.col("dataset_month"))).over(preceding_window),
        )
    )
    comparable_months = monthly_stats.filter(has_numbers).withColumn(
        "next_month", F.lead("dataset_month").over(month_window)
    )
    return monthly_stats.join(
        _distribution_shifts(
            value_counts.filter(number.isNotNull()).join(comparable_months, _DRIFT_KEYS)
        ),
        _DRIFT_KEYS,
        "left",
    )


def _parse_numeric_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build an array of structs with each column's name, null flag and finite value. Missing columns count as null."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def parse_column(name: str) -> Column:
        value = F.col(name) if name in dtypes else F.lit(None)
        number = cast_to_canonical(value, dtypes.get(name, "void"), "double")
        finite_value = F.when(F.abs(number) < float("inf"), number)
        return F.struct(
            F.lit(name).alias("column_name"),
            value.isNull().alias("was_null"),
            finite_value.alias("number"),
        )

    return F.array(*map(parse_column, columns))


def _distribution_shifts(value_counts: DataFrame) -> DataFrame:
    """Compute each month's new value count and total variation distance from the previous month.

    Each value's share is added to its own month and subtracted from the next, so one aggregation compares them.
    """
    share = F.col("count") / F.col("number_count")
    signed_shares = F.array(
        F.struct(
            F.when(F.isnotnull("previous_month"), F.col("dataset_month")).alias(
                "month"
            ),
            share.alias("share"),
        ),
        F.struct(F.col("next_month").alias("month"), (-share).alias("share")),
    )
    return (
        value_counts.select(
            "service",
            "column_name",
            "number",
            F.inline(signed_shares).alias("dataset_month", "share"),
        )
        .filter(F.isnotnull("dataset_month"))
        .groupBy(*_DRIFT_KEYS, "number")
        .agg(F.sum("share").alias("change"), (F.min("share") > 0).alias("is_new"))
        .groupBy(*_DRIFT_KEYS)
        .agg(
            F.count_if("is_new").alias("new_values"),
            (F.sum(F.abs("change")) / 2).alias("value_shift"),
        )
    )
