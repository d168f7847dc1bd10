"""Exact percentiles that avoid sorting an entire group in a single task.

Values are first aggregated into a histogram, which collapses duplicates before the shuffle. Amounts in
cents and durations in seconds have low cardinality regardless of trip volume. Each group's values are
then split into logarithmic buckets about 3% wide, which are ranked independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.operators.combine import join_null_safe
from flagfall.session import checkpoint

_BUCKETS_PER_LOG_UNIT = 32


def value_histogram(
    df: DataFrame, keys: Sequence[str], column: str = "value", **extra_aggs: Column
) -> DataFrame:
    """Count the rows (``copies``) for each ``value`` of ``column`` per key, including null, and add any ``extra_aggs``.

    The result is checkpointed, so ``df`` is scanned once no matter how many metrics are derived from it.
    """
    aggregates = (
        expr.alias(name)
        for name, expr in {"copies": F.count("*"), **extra_aggs}.items()
    )
    return checkpoint(df.groupBy(*keys, F.col(column).alias("value")).agg(*aggregates))


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    *aggregates: Column
) -> DataFrame:
    """Aggregate a ``value_histogram`` to one row per key, with any ``aggregates`` followed by the named percentiles.

    Uses the nearest-rank method without interpolation: of n non-null values in ascending order, take the one
    at position ``ceil(percent * n / 100)``. NaN sorts highest, and null keys form their own group.
    """
    weighted_df = histogram.withColumn(
        "size", F.when(F.isnull("value"), 0).otherwise(F.col("copies"))
    )
    percentile_cols = (
        F.min(
            F.when(F.col("rank") * 100 >= F.col("last_rank") * percent, F.col("value"))
        ).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        _add_bucketed_cumulative_rank(weighted_df, keys)
        .groupBy(*keys)
        .agg(*aggregates, *percentile_cols)
    )


def _add_cumulative_rank(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add the running total of ``size`` per key as ``rank``, and its final value as ``last_rank``."""
    window = Window.partitionBy(*keys).orderBy(order_by)
    frame_ends = {"rank": Window.currentRow, "last_rank": Window.unboundedFollowing}
    return df.withColumns(
        {
            name: F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, end))
            for name, end in frame_ends.items()
        }
    )


def _add_bucketed_cumulative_rank(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``_add_cumulative_rank`` by value across a bounded number of buckets per key, then within each bucket."""
    value = F.col("value")
    bucket_keys = [*keys, "band"]
    # The signed logarithm preserves sort order; null, NaN and the infinities each get their own bucket.
    bucketed_df = df.withColumn(
        "band", F.signum(value) * F.rint(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    buckets_df = _add_cumulative_rank(
        bucketed_df.groupBy(*bucket_keys).agg(F.sum("size").alias("size")), keys, "band"
    )
    offsets_df = buckets_df.select(
        *bucket_keys, (F.col("rank") - F.col("size")).alias("offset"), "last_rank"
    )
    local_ranks_df = _add_cumulative_rank(bucketed_df, bucket_keys, "value").drop(
        "last_rank"
    )
    return join_null_safe(local_ranks_df, offsets_df, bucket_keys).withColumn(
        "rank", F.col("rank") + F.col("offset")
    )
