"""Lag/lead and as-of joins that avoid sorting a key's entire history in a single task.

Rows are range-partitioned by key and time into evenly sized slices, so a long history spans several.
Window functions run within each slice, and values across slice boundaries come from a summary with
one row per key and slice. Keys and times must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of
from flagfall.session import checkpoint


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead of ``time_col`` and ``value_cols``.

    They are null for a key's first and last row, respectively. Rows must be unique by key and time.
    """
    entries_df = df.withColumn("_entry", F.struct(time_col, *value_cols))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    return _add_time_slices(entries_df, keys, time_col).select(
        *df.columns,
        F.coalesce(F.lag("_entry").over(slice_window), "_before_slice").alias(
            "previous"
        ),
        F.coalesce(F.lead("_entry").over(slice_window), "_after_slice").alias(
            "following"
        ),
    )


def differs_from_previous(*columns: str) -> Column:
    """Return whether any of ``columns`` changed since the ``previous`` row, using null-safe comparison."""
    return any_of(
        ~F.col(name).eqNullSafe(F.col(f"previous.{name}")) for name in columns
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    With ``forward``, match the earliest row at or after that time. Unmatched rows get null right-side columns.
    Both sides are unioned into one timeline, which avoids the row explosion of a range join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    entries_df = right.select(
        *keys,
        F.col(right_time).alias(left_time),
        F.struct(right_time, *value_cols).alias("_entry"),
    )
    timeline_df = left.unionByName(entries_df, allowMissingColumns=True)
    is_left = F.isnull("_entry")
    time_order = F.desc(left_time) if forward else F.asc(left_time)
    nearest = F.coalesce(
        _forward_fill("_entry", [*keys, "_slice"], time_order, is_left),
        "_after_slice" if forward else "_before_slice",
    )
    matched_df = _add_time_slices(timeline_df, keys, left_time).withColumn(
        "_nearest", nearest
    )
    return matched_df.filter(is_left).select(*left.columns, "_nearest.*")


def _add_time_slices(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add each row's slice ID, plus its key's last ``_entry`` before that slice and first ``_entry`` after it."""
    # Spark samples range partition bounds, so checkpoint to give both sides of the join the same slices.
    sliced_df = checkpoint(
        df.repartitionByRange(*keys, time_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    boundaries_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.min("_entry").alias("first"), F.max("_entry").alias("last"))
        .select(
            *keys,
            "_slice",
            _forward_fill("last", keys, F.asc("_slice")).alias("_before_slice"),
            _forward_fill("first", keys, F.desc("_slice")).alias("_after_slice"),
        )
    )
    return sliced_df.join(boundaries_df, [*keys, "_slice"])


def _forward_fill(column: str, keys: Sequence[str], *order_by: Column) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(column, ignorenulls=True).over(preceding_window)
