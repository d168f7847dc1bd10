"""Aggregate expressions. All use partial aggregation before the shuffle, so skewed keys add no extra cost."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Rank error is at most n / accuracy. Published percentiles guarantee n / 10,000; half of that
# error budget is reserved for merging partial sketches.
PERCENTILE_ACCURACY = 20_000
_RATE_SCALE = 100_000


def rate(condition: Column) -> Column:
    """Return the fraction of a group's rows that meet ``condition``, rounded half up to five decimals.

    Rounding uses integer arithmetic because fractions such as 3/40,000 have no exact binary representation.
    """
    row_count = F.count("*")
    return (
        F.call_function(
            "div", F.count_if(condition) * (2 * _RATE_SCALE) + row_count, row_count * 2
        )
        / _RATE_SCALE
    )


def sum_where(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows that meet ``condition``, returning 0 if none match."""
    value = F.col(column) if isinstance(column, str) else column
    return F.sum(F.when(condition, value).otherwise(0))


def coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def share_of_total(column: str, *keys: str) -> Column:
    """Return each row's share of the ``column`` total per ``keys``. Uses a window, so apply it to aggregated rows."""
    return F.col(column) / F.sum(column).over(Window.partitionBy(*keys))


def approx_quantiles(
    column: str, probabilities: Sequence[float], accuracy: int = PERCENTILE_ACCURACY
) -> Column:
    """Return an array of approximate quantiles (observed values) from one bounded sketch, or null if it is empty.

    The sketch cannot order NaN, which sorts above every number. NaN is therefore encoded as infinity and
    infinity as the largest finite value, and the results are decoded afterwards.
    """
    max_float = sys.float_info.max
    value = F.col(column)
    encoded = (
        F.when(F.isnan(value), math.inf)
        .when(value > max_float, max_float)
        .otherwise(value)
    )
    return F.transform(
        F.percentile_approx(encoded, probabilities, accuracy),
        lambda q: F.when(q > max_float, math.nan)
        .when(q == max_float, math.inf)
        .otherwise(q),
    )
