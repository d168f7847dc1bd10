"""Estimate outlier thresholds from the data by iterative sigma clipping."""

import math
import sys
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.quantiles import value_histogram
from flagfall.profiling.distributions import MEASURE_KEYS, unpivot_measures
from flagfall.session import create_local_df

CLIPPED_MEASURES = ("trip_distance", "total_amount", "duration_seconds")

# Squared deviations are summed around a pivot. If the mean is more than this many standard deviations from it,
# catastrophic cancellation loses too much precision, so the moments are recomputed around the mean.
_MAX_PIVOT_SIGMAS = 100
_SCHEMA = (
    "service_type string, measure_name string, value_count bigint, round_count int, "
    "kept_count bigint, kept_mean double, kept_stddev double, kept_min double, kept_max double"
)


class _ClippedMoments(NamedTuple):
    """Count, min and max of the values in a clip interval, and their first two moments about its pivot."""

    copies: int
    least: float
    greatest: float
    offset: float
    square: float


@dataclass
class _ClipInterval:
    """Sigma-clipping state for one service and measure. The retained range is always a single interval."""

    low: float = -sys.float_info.max
    high: float = sys.float_info.max
    pivot: float = 0.0
    value_count: int = 0
    cuts: int = 0
    result: tuple | None = None

    def advance(self, moments: _ClippedMoments, sigmas: float, max_rounds: int) -> None:
        """Move the pivot to the mean, then wait for recomputed moments, narrow the interval or set ``result``."""
        self.value_count = self.value_count or moments.copies
        if moments.least == moments.greatest:
            mean, stddev = moments.least, 0.0
        else:
            mean = self.pivot + moments.offset
            stddev = math.sqrt(max(moments.square - moments.offset * moments.offset, 0))
        shift, self.pivot = abs(mean - self.pivot), mean
        if shift > _MAX_PIVOT_SIGMAS * stddev:
            return
        low = mean - sigmas * stddev
        high = mean + sigmas * stddev
        if self.cuts < max_rounds and (moments.least < low or moments.greatest > high):
            self.low, self.high, self.cuts = (
                max(self.low, low),
                min(self.high, high),
                self.cuts + 1,
            )
        else:
            self.result = (
                self.value_count,
                self.cuts,
                moments.copies,
                mean,
                stddev,
                moments.least,
                moments.greatest,
            )


def fit_outlier_thresholds(
    trips: DataFrame, sigmas: float = 6, max_rounds: int = 20
) -> DataFrame:
    """Sigma-clip each service and measure, and return summary statistics for the retained values.

    Values beyond ``sigmas`` standard deviations are dropped until none remain or ``max_rounds`` is reached.
    Trips are scanned once to build a histogram of distinct values. Each iteration aggregates it for all
    unconverged measures together and collects one row for each.
    """
    if sigmas <= 1:
        raise ValueError("a cut within one deviation of the mean could leave no value")
    finite_values = unpivot_measures(trips, ["service_type"], CLIPPED_MEASURES).filter(
        F.abs("value") < math.inf
    )
    histogram = value_histogram(finite_values, MEASURE_KEYS)
    intervals = {
        tuple(key): _ClipInterval()
        for key in histogram.select(*MEASURE_KEYS).distinct().collect()
    }
    while pending := {
        key: interval for key, interval in intervals.items() if interval.result is None
    }:
        for key, moments in _compute_clipped_moments(histogram, pending).items():
            intervals[key].advance(moments, sigmas, max_rounds)
    return create_local_df(
        trips.sparkSession,
        [(*key, *interval.result) for key, interval in intervals.items()],
        _SCHEMA,
    )


def _compute_clipped_moments(
    histogram: DataFrame, intervals: dict[tuple, _ClipInterval]
) -> dict[tuple, _ClippedMoments]:
    bounds = F.map_from_arrays(
        F.lit(["/".join(key) for key in intervals]),
        F.lit([[iv.low, iv.high, iv.pivot] for iv in intervals.values()]),
    )
    low, high, pivot = (F.col("bounds")[index] for index in range(3))
    value, frequency = F.col("value"), F.col("copies")
    moments = (
        histogram.withColumn(
            "bounds", F.try_element_at(bounds, F.concat_ws("/", *MEASURE_KEYS))
        )
        .filter(value.between(low, high))
        .groupBy(*MEASURE_KEYS)
        .agg(
            F.sum(frequency).alias("copies"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            (F.sum((value - pivot) * frequency) / F.sum(frequency)).alias("offset"),
            (
                F.sum((value - pivot) * (value - pivot) * frequency) / F.sum(frequency)
            ).alias("square"),
        )
    )
    return {
        (service, measure): _ClippedMoments(*stats)
        for service, measure, *stats in moments.collect()
    }
