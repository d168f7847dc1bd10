"""Grouped ordinary least squares in a single scan, and the fare and weather demand models built on it."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.analytics.weather import aggregate_daily_trips_with_weather
from flagfall.functions.rules import duration_seconds
from flagfall.months import Month
from flagfall.schemas import SERVICE_MONTH_KEYS
from flagfall.session import create_local_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10
# Residual variance below this fraction of the total is treated as rounding error in a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-13

# A fare counts as purely metered if the trip has the standard rate code and falls within these inclusive bounds.
METERED_RATE_CODE = 1
METERED_SECONDS = (120, 7_200)
METERED_MAX_DISTANCE = 50
METERED_MAX_FARE = 300

WEATHER_TERMS = ("tmax_c", "precipitation_mm", "snow_mm")
WEEKDAY_TERMS = ("tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


@dataclass(frozen=True)
class RegressionResult:
    """OLS result for one group. ``coefficients`` starts with the intercept, or is None without a unique solution."""

    key: tuple
    count: int
    coefficients: tuple[float, ...] | None = None
    rmse: float | None = None
    r_squared: float | None = None


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> list[RegressionResult]:
    """Regress ``target`` on ``features`` for each group. These columns must not contain nulls.

    Spark aggregates each group to its means and covariances, which are numerically stable and mergeable across
    tasks. One row per group is collected to the driver, so use low-cardinality keys such as service and month.
    """
    variables = [*features, target]
    covariances = (
        F.covar_pop(*pair) for pair in combinations_with_replacement(variables, 2)
    )
    moments = df.groupBy(*keys).agg(
        F.count("*"), F.array(*map(F.avg, variables)), F.array(*covariances)
    )
    return [
        _solve_least_squares(tuple(key), count, means, upper)
        for *key, count, means, upper in moments.collect()
        if count
    ]


def fit_fare_tariff(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate from metered trips, per service and source month."""
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    metered_trips = (
        trips.filter(
            (F.col("rate_code_id") == METERED_RATE_CODE)
            & duration_seconds().between(*METERED_SECONDS)
        )
        .filter(
            (distance > 0)
            & (distance <= METERED_MAX_DISTANCE)
            & (fare > 0)
            & (fare <= METERED_MAX_FARE)
        )
        .withColumn("minutes", duration_seconds() / 60)
    )
    rows = [
        (
            fit.key[0],
            Month(*fit.key[1:]).label,
            fit.count,
            *(fit.coefficients or (None,) * 3),
            fit.rmse,
        )
        for fit in fit_least_squares(
            metered_trips,
            SERVICE_MONTH_KEYS,
            ["trip_distance", "minutes"],
            "fare_amount",
        )
        if fit.count >= min_trips
    ]
    schema = (
        "service_type string, dataset_month string, trip_count bigint, "
        "base_fare double, per_mile double, per_minute double, rmse double"
    )
    return create_local_df(trips.sparkSession, rows, schema)


def fit_weather_demand_model(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Regress each service's log daily trips on temperature, rain, snow and weekday, with Monday as the reference."""
    weekday_dummies = {
        name: (F.weekday("weather_date") == day).cast("int")
        for day, name in enumerate(WEEKDAY_TERMS, 1)
    }
    daily_demand = (
        aggregate_daily_trips_with_weather(trips, weather)
        .dropna(subset=WEATHER_TERMS)
        .withColumns({**weekday_dummies, "log_trips": F.log("trips")})
    )
    terms = (*WEATHER_TERMS, *WEEKDAY_TERMS)
    rows = [
        (*fit.key, term, coefficient, fit.count, fit.r_squared)
        for fit in fit_least_squares(daily_demand, ["service_type"], terms, "log_trips")
        if fit.coefficients
        for term, coefficient in zip(
            ("intercept", *terms), fit.coefficients, strict=True
        )
    ]
    schema = "service_type string, term string, coefficient double, day_count bigint, r_squared double"
    return create_local_df(trips.sparkSession, rows, schema)


def _solve_least_squares(
    key: tuple, count: int, means: list[float], upper_triangle: list[float]
) -> RegressionResult:
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    target_var = covariance[-1, -1]

    stddevs = np.sqrt(cov_xx.diagonal())
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return RegressionResult(key, count)
    slopes = np.linalg.solve(cov_xx, cov_xy)
    residual_var = target_var - slopes @ cov_xy
    residual_var = (
        residual_var if residual_var > target_var * _PERFECT_FIT_TOLERANCE else 0.0
    )
    return RegressionResult(
        key,
        count,
        coefficients=(float(means[-1] - slopes @ means[:-1]), *slopes.tolist()),
        rmse=float(np.sqrt(residual_var)),
        r_squared=float(1 - residual_var / target_var) if target_var > 0 else None,
    )
