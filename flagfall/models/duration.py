"""Predict trip duration, as a reference for detecting congestion and faulty clocks.

Time of day and location have multiplicative effects on duration, so the model is log-linear.
The log transform also limits the influence of outliers. Training scans the trips once.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.dates import in_months, is_weekend
from flagfall.functions.rules import (
    DEFAULT_THRESHOLDS,
    duration_seconds,
    has_valid_speed,
)
from flagfall.models.regression import fit_least_squares
from flagfall.operators.editions import collect_source_months
from flagfall.operators.zones import ROUTE_KEYS, enrich_zones
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.session import checkpoint

RIDE_COLUMNS = (
    "service_type",
    "pickup_ts",
    *ROUTE_KEYS,
    "trip_distance",
    "duration_seconds",
)

_CATEGORICAL_FEATURES = ["service_type", "time_slot", "boroughs"]
_BOOLEAN_FEATURES = ["pu_is_airport_zone", "do_is_airport_zone"]
_NUMERIC_FEATURES = ["log_distance", "log_distance_squared"]
_BINS_PER_LOG_UNIT = 3
# A small ridge penalty stabilizes the coefficients of rare or collinear categories.
_RIDGE_PENALTY = 1e-3


def build_trip_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Filter to trips with a plausible distance and duration, and add the features known at pickup time."""
    log_distance = F.log1p("trip_distance")
    return (
        trips.filter(has_valid_speed())
        .withColumn("duration_seconds", duration_seconds())
        .select(*RIDE_COLUMNS, *SOURCE_MONTH_KEYS)
        .transform(enrich_zones, zones)
        .withColumns(
            {
                "time_slot": F.hour("pickup_ts")
                + is_weekend("pickup_ts").cast("int") * 24,
                "boroughs": F.concat_ws(
                    ">",
                    *(
                        F.coalesce(name, F.lit("?"))
                        for name in ("pu_borough", "do_borough")
                    ),
                ),
                "log_distance": log_distance,
                "log_distance_squared": log_distance * log_distance,
            }
        )
    )


def split_by_month(
    trips: DataFrame, held_out_months: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split trips into (train, test) sets by source month, holding out the latest calendar months."""
    months = collect_source_months(trips)
    is_held_out = in_months(
        month for month in months if month > months[-1].shift(-held_out_months)
    )
    return trips.filter(~is_held_out), trips.filter(is_held_out)


def train(rides: DataFrame) -> PipelineModel:
    """Fit the model to the means of each feature bin, weighted by trip count, which bounds the training set size."""
    distance_band = F.rint(F.col("log_distance") * _BINS_PER_LOG_UNIT)
    bin_means = checkpoint(
        rides.groupBy(
            *_CATEGORICAL_FEATURES,
            *_BOOLEAN_FEATURES,
            distance_band.alias("distance_band"),
        ).agg(
            F.count("*").alias("rides"),
            F.avg(F.log("duration_seconds")).alias("log_seconds"),
            *(F.avg(name).alias(name) for name in _NUMERIC_FEATURES),
        )
    )
    if bin_means.isEmpty():
        raise ValueError("there are no rides to train on")
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_FEATURES]
        for suffix in ("index", "indicator")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_FEATURES, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, *_BOOLEAN_FEATURES, *one_hot_cols],
            outputCol="features",
        ),
        LinearRegression(
            labelCol="log_seconds",
            weightCol="rides",
            solver="normal",
            regParam=_RIDGE_PENALTY,
        ),
    ]
    return Pipeline(stages=stages).fit(bin_means)


def predict(model: PipelineModel, rides: DataFrame) -> DataFrame:
    """Return each trip with its ``predicted_seconds``. Categories unseen in training are treated as average."""
    seconds = F.least(
        F.greatest(F.exp("prediction"), F.lit(1.0)),
        F.lit(float(DEFAULT_THRESHOLDS.outlier_seconds)),
    )
    return model.transform(rides).select(
        *RIDE_COLUMNS, seconds.alias("predicted_seconds")
    )


def distance_baseline(rides: DataFrame) -> Column:
    """Regress duration on distance and return a column of predicted seconds, null if there is no unique fit."""
    (fit,) = fit_least_squares(rides, [], ["trip_distance"], "duration_seconds")
    intercept, slope = (
        F.lit(value).cast("double") for value in fit.coefficients or (None, None)
    )
    return intercept + slope * F.col("trip_distance")


def evaluate_predictions(predictions: DataFrame, baseline: Column) -> DataFrame:
    """Compute the mean absolute error of both ``predictions`` and ``baseline``."""
    actual = F.col("duration_seconds")
    return predictions.agg(
        F.count("*").alias("trip_count"),
        F.avg(F.abs(F.col("predicted_seconds") - actual)).alias("model_mae_seconds"),
        F.avg(F.abs(baseline - actual)).alias("baseline_mae_seconds"),
    )
