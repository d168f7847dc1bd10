"""Jobs that fit models to yellow and green taxi trips."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics.weather import aggregate_daily_weather
from flagfall.models import (
    anomaly,
    clusters,
    communities,
    duration,
    network,
    regression,
    thresholds,
)
from flagfall.plans.run import create_scratch_run
from flagfall.session import run_in_parallel
from flagfall.sources.extracts import Extracts


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by their PageRank in the trip graph."""
    extracts = Extracts(spark, folder)
    return network.compute_zone_pagerank(extracts.trips(), extracts.zones())


def airport_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest-path travel times from each airport to every zone, using typical route durations."""
    extracts = Extracts(spark, folder)
    return network.compute_airport_travel_times(extracts.trips(), extracts.zones())


def zone_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of zones from the trip flows between them."""
    extracts = Extracts(spark, folder)
    return communities.detect_zone_communities(extracts.trips(), extracts.zones())


def zone_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by pickup time profile, and store the assignments and centroids."""
    extracts = Extracts(spark, folder)
    lake = create_scratch_run(spark).lake
    assignments, centroids = clusters.cluster_zones(
        clusters.build_pickup_profiles(extracts.trips(), extracts.zones())
    )
    clusters_table = lake.table("gold/zone_clusters")
    profiles_table = lake.table("gold/zone_cluster_profiles")
    run_in_parallel(
        spark,
        [
            partial(clusters_table.replace, assignments),
            partial(profiles_table.replace, centroids),
        ],
    )
    return clusters_table.read()


def outlier_threshold_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit outlier thresholds by iteratively trimming extreme distances, total amounts and durations."""
    return thresholds.fit_outlier_thresholds(Extracts(spark, folder).trips())


def fare_tariff_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's base fare and prices per mile and minute, to show when tariffs changed."""
    return regression.fit_fare_tariff(Extracts(spark, folder).trips())


def weather_demand_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of temperature, rain and snow on daily demand, controlling for day of week."""
    extracts = Extracts(spark, folder)
    return regression.fit_weather_demand_model(
        extracts.trips(), aggregate_daily_weather(extracts.table("weather_readings"))
    )


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the duration model, score the three holdout months, and store the error metrics."""
    extracts = Extracts(spark, folder)
    lake = create_scratch_run(spark).lake
    zones = extracts.zones()
    model_path = f"{lake.root}/models/trip_duration"
    splits = duration.split_by_month(extracts.trips())
    train_df, test_df = (duration.build_trip_features(trips, zones) for trips in splits)
    fit_tasks = [
        partial(duration.train, train_df),
        partial(duration.distance_baseline, train_df),
    ]
    model, baseline = run_in_parallel(spark, fit_tasks)
    model.save(model_path)

    predictions = (
        lake.table("gold/trip_durations")
        .replace(duration.predict(PipelineModel.load(model_path), test_df))
        .read()
    )
    lake.table("ops/trip_duration_errors").replace(
        duration.evaluate_predictions(predictions, baseline)
    )
    return predictions


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores from distance, pace and fare for trips that pass the quarantine rules."""
    return anomaly.score_trip_anomalies(Extracts(spark, folder).described_trips())
