"""Analytics reports over yellow and green taxi trips."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import (
    airports,
    demand,
    events,
    fares,
    geography,
    routes,
    traffic,
    weather,
)
from flagfall.plans.run import create_scratch_run
from flagfall.session import run_in_parallel
from flagfall.sources.extracts import Extracts


def period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compare demand and fares day over day, week over week and month over month."""
    return demand.compute_period_over_period(Extracts(spark, folder).trips())


def recent_trend_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rolling demand, fare and invalid-trip metrics for the latest three months."""
    return demand.compute_rolling_trends(Extracts(spark, folder).trips())


def demand_time_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate demand and fares by season, weekend and hour, including all subtotals."""
    return demand.build_demand_time_cube(Extracts(spark, folder).trips())


def demand_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days when a borough's demand drops or spikes relative to its same-weekday baseline."""
    extracts = Extracts(spark, folder)
    return demand.detect_demand_anomalies(extracts.trips(), extracts.zones())


def peak_demand_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Find consecutive hours when a borough's demand is well above that day's average."""
    extracts = Extracts(spark, folder)
    return traffic.find_peak_demand_periods(extracts.trips(), extracts.zones())


def congestion_index(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each borough's congested hours by comparing trip speed with the nighttime baseline."""
    extracts = Extracts(spark, folder)
    return traffic.compute_congestion_index(extracts.trips(), extracts.zones())


def peak_concurrent_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum number of concurrent trips per day."""
    return traffic.compute_peak_concurrent_trips(Extracts(spark, folder).trips())


def like_for_like_fare_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained fare index over matched routes, controlling for changes in route mix."""
    return fares.compute_chained_fare_index(Extracts(spark, folder).trips())


def payment_tip_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Track payment mix, tipping and occupancy by month."""
    return fares.compute_payment_tip_trends(Extracts(spark, folder).trips())


def borough_zone_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly pickups and revenue to zone, borough and city level."""
    extracts = Extracts(spark, folder)
    return geography.build_borough_zone_rollup(extracts.trips(), extracts.zones())


def zone_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each month's top ten zones by month-over-month change in pickups."""
    extracts = Extracts(spark, folder)
    return geography.rank_zone_demand_changes(extracts.trips(), extracts.zones())


def business_cluster_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips into flows between analyst-defined zone clusters, by time of day."""
    extracts = Extracts(spark, folder)
    return geography.build_business_cluster_rollup(
        extracts.trips(), geography.parse_zone_clusters(extracts.table("zone_lookup"))
    )


def zone_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly zone-to-zone demand with fares, travel time and the reverse flow."""
    return routes.build_zone_flow_matrix(Extracts(spark, folder).trips())


def top_commuter_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """List each month's ten busiest zone pairs during weekday rush hours."""
    return routes.rank_commuter_corridors(Extracts(spark, folder).trips())


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the frequent route and hour combinations (heavy hitters) for each service."""
    return routes.find_frequent_routes(Extracts(spark, folder).trips())


def airport_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report airport pickups and dropoffs, and their share of trips and revenue."""
    extracts = Extracts(spark, folder)
    return airports.compute_airport_trip_share(extracts.trips(), extracts.zones())


def airport_demand_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's pickups relative to its daily arriving passengers."""
    extracts = Extracts(spark, folder)
    return airports.compute_airport_demand_index(
        extracts.trips(), extracts.table("airport_traffic")
    )


def weather_daily_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily city weather dimension and quarantine dropped readings with a reason."""
    readings = Extracts(spark, folder).table("weather_readings")
    lake = create_scratch_run(spark).lake
    daily_table = lake.table("silver/weather_daily")
    quarantine_table = lake.table("quarantine/weather_readings")
    outputs = {
        daily_table: weather.aggregate_daily_weather(readings),
        quarantine_table: weather.get_dropped_readings(readings),
    }
    run_in_parallel(
        spark, [partial(table.replace, df) for table, df in outputs.items()]
    )
    return daily_table.read()


def weather_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find multi-day gaps in each station's time series, and the trips that fall within them."""
    extracts = Extracts(spark, folder)
    return weather.find_weather_coverage_gaps(
        extracts.table("weather_readings"), extracts.trips()
    )


def weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare demand, fares and speed between dry, rainy, snowy and severe-weather days."""
    extracts = Extracts(spark, folder)
    return weather.compute_weather_impact(
        extracts.trips(),
        weather.aggregate_daily_weather(extracts.table("weather_readings")),
    )


def event_demand_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pickup uplift from holidays and local events relative to the previous four weeks."""
    extracts = Extracts(spark, folder)
    return events.compute_event_demand_uplift(
        extracts.trips(), extracts.records("city_events")
    )
