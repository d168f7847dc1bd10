"""Test the fitted models against NumPy reference implementations and expected invariants."""

import heapq
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from flagfall.models.regression import WEATHER_TERMS, WEEKDAY_TERMS
from flagfall.queries import models
from tests.compare import assert_close, collect_dicts, query_rows, collect_sorted_tuples
from tests.rows import ZONES, make_trip

KNOWN_ROUTES_SQL = "FROM fact WHERE is_valid_trip AND pu_borough IS NOT NULL AND do_borough IS NOT NULL"


def query_pandas(folder: str, query: str) -> pd.DataFrame:
    return pd.DataFrame(query_rows(folder, query))


def build_trip_matrix(folder: str) -> pd.DataFrame:
    """Return the origin-destination matrix of valid trip counts for all zones in the lookup."""
    zone_ids = sorted(query_pandas(folder, "FROM zones").location_id)
    routes = query_pandas(
        folder, f"SELECT pu_location_id, do_location_id {KNOWN_ROUTES_SQL}"
    )
    return pd.crosstab(routes.pu_location_id, routes.do_location_id).reindex(
        index=zone_ids, columns=zone_ids, fill_value=0
    )


def fit_least_squares(
    features: pd.DataFrame, target: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares coefficients (intercept first) and the residuals."""
    design_matrix = np.column_stack([np.ones(len(target)), features]).astype(float)
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    return coefficients, target - design_matrix @ coefficients


def test_pagerank_matches_stationary_distribution(spark, folder):
    counts = build_trip_matrix(folder)
    num_zones = len(counts)
    damped_transitions = (
        0.85 * counts.div(counts.sum(axis=1), axis=0).fillna(1 / num_zones).to_numpy()
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - damped_transitions.T, np.full(num_zones, 0.15 / num_zones)
    )

    zone_ids, trips_out, trips_in, ranks = map(
        list,
        zip(*collect_sorted_tuples(models.zone_flow_rank(spark, folder)), strict=True),
    )
    assert (zone_ids, trips_out, trips_in) == (
        list(counts),
        list(counts.sum(axis=1)),
        list(counts.sum()),
    )
    assert ranks == pytest.approx(expected, rel=1e-8)


def test_airport_travel_times_match_dijkstra(spark, folder):
    graph = defaultdict(dict)
    query = f"""SELECT pu_location_id AS a, do_location_id AS b, quantile_disc(secs, 0.5) AS t
        {KNOWN_ROUTES_SQL} AND secs > 0 AND a <> b GROUP BY ALL"""
    for edge in query_rows(folder, query):
        graph[edge["a"]][edge["b"]] = edge["t"]

    expected = []
    for airport in query_pandas(folder, "FROM zones WHERE is_airport_zone").location_id:
        heap, visited = [(0, 0, airport)], set()
        while heap:
            seconds, leg_count, zone = heapq.heappop(heap)
            if zone not in visited:
                visited.add(zone)
                expected.append(
                    (airport, zone, seconds, leg_count, graph[airport].get(zone))
                )
                for neighbour, leg_seconds in graph[zone].items():
                    heapq.heappush(
                        heap, (seconds + leg_seconds, leg_count + 1, neighbour)
                    )
    assert collect_sorted_tuples(models.airport_travel_times(spark, folder)) == sorted(
        expected
    )


def test_community_modularity_is_locally_optimal_and_at_least_borough_baseline(
    spark, folder
):
    result = (
        pd.DataFrame(collect_dicts(models.zone_communities(spark, folder)))
        .set_index("location_id")
        .sort_index()
    )
    counts = build_trip_matrix(folder)
    adjacency = (counts + counts.T) * (1 - np.eye(len(counts), dtype=int))
    degrees = adjacency.sum()[lambda degree: degree > 0]
    degree_shares = degrees / degrees.sum()
    modularity_matrix = adjacency.loc[
        degrees.index, degrees.index
    ].to_numpy() / degrees.sum() - np.outer(degree_shares, degree_shares)

    def compute_modularity(labels: np.ndarray) -> float:
        return modularity_matrix[labels[:, None] == labels].sum()

    labels = result.community_id.to_numpy()
    boroughs = (
        query_pandas(folder, "FROM zones")
        .set_index("location_id")
        .borough[degrees.index]
        .to_numpy()
    )
    assert result.trip_count.to_dict() == degrees.to_dict()
    assert all(
        community == members.index.min()
        for community, members in result.groupby("community_id")
    )
    assert result.modularity.to_numpy() == pytest.approx(
        compute_modularity(labels), abs=1e-12
    )
    assert compute_modularity(labels) >= compute_modularity(boroughs)
    single_zone_moves = (
        np.where(result.index == zone, community, labels)
        for zone in result.index
        for community in {*labels, -1}
    )
    assert (
        max(map(compute_modularity, single_zone_moves))
        <= compute_modularity(labels) + 0.001
    )


def test_disconnected_pairs_in_one_borough_form_separate_communities(
    spark, make_folder
):
    trips = [
        make_trip(pulocationid=2, dolocationid=3),
        make_trip(pulocationid=9, dolocationid=8),
    ]
    folder = make_folder(
        yellow_trips=trips,
        zone_lookup=[zone | {"borough": "Northam"} for zone in ZONES],
    )
    actual = collect_sorted_tuples(models.zone_communities(spark, folder))
    assert actual == [(2, 1, 2, 0.5), (3, 1, 2, 0.5), (8, 1, 8, 0.5), (9, 1, 8, 0.5)]
    assert models.zone_communities(spark, make_folder()).isEmpty()


def test_zones_are_assigned_to_nearest_centroid(spark, folder):
    pickups = query_pandas(
        folder,
        """SELECT pu_location_id, pickup_hour + 24 * is_weekend::INT AS slot
        FROM fact WHERE is_valid_trip AND pu_borough IS NOT NULL""",
    )
    counts = pd.crosstab(pickups.pu_location_id, pickups.slot)[
        lambda df: df.sum(axis=1) >= 20
    ]
    shares = counts.div(counts.sum(axis=1), axis=0)
    first_run, second_run = (
        pd.DataFrame(collect_dicts(models.zone_behaviour_clusters(spark, folder)))
        .set_index("location_id")
        .sort_index()
        for _ in range(2)
    )
    centroids = shares.groupby(first_run.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster: np.linalg.norm(shares - centroid, axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )

    assert first_run.trip_count.to_dict() == counts.sum(axis=1).to_dict()
    assert [
        members.index.min() for _, members in first_run.groupby("cluster_id")
    ] == list(centroids.index)
    assert len(centroids) == 4
    assert (
        list(first_run.cluster_id)
        == list(distances.idxmin(axis=1))
        == list(second_run.cluster_id)
    )
    assert list(first_run.centre_distance) == pytest.approx(list(distances.min(axis=1)))


@pytest.mark.parametrize(
    ("hours", "expected"),
    [
        ({}, []),
        ({2: 8}, [(2, 2)]),
        ({2: 8, 3: 8, 4: 20, 8: 20, 9: 8}, [(2, 2), (3, 2), (4, 4), (8, 4), (9, 2)]),
    ],
)
def test_fewer_distinct_profiles_give_fewer_clusters(
    spark, make_folder, hours, expected
):
    trips = [
        make_trip(datetime(2018, 1, 10, hour), pulocationid=zone)
        for zone, hour in hours.items()
    ] * 20
    clusters = models.zone_behaviour_clusters(spark, make_folder(yellow_trips=trips))
    assert collect_sorted_tuples(clusters, "location_id", "cluster_id") == expected


def compute_clipped_stats(values: np.ndarray) -> tuple:
    inliers, iterations = values, 0
    while (
        iterations < 20
        and not (is_inlier := abs(inliers - inliers.mean()) <= 6 * inliers.std()).all()
    ):
        inliers = inliers[is_inlier]
        iterations = iterations + 1
    return (
        len(values),
        iterations,
        len(inliers),
        inliers.mean(),
        inliers.std(),
        inliers.min(),
        inliers.max(),
    )


def assert_thresholds_match_reference(spark, folder: str) -> None:
    values = query_pandas(
        folder,
        "FROM measure_values WHERE isfinite(v) AND measure_name <> 'fare_amount'",
    )
    expected = [
        (*key, *compute_clipped_stats(group.v.to_numpy()))
        for key, group in values.groupby(["service_type", "measure_name"])
    ]
    assert_close(
        collect_sorted_tuples(models.outlier_threshold_fit(spark, folder)), expected
    )


def test_thresholds_match_reference_sigma_clipping(spark, folder):
    assert_thresholds_match_reference(spark, folder)


def test_thresholds_handle_large_values_zero_variance_and_iteration_limit(
    spark, make_folder
):
    trips = [make_trip(trip_distance=0.1, total_amount=1e9 + i % 7) for i in range(100)]
    trips += [
        make_trip(trip_distance=0.1, total_amount=100.0**power)
        for power in range(6, 30)
    ]
    inlier_trips = [make_trip(total_amount=1e9 + i % 7) for i in range(100)]
    assert_thresholds_match_reference(
        spark, make_folder(yellow_trips=trips, green_trips=[*inlier_trips, trips[-1]])
    )


def test_tariff_fit_matches_least_squares(spark, folder):
    trips = query_pandas(
        folder,
        """SELECT service_type, dataset_month, trip_distance, secs / 60 AS minutes, fare_amount FROM trips
        WHERE ratecodeid = 1 AND secs BETWEEN 120 AND 7200
            AND trip_distance > 0 AND trip_distance <= 50 AND fare_amount > 0 AND fare_amount <= 300""",
    )
    expected = []
    for key, group in trips.groupby(["service_type", "dataset_month"]):
        coefficients, residuals = fit_least_squares(
            group[["trip_distance", "minutes"]], group.fare_amount
        )
        expected += [
            (*key, len(group), *coefficients, np.sqrt((residuals**2).mean()))
        ] * (len(group) >= 10)
    assert_close(
        collect_sorted_tuples(models.fare_tariff_fit(spark, folder)), expected, 1e-8
    )


def test_tariff_fit_is_null_without_unique_solution(spark, make_folder):
    def make_monthly_trips(month: int, distance_fn, count: int = 10) -> list[dict]:
        return [
            make_trip(
                seconds=60 * minutes,
                month=(2018, month),
                ratecodeid=1,
                trip_distance=distance_fn(minutes),
                fare_amount=3 + 2 * distance_fn(minutes) + minutes / 2,
            )
            for minutes in range(2, 2 + count)
        ]

    trips = make_monthly_trips(1, lambda minutes: 2.1) + make_monthly_trips(
        2, lambda minutes: minutes * 0.3
    )
    trips += make_monthly_trips(
        3, lambda minutes: minutes % 3 + 0.1
    ) + make_monthly_trips(4, lambda minutes: minutes % 3 + 0.1, count=9)
    assert collect_sorted_tuples(
        models.fare_tariff_fit(spark, make_folder(yellow_trips=trips))
    ) == [
        ("yellow", "2018-01", 10, None, None, None, None),
        ("yellow", "2018-02", 10, None, None, None, None),
        pytest.approx(("yellow", "2018-03", 10, 3, 2, 0.5, 0)),
    ]


def test_weather_model_matches_least_squares(spark, folder):
    daily_demand = query_pandas(
        folder,
        """SELECT service_type, pickup_date, lower(dayname(pickup_date)) AS weekday, tmax_c, precipitation_mm, snow_mm,
            ln(count(*)) AS demand
        FROM valid_trips JOIN weather ON weather_date = pickup_date WHERE trip_month = dataset_month GROUP BY ALL""",
    ).dropna()
    terms = [*WEATHER_TERMS, *WEEKDAY_TERMS]
    expected = []
    for service, group in daily_demand.assign(
        **{name: daily_demand.weekday == name for name in WEEKDAY_TERMS}
    ).groupby("service_type"):
        coefficients, residuals = fit_least_squares(group[terms], group.demand)
        r_squared = 1 - residuals.var() / group.demand.var()
        expected += [
            (service, *pair, len(group), r_squared)
            for pair in zip(["intercept", *terms], coefficients, strict=True)
        ]
    assert_close(
        collect_sorted_tuples(models.weather_demand_model(spark, folder)),
        sorted(expected),
        1e-8,
    )


def test_duration_model_outperforms_linear_baseline_on_holdout_months(spark, folder):
    trips = query_pandas(
        folder,
        """SELECT trip_distance, secs,
            source_start > (SELECT max(source_start) FROM trips) - INTERVAL 3 MONTH AS held_out
        FROM trips WHERE secs BETWEEN 1 AND 14400 AND trip_distance > 0 AND trip_distance <= 60""",
    )
    train_df = trips[~trips.held_out]
    holdout_df = trips[trips.held_out]
    (intercept, slope), _ = fit_least_squares(
        train_df[["trip_distance"]], train_df.secs
    )
    predictions = pd.DataFrame(collect_dicts(models.trip_duration_model(spark, folder)))

    assert sorted(predictions.duration_seconds) == sorted(holdout_df.secs)
    assert predictions.predicted_seconds.between(1, 14_400).all()
    baseline_mae = (
        (intercept + slope * holdout_df.trip_distance - holdout_df.secs).abs().mean()
    )
    assert (
        predictions.predicted_seconds - predictions.duration_seconds
    ).abs().mean() < 0.8 * baseline_mae


def test_injected_anomalies_are_flagged_with_expected_signal(spark, make_folder):
    normal_trips = [
        make_trip(seconds=570 + i, trip_distance=2 + i / 500, fare_amount=10 + i / 100)
        for i in range(60)
    ]
    anomalous_trips = [
        make_trip(vendorid=7, seconds=9_000, trip_distance=40.0, fare_amount=120.0),
        make_trip(vendorid=8, seconds=30),
        make_trip(vendorid=9, fare_amount=90.0),
    ]
    folder = make_folder(
        yellow_trips=[
            *normal_trips,
            *anomalous_trips,
            make_trip(fare_amount=None),
            make_trip(seconds=-5),
        ]
    )
    scores = models.trip_anomaly_scores(spark, folder)

    assert (
        scores.where("anomaly_score >= 0").count()
        == len(normal_trips) + len(anomalous_trips) + 1
    )
    flagged = collect_sorted_tuples(
        scores.where("is_unusual"), "vendor_id", "main_signal"
    )
    assert flagged == [(7, "distance"), (8, "pace"), (9, "fare")]


def test_shrinkage_to_borough_baseline_decays_smoothly_with_route_sample_size(
    spark, make_folder
):
    trip_counts = {100 + count: count for count in (5, 28, 29, 30, 31, 100)}
    zones = [*ZONES, *(ZONES[1] | {"locationid": zone} for zone in trip_counts)]
    long_trips = [
        make_trip(dolocationid=zone, trip_distance=6.0)
        for zone, count in trip_counts.items()
        for _ in range(count)
    ]
    scores = models.trip_anomaly_scores(
        spark,
        make_folder(yellow_trips=[make_trip()] * 900 + long_trips, zone_lookup=zones),
    )
    score_by_peer_count = dict(
        collect_sorted_tuples(
            scores.where("do_location_id > 100"), "distance_peers", "distance_score"
        )
    )

    # Six miles is 17 deviations from the two-mile borough baseline, whose shrinkage weight is 10 / (n + 10).
    assert score_by_peer_count == pytest.approx(
        {count: 17 * 10 / (count + 10) for count in trip_counts.values()}, abs=0.1
    )
