"""Anomaly scores for trips that pass every quarantine rule but deviate from their peer group.

Three signals are scored on a log scale using the median and IQR, which are robust to outliers:
distance against trips on the same route, pace against trips in the same borough and hour, and
fare against trips of similar distance under the same tariff.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero
from flagfall.functions.logic import any_of, first_match
from flagfall.operators.combine import broadcast_if_small
from flagfall.operators.quarantine import quarantine_rules
from flagfall.operators.zones import ROUTE_KEYS
from flagfall.session import checkpoint, run_in_parallel


class PeerGroup(NamedTuple):
    """Grouping keys for a trip's peers. Narrow groups use both sets of keys; ``broad`` alone defines the prior."""

    broad: tuple[str, ...]
    narrow: tuple[str, ...]


SIGNALS = {
    "distance": PeerGroup(("pu_borough", "do_borough"), ROUTE_KEYS),
    "pace": PeerGroup(("pu_borough",), ("is_weekend", "pickup_hour")),
    "fare": PeerGroup(("tariff", "distance_band"), ("dataset_month",)),
}
# Pseudo-count for the broad-group prior, whose influence decreases smoothly as the narrow group grows.
PRIOR_PEER_COUNT = 10
ANOMALY_THRESHOLD = 4.0

# The IQR of a normal distribution, in standard deviations.
_IQR_SIGMAS = 1.349
# Lower bound on the log-scale spread, for groups with no variance such as flat fares.
_MIN_SPREAD = 0.05
# Histogram bin width of about 1%, which reduces a peer group of any size to a few hundred distinct values.
_STEP = 0.01
_OUTPUT_COLUMNS = (
    "service_type",
    "dataset_month",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    *ROUTE_KEYS,
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
)


def score_trip_anomalies(
    fact_trips: DataFrame, prior_peers: float = PRIOR_PEER_COUNT
) -> DataFrame:
    """Return every non-quarantined trip with a signed robust z-score per signal.

    ``anomaly_score`` is the largest absolute score, ``main_signal`` names its signal, and ``is_unusual`` flags trips
    for review. ``<signal>_peers`` holds the narrow group's size n. That group's quartiles get the weight
    n / (n + ``prior_peers``), and the broad group's get the remainder.
    """
    log_distance = F.log1p("trip_distance")
    trips = fact_trips.filter(~any_of(quarantine_rules().values())).withColumns(
        {
            "distance": log_distance,
            "pace": F.log1p("trip_duration_minutes") - log_distance,
            "fare": F.log1p("fare_amount"),
            "tariff": F.coalesce("rate_code_id", F.lit(0.0)),
            "distance_band": F.floor(log_distance * 8),
        }
    )
    tasks = [
        partial(_compute_peer_stats, trips, signal, peers, prior_peers)
        for signal, peers in SIGNALS.items()
    ]
    for (signal, peers), stats in zip(
        SIGNALS.items(), run_in_parallel(fact_trips.sparkSession, tasks), strict=True
    ):
        trips = (
            trips.join(stats, [*peers.broad, *peers.narrow], "left")
            .withColumn(
                f"{signal}_score", (F.col(signal) - F.col("centre")) / F.col("spread")
            )
            .drop("centre", "spread")
        )
    abs_scores = {signal: F.abs(f"{signal}_score") for signal in SIGNALS}
    max_score = F.greatest(*abs_scores.values())
    return trips.select(
        *_OUTPUT_COLUMNS,
        *(f"{signal}_score" for signal in SIGNALS),
        *(
            coalesce_zero(f"{signal}_peers").alias(f"{signal}_peers")
            for signal in SIGNALS
        ),
        max_score.alias("anomaly_score"),
        first_match(
            {signal: score == max_score for signal, score in abs_scores.items()}
        ).alias("main_signal"),
        (max_score > ANOMALY_THRESHOLD).alias("is_unusual"),
    )


def _compute_peer_stats(
    trips: DataFrame, signal: str, peers: PeerGroup, prior_peers: float
) -> DataFrame:
    """Compute a signal's ``centre`` and ``spread`` per narrow peer group, for joining back to the trips."""
    keys = [*peers.broad, *peers.narrow]
    histogram = (
        trips.groupBy(*keys, (F.rint(F.col(signal) / _STEP) * _STEP).alias("value"))
        .count()
        .dropna(subset="value")
    )
    group_stats = checkpoint(
        histogram.groupingSets([keys, peers.broad], *keys).agg(
            (F.grouping_id() == 0).alias("is_narrow"),
            F.sum("count").alias("peers"),
            F.percentile("value", [0.25, 0.5, 0.75], F.col("count")).alias("quartiles"),
        )
    )
    priors = group_stats.filter(~F.col("is_narrow")).select(
        *peers.broad, F.col("quartiles").alias("broad_quartiles")
    )
    weight = F.col("peers") / (F.col("peers") + prior_peers)
    quartiles = F.zip_with(
        "quartiles",
        "broad_quartiles",
        lambda narrow, broad: weight * narrow + (1 - weight) * broad,
    )
    spread = F.greatest((quartiles[2] - quartiles[0]) / _IQR_SIGMAS, F.lit(_MIN_SPREAD))
    stat_cols = (
        quartiles[1].alias("centre"),
        spread.alias("spread"),
        F.col("peers").alias(f"{signal}_peers"),
    )
    return broadcast_if_small(
        group_stats.filter("is_narrow")
        .join(priors, list(peers.broad))
        .select(*keys, *stat_cols)
    )
