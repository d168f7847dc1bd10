"""Boundary tests for trip rule thresholds, using variations of a valid trip with hand-computed expected values."""

import math
from datetime import datetime, timedelta

import pytest

from flagfall.functions.rules import QualityThresholds
from flagfall.operators.metrics import daily_metrics
from flagfall.operators.silver import conform, add_derived_columns
from flagfall.schemas import FACT_COLUMNS, SILVER_COLUMNS, UNIFIED_COLUMNS
from flagfall.session import create_local_df
from flagfall.sources.extracts import Extracts
from tests.compare import collect_sorted_tuples
from tests.rows import NOON, make_trip

MONDAY = datetime(2018, 1, 8)
SUNDAY = datetime(2018, 1, 14)

CASES = {
    "flawless": (
        {},
        {
            "avg_speed_mph": 12,
            "fare_per_mile": 7,
            "tip_pct": 0.2,
            "dow": 4,
            "reason": None,
        },
    ),
    "negative duration": (
        {"seconds": -1},
        {"is_valid_duration": False, "reason": "invalid_trip"},
    ),
    "zero duration": ({"seconds": 0}, {"is_valid_trip": True, "avg_speed_mph": None}),
    "four hours": ({"seconds": 14_400}, {"dq_warning_count": 0, "reason": None}),
    "over four hours": (
        {"seconds": 14_401},
        {"dq_warning_count": 1, "reason": "outlier_trip_duration"},
    ),
    "a day": (
        {"seconds": 86_400},
        {"is_valid_trip": True, "is_outlier_trip_duration": True},
    ),
    "over a day": (
        {"seconds": 86_401},
        {
            "is_outlier_trip_duration": True,
            "avg_speed_mph": None,
            "reason": "invalid_trip",
        },
    ),
    "six decimals": ({"seconds": 100}, {"trip_duration_minutes": 1.666667}),
    "whole seconds": (
        {"pickup": NOON + timedelta(seconds=0.9), "seconds": 0.2},
        {"trip_duration_minutes": 0.016667},
    ),
    "no dropoff": (
        {"seconds": None},
        {
            "trip_duration_minutes": None,
            "dq_warning_count": 0,
            "reason": "invalid_trip",
        },
    ),
    "no pickup": (
        {"pickup": None},
        {"season_name": None, "day_part": "night", "is_weekend": False, "dow": None},
    ),
    "iso week": (
        {"pickup": datetime(2021, 1, 1)},
        {"pickup_year": 2021, "pickup_week": 53, "season_name": "winter"},
    ),
    "sunday rush": (
        {"pickup": SUNDAY.replace(hour=8)},
        {"dow": 1, "is_weekend": True, "is_peak_commute": False},
    ),
    "zero distance": (
        {"trip_distance": 0.0},
        {"avg_speed_mph": None, "fare_per_mile": None, "reason": "zero_distance"},
    ),
    "no distance": (
        {"trip_distance": None},
        {"is_zero_distance": True, "reason": "invalid_trip"},
    ),
    "60 miles": ({"trip_distance": 60.0}, {"reason": None}),
    "100 miles": ({"trip_distance": 100.0}, {"reason": "outlier_trip_distance"}),
    "over 100 miles": (
        {"trip_distance": 100.01},
        {"is_outlier_trip_distance": True, "reason": "invalid_trip"},
    ),
    "total 300": ({"total_amount": 300.0}, {"reason": None}),
    "total 1000": (
        {"total_amount": 1_000.0},
        {"has_implausible_fare": False, "reason": "outlier_total_amount"},
    ),
    "total over 1000": (
        {"total_amount": 1_000.01},
        {"has_implausible_fare": True, "reason": "invalid_trip"},
    ),
    "no total": (
        {"total_amount": None},
        {"has_implausible_fare": False, "reason": "invalid_trip"},
    ),
    "total nan": (
        {"total_amount": math.nan},
        {"is_outlier_total_amount": True, "reason": "invalid_trip"},
    ),
    "negative fare": (
        {"fare_amount": -0.01},
        {"tip_pct": None, "reason": "implausible_fare"},
    ),
    "zero fare": ({"fare_amount": 0.0}, {"tip_pct": None, "reason": None}),
    "fare 750": ({"fare_amount": 750.0}, {"reason": None}),
    "fare over 750": (
        {"fare_amount": 750.01, "trip_distance": 0.0},
        {"reason": "implausible_fare"},
    ),
    "no tip": ({"tip_amount": None}, {"is_zero_tip": True, "reason": None}),
    "airport fee": (
        {"airport_fee": 1.25},
        {"has_airport_fee": True, "is_airport_trip": False},
    ),
    "airport": (
        {"dolocationid": 4},
        {"is_airport_trip": True, "is_inter_borough_trip": True},
    ),
    "airport out of town": (
        {"dolocationid": 1},
        {"is_airport_trip": False, "reason": None},
    ),
    "unlocated zone": (
        {"pulocationid": 6, "dolocationid": 6},
        {"is_intra_borough_trip": True, "reason": "unmapped_zone"},
    ),
    "unknown zone": (
        {"pulocationid": 999},
        {
            "pu_borough": None,
            "is_intra_borough_trip": False,
            "is_inter_borough_trip": False,
            "reason": "unmapped_zone",
        },
    ),
    **{
        f"{part} at {hour}": ({"pickup": MONDAY.replace(hour=hour)}, {"day_part": part})
        for part, hours in {
            "night": (4, 22),
            "morning": (5, 11),
            "afternoon": (12, 16),
            "evening": (17, 21),
        }.items()
        for hour in hours
    },
    **{
        f"rush at {hour}": (
            {"pickup": MONDAY.replace(hour=hour)},
            {"is_peak_commute": hour in (7, 9, 16, 19)},
        )
        for hour in (6, 7, 9, 10, 15, 16, 19, 20)
    },
}


def test_schema_column_counts():
    assert {service: len(columns) for service, columns in SILVER_COLUMNS.items()} == {
        "yellow": 44,
        "green": 45,
    }
    assert {service: len(columns) for service, columns in FACT_COLUMNS.items()} == {
        "yellow": 66,
        "green": 67,
    }
    assert len(UNIFIED_COLUMNS) == 68


def test_conform_handles_mixed_case_type_mismatches_and_missing_columns(spark):
    raw_df = create_local_df(
        spark,
        [
            (" 2 ", "1.50", math.nan, "not a time", "x"),
            ("1.00", "1e3", 7.0, "2018-01-10 12:00:00", "y"),
        ],
        "VendorID string, Passenger_Count string, PULocationID double, tpep_pickup_datetime string, unlisted string",
    )
    conformed_df = conform(raw_df, "yellow")

    assert "unlisted" not in conformed_df.columns
    assert collect_sorted_tuples(
        conformed_df,
        "vendor_id",
        "passenger_count",
        "pu_location_id",
        "pickup_ts",
        "airport_fee",
    ) == [
        (1, None, 7, NOON, None),
        (2, 1.5, None, None, None),
    ]


def test_conform_casts_only_whole_numbers_to_ids(spark):
    rows = [
        ("1.5", 132.7),
        ("1.0000000000000000000001", math.inf),
        ("9" * 20, 1e300),
        ("+10.00", -3.0),
    ]
    conformed_df = conform(
        create_local_df(spark, rows, "vendorid string, pulocationid double"), "yellow"
    )
    assert collect_sorted_tuples(conformed_df, "vendor_id", "pu_location_id") == [
        *[(None, None)] * 3,
        (10, -3),
    ]


def test_conform_rejects_unknown_service(spark):
    with pytest.raises(ValueError, match="service"):
        conform(spark.range(1), "pedicab")


def test_quality_thresholds_are_configurable(spark, make_folder):
    trips_df = Extracts(spark, make_folder(green_trips=[make_trip()])).trips()
    result_df = add_derived_columns(
        trips_df, QualityThresholds(max_distance=1, outlier_total=10)
    )
    assert collect_sorted_tuples(
        result_df, "is_valid_trip", "dq_warning_count", "has_airport_fee"
    ) == [(False, 1, False)]


def test_rates_round_half_up_to_five_decimals(spark, make_folder):
    invalid_trip = make_trip(seconds=-1)
    folder = make_folder(
        yellow_trips=[invalid_trip, make_trip(), make_trip()],
        green_trips=[invalid_trip] + [make_trip()] * 63,
    )
    daily_df = daily_metrics(Extracts(spark, folder).described_trips())
    assert collect_sorted_tuples(
        daily_df, "trip_count", "invalid_trip_rate", "avg_trip_duration_minutes"
    ) == [
        (3, 0.33333, 10.0),
        (64, 0.01563, 10.0),
    ]
