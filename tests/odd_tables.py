"""Generators for small synthetic input tables that exercise edge cases.

Low-cardinality zones, days and values make collisions likely, and every threshold is tested from both sides. The data
includes nulls in all nullable columns, NaN and infinities, duplicates, ties in every ordering, and out-of-range dates.
"""

import math
import random
from datetime import date, datetime, timedelta

from flagfall.months import Month
from flagfall.schemas import SOURCE_COLUMNS
from tests.rows import make_control_record, make_listing_record, make_trip

MONTHS = [
    Month(2018, 1),
    Month(2018, 11),
    Month(2018, 12),
    Month(2019, 1),
    Month(2019, 2),
    Month(2019, 4),
]

_EXTREME_VALUES = {
    "vendorid": [None, 2],
    "trip_distance": [None, -1.0, 0.0, 50.0, 60.0, 60.01, 100.0, 100.01, math.nan],
    "fare_amount": [None, -0.01, 0.0, 300.0, 750.0, 750.01, math.nan],
    "total_amount": [
        None,
        -14.0,
        0.0,
        300.0,
        300.01,
        1000.0,
        1000.01,
        math.nan,
        math.inf,
    ],
    "tip_amount": [None, 0.0, -1.0],
    "store_and_fwd_flag": [None, "Y", "y", " N", "", "Ν"],
    "payment_type": [None, 0, 2, 5],
    "ratecodeid": [None, 2, 99],
    "passenger_count": [None, 0, 6],
    "congestion_surcharge": [0, 2],
    "airport_fee": [0, 1],
    "ehail_fee": [1.75],
    "trip_type": [1, 2],
    "pulocationid": [None, 1, 5, 6, 7],
    "dolocationid": [None, 1, 5, 6, 7],
}
_EXTREME_SECONDS = [None, -1, 0, 0.4, 1, 100, 120, 7200, 14400, 14401, 86400, 86401]
_NUMERIC_STRINGS = [
    "1",
    "1.00",
    " 2 ",
    "+3",
    "-0.5",
    "",
    "N/A",
    "2,5",
    "1e2",
    "2d",
    "NaN",
    ".5",
    "5.",
    "١",
    "1\n",
    None,
]
_FINGERPRINTS = {
    "etag": ['"a"', '"a"', '"b"', None],
    "last_modified": ["Mon", "Mon", ""],
    "content_length": [7, 7, None],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "yellow_trips": (yellow_trips := _generate_trips(rng, MONTHS, 260)),
        "green_trips": _generate_trips(rng, MONTHS[1:3] + MONTHS[4:5], 110),
        "yellow_archive": _generate_trips(rng, [Month(2017, 12), MONTHS[0]], 30),
        "yellow_reissues": _generate_reissued_trips(rng, yellow_trips),
        "source_files": _generate_source_listing(rng),
        "weather_readings": _generate_readings(rng),
        "airport_traffic": _generate_airport_traffic(rng),
        "city_events": _generate_events(rng),
        **_generate_control_tables(rng),
    }


def _generate_timestamp(rng: random.Random, month: Month) -> datetime:
    """Return a five-minute-aligned timestamp in ``month``, biased toward the month boundaries, with occasional jitter."""
    num_slots = month.last_day.day * 288
    slot = rng.choice(
        [rng.randrange(num_slots)] * 4
        + [rng.randrange(24), num_slots - 1 - rng.randrange(24)]
    )
    return datetime(*month, 1) + timedelta(
        minutes=5 * slot, microseconds=rng.choice([0, 0, 0, 1, 700_000])
    )


def _generate_trips(
    rng: random.Random, months: list[Month], trips_per_month: int
) -> list[dict]:
    rows = []
    for month in months:
        for _ in range(trips_per_month):
            miles = rng.randrange(1, 40) / 4
            pickup = _generate_timestamp(
                rng,
                month.shift(rng.choices([0, -1, 1, -700, 600], [60, 2, 1, 1, 1])[0]),
            )
            seconds = 60 * round(
                miles * (6 if 7 <= pickup.hour <= 19 else 2) + rng.randrange(1, 4)
            )
            fare = 2.5 + 2 * miles + seconds / 120 + rng.randrange(3) / 2
            row = make_trip(
                pickup,
                rng.choice(_EXTREME_SECONDS) if rng.random() < 0.04 else seconds,
                month,
                trip_distance=miles,
                fare_amount=fare,
                total_amount=fare + 4,
                ratecodeid=1,
                passenger_count=1,
                pulocationid=rng.choice([2, 2, 2, 3, 4, 8, 9]),
                dolocationid=rng.choice([2, 3, 3, 4, 8, 9]),
            )
            row |= {
                name: rng.choice(values)
                for name, values in _EXTREME_VALUES.items()
                if rng.random() < 0.05
            }
            if month.month % 2 and rng.random() < 0.04:
                null_pickup = dict.fromkeys(
                    ("tpep_pickup_datetime", "lpep_pickup_datetime")
                )
                row |= rng.choice(
                    [null_pickup, {"pulocationid": 999}, {"dolocationid": 0}]
                )
            rows.append(row)
    for row in rng.sample(rows, len(rows) // 8):
        reversal = {"total_amount": row["total_amount"] and -row["total_amount"]}
        month_override = {
            "source_year": months[1].year,
            "source_month": months[1].month,
        }
        rows += [
            row | rng.choice([{}, reversal, month_override, {"tip_amount": 9.0}])
        ] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_reissued_trips(
    rng: random.Random, original_trips: list[dict]
) -> list[dict]:
    rows = []
    for month, revision in [
        (MONTHS[1], 2),
        (MONTHS[5], 2),
        (MONTHS[5], 4),
        (MONTHS[3], 3),
        (Month(2019, 7), 2),
    ]:
        retained_trips = [
            row
            for row in original_trips
            if (row["source_year"], row["source_month"]) == month and rng.random() < 0.8
        ]
        for row in retained_trips + _generate_trips(rng, [month, month], 5):
            string_fields = {
                name: rng.choice(_NUMERIC_STRINGS)
                for name in ("passenger_count", "ratecodeid", "congestion_surcharge")
            }
            rows.append(
                row
                | string_fields
                | {"revision": revision, "cordon_fee": rng.choice([None, 0.75])}
            )
    return rows


def _generate_fingerprint(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _FINGERPRINTS.items()}


def _generate_source_listing(rng: random.Random) -> list[dict]:
    months = [
        Month(2013, 12),
        Month(2017, 12),
        *MONTHS,
        Month(2019, 3),
        Month(2019, 7),
        Month(2020, 2),
        Month(2020, 3),
    ]
    service_months = [("yellow", month) for month in months] + [
        ("green", month) for month in MONTHS[:4]
    ]
    return [
        make_listing_record(service, *month, **_generate_fingerprint(rng))
        for service, month in [*service_months, ("pedicab", Month(2012, 5))]
    ]


def _generate_control_tables(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [
        datetime(2020, 1, 5, 22, 30) + timedelta(minutes=offset)
        for offset in (0, 30, 60, 90, 91, 120, 4_000, 9_000)
    ]
    timestamps.append(timestamps[2] + timedelta(microseconds=1))
    versions = [None, "", "v1", "v3", "v3", "v3", "V3"]
    reasons = [
        None,
        "source_republish",
        "transformation_version_changed",
        "manual_override",
    ]
    states, observations, requests = [], [], []
    for lake in ("/lake/prod", "/lake/prüfung", "s3://lake.invalid/a b"):
        for service in ("yellow", "green", "pedicab"):
            for month in [*MONTHS, Month(2019, 3), Month(2020, 2)]:
                base_record = make_control_record(month, lake, service)
                for _ in range(rng.choice([0, 3, 8, 14])):
                    stage = rng.choice(
                        ["ingestion", "bronze", "silver", "gold", "gold", "export"]
                    )
                    lineage_fields = {
                        "transformation_version": rng.choice(versions),
                        "run_id": rng.choice([None, "a", "é"]),
                    }
                    stage_fields = {
                        "stage": stage,
                        "recorded_at": rng.choice(timestamps),
                        "reprocess_reason": rng.choice(reasons),
                    }
                    states += [
                        base_record | lineage_fields | stage_fields
                    ] * rng.choice([1, 1, 2])
                for observed_at in rng.sample(timestamps, rng.randrange(6)):
                    observation_fields = {
                        "observed_at": observed_at,
                        "file_columns": _generate_file_columns(rng, service),
                        **_generate_fingerprint(rng),
                    }
                    observations += [base_record | observation_fields] * rng.choice(
                        [1, 1, 3]
                    )
                for _ in range(rng.randrange(4)):
                    reason_fields = {
                        "reason": rng.choice(reasons[1:3]),
                        "transformation_version": rng.choice(versions),
                    }
                    request_fields = {
                        "requested_at": rng.choice(timestamps[:4]),
                        "requested_by": rng.choice("ab"),
                    }
                    requests.append(
                        base_record
                        | reason_fields
                        | request_fields
                        | {"start_stage": "bronze"}
                    )
    return {
        "stage_states": states,
        "source_observations": observations,
        "reprocess_requests": requests,
    }


def _generate_file_columns(
    rng: random.Random, service: str
) -> list[dict | None] | None:
    expected_columns = list(SOURCE_COLUMNS.get(service, {"fare": "double"}).items())
    edge_case_columns = [
        ("VendorID", "int"),
        ("vendorid", "string"),
        ("extra", "int"),
        ("extra", None),
        (None, "int"),
        ("a-b", "int"),
    ]
    columns = rng.sample(edge_case_columns, rng.randrange(3)) + rng.sample(
        expected_columns, len(expected_columns) - rng.randrange(2)
    )
    entries = [
        {"col_name": name, "col_type": dtype}
        for name, dtype in [*columns, ("a", "double")][: rng.choice([-1, 99])]
    ]
    return rng.choice([entries] * 6 + [[*entries, None], [], None])


def _generate_readings(rng: random.Random) -> list[dict]:
    values_by_type = {
        "TMAX": [10, 80, 150, 349, 350],
        "TMIN": [0, 5, 20, -99, -100],
        "PRCP": [0, 0, 9, 10, 250],
    }
    values_by_type |= {"SNOW": [0, 0, 0, 0, 1, 100], "AWND": [30], "tmax": [999]}
    rows = []
    for day in (
        date(2018, 11, 3) + timedelta(days=offset)
        for offset in range(110)
        if not 50 <= offset < 54
    ):
        for station, obs_type in [
            (station, obs_type)
            for station in ("S1", "S2")
            for obs_type in values_by_type
        ]:
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                value = rng.choice(values_by_type[obs_type] * 3 + [None, -9999])
                metadata = {
                    "quality_flag": rng.choice([None] * 9 + ["X", ""]),
                    "received_at": datetime(2020, 1, rng.choice([1, 2])),
                }
                rows.append(
                    {
                        "station_id": station,
                        "obs_date": day,
                        "obs_type": obs_type,
                        "obs_value": value,
                        **metadata,
                    }
                )
    return [*rows, rows[0] | {"station_id": "never works", "obs_value": None}]


def _generate_airport_traffic(rng: random.Random) -> list[dict]:
    return [
        {
            "airport_code": rng.choice(["XLK", "XLK", "xlk"]),
            "locationid": rng.choice([4, 4, 4, 10, None]),
            "traffic_date": date(2018, 12, 20) + timedelta(days=rng.randrange(25)),
            "arriving_passengers": rng.choice([None, 0, 900, 12_000]),
            "published_at": datetime(2019, 3, rng.choice([1, 2])),
        }
        for _ in range(150)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for event_id in range(60):
        start = _generate_timestamp(rng, rng.choice(MONTHS))
        end = rng.choice(
            [
                None,
                *(
                    start + timedelta(hours=hours)
                    for hours in (-1, 0, 0.25, 3, 30, 200, 1_000)
                ),
            ]
        )
        kind = rng.choice(["holiday", "holiday", "match", None])
        zone = rng.choice([None, None, 2, 3, 999, 777])
        event = {
            "event_id": event_id,
            "event_kind": kind,
            "locationid": zone,
            "ends_at": end,
        }
        rows += [event | {"starts_at": rng.choice([start] * 9 + [None])}] * rng.choice(
            [1, 1, 2]
        )
    return rows
