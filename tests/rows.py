"""Builders for small test input tables. All names, locations and URLs are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from flagfall.schemas import (
    OBSERVATION_COLUMNS,
    REQUEST_COLUMNS,
    SOURCE_COLUMNS,
    STAGE_RECORD_COLUMNS,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    OBSERVATION_COLUMNS["file_columns"]: pa.list_(
        pa.struct({"col_name": pa.string(), "col_type": pa.string()})
    ),
}
_MONTH_COLUMNS = {"source_year": "int", "source_month": "int"}
_YELLOW_COLUMNS = SOURCE_COLUMNS["yellow"]


def _parse_schema(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


TABLE_SCHEMAS = {
    "yellow_trips": _YELLOW_COLUMNS | _MONTH_COLUMNS,
    "green_trips": SOURCE_COLUMNS["green"] | _MONTH_COLUMNS,
    "yellow_archive": {
        **_YELLOW_COLUMNS,
        **_parse_schema(
            "passenger_count bigint, ratecodeid bigint, congestion_surcharge int, airport_fee int"
        ),
        **_MONTH_COLUMNS,
    },
    "yellow_reissues": {
        **{
            name: dtype
            for name, dtype in _YELLOW_COLUMNS.items()
            if name != "store_and_fwd_flag"
        },
        **_parse_schema(
            "passenger_count string, ratecodeid string, congestion_surcharge string, cordon_fee double"
        ),
        **_MONTH_COLUMNS,
        "revision": "int",
    },
    "zone_lookup": _parse_schema(
        "locationid bigint, borough string, zone_name string, service_zone string, cluster_tags array<string>"
    ),
    "source_files": {
        **_parse_schema("source_url string, service string"),
        **_MONTH_COLUMNS,
        **_parse_schema("etag string, last_modified string, content_length bigint"),
    },
    "stage_states": {
        name: dtype
        for name, dtype in STAGE_RECORD_COLUMNS.items()
        if name not in ("attempt", "revision", "zone_edition")
    },
    "source_observations": OBSERVATION_COLUMNS,
    "reprocess_requests": REQUEST_COLUMNS,
    "weather_readings": _parse_schema(
        "station_id string, obs_date date, obs_type string, obs_value int, quality_flag string, received_at timestamp"
    ),
    "airport_traffic": _parse_schema(
        "airport_code string, locationid bigint, traffic_date date, arriving_passengers bigint, "
        "departing_passengers bigint, published_at timestamp"
    ),
    "city_events": _parse_schema(
        "event_id bigint, event_name string, event_kind string, starts_at timestamp, ends_at timestamp, "
        "locationid bigint, event_notes string"
    ),
}

ZONES = [
    dict(zip(TABLE_SCHEMAS["zone_lookup"], values, strict=True))
    for values in [
        (1, "EWR", "Farfield Airport", "Out of Town", None),
        (
            2,
            "Northam",
            "Quayside, Upper",
            "Core",
            ["Business ", "business", "nightlife"],
        ),
        (3, "Northam", ' The "Narrows" ', "Core", ["residential", None, ""]),
        (4, "Söderby", "LAKESIDE AIRPORT", "Airfield", []),
        (5, "Söderby", "n/a", "Outer", ["residential"]),
        (6, "Unknown", "Not Recorded", "N/A", None),
        (7, "N/A", "Beyond the Airport", "N/A", [" "]),
        (8, "Söderby", "Millbrook", "Outer", ["nightlife"]),
        (9, "Eastwick", "Millbrook", "Outer", None),
        (10, "Eastwick", "Nobody Goes Here", "Outer", None),
    ]
]

# A Wednesday.
NOON = datetime(2018, 1, 10, 12)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Columns missing from a row are written as null."""
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = tables.get(name, ZONES if name == "zone_lookup" else [])
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_trip(
    pickup: datetime | None = NOON,
    seconds: float | None = 600,
    month: tuple | None = None,
    **overrides,
) -> dict:
    """Build a valid two-mile trip for either service, with optional source column overrides.

    The source month defaults to the pickup month.
    """
    start = pickup or NOON
    dropoff = None if seconds is None else start + timedelta(seconds=seconds)
    return {
        "vendorid": 1,
        **dict.fromkeys(("tpep_pickup_datetime", "lpep_pickup_datetime"), pickup),
        **dict.fromkeys(("tpep_dropoff_datetime", "lpep_dropoff_datetime"), dropoff),
        "trip_distance": 2.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 2,
        "dolocationid": 3,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 2.0,
        "tip_amount": 2.0,
        "total_amount": 14.0,
        **dict(zip(_MONTH_COLUMNS, month or (start.year, start.month), strict=True)),
        **overrides,
    }


def make_listing_record(service: str, year: int, month: int, **fingerprint) -> dict:
    url = f"https://publisher.invalid/{service}_tripdata_{year}-{month:02d}.parquet"
    return {
        "source_url": url,
        "service": service,
        "source_year": year,
        "source_month": month,
        **fingerprint,
    }


def make_control_record(
    month: tuple = (2019, 6),
    lake: str = "/lake/prod",
    service: str = "yellow",
    **fields,
) -> dict:
    """Build a row for any of the control tables."""
    required_fields = {
        "landing_uri": f"{lake}/landing",
        "audit_reason": "landing_ingest",
    }
    return {
        "lake_root": lake,
        **make_listing_record(service, *month),
        **required_fields,
        **fields,
    }
