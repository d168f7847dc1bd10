"""Schemas of the source files, the trip tables and the control tables.

Each schema maps column names, in table order, to Spark type names.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

SERVICES = ("yellow", "green")

# The month of a trip's source file, which may differ from its pickup month.
SOURCE_MONTH_KEYS = ("source_year", "source_month")
SERVICE_MONTH_KEYS = ("service_type", *SOURCE_MONTH_KEYS)
PICKUP_MONTH_KEYS = ("pickup_year", "pickup_month")

# Key shared by all control records; identifies one dataset-month in one lake.
PARTITION_KEYS = ("lake_root", "service", *SOURCE_MONTH_KEYS)

# Columns that identify a version of a source file.
FINGERPRINT_COLUMNS = ("etag", "last_modified", "content_length")

# The columns of each service's monthly file, as the publisher declares them.
SOURCE_COLUMNS = {
    "yellow": {
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp",
        "tpep_dropoff_datetime": "timestamp",
        "passenger_count": "double",
        "trip_distance": "double",
        "ratecodeid": "double",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
    },
    "green": {
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp",
        "lpep_dropoff_datetime": "timestamp",
        "store_and_fwd_flag": "string",
        "ratecodeid": "double",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "double",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "double",
        "trip_type": "bigint",
        "congestion_surcharge": "double",
    },
}

# Source columns that silver renames or casts; all others keep their declared name and type.
CANONICAL_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "lpep_pickup_datetime": "pickup_ts",
    "lpep_dropoff_datetime": "dropoff_ts",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
CANONICAL_TYPES = {"trip_type": "double"}


def require_service(service: str) -> str:
    if service not in SERVICES:
        raise ValueError(
            f"service must be one of {', '.join(SERVICES)}, got {service!r}"
        )
    return service


def quoted(name: str) -> str:
    """Quote a column name for Spark, since source column names may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


def _insert_columns_after(
    columns: Columns, after: str, new_columns: Columns
) -> dict[str, str]:
    items = list(columns.items())
    position = list(columns).index(after) + 1
    return dict([*items[:position], *new_columns.items(), *items[position:]])


# The source columns as Spark reads them from a file, where timestamps have no time zone.
FILE_COLUMNS = {
    service: {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in columns.items()
    }
    for service, columns in SOURCE_COLUMNS.items()
}
CONFORMED_COLUMNS = {
    service: {
        CANONICAL_NAMES.get(name, name): CANONICAL_TYPES.get(name, dtype)
        for name, dtype in columns.items()
    }
    for service, columns in SOURCE_COLUMNS.items()
}

LINEAGE_COLUMNS = {
    **_columns_of_type("int", *SOURCE_MONTH_KEYS),
    **_columns_of_type("string", "dataset_month", "source_file"),
    "ingested_at": "timestamp",
}
_CALENDAR_COLUMNS = {
    "pickup_date": "date",
    **_columns_of_type("int", "pickup_hour", "pickup_week", "pickup_quarter"),
    "season_name": "string",
}
_MEASURE_COLUMNS = {
    **_columns_of_type(
        "double", "trip_duration_minutes", "avg_speed_mph", "fare_per_mile", "tip_pct"
    ),
    **_columns_of_type("boolean", "has_airport_fee", "has_congestion_surcharge"),
}
_QUALITY_COLUMNS = {
    **_columns_of_type(
        "boolean", "is_valid_duration", "is_valid_distance", "is_valid_total_amount"
    ),
    **_columns_of_type(
        "boolean",
        "is_outlier_trip_duration",
        "is_outlier_trip_distance",
        "is_outlier_total_amount",
    ),
    "is_valid_trip": "boolean",
    "dq_warning_count": "int",
}
_GEOGRAPHY_COLUMNS = {
    **_columns_of_type(
        "string", "pu_zone_name", "do_zone_name", "pu_borough", "do_borough"
    ),
    **_columns_of_type("string", "pu_service_zone", "do_service_zone"),
    **_columns_of_type(
        "boolean",
        "pu_is_airport_zone",
        "do_is_airport_zone",
        "has_unmapped_pu_zone",
        "has_unmapped_do_zone",
    ),
}


def _silver_columns(conformed: Columns) -> dict[str, str]:
    return {
        "service_type": "string",
        **LINEAGE_COLUMNS,
        **_insert_columns_after(conformed, "dropoff_ts", _CALENDAR_COLUMNS),
        **_MEASURE_COLUMNS,
        **_QUALITY_COLUMNS,
    }


def _fact_columns(conformed: Columns) -> dict[str, str]:
    return {
        "service_type": "string",
        **LINEAGE_COLUMNS,
        **_insert_columns_after(conformed, "do_location_id", _GEOGRAPHY_COLUMNS),
        **_columns_of_type("int", "pickup_year", "pickup_month"),
        **_CALENDAR_COLUMNS,
        "dow": "int",
        "is_weekend": "boolean",
        "day_part": "string",
        "is_peak_commute": "boolean",
        **_MEASURE_COLUMNS,
        **_columns_of_type(
            "boolean",
            "is_airport_trip",
            "is_intra_borough_trip",
            "is_inter_borough_trip",
        ),
        **_columns_of_type(
            "boolean", "is_zero_tip", "is_zero_distance", "has_implausible_fare"
        ),
        **_QUALITY_COLUMNS,
    }


def _unified_conformed_columns() -> dict[str, str]:
    """Return the yellow schema extended with the two green-only columns and green's wider payment type."""
    columns = _insert_columns_after(
        CONFORMED_COLUMNS["yellow"], "tolls_amount", {"ehail_fee": "double"}
    )
    return _insert_columns_after(columns, "total_amount", {"trip_type": "double"}) | {
        "payment_type": "double"
    }


SILVER_COLUMNS = {
    service: _silver_columns(columns) for service, columns in CONFORMED_COLUMNS.items()
}
FACT_COLUMNS = {
    service: _fact_columns(columns) for service, columns in CONFORMED_COLUMNS.items()
}
UNIFIED_SILVER_COLUMNS = _silver_columns(_unified_conformed_columns())
UNIFIED_COLUMNS = _fact_columns(_unified_conformed_columns())

_PARTITION_COLUMNS = {
    **_columns_of_type("string", "lake_root", "service"),
    **_columns_of_type("int", *SOURCE_MONTH_KEYS),
}

STAGE_RECORD_COLUMNS = {
    **_PARTITION_COLUMNS,
    "stage": "string",
    "recorded_at": "timestamp",
    **_columns_of_type(
        "string",
        "dag_id",
        "run_id",
        "task_id",
        "transformation_version",
        "reprocess_reason",
    ),
    **_columns_of_type("int", "attempt", "revision"),
    "zone_edition": "string",
}
OBSERVATION_COLUMNS = {
    **_PARTITION_COLUMNS,
    "observed_at": "timestamp",
    **_columns_of_type("string", "source_url", "landing_uri", "etag", "last_modified"),
    "content_length": "bigint",
    "audit_reason": "string",
    "file_columns": "array<struct<col_name:string,col_type:string>>",
}
REQUEST_COLUMNS = {
    **_PARTITION_COLUMNS,
    "requested_at": "timestamp",
    **_columns_of_type(
        "string", "reason", "start_stage", "requested_by", "transformation_version"
    ),
    **_columns_of_type("string", "source_etag", "source_last_modified"),
    "source_content_length": "bigint",
}
CHECK_RESULT_COLUMNS = {
    **_columns_of_type("string", "table_name", "test_name", "column_name"),
    "failures": "bigint",
    "passed": "boolean",
    "run_id": "string",
    "checked_at": "timestamp",
}
