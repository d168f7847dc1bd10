"""Source-to-silver trip transformations: canonical names and types, derived measures and data quality flags.

Every step is a projection, so no rows are dropped and there is no shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.casts import cast_to_canonical
from flagfall.functions.dates import dataset_month, season_of
from flagfall.functions.logic import all_of, coalesce_false, count_true
from flagfall.functions.rules import (
    DEFAULT_THRESHOLDS,
    QualityThresholds,
    duration_minutes,
    outlier_rules,
    validity_rules,
)
from flagfall.schemas import (
    CONFORMED_COLUMNS,
    LINEAGE_COLUMNS,
    SILVER_COLUMNS,
    SOURCE_COLUMNS,
    Columns,
    require_service,
)


def add_lineage_columns(df: DataFrame, ingested_at: datetime | Column) -> DataFrame:
    """Add the month label, source file path and ingestion time to a file scan that has the source month columns."""
    return df.select(
        "*",
        dataset_month(),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(ingested_at).alias("ingested_at"),
    )


def conform(
    raw_df: DataFrame, service: str, extra_columns: Columns | None = None
) -> DataFrame:
    """Rename and cast a service's source columns to the canonical schema, keeping any lineage and ``revision``.

    Names match case-insensitively. Unexpected columns are dropped; missing columns and values that fail
    to cast become null. ``extra_columns`` lists additional columns to include without renaming.
    """
    raw_schema = {name.lower(): (name, dtype) for name, dtype in raw_df.dtypes}

    def conform_column(source: str, name: str, dtype: str) -> Column | str:
        if source not in raw_schema:
            return F.lit(None).cast(dtype).alias(name)
        if raw_schema[source] == (name, dtype):
            return name
        raw_name, raw_type = raw_schema[source]
        return cast_to_canonical(F.col(raw_name), raw_type, dtype).alias(name)

    column_mapping = zip(
        SOURCE_COLUMNS[require_service(service)],
        CONFORMED_COLUMNS[service].items(),
        strict=True,
    )
    return raw_df.select(
        F.lit(service).alias("service_type"),
        *(name for name in (*LINEAGE_COLUMNS, "revision") if name in raw_schema),
        *(
            conform_column(source, name, dtype)
            for source, (name, dtype) in column_mapping
        ),
        *(
            conform_column(name.lower(), name, dtype)
            for name, dtype in (extra_columns or {}).items()
        ),
    )


def calendar_parts(trips: DataFrame) -> DataFrame:
    """Add any missing pickup date and time parts. The week is the ISO week, but the year is the calendar year."""
    parts = {
        "pickup_year": F.year,
        "pickup_month": F.month,
        "pickup_date": F.to_date,
        "pickup_hour": F.hour,
        "pickup_week": F.weekofyear,
        "pickup_quarter": F.quarter,
    }
    return trips.withColumns(
        {
            name: func("pickup_ts")
            for name, func in parts.items()
            if name not in trips.columns
        }
    )


def season(trips: DataFrame) -> DataFrame:
    return trips.withColumn("season_name", season_of("pickup_ts"))


def trip_duration(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_duration_minutes", duration_minutes())


def validity_flags(
    trips: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add validity flags for duration, distance and total amount, plus ``is_valid_trip``, which requires all three."""
    flags = {
        name: coalesce_false(rule) for name, rule in validity_rules(limits).items()
    }
    return trips.withColumns(flags).withColumn(
        "is_valid_trip", all_of(map(F.col, flags))
    )


def outlier_flags(
    trips: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add outlier flags for duration, distance and total amount, plus their count, regardless of trip validity."""
    flags = {name: coalesce_false(rule) for name, rule in outlier_rules(limits).items()}
    return trips.withColumns(flags).withColumn(
        "dq_warning_count", count_true(map(F.col, flags))
    )


def trip_ratios(trips: DataFrame) -> DataFrame:
    """Add speed, total amount per mile and tip-to-fare ratio. Each is null unless its denominator is positive."""
    distance = F.col("trip_distance")
    minutes = F.col("trip_duration_minutes")
    fare = F.col("fare_amount")
    can_compute_speed = F.col("is_valid_duration") & (minutes > 0) & (distance > 0)
    return trips.withColumns(
        {
            "avg_speed_mph": F.when(can_compute_speed, distance / (minutes / 60)),
            "fare_per_mile": F.when(distance > 0, F.col("total_amount") / distance),
            "tip_pct": F.when(fare > 0, F.col("tip_amount") / fare),
        }
    )


def surcharge_flags(trips: DataFrame) -> DataFrame:
    """Flag whether each surcharge was applied, defaulting to false if the service has no such column."""
    return trips.withColumns(
        {
            f"has_{charge}": (
                coalesce_false(F.col(charge) > 0)
                if charge in trips.columns
                else F.lit(False)
            )
            for charge in ("airport_fee", "congestion_surcharge")
        }
    )


def add_derived_columns(
    conformed_df: DataFrame, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add all derived silver-layer columns to conformed trips."""
    return (
        conformed_df.transform(calendar_parts)
        .transform(season)
        .transform(trip_duration)
        .transform(validity_flags, limits)
        .transform(outlier_flags, limits)
        .transform(trip_ratios)
        .transform(surcharge_flags)
    )


def build_silver_trips(
    bronze: DataFrame, service: str, limits: QualityThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the silver table for ``service``, with one row per bronze row."""
    return add_derived_columns(conform(bronze, service), limits).select(
        *SILVER_COLUMNS[service]
    )
