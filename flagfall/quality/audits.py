"""Audits that identify data quality issues in trips and trace them to source files. Invalid trips are included."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.aggregates import coalesce_zero, share_of_total, sum_where
from flagfall.functions.casts import cast_to_canonical
from flagfall.functions.dates import (
    dataset_month,
    month_ordinal,
    pickup_date,
    source_ordinal,
)
from flagfall.functions.logic import any_of, first_match, coalesce_false
from flagfall.functions.rules import is_valid_trip
from flagfall.operators.labels import label_source_month
from flagfall.schemas import (
    CANONICAL_NAMES,
    CONFORMED_COLUMNS,
    SERVICE_MONTH_KEYS,
    SOURCE_COLUMNS,
    SOURCE_MONTH_KEYS,
)

# The codes that the publisher documents, by source column.
ACCEPTED_CODES = {
    "store_and_fwd_flag": ("Y", "N"),
    "ratecodeid": (1, 2, 3, 4, 5),
    "payment_type": (1, 2, 3, 4),
}

# Charges that should sum to total_amount. Each service has only one of the last two.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)
FARE_TOLERANCE = 0.005


def zone_reference_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Report pickup and dropoff location IDs that are null, missing from the zone lookup, unmapped or unused."""
    trip_ends = {"pu_location_id": "pickup", "do_location_id": "dropoff"}
    location_usage = (
        trips.withColumnsRenamed(trip_ends)
        .unpivot(SOURCE_MONTH_KEYS, list(trip_ends.values()), "trip_end", "location_id")
        .groupBy("trip_end", "location_id", *SOURCE_MONTH_KEYS)
        .count()
        .groupBy("trip_end", "location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.min(dataset_month()).alias("first_month"),
            F.max(dataset_month()).alias("last_month"),
        )
    )
    zone_lookup = zones.select(
        F.explode(F.lit(list(trip_ends.values()))).alias("trip_end"),
        "location_id",
        "is_mapped_zone",
    )
    findings = {
        "null_id": F.isnull("location_id"),
        "absent": F.isnull("is_mapped_zone"),
        "unused": F.isnull("trip_count"),
        "unmapped": ~F.col("is_mapped_zone"),
    }
    return (
        location_usage.join(zone_lookup, ["trip_end", "location_id"], "full")
        .filter(any_of(findings.values()))
        .select(
            "trip_end",
            "location_id",
            first_match(findings).alias("finding"),
            coalesce_zero("trip_count").alias("trip_count"),
            "first_month",
            "last_month",
        )
    )


def code_value_violations(
    trips: DataFrame, accepted_codes: Mapping[str, tuple] = ACCEPTED_CODES
) -> DataFrame:
    """Count the trips with each undocumented string or numeric code, per service and source column. Nulls pass."""
    code_structs, conditions = [], []
    for source_column, values in accepted_codes.items():
        code = F.col(CANONICAL_NAMES.get(source_column, source_column))
        text_value, number_value = (
            (code, F.lit(None)) if isinstance(values[0], str) else (F.lit(None), code)
        )
        conditions.append(~code.isin(*values))
        code_structs.append(
            F.struct(
                F.lit(source_column).alias("column_name"),
                text_value.cast("string").alias("text_value"),
                number_value.cast("double").alias("number_value"),
                conditions[-1].alias("offends"),
            )
        )
    return (
        trips.filter(any_of(conditions))
        .select("service_type", F.inline(F.array(*code_structs)))
        .filter("offends")
        .groupBy("service_type", "column_name", "text_value", "number_value")
        .agg(F.count("*").alias("row_count"))
    )


def fare_reconciliation(
    trips: DataFrame, tolerance: float = FARE_TOLERANCE
) -> DataFrame:
    """Count and sum the mismatches between ``total_amount`` and its charges, per service, source month and vendor."""
    expected_total = reduce(
        operator.add,
        (coalesce_zero(charge) for charge in CHARGE_COLUMNS if charge in trips.columns),
    )
    abs_diff = F.abs(F.col("total_amount") - expected_total)
    return (
        trips.groupBy(*SERVICE_MONTH_KEYS, "vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("total_amount")).alias("unchecked_count"),
            F.count_if(abs_diff > tolerance).alias("mismatch_count"),
            sum_where(abs_diff > tolerance, abs_diff).alias("absolute_gap_sum"),
        )
        .transform(label_source_month)
    )


def late_row_matrix(trips: DataFrame) -> DataFrame:
    """Count each file's rows by the offset of their pickup month from the source month.

    The offset is negative for late-arriving rows and null for rows without a pickup date.
    """
    offset = (month_ordinal("pickup_date") - source_ordinal()).alias("month_offset")
    return (
        trips.groupBy(*SERVICE_MONTH_KEYS, pickup_date())
        .count()
        .groupBy("service_type", dataset_month(), offset)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("pickup_date").cast("int").alias("pickup_days"),
        )
        .withColumn(
            "file_share", share_of_total("row_count", "service_type", "dataset_month")
        )
    )


def cast_failure_metrics(revisions: DataFrame, service: str) -> DataFrame:
    """Count the values that fail to cast and become null in silver, per month, ``revision`` and column.

    Only string columns with a non-string canonical type are checked.
    """
    target_types = dict(
        zip(SOURCE_COLUMNS[service], CONFORMED_COLUMNS[service].values(), strict=True)
    )
    cast_results = []
    for name, dtype in revisions.dtypes:
        canonical_type = target_types.get(name.lower(), dtype)
        if dtype == "string" and canonical_type != dtype:
            cast_value = cast_to_canonical(F.col(name), dtype, canonical_type)
            cast_results.append(
                F.struct(F.lit(name), F.isnull(name), cast_value.cast("double"))
            )
    results_array = F.array(*cast_results).cast(
        "array<struct<column_name:string,was_null:boolean,value:double>>"
    )
    failure_count = F.count_if(~F.col("was_null") & F.isnull("value"))
    return (
        revisions.select(*SOURCE_MONTH_KEYS, "revision", F.inline(results_array))
        .groupBy(*SOURCE_MONTH_KEYS, "revision", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("was_null").alias("null_count"),
            failure_count.alias("failure_count"),
            (failure_count / F.count("*")).alias("failure_rate"),
            F.sum("value").alias("value_sum"),
        )
        .transform(label_source_month)
    )


def quality_trend_alerts(
    trips: DataFrame, listing: DataFrame, baseline_loads: int = 3
) -> DataFrame:
    """Flag loads with less than half the volume or more than twice the invalid rate of their trailing baseline.

    A listed month with no trips also counts as a load if it follows the service's first non-empty month.
    """
    trip_validity = trips.select(
        *SERVICE_MONTH_KEYS, coalesce_false(is_valid_trip()).alias("is_valid")
    )
    listed_months = listing.select(
        F.col("service").alias("service_type"), *SOURCE_MONTH_KEYS
    )
    month_window = Window.partitionBy("service_type").orderBy(*SOURCE_MONTH_KEYS)
    loads = (
        trip_validity.unionByName(listed_months, allowMissingColumns=True)
        .groupBy(*SERVICE_MONTH_KEYS)
        .agg(
            F.count("is_valid").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("invalid"),
        )
        .withColumn("has_begun", F.sum("row_count").over(month_window) > 0)
        .filter("has_begun")
    )
    baseline_window = month_window.rowsBetween(-baseline_loads, -1)
    row_count = F.col("row_count")
    invalid_count = F.col("invalid")
    baseline_total = F.sum(row_count).over(baseline_window)
    baseline_invalid = F.sum(invalid_count).over(baseline_window)
    baseline_avg_rows = F.avg(row_count).over(baseline_window)
    # Cross-multiply as decimals to keep the comparison exact and avoid overflow at any row count.
    rate_doubled = (
        invalid_count.cast("decimal(19)") * baseline_total
        > baseline_invalid.cast("decimal(19)") * row_count * 2
    )
    return loads.select(
        "service_type",
        dataset_month(),
        "row_count",
        F.try_divide(invalid_count, row_count).alias("invalid_rate"),
        baseline_avg_rows.alias("baseline_rows"),
        F.try_divide(baseline_invalid, baseline_total).alias("baseline_invalid_rate"),
        coalesce_false(row_count < baseline_avg_rows / 2).alias("volume_alert"),
        coalesce_false(rate_doubled).alias("invalid_alert"),
    )
