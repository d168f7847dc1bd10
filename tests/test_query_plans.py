"""Test the physical plan properties required for performance at scale."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame

from flagfall.functions.dates import in_months, in_pickup_dates
from flagfall.months import Month
from flagfall.operators.combine import broadcast_if_small
from flagfall.operators.facts import fare_flags, build_trip_fact, union_trip_facts
from flagfall.operators.metrics import daily_metrics, hourly_zone_metrics
from flagfall.operators.silver import add_derived_columns, build_silver_trips
from flagfall.plans.incremental import repartition_by_pickup_month
from flagfall.plans.lake import Lake
from flagfall.plans.versions import SilverVersion
from flagfall.queries import analytics
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.sources.extracts import Extracts
from flagfall.sources.landing import land_months, scan_landed
from flagfall.sources.tables import Table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function returning the physical plan as text. Auto-broadcast is off so only explicit broadcasts appear."""

    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_trip_fact_plan_has_no_shuffle_or_python_udfs(spark, odd_folder, plan_of):
    operators = parse_plan_operators(plan_of(Extracts(spark, odd_folder).fact()))
    assert operators.count("BroadcastHashJoin") == 2
    assert set(operators) <= {
        "Scan",
        "Filter",
        "Project",
        "Union",
        "BroadcastExchange",
        "BroadcastHashJoin",
        "AdaptiveSparkPlan",
    }


def test_daily_metrics_use_one_shuffle_and_three_percentile_sketches(
    spark, odd_folder, plan_of
):
    plan = plan_of(daily_metrics(Extracts(spark, odd_folder).described_trips()))
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert plan.count("partial_percentile_approx") == 3
    assert "store_and_fwd_flag" not in plan and "file_path" not in plan


def test_lookup_is_broadcast_only_within_size_limit(spark, odd_folder, plan_of):
    zones = Extracts(spark, odd_folder).zones()
    zone_ids = spark.range(5).toDF("location_id")

    for max_bytes, is_broadcast in ((10**9, True), (2_000, True), (500, False)):
        operators = parse_plan_operators(
            plan_of(zone_ids.join(broadcast_if_small(zones, max_bytes), "location_id"))
        )
        assert ("BroadcastHashJoin" in operators) == is_broadcast


def test_month_filter_supports_partition_pruning_and_predicate_pushdown(
    spark, odd_folder, tmp_path, plan_of
):
    raw_df = Extracts(spark, odd_folder).raw_trips("green")
    month_filter = in_months([Month(2018, 12)])
    partitioned_df = (
        Table(spark, str(tmp_path), SOURCE_MONTH_KEYS).replace(raw_df).read()
    )

    assert re.search(
        r"PartitionFilters: .*source_month#\d+ = 12",
        plan_of(partitioned_df.filter(month_filter)),
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(source_month,12\)",
        plan_of(raw_df.filter(month_filter)),
    )


def test_date_filter_is_pushed_down(spark, odd_folder, tmp_path, plan_of):
    stored_df = (
        Table(spark, str(tmp_path))
        .replace(add_derived_columns(Extracts(spark, odd_folder).trips()))
        .read()
    )
    plan = plan_of(
        stored_df.filter(
            in_pickup_dates([None, *(date(2018, 1, day) for day in range(1, 20))])
        )
    )
    assert re.search(
        r"PushedFilters: \[Or\(In\(pickup_date, .*IsNull\(pickup_date\)", plan
    )


def test_validity_filters_are_pushed_down_and_columns_are_pruned(
    spark, odd_folder, plan_of
):
    plan = plan_of(analytics.peak_concurrent_trips(spark, odd_folder))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(trip_distance,100.0\)", plan)
    assert [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [4, 4]


def test_trend_monitor_pushes_down_pickup_time_filter(spark, odd_folder, plan_of):
    plan = plan_of(analytics.recent_trend_monitor(spark, odd_folder))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime,2019-01-05", plan
    )


def test_hourly_metrics_group_by_four_keys_before_zone_join(spark, odd_folder, plan_of):
    extracts = Extracts(spark, odd_folder)
    plan = plan_of(
        hourly_zone_metrics(
            fare_flags(add_derived_columns(extracts.trips())), extracts.zones()
        )
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [
        ["service_type", "pickup_date", "pickup_hour", "pu_location_id"]
    ]
    assert [
        op for op in parse_plan_operators(plan) if "Join" in op or op == "Exchange"
    ] == ["Exchange", "BroadcastHashJoin"]


def test_repartition_distributes_months_evenly_without_splitting_them(spark):
    num_partitions = spark.sparkContext.defaultParallelism
    metrics_df = spark.range(10 * num_partitions).selectExpr(
        "int(2018 + id div 60) AS pickup_year", "int(id div 5 % 12 + 1) AS pickup_month"
    )
    assignments = set(
        repartition_by_pickup_month(metrics_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row.task for row in assignments) == dict.fromkeys(
        range(num_partitions), 2
    )


@pytest.fixture
def silver_rows(spark, odd_folder, tmp_path, monkeypatch) -> DataFrame:
    """Return the DataFrame that would be written to the silver table."""
    lake = Lake(spark, str(tmp_path))
    bronze = lake.bronze["green"].replace_partitions(
        Extracts(spark, odd_folder).bronze("green")
    )
    monkeypatch.setattr(Table, "replace_partitions", lambda table, rows, months: rows)
    return SilverVersion("green").write(lake, bronze.months())


def test_silver_is_sorted_before_derived_columns_are_added(silver_rows, plan_of):
    (sort_input,) = re.findall(r"\) Sort.*\nInput (.*)", plan_of(silver_rows))
    assert (
        "pickup_ts" in sort_input
        and "season_name" not in sort_input
        and "avg_speed_mph" not in sort_input
    )


def test_fact_by_month_does_not_shuffle_derived_columns_or_zone_names(
    spark, odd_folder, plan_of
):
    (shuffle_input,) = re.findall(
        r"\) Exchange\nInput (.*)",
        plan_of(Extracts(spark, odd_folder).fact(by_month=True)),
    )
    assert (
        "pickup_ts" in shuffle_input
        and "avg_speed_mph" not in shuffle_input
        and "zone_name" not in shuffle_input
    )


def test_silver_is_ordered_by_month_and_date_with_single_sort_key(silver_rows, plan_of):
    assert plan_of(silver_rows).count(" ASC ") == 1
    rows = silver_rows.selectExpr(
        "spark_partition_id()", *SOURCE_MONTH_KEYS, "unix_date(pickup_date)"
    ).collect()
    sort_keys = [
        (*partition_values, day is not None, day) for *partition_values, day in rows
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_whole_stage_codegen_applies_only_to_narrow_projections(
    spark, odd_folder, tmp_path, plan_of
):
    extracts = Extracts(spark, odd_folder)
    lake = Lake(spark, str(tmp_path))
    silver = (
        lake.silver["yellow"]
        .replace(build_silver_trips(extracts.bronze("yellow"), "yellow"))
        .read()
    )
    fact = (
        lake.fact["yellow"]
        .replace(build_trip_fact(silver, extracts.zones(), "yellow"))
        .read()
    )

    for trips in (silver, union_trip_facts(fact)):
        assert "codegen id" not in plan_of(trips)
        assert "codegen id" in plan_of(trips.select("pickup_ts", "total_amount"))


def test_landing_scan_adds_source_month_without_per_row_file_path(
    spark, odd_folder, tmp_path, plan_of
):
    months = [Month(2018, 1), Month(2018, 12)]
    raw_df = Extracts(spark, odd_folder).raw_trips("green").filter(in_months(months))
    land_months(spark, str(tmp_path), "green", [raw_df], months)
    scans = [
        scan.rows.select(*SOURCE_MONTH_KEYS)
        for scan in scan_landed(spark, str(tmp_path), "green", months)
    ]

    assert not any(
        "_metadata" in plan_of(scan) or "file_path" in plan_of(scan) for scan in scans
    )
    month_counts = Counter(row for scan in scans for row in scan.collect())
    assert month_counts and month_counts == Counter(
        raw_df.select(*SOURCE_MONTH_KEYS).collect()
    )
