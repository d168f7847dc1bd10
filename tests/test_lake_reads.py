"""Tests that pipeline runs avoid redundant reads without changing the results."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from flagfall.months import Month
from flagfall.operators.zones import zone_edition
from flagfall.plans.lake import Lake
from flagfall.quality import constraints
from flagfall.quality.constraints import (
    AcceptedValues,
    FailureCounter,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from flagfall.queries import runs
from flagfall.session import create_local_df
from flagfall.sources.extracts import Extracts
from flagfall.sources.publication import SourceFeed
from flagfall.sources.tables import Table
from tests.compare import collect_sorted_tuples
from tests.rows import make_trip

JANUARY, FEBRUARY = Month(2018, 1), Month(2018, 2)
CHECKS = [
    NotNull("id"),
    Unique("id"),
    AcceptedValues("kind", ("a", "b")),
    Relationship("id", "parent", "key"),
]
ROWS = [
    (1, "a"),
    (1, "a"),
    (1, None),
    (-9, "z"),
    (-9, "z"),
    (None, "Z"),
    (None, "b"),
    (2, "b"),
]
EDGE_CASE_TRIPS = [
    *[make_trip(datetime(2018, 1, 10), dolocationid=999)] * 2,
    make_trip(None, month=JANUARY, pulocationid=None),
    make_trip(datetime(2018, 1, 10), month=FEBRUARY),
    make_trip(datetime(2018, 2, 10)),
]


def spy_on(target: object, name: str):
    """Patch a function to record its calls while delegating to the original implementation."""
    return patch.object(target, name, autospec=True, side_effect=getattr(target, name))


@pytest.mark.parametrize(
    ("rows", "keys", "is_listed"),
    [
        (ROWS, [1, 2, 2, None], True),
        ([], [1], True),
        (ROWS, [], False),
        (ROWS, range(constraints.MAX_COLLECTED_IDS + 9, 0, -1), False),
    ],
    ids=["odd rows", "no rows", "empty parent", "large parent"],
)
def test_failure_counter_matches_counts_from_table_scan(
    spark, tmp_path, rows, keys, is_listed
):
    parent_tables = {"parent": create_local_df(spark, zip(keys), "key bigint")}
    counter = FailureCounter(CHECKS, parent_tables)
    table = Table(spark, str(tmp_path / "table")).replace(
        counter.watch(create_local_df(spark, rows, "id int, kind string"))
    )

    assert count_failures(
        table.read(), CHECKS, parent_tables, tally=counter
    ) == count_failures(table.read(), CHECKS, parent_tables)
    assert (CHECKS[-1] in counter.counts()) == is_listed


def test_failure_counter_adds_no_projection_to_write_plan(spark):
    observed_df = FailureCounter([NotNull("id")], {}).watch(
        spark.range(9).selectExpr("if(id = 5, NULL, id) AS id")
    )
    plan = observed_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("CollectMetrics") and plan.count("Project") == 1


def test_backfill_scans_source_months_once(spark, make_folder):
    late_trip = make_trip(datetime(2018, 2, 10), month=runs.BACKFILL_MONTH)
    with spy_on(SourceFeed, "months") as months_spy:
        daily_df = runs.manual_month_backfill(
            spark, make_folder(yellow_trips=[*EDGE_CASE_TRIPS, late_trip])
        )

    assert months_spy.call_count == 1
    assert collect_sorted_tuples(
        daily_df, "pickup_date", "trips_before", "fact_rows", "daily_trip_count"
    ) == [
        (None, 1, 1, 1),
        (date(2018, 1, 10), 3, 3, 3),
        (date(2018, 2, 10), 1, 2, 2),
    ]


def test_zones_are_fingerprinted_once_per_write(spark, make_folder, tmp_path):
    zones = Extracts(spark, make_folder()).zones()
    lake = Lake(spark, str(tmp_path))
    for snapshot_df in (zones, zones.filter("location_id > 1"), zones.limit(0)):
        Lake(spark, lake.root).zones.replace(snapshot_df)
        with spy_on(Table, "read") as read_spy:
            assert [lake.zone_edition(), lake.zone_edition()] == [
                zone_edition(snapshot_df)
            ] * 2
        assert read_spy.call_count == 1
