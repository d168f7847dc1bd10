"""End-to-end pipeline tests against a populated lake: reruns, replays, failures and maintenance."""

import json
import os
from dataclasses import replace
from datetime import datetime

import pytest

from flagfall.analytics.weather import aggregate_daily_weather
from flagfall.months import Month
from flagfall.operators.facts import union_trip_facts
from flagfall.operators.metrics import daily_metrics, hourly_zone_metrics
from flagfall.operators.silver import build_silver_trips
from flagfall.plans.catch_up import import_control_records, catch_up
from flagfall.plans.gate import publish_passing_months
from flagfall.plans.ingestion import load_zones
from flagfall.plans.lake import Lake
from flagfall.plans.replay import replay_revisions
from flagfall.plans.run import DataQualityError, RunContext
from flagfall.plans.stages import roll_out
from flagfall.plans.star import StarSchema, validate_keys
from flagfall.plans.versions import SilverVersion
from flagfall.quality.constraints import ContractError
from flagfall.sources.extracts import Extracts
from flagfall.sources.landing import landing_path
from tests.compare import assert_same_rows, data_files, collect_sorted_tuples
from tests.rows import ZONES, make_trip

JANUARY, FEBRUARY, MARCH = (Month(2018, month) for month in (1, 2, 3))

# February's file includes two late-arriving trips: one for a January date, and the only trip for a December date.
TRIPS = [
    make_trip(datetime(2018, 1, 10)),
    make_trip(datetime(2018, 1, 10), month=FEBRUARY, total_amount=20.0),
    make_trip(datetime(2017, 12, 24), month=FEBRUARY, trip_distance=0.0),
    make_trip(datetime(2018, 2, 10)),
    make_trip(datetime(2018, 3, 10)),
]


def assert_gold_matches_rebuild(lake: Lake) -> None:
    """Assert that the stored metrics and unified tables match a full rebuild from the yellow fact table."""
    fact_df = lake.fact["yellow"].read()
    assert_same_rows(lake.unified_fact.read(), union_trip_facts(fact_df))
    assert_same_rows(lake.unified_daily.read(), daily_metrics(fact_df))
    assert_same_rows(
        lake.unified_hourly.read(), hourly_zone_metrics(fact_df, lake.zones.read())
    )


def get_recorded_stages(lake: Lake) -> set[str]:
    return {stage for (stage,) in collect_sorted_tuples(lake.stage_log.read(), "stage")}


@pytest.mark.parametrize(
    "faulty",
    [ZONES[0], ZONES[0] | {"locationid": 99, "borough": None}],
    ids=["repeated", "incomplete"],
)
def test_invalid_lookup_does_not_overwrite_zone_dimension(
    spark, make_folder, tmp_path, faulty
):
    context = RunContext(Lake(spark, str(tmp_path)), "v1", blocking=False)
    load_zones(context, Extracts(spark, make_folder()).table("zone_lookup"))

    with pytest.raises(DataQualityError):
        load_zones(
            context,
            Extracts(spark, make_folder(zone_lookup=[*ZONES, faulty])).table(
                "zone_lookup"
            ),
        )
    assert context.lake.zones.read().count() == len(ZONES)


def test_catch_up_is_idempotent(spark, odd_folder, tmp_path):
    extracts = Extracts(spark, odd_folder)
    lake = Lake(spark, str(tmp_path), name="/lake/prod")
    import_control_records(
        lake,
        *map(
            extracts.records,
            ("stage_states", "source_observations", "reprocess_requests"),
        )
    )
    settings = {
        "start_year": 2014,
        "end": Month(2020, 2),
        "version": "v3",
        "blocking": False,
    }

    plan = catch_up(lake, extracts.present_editions(), **settings)
    requests = plan.dropna().join(
        lake.reprocess_queue.read(), ["service", "source_year", "source_month"], "left"
    )
    assert set(collect_sorted_tuples(requests, "status")) == {("completed",)}

    files_before = data_files(lake.root)
    assert catch_up(lake, extracts.present_editions(), **settings).isEmpty()
    assert data_files(lake.root) == files_before


def test_silver_version_allows_added_columns_but_rejects_drops_and_type_changes(
    spark, make_folder, tmp_path
):
    extracts = Extracts(
        spark, make_folder(yellow_reissues=[make_trip(cordon_fee=0.75, revision=2)])
    )
    v2 = SilverVersion("yellow", 2, dropped=("store_and_fwd_flag",))
    context = RunContext(
        Lake(spark, str(tmp_path)), "v1", metrics=False, suite={}, silver_versions=[v2]
    )
    replay_revisions(
        context, "yellow", extracts.table("yellow_reissues"), stages=["silver"]
    )
    v1_files = data_files(context.lake.silver["yellow"].path)
    assert "cordon_fee" not in v2.table(context.lake).columns()

    extended_v2 = replace(v2, added={"cordon_fee": "double"})
    roll_out(context, extended_v2)
    for breaking_version in (
        v2,
        replace(v2, added={"cordon_fee": "string"}),
        replace(extended_v2, dropped=("extra",)),
    ):
        with pytest.raises(ContractError, match="new version"):
            roll_out(context, breaking_version)
    assert collect_sorted_tuples(
        extended_v2.table(context.lake).read(), "cordon_fee", "total_amount"
    ) == [(0.75, 14.0)]
    assert data_files(context.lake.silver["yellow"].path) == v1_files


def test_blocked_month_writes_no_data_or_stage_record(spark, make_folder, tmp_path):
    extracts = Extracts(
        spark,
        make_folder(
            green_trips=[
                *TRIPS,
                make_trip(None, month=FEBRUARY),
                make_trip(total_amount=301.0),
            ]
        ),
    )
    context = RunContext(Lake(spark, str(tmp_path)), "v1")
    publish_passing_months(
        context,
        {"green": build_silver_trips(extracts.bronze("green"), "green")},
        extracts.zones(),
    )

    assert context.lake.silver["green"].months() == [JANUARY, MARCH]
    assert collect_sorted_tuples(context.lake.stage_log.read(), "source_month") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(
        context.lake.table("ops/gate_results").read(),
        "source_month",
        "gate_status",
        "warning_rows",
    ) == [
        (1, "published", 1),
        (2, "blocked", 0),
        (3, "published", 0),
    ]


def test_star_schema_keys_are_deterministic_and_validated(spark, odd_folder, tmp_path):
    extracts = Extracts(spark, odd_folder)
    weather = aggregate_daily_weather(extracts.table("weather_readings"))
    inputs = (
        extracts.trips(),
        extracts.zones(),
        weather,
        extracts.records("city_events"),
    )
    first_star, second_star = (
        StarSchema(Lake(spark, str(tmp_path / name))) for name in ("first", "second")
    )
    first_star.build(*inputs)
    second_star.build(*(df.repartition(3) for df in inputs))
    assert_same_rows(first_star.fact.read(), second_star.fact.read())

    dimensions = {name: table.read() for name, table in first_star.dimensions.items()}
    for invalid_dimension in (
        dimensions["airport"].filter("airport_key = -1"),
        dimensions["airport"].union(dimensions["airport"]),
    ):
        with pytest.raises(DataQualityError, match="airport"):
            validate_keys(
                first_star.fact.read(), dimensions | {"airport": invalid_dimension}
            )
