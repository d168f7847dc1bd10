"""Test the data quality checks and the audit tables that record every dropped row."""

from collections import Counter

import pytest

from flagfall.analytics.weather import get_dropped_readings, clean_readings
from flagfall.quality import constraints
from flagfall.quality.constraints import AcceptedValues, NotNull, Relationship, Unique
from flagfall.quality.suite import DATA_TESTS
from flagfall.session import create_local_df
from flagfall.sources.extracts import Extracts
from flagfall.sources.tables import Table
from tests.compare import assert_same_rows, collect_sorted_tuples

CHECKS = [
    NotNull("id"),
    Unique("id"),
    AcceptedValues("kind", ("a", "b")),
    Relationship("id", "parent", "key"),
]


def test_each_check_counts_and_lists_its_violations(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (9, "z"),
        (9, "z"),
        (None, "Z"),
        (None, "b"),
        (2, "b"),
    ]
    df = create_local_df(spark, rows, "id int, kind string")
    parents = {"parent": create_local_df(spark, [(1,), (2,), (None,)], "key int")}

    assert constraints.count_failures(df, CHECKS, parents) == dict.fromkeys(CHECKS, 2)
    assert constraints.count_failures(
        df.filter("id = 2"), CHECKS, parents
    ) == dict.fromkeys(CHECKS, 0)
    assert [
        collect_sorted_tuples(check.violations(df, parents)) for check in CHECKS
    ] == [
        [(None, "Z"), (None, "b")],
        [(1, 3), (9, 2)],
        [("Z", 1), ("z", 2)],
        [(9, "z"), (9, "z")],
    ]


def test_checks_skip_files_that_cannot_contain_violations(spark, tmp_path):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "nullif(id div 100, 9) AS month",
        "timestamp_seconds(nullif(id, 5)) AS at",
        "if(id = 205, 'z', 'a') AS kind",
    )
    table = Table(spark, str(tmp_path / "table"), ["month"]).replace(df)
    checks = [NotNull("month"), NotNull("at"), AcceptedValues("kind", ("a",))]
    failures = constraints.count_failures(table.read(), checks, {}, table.partition_by)
    assert [failures[check] for check in checks] == [100, 1, 1]

    flags = constraints.flag_violations(table.read(), checks, {}, table.partition_by)
    assert len(flags.collect()) == 102
    scans = flags._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        == 300
    )


def test_contract_reports_missing_extra_and_mistyped_columns(spark):
    df = create_local_df(spark, [], "kept int, retyped double, added string")
    contract = {"retyped": "bigint", "kept": "int", "dropped": "date"}

    assert collect_sorted_tuples(constraints.check_contract(df, contract)) == [
        ("added", "extra", None, "string"),
        ("dropped", "missing", "date", None),
        ("retyped", "mistyped", "bigint", "double"),
    ]
    with pytest.raises(constraints.ContractError, match="dropped is missing"):
        constraints.enforce_contract(df, contract)
    assert constraints.enforce_contract(df, dict(reversed(df.dtypes))) is df


def test_suite_declares_expected_check_counts():
    check_counts = Counter(
        check.name for checks in DATA_TESTS.values() for check in checks
    )
    assert check_counts == {
        "not_null": 67,
        "relationships": 8,
        "accepted_values": 6,
        "unique": 1,
    }


def test_clean_and_dropped_readings_reconcile_with_input(spark, odd_folder):
    readings = Extracts(spark, odd_folder).table("weather_readings")
    dropped_df = get_dropped_readings(readings)

    assert_same_rows(
        clean_readings(readings).unionByName(dropped_df.drop("drop_reason")), readings
    )
    assert set(collect_sorted_tuples(dropped_df, "drop_reason")) == {
        ("missing_value",),
        ("failed_quality_check",),
        ("superseded",),
    }
