"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flagfall.months import Month, month_range
from flagfall.operators.combine import join_null_safe, latest_per_key
from flagfall.operators.evolution import union_with_schema_evolution, wider_type
from flagfall.operators.quantiles import exact_percentiles, value_histogram
from flagfall.operators.timeline import asof_join, with_adjacent_rows
from flagfall.quality.sampling import stratified_sample
from flagfall.session import run_in_parallel, create_local_df
from tests.compare import assert_same_rows, collect_sorted_tuples


def generate_timestamps(rng: random.Random, count: int) -> list[datetime]:
    """Sample distinct timestamps from two ranges that cross midnight and are several days apart."""
    hours = [*range(40), *range(200, 230)]
    return [
        datetime(2020, 1, 1) + timedelta(hours=hour)
        for hour in rng.sample(hours, count)
    ]


def test_exact_percentiles(spark):
    rng = random.Random(1)
    pool = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        52.0,
        52.0,
        *(rng.gauss(0, 3) ** 3 for _ in range(40)),
    ]
    groups = {
        key: rng.choices(pool, k=size)
        for key, size in {"a": 1, "b": 10, "c": 20, None: 500}.items()
    }
    groups["only nulls"] = [None, None]
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p95": 95, "p100": 100}

    def brute_force_percentiles(values: list) -> list:
        ordered = sorted(
            (value for value in values if value is not None),
            key=lambda value: (math.isnan(value), value),
        )
        return [
            ordered[-(-len(ordered) * percentile // 100) - 1] if ordered else None
            for percentile in percentiles.values()
        ]

    df = create_local_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    result = exact_percentiles(
        value_histogram(df, ["key"]), ["key"], percentiles, F.sum("copies")
    )
    expected = [
        (key, len(values), *brute_force_percentiles(values))
        for key, values in groups.items()
    ]
    assert_same_rows(result, create_local_df(spark, expected, result.schema))


def test_adjacent_rows_span_day_boundaries(spark):
    rng = random.Random(2)
    histories = {
        key: sorted(generate_timestamps(rng, count))
        for key, count in {"one": 1, "few": 4, "many": 50}.items()
    }
    df = create_local_df(
        spark,
        [(key, ts) for key, history in histories.items() for ts in history],
        "key string, at timestamp",
    )

    result = with_adjacent_rows(df, ["key"], "at", []).select(
        "key", "at", F.col("previous.at").alias("a"), F.col("following.at").alias("b")
    )
    assert collect_sorted_tuples(result) == sorted(
        (key, *timestamps)
        for key, history in histories.items()
        for timestamps in zip(
            history, [None, *history[:-1]], [*history[1:], None], strict=True
        )
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, forward):
    rng = random.Random(3)
    left = [(key, ts) for key in "abc" for ts in generate_timestamps(rng, 30)]
    right = [
        (key, ts, rng.choice([None, 1, 2]))
        for key, count in {"a": 3, "b": 40, "d": 2}.items()
        for ts in generate_timestamps(rng, count)
    ]

    def find_asof_match(key: str, ts: datetime) -> tuple:
        candidates = [
            row[1:]
            for row in right
            if row[0] == key and (row[1] >= ts if forward else row[1] <= ts)
        ]
        return min(candidates, key=lambda row: abs(row[0] - ts), default=(None, None))

    input_dfs = (
        create_local_df(spark, left, "key string, at timestamp"),
        create_local_df(spark, right, "key string, seen timestamp, v int"),
    )
    result = asof_join(*input_dfs, ["key"], "at", "seen", forward=forward)
    assert collect_sorted_tuples(result) == sorted(
        (*row, *find_asof_match(*row)) for row in left
    )


def test_latest_per_key_ranks_null_lowest_and_preserves_entire_row(spark):
    rows = [
        ("a", 2, None, "x"),
        ("a", 2, "v1", "w"),
        ("a", 1, "v9", "z"),
        (None, None, None, None),
    ]
    df = create_local_df(
        spark, rows, "key string, at int, version string, other string"
    )
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["at", "version"])) == [
        rows[3],
        rows[1],
    ]


def test_null_safe_join_distinguishes_null_from_zero(spark):
    left = create_local_df(spark, [(None,), (0,), (1,)], "key int")
    right = create_local_df(spark, [(None, "null"), (1, "one")], "key int, name string")
    assert collect_sorted_tuples(join_null_safe(left, right, ["key"], "left")) == [
        (None, "null"),
        (0, None),
        (1, "one"),
    ]


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("float", "int", "double"),
        ("void", "double", "double"),
        ("timestamp_ntz", "date", "timestamp_ntz"),
        ("double", "string", "string"),
        ("bigint", "timestamp", "string"),
    ],
)
def test_wider_type(left, right, wider):
    assert wider_type(left, right) == wider_type(right, left) == wider


def test_union_with_schema_evolution_preserves_all_values(spark):
    old_df = create_local_df(
        spark, [(1, 2, "N")], "Seats bigint, fee int, `old.flag` string"
    )
    new_df = create_local_df(
        spark, [(0.5, "N/A", 9.0)], "fee double, seats string, toll double"
    )
    result = union_with_schema_evolution(old_df, new_df)

    assert result.dtypes == [
        ("Seats", "string"),
        ("fee", "double"),
        ("old.flag", "string"),
        ("toll", "double"),
    ]
    assert collect_sorted_tuples(result) == [
        ("1", 2.0, "N", None),
        ("N/A", 0.5, None, 9.0),
    ]


def test_sample_includes_duplicates_proportionally(spark):
    df = spark.range(30_000).select(
        (F.col("id") % 10).alias("stratum"),
        F.greatest("id", F.lit(10_000)).alias("value"),
    )
    sample_counts = Counter(
        collect_sorted_tuples(
            stratified_sample(df, ["stratum"], 100),
            "value",
            "stratum_rows",
            "sample_weight",
        )
    )

    assert sample_counts.total() == 1_000
    assert 280 < sample_counts.pop((10_000, 3_000, 30.0)) < 390
    assert set(sample_counts.values()) == {1}


def test_sample_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500).select(
        F.lit(None).cast("string").alias("stratum"), (F.col("id") % 200).alias("value")
    )
    sample = collect_sorted_tuples(stratified_sample(df, ["stratum"], 20))
    reordered_df = df.repartition(7).sortWithinPartitions(F.desc("value"))

    assert (
        collect_sorted_tuples(stratified_sample(reordered_df, ["stratum"], 20))
        == sample
    )
    assert (
        collect_sorted_tuples(stratified_sample(df, ["stratum"], 20, seed=1)) != sample
    )


def test_parallel_tasks_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_month_arithmetic():
    assert Month.parse("2019-12").shift(2) == Month(2020, 2)
    assert Month(2020, 2).last_day.day == 29
    assert [month.label for month in month_range(2018, 2019, [12, 1])] == [
        "2018-01",
        "2018-12",
        "2019-01",
        "2019-12",
    ]


@pytest.mark.parametrize("label", ["2019-13", "2019-1", "19-01", "2019-01-01"])
def test_malformed_month_labels_are_rejected(label):
    with pytest.raises(ValueError):
        Month.parse(label)
