"""Test the error bounds of approximate profiles, and the profile views that have no reference SQL."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flagfall.functions.aggregates import approx_quantiles
from flagfall.profiling import drift, volume
from flagfall.queries import profiles
from flagfall.queries.catalog import get_reference_sql
from flagfall.session import create_local_df
from flagfall.sources.extracts import Extracts
from flagfall.sources.publication import SourceFeed
from tests.compare import collect_dicts, query_arrow_table, collect_sorted_tuples
from tests.rows import NOON, make_control_record


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_columns): row for row in rows}


def nan_last_sort_key(value: float) -> tuple:
    return (1, 0) if math.isnan(value) else (0, value)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    key_columns = ("service_type", "dataset", "column_name")
    exact = index_by_key(
        collect_dicts(
            query_arrow_table(folder, get_reference_sql("exact_column_profile"))
        ),
        *key_columns,
    )
    approx = index_by_key(
        collect_dicts(profiles.approx_column_profile(spark, folder)), *key_columns
    )

    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        expected = exact[key]
        assert (row["row_count"], row["null_count"]) == (
            expected["row_count"],
            expected["null_count"],
        )
        assert (
            abs(row["approx_unique"] - expected["exact_unique"])
            <= 0.05 * expected["exact_unique"]
        )


def test_rolling_percentile_rank_error_is_within_one_percent(spark, folder):
    key_columns = ("service_type", "dataset_month", "measure_name")
    exact = index_by_key(
        collect_dicts(query_arrow_table(folder, get_reference_sql("rolling_values"))),
        *key_columns,
    )
    approx = index_by_key(
        collect_dicts(profiles.approx_rolling_percentiles(spark, folder)), *key_columns
    )

    assert approx.keys() == exact.keys()
    for key, row in approx.items():
        values = [nan_last_sort_key(value) for value in exact[key]["sorted_values"]]
        assert row["value_count"] == len(values)
        for percentile in (50, 90, 95):
            estimate = nan_last_sort_key(row[f"p{percentile}"])
            assert bisect_left(values, estimate) <= (percentile + 1) / 100 * len(values)
            assert bisect_right(values, estimate) >= (percentile - 1) / 100 * len(
                values
            )


def test_approx_quantiles_meet_rank_error_bound_for_large_group(spark):
    count, probabilities = 400_000, (0.5, 0.9, 0.95)
    ranks = spark.range(count, numPartitions=32).select(
        (F.col("id") * 7_919 % count + 1).cast("double").alias("rank")
    )
    estimates = ranks.agg(approx_quantiles("rank", probabilities)).first()[0]
    assert estimates == pytest.approx(
        [probability * count for probability in probabilities], abs=1 + count / 10_000
    )


def test_wide_schema_matrices(spark, make_folder):
    def make_observation(month: tuple, lake: str = "/lake/prod", **types: str) -> dict:
        columns = [
            {"col_name": name, "col_type": dtype} for name, dtype in types.items()
        ]
        return make_control_record(month, lake, observed_at=NOON, file_columns=columns)

    rows = [
        make_observation((2018, 1), a="int", b="int"),
        make_observation((2018, 2), a="double"),
        make_observation((2018, 3), "/lake/other", c="int"),
    ]
    schemas_df = drift.file_schemas(
        Extracts(spark, make_folder(source_observations=rows)).table(
            "source_observations"
        )
    )
    types_df = drift.type_matrix(schemas_df, "/lake/prod", "yellow")

    assert types_df.columns == ["column_name", "_2018_01", "_2018_02"]
    assert collect_sorted_tuples(types_df) == [
        ("a", "int", "double"),
        ("b", "int", None),
    ]
    assert collect_sorted_tuples(
        drift.presence_matrix(schemas_df, "/lake/prod", "yellow")
    ) == [("a", True, True), ("b", True, False)]
    assert drift.presence_matrix(schemas_df, "/lake/prod", "green").isEmpty()


def test_labels_are_sanitized_to_unique_column_names():
    assert drift.sanitize_column_names(
        ["2018-01", "2018/01", " 2018 01 ", "é", "_a_"]
    ) == ["_2018_01", "_2018_01_2", "_2018_01_3", "dataset", "a"]


@pytest.mark.parametrize("month", [(20180, 1), (2018, 13)])
def test_datasets_require_pickup_column_and_valid_month_label(spark, month):
    feed = SourceFeed(
        {
            "yellow": [
                create_local_df(
                    spark, [(*month, 1)], "source_year int, source_month int, fare int"
                )
            ]
        }
    )
    with pytest.raises(ValueError, match="pickup"):
        volume.records_per_active_day(feed)
    with pytest.raises(PySparkException, match="not YYYY-MM"):
        volume.records_per_month(feed).collect()
