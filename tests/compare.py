"""Helpers for comparing a DataFrame with a DuckDB result, ignoring row and column order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.queries.catalog import with_shared_views


def query_arrow_table(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def query_rows(folder: str, query: str) -> list[dict]:
    """Run a DuckDB query that may reference the catalog's shared views, and return its rows."""
    return query_arrow_table(folder, with_shared_views(query)).to_pylist()


def collect_dicts(df: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with naive UTC timestamps regardless of the system time zone."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def data_files(path: str) -> dict[Path, int]:
    """Map each data file under ``path`` to its modification time, for checking that none was rewritten."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("part-*")}


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual_table, expected_table = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert sorted(actual_table.column_names) == sorted(expected_table.column_names)
    assert actual_table.num_rows == expected_table.num_rows

    # Sort by non-float columns first, so that floating-point rounding cannot misalign the rows.
    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    schema = pa.schema((field.name, field.type) for field in fields)
    sort_keys = [(name, "ascending") for name in schema.names]
    actual_table, expected_table = (
        table.select(schema.names).cast(schema).sort_by(sort_keys)
        for table in (actual_table, expected_table)
    )
    for name in schema.names:
        if not actual_table[name].equals(expected_table[name]):
            for row_index, pair in enumerate(
                zip(
                    actual_table[name].to_pylist(),
                    expected_table[name].to_pylist(),
                    strict=True,
                )
            ):
                assert _values_match(
                    *pair
                ), f"{name} in {actual_table.slice(row_index, 1).to_pylist()}"


def assert_close(
    actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9
) -> None:
    """Assert that the rows match in order, comparing floats with relative tolerance ``rel_tol``."""
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(*pair, rel_tol)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def _values_match(actual: object, expected: object, rel_tol: float = 1e-9) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel_tol, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 7))
        return (0,) if value is None else (1, value)

    return tuple(map(value_sort_key, row))
