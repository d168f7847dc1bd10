"""Tests for the CLI, run against a folder of raw monthly source files."""

import csv
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.cli import main
from flagfall.queries.catalog import get_jobs


@pytest.fixture
def flagfall(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its output rows."""

    def run_command(*args: str) -> list[dict]:
        output_path = tmp_path_factory.mktemp("output") / "result"
        assert main([*args, "--output", str(output_path)]) == 0
        return pq.read_table(output_path).to_pylist()

    return run_command


def test_audits_source_files_without_a_lake(flagfall, tmp_path, capsys):
    source_dir = tmp_path / "new+old files"
    (february_dir := source_dir / "yellow_tripdata_2018-02.parquet").mkdir(parents=True)
    pq.write_table(
        pa.table({"seats": [1, 1]}), source_dir / "yellow_tripdata_2018-01.parquet"
    )
    pq.write_table(pa.table({"seats": [2]}), february_dir / "a+b c.parquet")
    pq.write_table(
        pa.table({"Fee": [1.0, None], "seats": ["1", ""]}), february_dir / "d.parquet"
    )
    pq.write_table(
        pa.table({"late": pa.array([], pa.int32())}),
        source_dir / "yellow_tripdata_2018-03.parquet",
    )

    def run_audit(view_name: str, *columns: str) -> list[tuple]:
        rows = flagfall("audit", str(source_dir), "yellow", "--view", view_name)
        return sorted(
            tuple(row[column] for column in columns or list(row)) for row in rows
        )

    assert run_audit("columns") == [
        ("yellow", "2018-01", "Fee", None, 2, 0, False),
        ("yellow", "2018-01", "late", None, 2, 0, False),
        ("yellow", "2018-01", "seats", "bigint", 2, 2, True),
        ("yellow", "2018-02", "Fee", "double", 3, 2, False),
        ("yellow", "2018-02", "late", None, 3, 0, False),
        ("yellow", "2018-02", "seats", "bigint,string", 3, 3, True),
    ]
    assert run_audit("types", "column_name", "_2018_02") == [
        ("Fee", "double"),
        ("late", None),
        ("seats", "bigint,string"),
    ]
    assert run_audit("presence") == [
        ("Fee", False, True, False),
        ("late", False, False, True),
        ("seats", True, True, False),
    ]
    assert run_audit("drift", "column_name", "first_drift_month") == [
        ("seats", "2018-02")
    ]
    assert (f"{february_dir.name}/d.parquet", "Fee:double,seats:string") in run_audit(
        "signatures", "file", "signature"
    )

    pq.write_table(
        pa.table({"seats": [1]}), source_dir / "yellow_tripdata_2018-13.parquet"
    )
    assert main(["audit", str(source_dir), "yellow"]) == 2
    assert "2018-13" in capsys.readouterr().err


def test_job_command_prints_result(spark, odd_folder, capsys):
    assert main(["job", "records_per_month", odd_folder]) == 0
    assert "total_records" in capsys.readouterr().out


def test_every_job_is_documented():
    documented_jobs = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert set(get_jobs()) <= set(documented_jobs)
