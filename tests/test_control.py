"""Tests for control table updates across multiple runs."""

from datetime import datetime
from flagfall.control.fingerprints import record_observations
from flagfall.plans.lake import Lake
from flagfall.sources.extracts import Extracts
from tests.compare import data_files, collect_sorted_tuples
from tests.rows import make_control_record


def day(day_of_month: int) -> datetime:
    return datetime(2020, 1, day_of_month)


def test_late_arriving_observation_is_audited_without_replacing_current_record(
    spark, make_folder, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    for day_of_month, etag in ((2, "b"), (1, "a")):
        folder = make_folder(
            source_observations=[
                make_control_record(observed_at=day(day_of_month), etag=etag)
            ]
        )
        record_observations(
            lake.source_audit,
            lake.source_current,
            Extracts(spark, folder).records("source_observations"),
        )

    assert collect_sorted_tuples(lake.source_audit.read(), "etag") == [("a",), ("b",)]
    assert collect_sorted_tuples(lake.source_current.read(), "etag") == [("b",)]
