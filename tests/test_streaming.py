"""Tests for streaming jobs under worst-case delivery: batches that span every month, and retried batches."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from flagfall.months import Month
from flagfall.queries.catalog import get_reference_sql
from flagfall.schemas import SOURCE_MONTH_KEYS
from flagfall.session import create_local_df
from flagfall.sources.extracts import Extracts
from flagfall.sources.landing import land_months
from flagfall.streaming.control import (
    SourceChangeMonitor,
    StageHandoffMonitor,
    handoff_events,
)
from flagfall.streaming.inbox import Replay, read_trip_stream
from flagfall.streaming.jobs import BatchwiseJob
from flagfall.streaming.spells import ZoneBusySpells
from flagfall.streaming.state import AppendOnlyTable, RunningTotals
from flagfall.streaming.trips import (
    HourlyZoneDemand,
    QuarantineMonitor,
    SilverIngest,
    TripDedup,
)
from tests.compare import (
    assert_same_rows,
    data_files,
    query_rows,
    query_arrow_table,
    collect_sorted_tuples,
)
from tests.rows import NOON, make_control_record, make_trip


def replay_with_a_crash(job: BatchwiseJob, folder: str, monkeypatch):
    """Replay the trips in two batches, failing the second once after its writes but before Spark commits it."""
    original_process = job.process
    original_start = job.start
    attempted_batch_ids = []

    def process_then_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        attempted_batch_ids.append(batch_id)
        if attempted_batch_ids == [0, 1]:
            raise RuntimeError("lost before the commit")

    def start_with_retry(stream_df):
        if attempted_batch_ids == [0]:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                original_start(stream_df).awaitTermination()
        return original_start(stream_df)

    monkeypatch.setattr(job, "process", process_then_crash)
    monkeypatch.setattr(job, "start", start_with_retry)
    replay = Replay(
        job.spark, Extracts(job.spark, folder).raw_by_service(), deliveries=2
    )
    result_df = replay.through(job, read_trip_stream(job.spark, replay.inboxes))
    assert attempted_batch_ids == [0, 1, 1]
    return result_df


def test_silver_ingests_landed_files_across_restarts_and_schema_versions(
    spark, make_folder, tmp_path
):
    old_month = Month(2017, 12)
    new_month = Month(2018, 1)
    folder = make_folder(
        yellow_archive=[make_trip(month=old_month, passenger_count=2)],
        yellow_trips=[make_trip(passenger_count=1.5)],
    )
    job = SilverIngest(spark, str(tmp_path / "job"))

    for months_to_land in ([new_month], [], [old_month]):
        land_months(
            spark,
            str(tmp_path),
            "yellow",
            Extracts(spark, folder).raw_history("yellow"),
            months_to_land,
        )
        job.start(
            read_trip_stream(spark, {"yellow": str(tmp_path / "landing/yellow")})
        ).awaitTermination()
    actual = collect_sorted_tuples(
        job.result(), "dataset_month", "pickup_ts", "passenger_count"
    )
    assert actual == [("2017-12", NOON, 2.0), ("2018-01", NOON, 1.5)]


def test_hourly_demand_and_diverted_table_account_for_all_input_rows(
    spark, odd_folder, tmp_path, monkeypatch
):
    job = HourlyZoneDemand(spark, str(tmp_path))
    assert_same_rows(
        replay_with_a_crash(job, odd_folder, monkeypatch),
        query_arrow_table(odd_folder, get_reference_sql("stream_hourly_zone_demand")),
    )

    expected_diverted_counts = query_rows(
        odd_folder,
        """SELECT count(*) FILTER (trip_month > dataset_month) AS future,
            count(*) FILTER (trip_month < dataset_month) AS late,
            count(*) FILTER (trip_month IS NULL) AS undated FROM trips""",
    )
    assert [
        dict(
            collect_sorted_tuples(job.diverted.read().groupBy("divert_reason").count())
        )
    ] == expected_diverted_counts


def test_quarantine_counts_match_quarantine_table(
    spark, odd_folder, tmp_path, monkeypatch
):
    job = QuarantineMonitor(spark, str(tmp_path), Extracts(spark, odd_folder).zones())
    counts_df = replay_with_a_crash(job, odd_folder, monkeypatch)
    assert_same_rows(
        counts_df,
        query_arrow_table(odd_folder, get_reference_sql("stream_quarantine_monitor")),
    )

    group_keys = ["service_type", "dataset_month", "quarantine_reason"]
    quarantined_counts_df = counts_df.filter("quarantine_reason != 'none'")
    assert collect_sorted_tuples(
        job.quarantine.read().groupBy(group_keys).count()
    ) == collect_sorted_tuples(quarantined_counts_df, *group_keys, "row_count")


@pytest.mark.parametrize(
    ("job", "name"),
    [(TripDedup, "stream_trip_dedup"), (ZoneBusySpells, "stream_zone_busy_spells")],
)
def test_result_is_independent_of_batching_and_retries(
    spark, odd_folder, tmp_path, monkeypatch, job, name
):
    result_df = replay_with_a_crash(job(spark, str(tmp_path)), odd_folder, monkeypatch)
    assert_same_rows(result_df, query_arrow_table(odd_folder, get_reference_sql(name)))


def test_control_jobs_are_idempotent_on_batch_retry(spark, odd_folder, tmp_path):
    extracts = Extracts(spark, odd_folder)
    observations_df = extracts.records("source_observations")
    events_df = handoff_events(observations_df, extracts.records("stage_states"))
    change_monitor = SourceChangeMonitor(spark, str(tmp_path / "watch"))
    handoff_monitor = StageHandoffMonitor(spark, str(tmp_path / "handoff"))

    handoff_monitor.process(events_df.filter("observed_at IS NULL"), 0)
    for _ in range(2):
        handoff_monitor.process(events_df.filter("recorded_at IS NULL"), 1)
        change_monitor.process(observations_df, 0)

    assert_same_rows(
        change_monitor.result(),
        query_arrow_table(odd_folder, get_reference_sql("stream_source_change_watch")),
    )
    assert_same_rows(
        handoff_monitor.result(),
        query_arrow_table(odd_folder, get_reference_sql("stream_stage_handoff")),
    )


def test_batch_for_one_lake_leaves_other_buckets_unchanged(
    spark, make_folder, tmp_path
):
    def process_and_get_changed_buckets(batch_id: int, *lakes: str) -> set:
        observed_at = NOON + timedelta(days=batch_id)
        files_before = data_files(change_monitor.folder)
        records = [
            make_control_record(lake=lake, observed_at=observed_at, etag=str(batch_id))
            for lake in lakes
        ]
        batch_df = Extracts(spark, make_folder(source_observations=records)).records(
            "source_observations"
        )
        change_monitor.process(batch_df, batch_id)
        return {
            file.parent.name
            for file, _ in files_before.items()
            ^ data_files(change_monitor.folder).items()
        }

    change_monitor = SourceChangeMonitor(spark, str(tmp_path), buckets=4)
    lakes = [f"/lake/{number}" for number in range(10, 30)]
    assert len(process_and_get_changed_buckets(0, *lakes)) == 4
    assert len(process_and_get_changed_buckets(1, lakes[0])) == 1
    assert collect_sorted_tuples(
        change_monitor.result(), "lake_root", "change_count"
    ) == [(lake, lake == lakes[0]) for lake in lakes]


def test_running_totals_retain_two_snapshots_and_count_retried_batch_once(
    spark, tmp_path
):
    totals = RunningTotals(
        spark,
        str(tmp_path),
        lambda df: df.groupBy(*SOURCE_MONTH_KEYS).sum("n").toDF(*df.columns),
    )
    increment_df = create_local_df(
        spark, [(2018, 1, 1)], "source_year int, source_month int, n bigint"
    )
    totals_per_attempt = [
        collect_sorted_tuples(totals.add(increment_df, batch_id).rows, "n")
        for batch_id in (0, 0, 1, 2, 2, 3)
    ]
    assert totals_per_attempt == [[(count,)] for count in (1, 1, 2, 3, 3, 4)]
    assert len(data_files(str(tmp_path))) == 2


def test_append_only_table_compacts_files_and_recovers_from_failed_compaction(
    spark, tmp_path, monkeypatch
):
    append_table = AppendOnlyTable(
        spark, str(tmp_path / "set"), "part", ["value"], max_writes=2
    )

    def append_value(value: int) -> None:
        append_table.prepare([0])
        append_table.add(create_local_df(spark, [(0, value)], "part int, value int"))

    def truncate_then_crash(df) -> None:
        append_table.table.replace(df.limit(0))
        raise RuntimeError("lost between removing the old files and moving in the new")

    for value in range(4):
        append_value(value)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(append_table.table, "replace_partitions", truncate_then_crash)
        append_value(4)
    append_value(4)
    assert collect_sorted_tuples(append_table.read([0]), "value") == [
        (value,) for value in range(5)
    ]
    assert len(data_files(append_table.table.path)) == 2


def test_late_pickup_merges_sessions_across_month_boundary(
    spark, make_folder, tmp_path
):
    job = ZoneBusySpells(spark, str(tmp_path))

    def make_timestamp(offset_minutes: int) -> datetime:
        return datetime(2018, 2, 1) + timedelta(minutes=offset_minutes)

    def process_batch(batch_id: int, *minute_offsets: int) -> list[tuple]:
        job.process(
            Extracts(
                spark,
                make_folder(
                    yellow_trips=[
                        make_trip(make_timestamp(offset)) for offset in minute_offsets
                    ]
                ),
            ).trips(),
            batch_id,
        )
        return collect_sorted_tuples(job.result())

    assert process_batch(0) == []
    assert process_batch(1, -30, -25, 5, 20, 36) == [
        (2, make_timestamp(-30), make_timestamp(-25), 2),
        (2, make_timestamp(5), make_timestamp(20), 2),
    ]
    assert process_batch(2, -10) == [(2, make_timestamp(-30), make_timestamp(20), 5)]
