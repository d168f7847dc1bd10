"""Streaming jobs, run to completion by replaying stored tables.

The tables are replayed as files in several out-of-order batches. Each job is stopped and
restarted from its checkpoint between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from flagfall.schemas import (
    OBSERVATION_COLUMNS,
    SOURCE_MONTH_KEYS,
    STAGE_RECORD_COLUMNS,
)
from flagfall.sources.extracts import Extracts
from flagfall.sources.workspace import Workspace
from flagfall.streaming.control import (
    SourceChangeMonitor,
    StageHandoffMonitor,
    handoff_events,
)
from flagfall.streaming.inbox import Replay, read_file_stream, read_trip_stream
from flagfall.streaming.jobs import StreamJob
from flagfall.streaming.spells import ZoneBusySpells
from flagfall.streaming.trips import (
    HourlyZoneDemand,
    QuarantineMonitor,
    SilverIngest,
    TripDedup,
)

# Silver columns returned by the streaming ingest job.
SILVER_EXTRACT_COLUMNS = (
    "service_type",
    "dataset_month",
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_duration_minutes",
    "is_valid_trip",
    "dq_warning_count",
)


def stream_silver_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Conform trip files as they arrive, and append them to silver exactly once."""
    return _replay_trips(folder, SilverIngest(spark, _job_folder(spark))).select(
        *SILVER_EXTRACT_COLUMNS
    )


def stream_hourly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly pickup counts per zone, routing trips outside their source month to a separate output."""
    return _replay_trips(folder, HourlyZoneDemand(spark, _job_folder(spark)))


def stream_quarantine_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine anomalous trips as they arrive and maintain running counts per reason and month."""
    return _replay_trips(
        folder,
        QuarantineMonitor(spark, _job_folder(spark), Extracts(spark, folder).zones()),
    )


def stream_trip_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the trip stream, even when a duplicate arrives in a much later file."""
    return _replay_trips(folder, TripDedup(spark, _job_folder(spark)))


def stream_zone_busy_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of continuous activity as trips arrive."""
    return _replay_trips(folder, ZoneBusySpells(spark, _job_folder(spark)))


def stream_source_change_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Track each partition's latest fingerprint and change count as observations arrive."""
    tables = {"observations": Extracts(spark, folder).table("source_observations")}
    replay = Replay(spark, tables)
    stream = read_file_stream(
        spark, replay.inboxes["observations"], OBSERVATION_COLUMNS
    )
    return replay.through(SourceChangeMonitor(spark, _job_folder(spark)), stream)


def stream_stage_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Match each landing event to its gold build and flag those with no build within an hour."""
    extracts = Extracts(spark, folder)
    schemas = {
        "source_observations": OBSERVATION_COLUMNS,
        "stage_states": STAGE_RECORD_COLUMNS,
    }
    replay = Replay(spark, {name: extracts.table(name) for name in schemas})
    events = handoff_events(
        *(
            read_file_stream(spark, replay.inboxes[name], schemas[name])
            for name in schemas
        )
    )
    return replay.through(StageHandoffMonitor(spark, _job_folder(spark)), events)


def _job_folder(spark: SparkSession) -> str:
    return Workspace(spark, "stream").root


def _replay_trips(folder: str, job: StreamJob) -> DataFrame:
    replay = Replay(
        job.spark,
        Extracts(job.spark, folder).raw_by_service(),
        together=SOURCE_MONTH_KEYS,
    )
    return replay.through(job, read_trip_stream(job.spark, replay.inboxes))
