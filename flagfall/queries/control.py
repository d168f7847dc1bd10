"""Jobs that process the control records of all lakes."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.control import fingerprints, queue, stages, staleness
from flagfall.months import Month
from flagfall.plans.run import VERSION, create_scratch_run
from flagfall.schemas import FINGERPRINT_COLUMNS
from flagfall.sources.extracts import Extracts

# The production lake root and the month range that every lake is expected to cover.
MAIN_LAKE = "/lake/prod"
START_YEAR = 2014
END_MONTH = Month(2020, 2)


def latest_stage_state(spark: SparkSession, folder: str) -> DataFrame:
    """Append successful stage runs to a JSON log and upsert the latest state per partition and stage."""
    lake = create_scratch_run(spark).lake
    stage_log = lake.stage_log.append(Extracts(spark, folder).records("stage_states"))
    state_table = stages.upsert_stage_state(
        lake.table("ops/stage_state", "source_year"), stage_log.read()
    )
    return stages.with_is_current(state_table.read(), VERSION)


def source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Record the observed fingerprints and flag those that indicate a republished file."""
    lake = create_scratch_run(spark).lake
    observations = Extracts(spark, folder).records("source_observations")
    fingerprints.record_observations(
        lake.source_audit, lake.source_current, observations
    )
    return fingerprints.detect_source_changes(lake.source_audit.read())


def reprocess_queue_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert reprocess requests into the queue table and mark those fulfilled by a gold build as complete."""
    extracts = Extracts(spark, folder)
    queue_table = create_scratch_run(spark).lake.reprocess_queue
    queue.submit_requests(queue_table, extracts.records("reprocess_requests"))
    queue.complete_requests(queue_table, extracts.records("stage_states"))
    return queue_table.read().drop(*(f"source_{name}" for name in FINGERPRINT_COLUMNS))


def stale_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """List each lake's monthly partitions that are new, built by older code or republished, oldest first."""
    extracts = Extracts(spark, folder)
    stage_log = extracts.records("stage_states")
    observations = extracts.records("source_observations")
    lake_roots = staleness.get_lake_roots(stage_log, observations)
    listing = extracts.table("source_files")
    return staleness.find_stale_partitions(
        lake_roots,
        listing,
        stage_log,
        observations,
        start_year=START_YEAR,
        end=END_MONTH,
        version=VERSION,
    )


def restart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the restart point for each partition whose last run did not complete."""
    return stages.find_restart_points(Extracts(spark, folder).records("stage_states"))


def restatement_history(spark: SparkSession, folder: str) -> DataFrame:
    """List every build of each monthly gold partition with its code version and source revision."""
    extracts = Extracts(spark, folder)
    return stages.build_restatement_history(
        extracts.records("stage_states"), extracts.records("source_observations")
    )
