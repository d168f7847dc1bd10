"""Query the stage success log. Records can be late or duplicated, so results do not depend on arrival order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import any_of, first_match
from flagfall.operators.combine import latest_per_key
from flagfall.operators.timeline import (
    asof_join,
    differs_from_previous,
    with_adjacent_rows,
)
from flagfall.schemas import FINGERPRINT_COLUMNS, PARTITION_KEYS
from flagfall.sources.tables import Table

STAGES = ("ingestion", "bronze", "silver", "gold")

_STATE_KEY = (*PARTITION_KEYS, "stage")
_RECENCY_ORDER = ("recorded_at", "transformation_version", "run_id")


def is_gold() -> Column:
    return F.col("stage") == "gold"


def get_latest_stage_state(stage_log: DataFrame, version: str) -> DataFrame:
    """Return the latest success per partition and stage, flagging whether it matches ``version``."""
    latest = latest_per_key(
        stage_log.select(*_STATE_KEY, *_RECENCY_ORDER), _STATE_KEY, _RECENCY_ORDER
    )
    return with_is_current(latest, version)


def upsert_stage_state(state_table: Table, records: DataFrame) -> Table:
    """Upsert records into the stage state table. Late-arriving records never overwrite newer ones."""
    return state_table.upsert(
        records.select(*_STATE_KEY, *_RECENCY_ORDER), _STATE_KEY, _RECENCY_ORDER
    )


def with_is_current(state: DataFrame, version: str) -> DataFrame:
    """Add ``is_current``. Legacy records with no transformation version are not current."""
    return state.withColumn(
        "is_current", F.col("transformation_version").eqNullSafe(version)
    )


def find_restart_points(
    stage_log: DataFrame, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Return partitions whose last run is incomplete, with the stage to restart from.

    A stage is pending if it never succeeded or its latest success predates that of an upstream stage.
    """
    last_success = (
        F.max(F.when(F.col("stage") == stage, F.col("recorded_at"))).alias(stage)
        for stage in stages
    )
    success_times = (
        stage_log.filter(F.col("stage").isin(*stages))
        .groupBy(*PARTITION_KEYS)
        .agg(*last_success, F.max("recorded_at").alias("last_recorded_at"))
    )
    pending_conditions = {
        stage: F.isnull(stage)
        | any_of(F.col(stage) < F.col(upstream) for upstream in stages[:position])
        for position, stage in enumerate(stages)
    }
    stages_left = F.array_position(
        F.lit(list(reversed(stages))), F.col("restart_stage")
    ).cast("int")
    return (
        success_times.withColumn("restart_stage", first_match(pending_conditions))
        .filter(F.isnotnull("restart_stage"))
        .select(
            *PARTITION_KEYS,
            "restart_stage",
            stages_left.alias("stages_left"),
            "last_recorded_at",
        )
    )


def build_restatement_history(
    stage_log: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return every gold build with its source version, validity interval and cause.

    ``cause`` indicates whether the code, the source, both or neither changed since the previous build.
    """
    builds = (
        stage_log.filter(is_gold())
        .groupBy(*PARTITION_KEYS, F.col("recorded_at").alias("built_at"))
        .agg(F.max("transformation_version").alias("transformation_version"))
    )
    source_versions = observations.select(
        *PARTITION_KEYS, "observed_at", *FINGERPRINT_COLUMNS
    ).distinct()
    joined = asof_join(
        builds, source_versions, PARTITION_KEYS, "built_at", "observed_at"
    )
    new_code = differs_from_previous("transformation_version")
    new_source = differs_from_previous(*FINGERPRINT_COLUMNS)
    causes = {
        "first": F.isnull("previous"),
        "both": new_code & new_source,
        "code": new_code,
        "source": new_source,
    }
    return with_adjacent_rows(
        joined,
        PARTITION_KEYS,
        "built_at",
        ["transformation_version", *FINGERPRINT_COLUMNS],
    ).select(
        *PARTITION_KEYS,
        "built_at",
        F.col("following.built_at").alias("replaced_at"),
        "transformation_version",
        "observed_at",
        "etag",
        first_match(causes, default="rerun").alias("cause"),
    )


def match_landings_to_builds(
    landings: DataFrame, builds: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Match each landing (``observed_at``) to the next gold build (``recorded_at``) within ``max_delay``.

    Unmatched landings are flagged ``is_overdue``. Multiple landings can match the same build.
    """
    matched = asof_join(
        landings.select(*PARTITION_KEYS, "observed_at").distinct(),
        builds.select(*PARTITION_KEYS, "recorded_at").distinct(),
        PARTITION_KEYS,
        "observed_at",
        "recorded_at",
        forward=True,
    )
    gold_at = F.when(
        F.col("recorded_at") <= F.col("observed_at") + F.lit(max_delay),
        F.col("recorded_at"),
    )
    return matched.select(
        *PARTITION_KEYS,
        "observed_at",
        gold_at.alias("gold_at"),
        gold_at.isNull().alias("is_overdue"),
    )
