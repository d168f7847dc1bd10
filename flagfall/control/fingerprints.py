"""Track source file fingerprints to detect silently republished months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.operators.combine import latest_per_key
from flagfall.operators.timeline import differs_from_previous, with_adjacent_rows
from flagfall.schemas import FINGERPRINT_COLUMNS, PARTITION_KEYS
from flagfall.sources.tables import Table


def record_observations(
    audit_table: Table, current_table: Table, observations: DataFrame
) -> None:
    """Append ``observations`` to the audit table and upsert the latest per partition into the current table."""
    audit_table.append(observations)
    current_table.upsert(observations, PARTITION_KEYS, ["observed_at"])


def get_latest_fingerprints(observations: DataFrame) -> DataFrame:
    return latest_per_key(
        observations.select(*PARTITION_KEYS, "observed_at", *FINGERPRINT_COLUMNS),
        PARTITION_KEYS,
        ["observed_at"],
    )


def detect_source_changes(observations: DataFrame) -> DataFrame:
    """Deduplicate observations, then flag fingerprint changes and the latest observation per partition.

    The first observation does not count as a change; reverting to an earlier fingerprint does.
    """
    history = observations.select(
        *PARTITION_KEYS, "observed_at", *FINGERPRINT_COLUMNS
    ).distinct()
    return with_adjacent_rows(
        history, PARTITION_KEYS, "observed_at", FINGERPRINT_COLUMNS
    ).select(
        *history.columns,
        (F.isnotnull("previous") & differs_from_previous(*FINGERPRINT_COLUMNS)).alias(
            "source_metadata_changed"
        ),
        F.isnull("following").alias("is_current"),
    )


def summarize_source_changes(observations: DataFrame) -> DataFrame:
    """Return the observation count, change count, last change time and current fingerprint per partition."""
    has_changed = F.col("source_metadata_changed")
    is_current = F.col("is_current")
    return (
        detect_source_changes(observations)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("observation_count"),
            F.count_if(has_changed).alias("change_count"),
            F.max(F.when(has_changed, F.col("observed_at"))).alias("last_changed_at"),
            *(
                F.max(F.when(is_current, F.col(name))).alias(name)
                for name in ("observed_at", *FINGERPRINT_COLUMNS)
            ),
        )
    )
