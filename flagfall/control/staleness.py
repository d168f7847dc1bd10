"""Identify the monthly partitions that a lake needs to load or rebuild."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.control.fingerprints import get_latest_fingerprints
from flagfall.control.stages import is_gold, get_latest_stage_state
from flagfall.functions.dates import source_ordinal
from flagfall.functions.logic import any_of, first_match
from flagfall.months import Month
from flagfall.operators.combine import broadcast_if_small
from flagfall.schemas import FINGERPRINT_COLUMNS, PARTITION_KEYS, SOURCE_MONTH_KEYS

VERSION_CHANGED = "transformation_version_changed"
SOURCE_REPUBLISHED = "source_republish"

# Lookback window for detecting republished files; older files are assumed to be final.
AUDIT_MONTHS = 12


def get_lake_roots(stage_log: DataFrame, observations: DataFrame) -> DataFrame:
    return (
        stage_log.select("lake_root").union(observations.select("lake_root")).distinct()
    )


def find_stale_partitions(
    lakes: DataFrame,
    listing: DataFrame,
    stage_log: DataFrame,
    observations: DataFrame,
    *,
    start_year: int,
    end: Month,
    version: str,
    audit_months: int = AUDIT_MONTHS,
) -> DataFrame:
    """Return listed months up to ``end`` that are missing or stale in each lake, ranked oldest first per service.

    Months that were never built are ingested with a null ``reprocess_reason``. Those built by another code
    version are rebuilt from bronze. Recent months whose fingerprint changed since last observed are re-ingested.
    """
    available = listing.filter(source_ordinal() <= end.ordinal).select(
        "service",
        *SOURCE_MONTH_KEYS,
        *(F.col(name).alias(f"listed_{name}") for name in FINGERPRINT_COLUMNS),
    )
    years = F.explode(F.lit(list(range(start_year, end.year + 1))).cast("array<int>"))
    candidates = lakes.withColumn("source_year", years).join(
        broadcast_if_small(available), "source_year"
    )
    gold_state = get_latest_stage_state(stage_log.filter(is_gold()), version).select(
        *PARTITION_KEYS, "is_current"
    )
    partition_state = candidates.join(gold_state, list(PARTITION_KEYS), "left").join(
        get_latest_fingerprints(observations), list(PARTITION_KEYS), "left"
    )

    is_audited = (
        F.col("is_current")
        & F.isnotnull("observed_at")
        & (source_ordinal() > end.ordinal - audit_months)
    )
    source_changed = any_of(
        ~F.col(name).eqNullSafe(F.col(f"listed_{name}")) for name in FINGERPRINT_COLUMNS
    )
    reason = first_match(
        {
            VERSION_CHANGED: ~F.col("is_current"),
            SOURCE_REPUBLISHED: is_audited & source_changed,
        }
    )
    oldest_first = Window.partitionBy("lake_root", "service").orderBy(
        *SOURCE_MONTH_KEYS
    )
    return partition_state.filter(F.isnull("is_current") | reason.isNotNull()).select(
        *PARTITION_KEYS,
        reason.alias("reprocess_reason"),
        F.when(reason == VERSION_CHANGED, "bronze")
        .otherwise("ingestion")
        .alias("start_stage"),
        F.row_number().over(oldest_first).alias("work_rank"),
    )
