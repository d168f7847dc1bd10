"""Union, join and deduplication helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.logic import all_of

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Spark estimates plan size from compressed file sizes; the uncompressed data can be this many times larger.
_COMPRESSION_FACTOR = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the null-safe full outer join of ``dfs``. Each input must be unique on ``keys``."""
    unioned_df = union_all(dfs)
    return unioned_df.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned_df.columns if name not in keys)
    )


def fits_broadcast(lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``lookup`` is small enough to broadcast.

    Plan statistics are enough for very small inputs. Otherwise this runs a job to measure ``lookup``,
    so it should be materialized or checkpointed.
    """
    if (
        int(lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        * _COMPRESSION_FACTOR
        <= max_bytes
    ):
        return True
    return (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it fits in ``max_bytes``, to avoid shuffling trips in a join.

    Larger lookups fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup, max_bytes) else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Unlike a ranking window,
    partial aggregation reduces each key to one row per task before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tiebreakers)).alias("latest")
    )
    return latest_df.select(*keys, "latest.*").select(*df.columns)
