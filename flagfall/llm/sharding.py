"""Assign documents to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, a child's score is an exponential variate derived from the hash of the key and the child's path,
divided by its weight. The lowest score is selected, so selection probability is proportional to weight and scores
are independent of siblings. When weights change, rows move only into or out of the reweighted subtrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from flagfall.llm.columns import column, make_temp_column_name
from flagfall.operators.combine import broadcast_if_small
from flagfall.session import checkpoint

_LEVELS = 3
_FRACTION_BITS = 52


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """Shards grouped into racks and regions, each weighted by the sum of its shards. Weight 0 drains a shard."""

    shards: tuple[Shard, ...]

    def __post_init__(self):
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must be distinct")
        if any(shard.weight < 0 for shard in self.shards) or not any(
            shard.weight > 0 for shard in self.shards
        ):
            raise ValueError("weights must not be negative, and one must be positive")

    @classmethod
    def regular(cls, regions: int, racks: int, shards: int) -> ShardTree:
        """Build a tree of ``regions`` x ``racks`` x ``shards`` equally weighted shards, numbered from 0."""
        locations = enumerate(product(range(regions), range(racks), range(shards)))
        return cls(
            tuple(
                Shard(number, f"region-{region}", f"rack-{rack}")
                for number, (region, rack, _) in locations
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a copy with one new shard, which takes rows from all existing shards but moves none between them.

        The shard gets its own region, because adding it to an existing rack would also move rows to its siblings.
        """
        number = max(shard.number for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, f"annex-{number}", "rack-0", weight))
        )

    def reweighted(self, weights: dict[int, float]) -> ShardTree:
        """Return a copy with updated ``weights``, keyed by shard number."""
        return ShardTree(
            tuple(
                replace(shard, weight=weights.get(shard.number, shard.weight))
                for shard in self.shards
            )
        )

    def place(self, key: Column) -> Column:
        """Return the shard number for ``key``, computing scores only along its path. Null is a valid key."""
        active_shards = sorted(
            (shard for shard in self.shards if shard.weight > 0),
            key=lambda shard: shard.path,
        )
        return _select_shard(key, active_shards, 1)


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key, giving a pseudorandom but deterministic training order. Rows with the
    same key, including null, share a shard and are ordered by their other atomic columns; duplicate rows each get a
    slot. The text is only used as a tiebreaker. Existing ``shard`` and ``slot`` columns are replaced.

    To avoid one task per shard, rows are sorted in range partitions and offset by the preceding row counts.
    """
    docs = docs.drop("shard", "slot")
    atomic_cols = [
        f.name
        for f in docs.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    partition_col, row_id_col, offset_col = (
        make_temp_column_name(docs, stem) for stem in ("part", "number", "shift")
    )
    key_expr = shard_key(key)
    sharded = docs.withColumns(
        {"shard": tree.place(key_expr), partition_col: F.spark_partition_id()}
    )
    # Use the input partition ID as the last sort key so that even heavily duplicated rows span several partitions.
    order = [
        "shard",
        F.xxhash64(key_expr),
        key_expr,
        F.xxhash64(key_expr, *map(column, atomic_cols)),
        partition_col,
    ]
    sorted_df = sharded.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = checkpoint(
        sorted_df.withColumns(
            {
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )

    stats = indexed.groupBy("shard", partition_col).agg(
        F.count("*").alias("rows"), F.min(row_id_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("rows")
    offsets = checkpoint(
        stats.select(
            "shard", partition_col, (preceding_rows - F.col("first")).alias(offset_col)
        )
    )
    joined = indexed.join(broadcast_if_small(offsets), ["shard", partition_col])
    return joined.select(
        *map(column, docs.columns),
        "shard",
        (F.col(row_id_col) + F.col(offset_col)).alias("slot"),
    )


def shard_key(name: str) -> Column:
    """Cast the key column to string so that shard assignment is stable if its integer type changes."""
    return column(name).cast("string")


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write ``docs`` with their slots to a new directory as Parquet, partitioned by ``shard``."""
    assign_shards(docs, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _select_shard(key: Column, shards: Sequence[Shard], level: int) -> Column:
    if level > _LEVELS or len(shards) == 1:
        return F.lit(shards[0].number)
    children = [
        (path, list(members))
        for path, members in groupby(shards, lambda shard: shard.path[:level])
    ]
    scores = F.array(
        *(
            _rendezvous_score(key, path, sum(shard.weight for shard in members))
            for path, members in children
        )
    )
    best_position = F.array_position(scores, F.array_min(scores))
    child_shards = (_select_shard(key, members, level + 1) for _, members in children)
    return F.coalesce(
        *(
            F.when(best_position == position, shard)
            for position, shard in enumerate(child_shards, 1)
        )
    )


def _rendezvous_score(key: Column, path: Sequence[str], weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, path)), 64 - _FRACTION_BITS)
    return -F.log((bits + 0.5) / float(1 << _FRACTION_BITS)) / weight
