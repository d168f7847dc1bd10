from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flagfall.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df

TREE = ShardTree.regular(regions=2, racks=2, shards=4)
KEYS = 64_000


def placements(spark, *trees: ShardTree) -> list[list[int]]:
    shard_cols = (
        tree.place(F.col("id")).alias(f"tree_{i}") for i, tree in enumerate(trees)
    )
    return [
        column.to_pylist() for column in spark.range(KEYS).select(*shard_cols).toArrow()
    ]


def count_shard_moves(before: list[int], after: list[int]) -> Counter:
    return Counter(
        pair for pair in zip(before, after, strict=True) if pair[0] != pair[1]
    )


def test_adding_shard_moves_proportional_share_of_keys_to_new_shard_only(spark):
    with_16_shards, with_17_shards, with_18_shards = placements(
        spark, TREE, TREE.grown(), TREE.grown().grown()
    )
    assert Counter(with_16_shards) == pytest.approx(
        dict.fromkeys(range(16), KEYS / 16), rel=0.06
    )
    for before, after, new_shard in (
        (with_16_shards, with_17_shards, 16),
        (with_17_shards, with_18_shards, 17),
    ):
        assert {target for _, target in count_shard_moves(before, after)} == {new_shard}
        assert count_shard_moves(before, after).total() == pytest.approx(
            KEYS / (new_shard + 1), rel=0.06
        )


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    trees = (
        TREE,
        TREE.reweighted({0: 0, 1: 2}),
        TREE.reweighted({0: 0.5, 4: 1.5}),
        TREE.reweighted({0: 5}),
    )
    before, within_rack, within_region, upweighted = placements(spark, *trees)

    assert {
        shard for pair in count_shard_moves(before, within_rack) for shard in pair
    } == set(range(4))
    assert {
        shard for pair in count_shard_moves(before, within_region) for shard in pair
    } == set(range(8))
    assert all(target < 8 for _, target in count_shard_moves(before, upweighted))
    assert 0 not in within_rack and upweighted.count(0) == pytest.approx(
        KEYS / 4, rel=0.03
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [*((i, "text") for i in range(400)), *[(7, "flood")] * 200, *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows)
    baseline, repartitioned = (
        collect_sorted_tuples(
            assign_shards(df, TREE), "shard", "slot", "doc_id", "text"
        )
        for df in (docs, docs.repartition(3))
    )
    slots_by_shard = defaultdict(list)
    for shard, slot, *_ in baseline:
        slots_by_shard[shard].append(slot)

    assert baseline == repartitioned
    assert Counter(row[2:] for row in baseline) == Counter(rows)
    assert all(
        shard_slots == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    assert len({(doc_id, shard) for shard, _, doc_id, _ in baseline}) == len(dict(rows))


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(
        spark.range(50).toDF("doc_id"),
        ShardTree.regular(1, 1, 2),
        str(tmp_path / "shards"),
    )
    assert {path.name for path in (tmp_path / "shards").glob("shard=*")} == {
        "shard=0",
        "shard=1",
    }
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 50


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "a", 0),), (Shard(0, "a", "a"), Shard(0, "b", "b"))]
)
def test_rejects_invalid_shard_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)
