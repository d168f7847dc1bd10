import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flagfall.llm import near_dedup, queries
from flagfall.llm.definitions import load_sql_definition
from flagfall.llm.minhash import MultiIndex, build_shingle_sets
from flagfall.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows, query_arrow_table, collect_sorted_tuples
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, prose


def get_shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, shingles), (right_id, other_shingles) in combinations(
        shingle_sets, 2
    ):
        overlap = len(shingles & other_shingles)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= 75 * (len(shingles) + len(other_shingles) - overlap)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in shingle_sets
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_with_small_tiles(spark):
    chain_words = prose(1, 200).split()
    passage = prose(2, 60)
    texts = [
        *(mutate_text(prose(3, 90), seed, 1 + seed % 3) for seed in range(120)),
        *(" ".join(chain_words[start : start + 64]) for start in range(0, 130, 7)),
        *(f"{passage} {prose(100 + seed, 4 + seed // 3)}" for seed in range(80)),
        *[prose(4, 40), prose(4, 40).replace("a", "A").replace(" ", " \n")] * 30,
        # Pairs with 12 vs. 9 and 12 vs. 8 shingles. The first pair is exactly at the Jaccard threshold.
        prose(5, 16),
        prose(5, 13),
        prose(6, 16),
        prose(6, 12),
        *["too short", "Too  short", "too short by far", "É", "é", "", "", None, None],
        LONG_TEXT + " and an ending of its own",
    ]
    rows = [
        *zip(random.Random(0).sample(range(10_000), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), NearDedupConfig(block_rows=16)
    )
    assert sorted(collect_sorted_tuples(groups_df), key=repr) == sorted(
        brute_force_near_dedup(rows), key=repr
    )


def test_prunes_documents_sharing_only_a_passage_from_oversized_buckets(
    spark, monkeypatch
):
    original_by_tile = near_dedup._by_tile
    bucket_sizes = []

    def record_bucket_sizes(tiles):
        bucket_sizes.extend(
            size
            for _, size in tiles.select("key", "doc_id")
            .distinct()
            .groupBy("key")
            .count()
            .collect()
        )
        return original_by_tile(tiles)

    monkeypatch.setattr(near_dedup, "_by_tile", record_bucket_sizes)
    rows = [(doc_id, f"{prose(0, 60)} {prose(doc_id, 30)}") for doc_id in range(1, 201)]
    assert (
        find_near_duplicate_groups(
            make_documents_df(spark, rows), NearDedupConfig(block_rows=4)
        )
        .filter("kept")
        .count()
        == 200
    )
    assert max(bucket_sizes, default=0) <= 5


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1, 50)),
        (2, prose(1, 51)),
        (2, prose(1, 51)),
        (7, None),
        (8, None),
        (9, "a"),
        (9, "b"),
    ]
    docs = make_documents_df(spark, [*rows, (None, prose(1, 50))])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, prose(1, 50)),
        rows[1],
        (7, None),
        (8, None),
        (9, "b"),
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(10, 6, 2), MultiIndex(20, 3, 0)]
)
def test_pairs_within_max_distance_are_emitted_for_exactly_one_key(index):
    rng = np.random.default_rng(0)
    signature = rng.integers(0, 2**16, index.length).astype(np.uint16)
    # The worst case spreads the differences as evenly as possible over the chunks.
    worst_case_positions = np.arange(index.length).reshape(index.chunks, -1).T.ravel()
    for positions in [
        worst_case_positions,
        *(rng.permutation(index.length) for _ in range(50)),
    ]:
        other = signature.copy()
        other[positions[: index.max_distance]] += 1
        shared_keys = np.intersect1d(*index.keys(np.stack([signature, other])))
        assert (
            sum(
                len(index.first_met_at(key, signature, other[None]))
                for key in shared_keys
            )
            == 1
        )


def test_signature_distances_reflect_jaccard_similarity():
    index = MultiIndex()
    texts = pa.array(
        [prose(seed, length) for seed in range(2000) for length in (44, 34)]
    )
    signatures = index.sign(build_shingle_sets(texts, 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.25 * index.length, rel=0.02)
    assert distances.var() == pytest.approx(0.25 * 0.75 * index.length, rel=0.15)
    assert index.miss_probability(0.75) < 2.5e-5 and index.miss_probability(0.8) < 1e-8


def test_report_matches_reference_sql(spark, sample_folder):
    expected = query_arrow_table(
        sample_folder, load_sql_definition("near_duplicate_report")
    )
    assert_same_rows(queries.near_duplicate_report(spark, sample_folder), expected)
