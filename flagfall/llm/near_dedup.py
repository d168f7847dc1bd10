"""Group near-duplicate documents using a multi-index Hamming join on their MinHash signatures.

Every pair within the index's maximum signature distance is either verified against its full shingle sets or already
known to be in the same connected component. The full set of pairs in a bucket is never materialized:

1. Documents with identical shingle sets are linked to one representative, and only the representative is indexed.
2. Each bucket member is compared with the member that has the smallest id. This connects a cluster of near
   duplicates of any size with a few comparisons per member.
3. A passage shared by many documents creates skewed buckets of unrelated documents. Counting their shingles
   identifies those with too many unique shingles to match any other, and they are pruned from these buckets.
4. Buckets that still span multiple components are split into tiles of bounded size. Each tile compares members of
   different components by signature first, and fetches texts only for documents that have a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm.columns import column, make_temp_column_name
from flagfall.llm.components import connected_components
from flagfall.llm.minhash import MultiIndex, build_shingle_sets
from flagfall.llm.runs import filter_frequent_keys, iter_sorted_runs
from flagfall.llm.tasks import map_partitions, map_slices, iter_slices
from flagfall.llm.words import counts_to_offsets, concat_ranges
from flagfall.operators.combine import broadcast_if_small
from flagfall.sources.workspace import Workspace

_TILE_KEY = ["key", "block", "other_block"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_INDEX_ENTRY_SCHEMA = "key long, doc_id long"
_EDGE_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity, indexing and tiling settings for near-duplicate detection.

    A block is one side of a tile and holds about ``block_rows`` documents or ``block_shingles`` shingles,
    whichever limit is reached first. These limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()
    block_rows: int = 500
    block_shingles: int = 1_000_000

    def links(self, n_shared, size, other_size):
        """Return whether sets of these sizes with ``n_shared`` shingles in common meet the Jaccard threshold."""
        return (100 * n_shared >= self.min_percent * (size + other_size - n_shared)) & (
            n_shared > 0
        )


def find_near_duplicate_groups(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign every row to a near-duplicate group, returning ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents match if their shingle sets have a
    Jaccard similarity of at least ``min_percent``. There are no false positives; a match is missed only if the
    signatures are unusually far apart (``MultiIndex.miss_probability``: 2 in 100,000 at exactly 75%).

    A text shorter than a shingle counts as one shingle. Rows with a null text, no words or a null id match nothing
    and are kept. Rows that share an id are treated as versions of one document: they belong to the same component,
    and a match on any version applies to all of them. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Workspace(spark, "near-dedup") as scratch:
        groups = Workspace(spark, "near-duplicates").store(
            _NearDuplicateSearch(texts, matching, scratch).groups()
        )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, matching: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group.

    Ties are broken by the lexicographically greatest text. All rows with a null id are kept.
    """
    id_counts = (
        find_near_duplicate_groups(docs, matching)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = Workspace(docs.sparkSession, "near-duplicates").store(
        id_counts.filter("NOT kept OR count > 1")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    doc_versions = docs.join(
        broadcast_if_small(duplicates.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    cols = [column(name) for name in docs.columns]
    row_col = make_temp_column_name(docs, "row")
    deduplicated = doc_versions.groupBy("doc_id").agg(
        F.max_by(F.struct(*cols), F.struct("text")).alias(row_col)
    )
    return unique_docs.select(*cols).union(deduplicated.select(f"{row_col}.*"))


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Spark pipeline for one search. Intermediate results are materialized in ``scratch`` to survive executor loss."""

    texts: DataFrame
    matching: NearDedupConfig
    scratch: Workspace

    def groups(self) -> DataFrame:
        store = self.scratch.store
        sketches = store(
            map_slices(
                self.texts, partial(_compute_sketches, self.matching), _SKETCH_SCHEMA
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sketches = store(
            valid_sketches.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        representatives = distinct_sketches.select(
            "digest", F.col("doc_id").alias("other_id")
        )
        exact_edges = (
            valid_sketches.select("digest", "doc_id")
            .join(representatives, "digest")
            .drop("digest")
        )

        entries = map_slices(
            distinct_sketches.select("doc_id", "signature"),
            partial(_build_index_entries, self.matching),
            _INDEX_ENTRY_SCHEMA,
        )
        buckets = filter_frequent_keys(entries, ["key"], ["doc_id"], 2, self.scratch)
        signatures = store(
            self._only(distinct_sketches.drop("digest"), buckets.select("doc_id"))
        )
        components = connected_components(
            exact_edges.union(self._links_to_leaders(buckets, signatures)), self.scratch
        )

        members = store(_with_component_id(signatures, components, "doc_id"))
        unresolved_buckets = store(
            self._undecided(buckets.drop("first"), members, sketches)
        )
        merged = connected_components(
            self._links_between_groups(unresolved_buckets, members), self.scratch
        )
        return _with_component_id(
            _with_component_id(
                sketches.select("doc_id", "n_shingles"), components, "doc_id"
            ),
            merged,
            "component_id",
        )

    def _only(self, rows: DataFrame, ids: DataFrame) -> DataFrame:
        distinct_ids = self.scratch.store(ids.toDF("doc_id").distinct())
        return rows.join(broadcast_if_small(distinct_ids), "doc_id", "left_semi")

    def _links_to_leaders(self, buckets: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return verified edges between each bucket's members and its member with the smallest id."""
        pairs = (
            buckets.select("doc_id", F.col("first.doc_id").alias("other_id"))
            .filter("doc_id != other_id")
            .distinct()
        )
        with_signatures = _join_pair_values(
            pairs, signatures.select("doc_id", "signature")
        )
        candidates = self.scratch.store(
            map_slices(
                with_signatures,
                partial(_filter_candidate_pairs, self.matching),
                _EDGE_SCHEMA,
            )
        )
        texts = self.scratch.store(
            self._only(
                self.texts, candidates.select(F.explode(F.array(*candidates.columns)))
            ).distinct()
        )
        return map_slices(
            _join_pair_values(candidates, texts),
            partial(_verify_pairs, self.matching),
            _EDGE_SCHEMA,
        )

    def _undecided(
        self, buckets: DataFrame, members: DataFrame, sketches: DataFrame
    ) -> DataFrame:
        """Return multi-component buckets, pruning unmatchable documents from those with more than two blocks."""
        is_skewed = (F.col("open_blocks") + F.col("settled_blocks") > 2).alias(
            "is_crowded"
        )
        unresolved = buckets.join(
            broadcast_if_small(self._blocks(buckets, members).select("key", is_skewed)),
            "key",
        )
        unmatchable = self._loners(
            self._only(self.texts, unresolved.filter("is_crowded").select("doc_id")),
            sketches,
        )
        flagged = unresolved.join(
            broadcast_if_small(self.scratch.store(unmatchable)), "doc_id", "left"
        )
        return flagged.filter("NOT is_crowded OR unshared IS NULL").select(
            "key", "doc_id"
        )

    def _loners(self, texts: DataFrame, sketches: DataFrame) -> DataFrame:
        """Find documents that share too few shingles with all other ``texts`` combined to meet the threshold."""
        shingles = map_slices(
            texts,
            partial(_explode_shingles, self.matching),
            "shingle long, doc_id long",
        )
        id_ranges = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
        )
        unshared_counts = (
            id_ranges.filter("doc_id = last")
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )
        # For an id with multiple rows, compare all their shingles against the smallest set so pruning is conservative.
        sizes = sketches.groupBy("doc_id").agg(
            F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("least")
        )
        below_threshold = 100 * (
            F.col("total") - F.col("unshared")
        ) < self.matching.min_percent * F.col("least")
        return (
            unshared_counts.join(sizes, "doc_id")
            .filter(below_threshold)
            .select("doc_id", "unshared")
        )

    def _links_between_groups(
        self, buckets: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return enough verified edges, as ``component_id`` pairs, to merge all components connected by a match."""
        tiles = self._tiles(buckets, members)
        filtered = map_partitions(
            _by_tile(tiles),
            partial(_filter_rows_with_candidates, self.matching),
            tiles.schema.toDDL(),
        )
        candidates = self.scratch.store(filtered)
        with_texts = candidates.join(
            self._only(self.texts, candidates.select("doc_id")).distinct(), "doc_id"
        )
        return map_partitions(
            _by_tile(with_texts),
            partial(_find_spanning_edges, self.matching),
            _EDGE_SCHEMA,
        )

    def _blocks(self, buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Return each multi-component bucket's ``largest`` component and the block counts for it and for the rest."""
        load = F.greatest(
            F.lit(1 / self.matching.block_rows),
            F.col("n_shingles") / self.matching.block_shingles,
        )
        # Cast loads to decimal so their sums do not depend on row order.
        loads = members.select(
            "doc_id",
            "component_id",
            F.least(load, F.lit(1)).cast("decimal(8, 7)").alias("load"),
        )
        entries = buckets.join(broadcast_if_small(loads), "doc_id")
        component_loads = entries.groupBy("key", "component_id").agg(
            F.sum("load").alias("load")
        )
        block_counts = component_loads.groupBy("key").agg(
            F.max_by("component_id", "load").alias("largest"),
            F.ceil(F.max("load")).cast("int").alias("settled_blocks"),
            F.ceil(F.sum("load") - F.max("load")).cast("int").alias("open_blocks"),
        )
        return self.scratch.store(block_counts.filter("open_blocks > 0"))

    def _tiles(self, buckets: DataFrame, members: DataFrame) -> DataFrame:
        """Replicate the members of each multi-component bucket to every tile that needs them.

        The bucket's largest component is already connected, so its blocks are paired only with those of the other
        members. A few unrelated documents in a huge cluster therefore cost a single pass over the cluster.
        """
        block_counts = broadcast_if_small(self._blocks(buckets, members))
        in_largest = F.col("component_id") == F.col("largest")
        doc_hash = F.xxhash64("doc_id")
        n_other_blocks = F.col("open_blocks")
        n_largest_blocks = F.col("settled_blocks")
        block_id = F.when(
            in_largest, n_other_blocks + F.pmod(doc_hash, n_largest_blocks)
        ).otherwise(F.pmod(doc_hash, n_other_blocks))
        partner_blocks = F.sequence(
            F.lit(0),
            n_other_blocks + F.when(in_largest, 0).otherwise(n_largest_blocks) - 1,
        )
        replicated = (
            buckets.join(block_counts, "key")
            .join(members, "doc_id")
            .withColumn("partner", F.explode(partner_blocks))
        )
        return replicated.select(
            "key",
            F.least(block_id, "partner").alias("block"),
            F.greatest(block_id, "partner").alias("other_block"),
            (block_id > F.col("partner")).alias("in_other_block"),
            *members.columns,
        )


def _with_component_id(rows: DataFrame, components: DataFrame, key: str) -> DataFrame:
    """Look up the ``component_id`` of each row's ``key``, defaulting to the key itself if it has no component."""
    joined = rows.join(
        broadcast_if_small(components), F.col(key) == F.col("node"), "left"
    )
    return joined.withColumn("component_id", F.coalesce("component", key)).drop(
        "node", "component"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    joined = pairs.join(values.toDF("doc_id", "own"), "doc_id").join(
        values.toDF("other_id", "other"), "other_id"
    )
    return joined.select("doc_id", "other_id", "own", "other")


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "in_other_block"
    )


def _compute_sketches(
    matching: NearDedupConfig, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    shingle_sets = build_shingle_sets(texts, matching.shingle_words)
    signatures = [
        signature.tobytes() for signature in matching.index.sign(shingle_sets)
    ]
    return (
        doc_ids,
        list(map(len, shingle_sets)),
        list(map(xxhash.xxh3_128_digest, shingle_sets)),
        signatures,
    )


def _explode_shingles(
    matching: NearDedupConfig, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    shingle_sets = build_shingle_sets(texts, matching.shingle_words)
    return np.concatenate(shingle_sets).view(np.int64), np.repeat(
        doc_ids.to_numpy(), list(map(len, shingle_sets))
    )


def _build_index_entries(
    matching: NearDedupConfig, doc_ids: pa.Array, signatures: pa.Array
) -> tuple:
    keys = matching.index.keys(matching.index.read(signatures))
    return keys.ravel(), np.repeat(doc_ids.to_numpy(), keys.shape[1])


def _filter_candidate_pairs(
    matching: NearDedupConfig,
    ids: pa.Array,
    other_ids: pa.Array,
    own: pa.Array,
    other: pa.Array,
) -> tuple:
    is_candidate = matching.index.are_near(
        matching.index.read(own), matching.index.read(other)
    )
    return ids.filter(is_candidate), other_ids.filter(is_candidate)


def _verify_pairs(
    matching: NearDedupConfig,
    ids: pa.Array,
    other_ids: pa.Array,
    own: pa.Array,
    other: pa.Array,
) -> tuple:
    pairs = zip(
        build_shingle_sets(own, matching.shingle_words),
        build_shingle_sets(other, matching.shingle_words),
        strict=True,
    )
    is_match = [
        matching.links(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
        for a, b in pairs
    ]
    return ids.filter(is_match), other_ids.filter(is_match)


class _TileBatch:
    """A batch of complete, consecutive tiles from a sorted partition."""

    def __init__(self, matching: NearDedupConfig, rows: pa.RecordBatch):
        self.matching = matching
        self.keys, self.groups, self.sizes = (
            rows[name].to_numpy() for name in ("key", "component_id", "n_shingles")
        )
        self.on_diagonal = rows["block"].to_numpy() == rows["other_block"].to_numpy()
        self.in_other_block = rows["in_other_block"].to_numpy(zero_copy_only=False)
        self.signatures = matching.index.read(rows["signature"])

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row of a tile with the later rows from other components that pass the signature and size filters."""
        other_block_start = end - int(self.in_other_block[start:end].sum())
        for row in range(start, min(other_block_start, end - 1)):
            scan_start = row + 1 if self.on_diagonal[row] else other_block_start
            near_idx = self.matching.index.first_met_at(
                self.keys[row], self.signatures[row], self.signatures[scan_start:end]
            )
            if len(near_idx):
                candidates = scan_start + near_idx
                size = self.sizes[row]
                passes_size_filter = self.matching.links(
                    np.minimum(size, self.sizes[candidates]),
                    size,
                    self.sizes[candidates],
                )
                candidates = candidates[
                    passes_size_filter & (self.groups[candidates] != self.groups[row])
                ]
                if len(candidates):
                    yield row, candidates


def _filter_rows_with_candidates(
    matching: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for runs in iter_sorted_runs(batches, _TILE_KEY, hold=math.inf):
        tiles = _TileBatch(matching, runs.rows)
        has_candidate = np.zeros(len(runs.rows), bool)
        for start, size in zip(runs.starts.tolist(), runs.sizes.tolist(), strict=True):
            for row, candidates in tiles.candidates(start, start + size):
                has_candidate[row] = has_candidate[candidates] = True
        yield runs.rows.filter(has_candidate).columns


def _find_spanning_edges(
    matching: NearDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for runs in iter_sorted_runs(batches, _TILE_KEY, hold=math.inf):
        tiles, edges = _TileBatch(matching, runs.rows), []
        shingle_sets = (
            shingles
            for (texts,) in iter_slices([runs.rows["text"]])
            for shingles in build_shingle_sets(texts, matching.shingle_words)
        )
        for start, size in zip(runs.starts.tolist(), runs.sizes.tolist(), strict=True):
            edges += _verify_tile_candidates(
                tiles, start, [next(shingle_sets) for _ in range(size)]
            )
        yield np.array(edges, np.int64).reshape(-1, 2).T


def _verify_tile_candidates(
    tiles: _TileBatch, start: int, shingle_sets: list[np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs on their full shingle sets, skipping pairs connected by its earlier edges."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = counts_to_offsets(sizes)
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    last_seen_row = np.full(len(distinct_shingles), -1, np.int32)
    components = tiles.groups[start : start + len(shingle_sets)].copy()
    for row, candidates in tiles.candidates(start, start + len(shingle_sets)):
        row, candidates = row - start, candidates - start
        candidates = candidates[
            (components[candidates] != components[row]) & (sizes[candidates] > 0)
        ]
        if not len(candidates):
            continue
        last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            == row
        )
        n_shared = np.add.reduceat(is_shared, counts_to_offsets(sizes[candidates])[:-1])
        matched_components = np.unique(
            components[
                candidates[
                    tiles.matching.links(n_shared, sizes[row], sizes[candidates])
                ]
            ]
        )
        yield from ((components[row], component) for component in matched_components)
        components[np.isin(components, matched_components)] = components[row]
