"""Detect benchmark contamination in training documents.

Spark builds a BM25 index of the benchmark items. Each executor splits its documents into overlapping passages,
queries the index for candidates that score above a threshold, and verifies them by n-gram overlap with the item's
question and answer. The search scans the corpus without shuffling it.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.columns import make_temp_column_name
from flagfall.llm.tasks import make_arrow_udf, map_slices
from flagfall.llm.wand import BlockMaxIndex
from flagfall.llm.words import hash_ngrams, counts_to_offsets, plain_words
from flagfall.operators.combine import broadcast_if_small, join_null_safe, union_all
from flagfall.session import checkpoint, create_local_df

K1, B = 1.2, 0.75
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for candidate retrieval and verification.

    Items are indexed in segments of at most ``segment_words``. Passages are twice as long and overlap by 50%, so a
    copied segment always fits within one passage. A segment is retrieved if its BM25 score for the passage,
    normalized by its self-score, is at least ``min_score``.

    A word of an item *overlaps* if it is part of an n-gram of length ``gram_words`` found in a retrieved passage.
    The item has leaked if at least ``min_words`` overlap and they cover ``min_question_overlap`` of the question or
    ``min_overlap`` of the question and answer combined. For long items, ``excerpt_words`` overlapping words suffice.

    Each index holds about ``index_words`` words, which bounds the broadcast size. Larger benchmarks are sharded and
    need one corpus scan per shard; sharding does not affect the result.
    """

    segment_words: int = 64
    min_score: float = 0.4
    gram_words: int = 4
    min_words: int = 5
    min_question_overlap: float = 0.7
    min_overlap: float = 0.5
    excerpt_words: int = 50
    index_words: int = 1_000_000


def split_question_answer(items: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Return ``item_id, question, answer`` by splitting each ``text``, using its trailing words as the answer."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, F.size(words)),
    }
    return items.select(
        "item_id",
        *(F.array_join(part, " ").alias(name) for name, part in parts.items()),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id, question, answer``) that leaked into it.

    The columns are ``doc_id, text_hash, item_id``, the best normalized BM25 ``score``, ``question_overlap`` and
    ``answer_overlap``. Matching ignores case, whitespace and punctuation, and works at any position in a text of any
    length. A null text, question or answer is treated as empty, with 0 overlap. Items shorter than ``min_words`` are
    skipped because they could match by chance. Items are deduplicated, duplicate documents produce duplicate rows,
    and null IDs are preserved. Other columns are ignored.
    """
    return _materialize_leaks(docs, _shard_benchmark(items, search), search)


def decontaminate(
    docs: DataFrame, items: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` matches, preserving all columns.

    The last shard is applied as a row filter, so a benchmark that fits in one index needs a single scan and no
    join, regardless of how many documents are contaminated.
    """
    if not (shards := _shard_benchmark(items, search)):
        return docs
    *other_shards, last_shard = shards
    remaining_docs = (
        drop_contaminated(docs, _materialize_leaks(docs, other_shards, search))
        if other_shards
        else docs
    )
    is_clean = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_clean_mask, last_shard.broadcast(), search),
        "boolean",
    )
    return remaining_docs.filter(is_clean("text"))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """For each row of ``docs``, return ``doc_id``, ``contaminated``, the sorted leaked ``item_ids``, and
    the maximum ``score``, ``question_overlap`` and ``answer_overlap`` (0 for clean documents).
    """
    metrics = ("score", "question_overlap", "answer_overlap")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    per_document = checkpoint(
        leaks.groupBy(*_DOCUMENT_KEY).agg(
            item_ids, *(F.max(name).alias(name) for name in metrics)
        )
    )
    doc_keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return join_null_safe(
        doc_keys, broadcast_if_small(per_document), _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("score").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in metrics),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``leaks``, preserving all document columns."""
    doc_id_col, text_hash_col = (
        make_temp_column_name(docs, name) for name in _DOCUMENT_KEY
    )
    leak_keys = broadcast_if_small(
        checkpoint(
            leaks.select(*_DOCUMENT_KEY).distinct().toDF(doc_id_col, text_hash_col)
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64("text") == F.col(text_hash_col)
    )
    return docs.join(leak_keys, join_condition, "left_anti")


def build_bm25_postings(items: DataFrame, segment_words: int) -> DataFrame:
    """Split each item's ``words`` into near-equal segments and return ``item, segment, length, term, impact``.

    ``impact`` is the term's BM25 weight, normalized to sum to 1 within each segment.
    """
    sized_items = items.select(
        "item", "words", F.ceil(F.size("words") / segment_words).alias("segments")
    )
    n_segments, n_words = (
        total or 1
        for total in sized_items.agg(F.sum("segments"), F.sum(F.size("words"))).first()
    )
    words = sized_items.select(
        "item",
        "segments",
        F.size("words").alias("size"),
        F.posexplode("words").alias("at", "term"),
    )
    term_freqs = words.groupBy(
        "item", F.expr("at * segments div size").alias("segment"), "term"
    ).count()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("spread"))
    window = Window.partitionBy("item", "segment")
    idf = F.log1p((n_segments - F.col("spread") + 0.5) / (F.col("spread") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * (n_segments / n_words))
    return (
        term_freqs.join(doc_freqs, "term")
        .withColumn("length", F.sum("count").over(window))
        .withColumn(
            "weight", idf * F.col("count") * (K1 + 1) / (F.col("count") + length_norm)
        )
        .select(
            "item",
            "segment",
            "length",
            "term",
            (F.col("weight") / F.sum("weight").over(window)).alias("impact"),
        )
    )


@dataclass(frozen=True)
class _BenchmarkShard:
    """The benchmark items and postings used to build one index."""

    items: DataFrame
    postings: DataFrame

    def broadcast(self) -> Broadcast:
        return self.items.sparkSession.sparkContext.broadcast(
            _ItemIndex(self.items.toArrow(), self.postings.toArrow())
        )


def _shard_benchmark(
    items: DataFrame, search: LeakSearchConfig
) -> list[_BenchmarkShard]:
    """Hash-partition items of at least ``min_words`` into non-empty shards of about ``index_words`` words."""
    distinct_items = items.select(
        F.col("item_id").cast("long"), "question", "answer"
    ).distinct()
    keyed_items = distinct_items.select(
        F.xxhash64(F.to_json(F.struct("*"))), "item_id", "question", "answer"
    )
    tokenized = map_slices(
        keyed_items,
        _hash_items,
        "item long, item_id long, question array<long>, answer array<long>",
    )
    combined = tokenized.withColumns(
        {"asked": F.size("question"), "words": F.concat("question", "answer")}
    )
    hashed_items = checkpoint(
        combined.drop("question", "answer").filter(
            F.size("words") >= max(search.min_words, 1)
        )
    )
    postings = checkpoint(build_bm25_postings(hashed_items, search.segment_words))

    n_shards = math.ceil(
        (hashed_items.agg(F.sum(F.size("words"))).first()[0] or 1) / search.index_words
    )
    shard_id = F.pmod("item", F.lit(n_shards))
    shard_ids = sorted(hashed_items.agg(F.collect_set(shard_id)).first()[0])
    return [
        _BenchmarkShard(
            hashed_items.filter(shard_id == i), postings.filter(shard_id == i)
        )
        for i in shard_ids
    ]


def _materialize_leaks(
    docs: DataFrame, shards: list[_BenchmarkShard], search: LeakSearchConfig
) -> DataFrame:
    """Scan ``docs`` once per shard and checkpoint the leaks, so executors need only one index at a time."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text")
    leaks = [create_local_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for shard in shards:
        index = shard.broadcast()
        leaks.append(
            checkpoint(
                map_slices(
                    texts, partial(_find_leaks_batch, index, search), _LEAK_SCHEMA
                )
            )
        )
        index.unpersist()
    return union_all(leaks)


class _ItemIndex:
    """An inverted index of item segments, with the word hashes needed to verify candidates."""

    def __init__(self, items: pa.Table, postings: pa.Table):
        items = items.sort_by("item")
        words = items["words"].combine_chunks()
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.offsets = counts_to_offsets(words.value_lengths())
        # Segments of similar length have similar impacts, so sorting by length keeps the block-max bounds tight.
        keys = np.column_stack(
            [postings[name].to_numpy() for name in ("length", "item", "segment")]
        )
        segments, segment_ids = np.unique(keys, axis=0, return_inverse=True)
        self.item_of = np.searchsorted(items["item"].to_numpy(), segments[:, 1])
        terms = postings["term"].to_numpy().view(np.uint64)
        self.segments = BlockMaxIndex(
            terms, segment_ids.ravel(), postings["impact"].to_numpy().round(12)
        )

    def verify(
        self, item: int, passages: list[np.ndarray], search: LeakSearchConfig
    ) -> tuple[float, float] | None:
        """Return the item's question and answer overlap with the passages, or None if below the thresholds."""
        words = self.words[self.offsets[item] : self.offsets[item + 1]]
        ngram_size = min(search.gram_words, len(words))
        matched = np.isin(
            hash_ngrams(words, ngram_size),
            np.concatenate([hash_ngrams(p, ngram_size) for p in passages]),
        )
        overlaps = np.convolve(matched, np.ones(ngram_size)) > 0
        question, answer = (
            part.mean() if len(part) else 0.0
            for part in np.split(overlaps, [self.asked[item]])
        )
        has_high_overlap = (
            question >= search.min_question_overlap
            or overlaps.mean() >= search.min_overlap
        )
        return (
            (question, answer)
            if overlaps.sum()
            >= (search.min_words if has_high_overlap else search.excerpt_words)
            else None
        )


def _hash_items(keys: pa.Array, item_ids: pa.Array, *texts: pa.Array) -> tuple:
    parts = (
        pa.ListArray.from_arrays(words.offsets, words.hashes().view(np.int64))
        for words in map(plain_words, texts)
    )
    return keys, item_ids, *parts


def _find_leaks_batch(
    shared: Broadcast,
    search: LeakSearchConfig,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    texts: pa.Array,
) -> tuple:
    leaks = _search_texts(shared.value, search, texts)
    row_indices, *columns = zip(*leaks, strict=True) if leaks else [()] * 5
    row_indices = np.array(row_indices, np.int64)
    return doc_ids.take(row_indices), text_hashes.take(row_indices), *columns


def _compute_clean_mask(
    shared: Broadcast, search: LeakSearchConfig, texts: pa.Array
) -> np.ndarray:
    clean_mask = np.ones(len(texts), bool)
    clean_mask[[row for row, *_ in _search_texts(shared.value, search, texts)]] = False
    return clean_mask


def _search_texts(
    index: _ItemIndex, search: LeakSearchConfig, texts: pa.Array
) -> list[tuple]:
    """Return the row index, item ID, score, question overlap and answer overlap for each verified match."""
    stride = search.segment_words
    words = plain_words(texts)
    hashes = words.hashes()
    # Split each text into chunks of `stride` words. Passage n spans chunks n and n + 1, or the only chunk.
    passage_offsets = counts_to_offsets(np.maximum((words.counts - 1) // stride, 1))
    term_ids = index.segments.term_numbers(hashes)
    indexed_positions = np.flatnonzero(term_ids >= 0)
    term_ids = term_ids[indexed_positions]
    rows = words.rows[indexed_positions]
    chunks = passage_offsets[rows] + (indexed_positions - words.offsets[rows]) // stride
    query_ids = np.concatenate(
        [
            np.maximum(chunks - 1, passage_offsets[rows]),
            np.minimum(chunks, passage_offsets[rows + 1] - 1),
        ]
    )

    hits = defaultdict(list)
    for query_id, segment, score in index.segments.search(
        query_ids, np.tile(term_ids, 2), search.min_score
    ):
        row = int(np.searchsorted(passage_offsets, query_id, "right")) - 1
        start = words.offsets[row] + (query_id - passage_offsets[row]) * stride
        hits[row, index.item_of[segment]].append(
            (score, hashes[start : min(start + 2 * stride, words.offsets[row + 1])])
        )
    return [
        (
            row,
            index.item_ids[item],
            round(max(score for score, _ in candidates), 6),
            *overlaps,
        )
        for (row, item), candidates in hits.items()
        if (
            overlaps := index.verify(
                item, [passage for _, passage in candidates], search
            )
        )
    ]
