"""Line-level deduplication: remove lines shared by many documents, such as menus and disclaimers.

Line hashes are shuffled instead of text. They are range-partitioned and sorted by hash, document and position to
avoid skew: a line in a third of all documents spreads over a third of the tasks, and each task streams its range
once. The result is one compressed bitmap per document, which can be stored and applied later.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.llm import varints
from flagfall.llm.columns import make_temp_column_name
from flagfall.llm.runs import filter_frequent_keys
from flagfall.llm.tasks import as_bytes, make_arrow_udf, map_slices
from flagfall.operators.combine import broadcast_if_small
from flagfall.sources.workspace import Workspace

_HASH_COLUMNS = ["hash_high", "hash_low"]
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_OCCURRENCE_SCHEMA = (
    "hash_high long, hash_low long, doc_id long, text_hash long, positions array<int>"
)


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id, text_hash, keep_bitmap`` for each document with lines to drop; see ``decode_bitmap``.

    Text is split on ``\\n``. A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased.
    If a key has at least ``min_chars`` code points and appears in at least ``min_documents`` documents, all its
    occurrences are dropped. With ``keep_first``, the first occurrence by document ID and position is kept.

    Null or empty text counts as one empty line. Documents are identified by ID and text: duplicate rows count
    once, rows that share only an ID count separately, and null IDs are valid and sort first. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text")
    encode_udf = make_arrow_udf(
        spark,
        lambda positions: list(map(encode_bitmap, positions.to_pylist())),
        "binary",
    )
    with Workspace(spark, "line-dedup") as scratch:
        # Materialize so that computing the range partition bounds does not scan all the text a second time.
        occurrences = scratch.store(
            map_slices(
                texts, partial(_extract_line_occurrences, min_chars), _OCCURRENCE_SCHEMA
            )
        )
        duplicates = filter_frequent_keys(
            occurrences,
            _HASH_COLUMNS,
            _DOCUMENT_KEY,
            min_documents,
            scratch,
            distinct=True,
        )
        dropped = duplicates.select(
            *_DOCUMENT_KEY, "first", F.posexplode("positions").alias("nth", "position")
        )
        if keep_first:
            dropped = dropped.filter(
                (F.col("nth") > 0)
                | ~F.col("first").eqNullSafe(F.struct(*_DOCUMENT_KEY))
            )
        per_document = dropped.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_list("position")).alias("positions")
        )
        bitmaps = per_document.select(
            *_DOCUMENT_KEY, encode_udf("positions").alias("keep_bitmap")
        )
        return Workspace(spark, "keep-bitmaps").store(bitmaps)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, output_col: str = "kept"
) -> DataFrame:
    """Add a struct column ``output_col`` with the filtered ``text``, the original ``n_lines`` and ``n_dropped``.

    All rows are preserved, and documents without a bitmap keep all their lines. Null text yields an empty
    string. An existing column named ``output_col`` is overwritten.
    """
    temp_col = make_temp_column_name(docs, "bitmap")
    bitmap = F.col(temp_col)
    lookup = broadcast_if_small(
        bitmaps.select(F.struct(*_DOCUMENT_KEY, "keep_bitmap").alias(temp_col))
    )
    join_condition = F.col("doc_id").eqNullSafe(bitmap["doc_id"]) & (
        F.xxhash64("text") == bitmap["text_hash"]
    )
    filter_udf = make_arrow_udf(
        docs.sparkSession,
        _filter_lines_batch,
        "struct<text string, n_lines long, n_dropped long>",
    )
    return (
        docs.join(lookup, join_condition, "left")
        .withColumn(output_col, filter_udf("text", bitmap["keep_bitmap"]))
        .drop(temp_col)
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Remove the lines flagged by ``build_keep_bitmaps`` and drop documents that become blank as a result.

    Text that was already null or blank is left unchanged.
    """
    temp_col = make_temp_column_name(docs, "kept")
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first=keep_first), temp_col
    )
    # A plain filter would be pushed down and evaluate the Python UDF a second time for every row.
    result_or_empty = F.filter(
        F.array(temp_col),
        lambda result: (result["n_dropped"] == 0) | result["text"].rlike(r"\S"),
    )
    filtered_docs = deduplicated.withColumn(temp_col, F.explode(result_or_empty))
    return filtered_docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col(temp_col)["text"])
    ).drop(temp_col)


def encode_bitmap(dropped: list[int]) -> bytes:
    """Run-length encode ascending dropped line numbers as varints, alternating between kept and dropped runs."""
    runs, end = [], 0
    for position in dropped:
        if runs and position == end:
            runs[-1] += 1
        else:
            runs += [position - end, 1]
        end = position + 1
    return b"".join(map(varints.encode, runs))


def decode_bitmap(bitmap: bytes, n_lines: int) -> list[bool]:
    """Return a per-line keep mask. Lines after the last run are kept, so an empty bitmap keeps every line."""
    keep_mask: list[bool] = []
    for run_index, length in enumerate(varints.decode_all(bitmap)):
        keep_mask += [run_index % 2 == 0] * length
    return keep_mask + [True] * (n_lines - len(keep_mask))


def _extract_line_occurrences(
    min_chars: int, doc_ids: pa.Array, text_hashes: pa.Array, texts: pa.Array
) -> tuple:
    """Return one row per document and dedup key, with the key's 128-bit hash and line numbers."""
    digests, row_indices, positions = [], [], []
    unique_docs = {
        doc: row_index
        for row_index, doc in enumerate(
            zip(doc_ids.to_pylist(), as_bytes(texts), strict=True)
        )
    }
    for (_, text), row_index in unique_docs.items():
        positions_by_key: dict[bytes, list[int]] = {}
        for position, line in enumerate(text.lower().split(b"\n")):
            positions_by_key.setdefault(line.strip(), []).append(position)
        for key, key_positions in positions_by_key.items():
            if len(key.decode(errors="replace")) >= min_chars:
                digests.append(xxhash.xxh3_128_digest(key))
                row_indices.append(row_index)
                positions.append(key_positions)
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    row_indices = np.array(row_indices, np.int64)
    return (
        high,
        low,
        doc_ids.take(row_indices),
        text_hashes.take(row_indices),
        positions,
    )


def _filter_lines_batch(texts: pa.Array, bitmaps: pa.Array) -> list[tuple]:
    results = []
    for text, bitmap in zip(as_bytes(texts), as_bytes(bitmaps), strict=True):
        lines = text.split(b"\n")
        kept_lines = list(compress(lines, decode_bitmap(bitmap, len(lines))))
        results.append(
            (
                b"\n".join(kept_lines).decode(errors="replace"),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return results
