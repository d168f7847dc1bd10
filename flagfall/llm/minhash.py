"""Shingle sets, b-bit MinHash signatures, and multi-index hashing for Hamming distance search."""

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from flagfall.llm.tasks import byte_view
from flagfall.llm.words import (
    hash_ngrams,
    mix64,
    counts_to_offsets,
    split_on_whitespace,
)

# Each MinHash value is truncated to its lowest 16 bits.
SYMBOL_DTYPE = np.dtype("<u2")


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    A shorter text produces a single shingle of all its words. A text with no words produces an empty set.
    """
    words = split_on_whitespace(texts)
    word_hashes = words.hashes()
    shingles = hash_ngrams(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
    return shingle_sets


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme for signatures of ``chunks`` chunks with ``chunk_size`` symbols each.

    If two signatures differ in at most ``max_distance`` symbols, then by the pigeonhole principle some chunk has
    at most ``chunk_errors`` mismatches. There is one hash table per chunk and combination of that many mismatched
    positions, keyed by the chunk's remaining symbols, so such a pair is guaranteed to share a key.
    """

    chunks: int = 32
    chunk_size: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_size:
            raise ValueError(
                "an index needs a chunk, and a chunk more symbols than errors"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def tables(self) -> np.ndarray:
        """Signature positions that form each hash table's key, one row per table."""
        key_positions = list(
            combinations(range(self.chunk_size), self.chunk_size - self.chunk_errors)
        )
        return np.concatenate(
            [
                np.array(key_positions) + chunk * self.chunk_size
                for chunk in range(self.chunks)
            ]
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that signatures are more than ``max_distance`` apart at this Jaccard similarity."""
        return sum(
            comb(self.length, distance)
            * (1 - similarity) ** distance
            * similarity ** (self.length - distance)
            for distance in range(self.max_distance + 1, self.length + 1)
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set. Empty sets get an all-zero signature."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        non_empty = np.flatnonzero(sizes)
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = counts_to_offsets(sizes)[non_empty]
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        multipliers = mix64(np.arange(1, self.length + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.empty_like(values)
        signatures = np.zeros((len(shingle_sets), self.length), SYMBOL_DTYPE)
        for position, multiplier in enumerate(multipliers if len(non_empty) else ()):
            signatures[non_empty, position] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures

    def read(self, serialized: pa.Array) -> np.ndarray:
        """Deserialize signatures from a binary column."""
        return (
            byte_view(serialized)[0]
            .view(SYMBOL_DTYPE)
            .reshape(len(serialized), self.length)
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one bucket key per signature and table. A key modulo the number of tables is its table index."""
        keys = np.zeros((len(signatures), len(self.tables)), np.uint64)
        for positions in self.tables.T:
            keys = mix64(keys + signatures[:, positions] + np.uint64(1))
        keys = (keys >> np.uint64(2)).astype(np.int64)
        return keys - keys % len(self.tables) + np.arange(len(self.tables))

    def are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=-1, dtype=np.uint16) <= self.max_distance

    def first_met_at(
        self, key: int, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the indices of ``candidates`` near ``signature`` with no collision in a table before that of ``key``.

        A similar pair can collide in many tables; this ensures it is processed only in the first.
        """
        near_idx = np.flatnonzero(self.are_near(signature, candidates))
        earlier_collisions = (candidates[near_idx] == signature)[
            :, self.tables[: key % len(self.tables)]
        ].all(axis=2)
        return near_idx[~earlier_collisions.any(axis=1)]
