"""An inverted index with batched block-max WAND search."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.words import concat_ranges

# Consecutive entries per block, chosen so that a term's postings in a block fit in a one-byte bitmask.
BLOCK_SIZE = 8
_CURSOR_BATCH_SIZE = 1 << 17
_LOWEST_BIT = np.array(
    [max((mask & -mask).bit_length() - 1, 0) for mask in range(1 << BLOCK_SIZE)]
)
_BITS_ABOVE = np.array(
    [(0xFF << bit + 1) & 0xFF for bit in range(BLOCK_SIZE + 1)], np.uint8
)


class BlockMaxIndex:
    """Posting lists of ``(entry, impact)`` per term, split into blocks that store their maximum impact.

    An entry's score for a query is the sum of its impacts for the query's distinct terms.
    """

    def __init__(
        self, term_hashes: np.ndarray, entry_ids: np.ndarray, impacts: np.ndarray
    ):
        """Build the index from postings in any order. Each (term hash, entry ID) pair must be unique."""
        order = np.lexsort([entry_ids, term_hashes])
        self.terms, term_ids = np.unique(term_hashes[order], return_inverse=True)
        blocks, offsets = np.divmod(entry_ids[order], BLOCK_SIZE)
        self.impacts = impacts[order]
        self.n_blocks = int(blocks.max()) + 1
        # The stretch_* arrays have one element per segment: the part of one posting list within one block.
        self.stretch_start = np.flatnonzero(
            np.diff(term_ids * self.n_blocks + blocks, prepend=-1)
        )
        self.stretch_block = blocks[self.stretch_start]
        self.stretch_mask = np.bitwise_or.reduceat(
            1 << offsets, self.stretch_start
        ).astype(np.uint8)
        self.stretch_max = np.maximum.reduceat(self.impacts, self.stretch_start)
        self.term_start = np.searchsorted(
            term_ids[self.stretch_start], np.arange(len(self.terms))
        )
        self.term_stretches = np.diff(self.term_start, append=len(self.stretch_start))
        self.term_max = np.maximum.reduceat(self.stretch_max, self.term_start)

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not indexed."""
        return pc.index_in(hashes, pa.array(self.terms)).fill_null(-1).to_numpy()

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every score of at least ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains term ``term_ids[i]``. Queries and blocks are pruned when their score upper
        bound (the sum of their per-term maximum impacts) is below the threshold. There is no top-k limit.
        """
        pairs = np.sort(query_ids * len(self.terms) + term_ids)
        query_ids, term_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(self.terms)
        )
        is_candidate = (
            np.bincount(query_ids, self.term_max[term_ids])[query_ids] >= threshold
        )
        query_ids = query_ids[is_candidate]
        term_ids = term_ids[is_candidate]
        cumulative_cost = np.cumsum(
            np.bincount(query_ids, self.term_stretches[term_ids]) + self.n_blocks
        )
        batch_starts = np.flatnonzero(
            np.diff((cumulative_cost // _CURSOR_BATCH_SIZE)[query_ids], prepend=-1)
        )
        for start, end in pairwise([*batch_starts.tolist(), len(query_ids)]):
            yield from self._search_blocks(
                query_ids[start:end], term_ids[start:end], threshold
            )

    def _search_blocks(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run vectorized WAND over all candidate blocks, with one lane per (query, block) pair.

        A cursor is a bitmask of its remaining postings. A lane's pivot is the first entry at which the cumulative
        block maxima of the cursors reach the threshold. No earlier entry can qualify, so only the pivot is scored,
        and all cursors advance past it.
        """
        counts = self.term_stretches[term_ids]
        segments = concat_ranges(self.term_start[term_ids], counts)
        lane_keys = (
            np.repeat((query_ids - query_ids[0]) * self.n_blocks, counts)
            + self.stretch_block[segments]
        )
        is_candidate = np.bincount(lane_keys, self.stretch_max[segments]) >= threshold
        active = np.flatnonzero(is_candidate[lane_keys])
        segments = segments[active]
        lanes = (np.cumsum(is_candidate) - 1)[lane_keys[active]]
        lane_query, lane_block = np.divmod(np.flatnonzero(is_candidate), self.n_blocks)
        cursors = self.stretch_mask[segments]
        while len(cursors):
            cursor_positions = lanes * BLOCK_SIZE + _LOWEST_BIT[cursors]
            upper_bounds = np.bincount(
                cursor_positions,
                self.stretch_max[segments],
                len(lane_query) * BLOCK_SIZE,
            )
            pivots = (
                upper_bounds.reshape(-1, BLOCK_SIZE).cumsum(axis=1) < threshold
            ).sum(axis=1)
            pivot_offsets = pivots[lanes]
            on_pivot = np.flatnonzero(cursors >> pivot_offsets & 1)
            ranks = np.bitwise_count(
                self.stretch_mask[segments[on_pivot]]
                & (1 << pivot_offsets[on_pivot]) - 1
            )
            scores = np.bincount(
                lanes[on_pivot],
                self.impacts[self.stretch_start[segments[on_pivot]] + ranks],
            )
            for lane in np.flatnonzero(scores >= threshold):
                yield int(query_ids[0] + lane_query[lane]), int(
                    lane_block[lane] * BLOCK_SIZE + pivots[lane]
                ), scores[lane]
            cursors = cursors & _BITS_ABOVE[pivot_offsets]
            active = np.flatnonzero(cursors)
            cursors = cursors[active]
            segments = segments[active]
            lanes = lanes[active]
