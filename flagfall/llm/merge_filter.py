"""Adjacency constraint that restricts a lattice of pieces to the BPE encoding.

A sequence of pieces is the BPE encoding of a text if and only if every adjacent pair is the encoding of its own
text: a merge across their boundary would occur in the isolated pair just as in the full sequence (Berglund, Martens
and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
"""

from collections.abc import Mapping
from functools import cached_property

import numpy as np

from flagfall.llm.piece_model import Piece
from flagfall.llm.words import counts_to_offsets, concat_ranges

# Number of eight-byte slots in each worker's result cache. A prime size spreads the pairs evenly.
CACHE_SIZE = 2_097_143


class MergeFilter:
    """Finite-state acceptor whose state is the previous piece. ``null_label`` means no piece, as at the start."""

    def __init__(self, pieces: Mapping[int, Piece], null_label: int):
        self.base = null_label + 1
        piece_ids = {piece.text: piece_id for piece_id, piece in pieces.items()}
        if not piece_ids.keys() >= set("".join(piece_ids)):
            raise ValueError(
                "cannot compile a BPE model with a character that occurs only within longer pieces"
            )
        texts = [
            pieces[piece_id].text if piece_id in pieces else ""
            for piece_id in range(self.base)
        ]
        self.lengths = np.array(list(map(len, texts)))
        self.starts = counts_to_offsets(self.lengths)
        self.characters = np.array([piece_ids[char] for char in "".join(texts)])
        merges = sorted(
            (
                piece_ids[text[:split]] * self.base + piece_ids[text[split:]],
                piece_id,
                -pieces[piece_id].score,
            )
            for text, piece_id in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        )
        self.pairs, self.products, neg_scores = map(
            np.array, zip(*merges, (self.base**2, null_label, np.inf), strict=True)
        )
        self.ranks = np.unique(neg_scores, return_inverse=True)[1]

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece may follow the corresponding ``left`` piece."""
        pair_keys = left.astype(np.int64) * self.base + right
        entries = self._verdicts[pair_keys % CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self.base)
            )
            self._verdicts[new_keys % CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache. Each slot stores its most recent pair key, with the result appended as the lowest bit."""
        return np.full(CACHE_SIZE, -1, np.int64)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether merging each pair's characters by priority, leftmost first, reproduces the two pieces."""
        pieces = np.column_stack([left, right]).ravel()
        lengths = self.lengths[pieces]
        symbols = self.characters[concat_ranges(self.starts[pieces], lengths)]
        piece_idx = np.repeat(range(len(pieces)), lengths)
        while True:
            bigram_keys = symbols[:-1] * self.base + symbols[1:]
            merge_idx = np.searchsorted(self.pairs, bigram_keys)
            pair_idx = piece_idx // 2
            positions = np.flatnonzero(
                (self.pairs[merge_idx] == bigram_keys) & (pair_idx[:-1] == pair_idx[1:])
            )
            if not len(positions):
                is_reconstructed = np.bincount(
                    piece_idx, symbols == pieces[piece_idx], len(pieces)
                ) == (lengths > 0)
                return is_reconstructed[::2] & is_reconstructed[1::2]
            sort_keys = self.ranks[merge_idx[positions]] * len(symbols) + positions
            best_pos = np.minimum.reduceat(
                sort_keys, np.flatnonzero(np.diff(pair_idx[positions], prepend=-1))
            ) % len(symbols)
            symbols[best_pos] = self.products[merge_idx[best_pos]]
            symbols = np.delete(symbols, best_pos + 1)
            piece_idx = np.delete(piece_idx, best_pos + 1)
