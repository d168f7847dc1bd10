"""A SentencePiece model implemented as a weighted finite-state transducer from text to piece IDs.

Three stages are cascaded: the normalizer; a trie of the pieces, whose final arcs emit an ID and return to the
root; and fallback arcs that emit an out-of-vocabulary character as bytes. Composing them with a text gives a lattice,
and the encoding is its shortest path in the tropical (min-plus) semiring.

In a unigram model, an arc's weight is the piece's negative log probability. BPE scores are merge priorities and
cannot be meaningfully summed, so the lattice is also composed with a ``MergeFilter``, which gives infinite weight to
adjacent pieces that BPE would not produce. In both cases the IDs match the SentencePiece library, except where its
floating-point rounding breaks ties between unigram paths of equal weight.
"""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from flagfall.llm.merge_filter import MergeFilter
from flagfall.llm.piece_model import PieceType, Piece, PieceModel
from flagfall.llm.tasks import byte_view
from flagfall.llm.words import counts_to_offsets, concat_ranges

SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class Normalizer:
    """Deterministic first stage: applies longest-match rewrite rules, then normalizes spaces."""

    def __init__(self, model: PieceModel):
        self.rewrites = model.rewrites
        self.add_prefix = model.add_prefix
        self.squeeze_spaces = model.squeeze_spaces
        self.single = {
            ord(source): target
            for source, target in self.rewrites.items()
            if len(source) == 1
        }
        self.longest = max(map(len, self.rewrites), default=0)
        suffix_chars = "".join(
            sorted({character for source in self.rewrites for character in source[1:]})
        )
        self.clusters = re.compile(
            f"(.[{re.escape(suffix_chars)}]+)" if suffix_chars else "(?!)", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self.rewrites:
            parts = enumerate(self.clusters.split(text))
            text = "".join(
                self._rewrite(part) if i % 2 else part.translate(self.single)
                for i, part in parts
            )
        if self.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).strip(" ")
        text = SPACE_MARKER * self.add_prefix + text.replace(" ", SPACE_MARKER)
        return text.rstrip(SPACE_MARKER) if self.squeeze_spaces else text

    def _rewrite(self, cluster: str) -> str:
        output, start = [], 0
        while start < len(cluster):
            candidates = (
                cluster[start : start + size] for size in range(self.longest, 0, -1)
            )
            source = next(
                (source for source in candidates if source in self.rewrites),
                cluster[start],
            )
            output.append(self.rewrites.get(source, source))
            start += len(source)
        return "".join(output)


class Trie:
    """Second stage: a trie over the UTF-8 bytes of the pieces.

    States are numbered breadth first, so a state's children are consecutive. Four 64-bit masks per state mark the
    bytes that have a transition, and the popcount of the bits before a byte gives the child's offset.
    """

    def __init__(self, pieces: Mapping[int, Piece]):
        piece_ids = {
            piece.text.encode(): piece_id for piece_id, piece in pieces.items()
        }
        prefixes = sorted(
            {text[:end] for text in piece_ids for end in range(len(text) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        mask_indices, bits = np.divmod(
            [states[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]], 64
        )
        self.masks = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(
            self.masks, mask_indices, np.uint64(1) << bits.astype(np.uint64)
        )
        self.first_child = (counts_to_offsets(np.bitwise_count(self.masks)) + 1).astype(
            np.int32
        )
        self.labels = np.array(
            [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start, end and label of each match at ``starts``. ``data`` must end in a byte no piece contains."""
        states, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            next_bytes = data[depth:][starts]
            mask_indices = 4 * states + (next_bytes >> 6)
            bits = np.uint64(1) << (next_bytes & 63)
            masks = self.masks[mask_indices]
            active = np.flatnonzero(masks & bits)
            states = (
                self.first_child[mask_indices[active]]
                + np.bitwise_count(masks & bits - np.uint64(1))[active]
            )
            starts = starts[active]
            depth = depth + 1
            labels = self.labels[states]
            accepting = np.flatnonzero(labels >= 0)
            yield starts[accepting], starts[accepting] + depth, labels[accepting]


class Transducer:
    """A compiled SentencePiece model. Its size depends only on the vocabulary."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece_id: piece
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        self.normalize = Normalizer(model)
        self.trie = Trie(vocab)
        # Sentinel label for fallback arcs. All other arcs are labelled with a piece ID.
        self.fallback = len(model.pieces)
        self.filter = MergeFilter(vocab, self.fallback) if model.is_bpe else None
        scores = [
            *(piece.score for piece in model.pieces),
            min(p.score for p in vocab.values()) - _UNKNOWN_PENALTY,
        ]
        self.weights = np.zeros(len(scores)) if model.is_bpe else -np.array(scores)
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in vocab.values() for pair in pairwise(piece.text.encode())
        }:
            self.joinable[pair] = True

        self.unknown = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.UNKNOWN
        )
        surfaces = [
            _get_surface_bytes(model, piece.text, piece.kind) for piece in model.pieces
        ]
        byte_ids = (
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        )
        self.byte_ids = (
            np.array(sorted(byte_ids, key=surfaces.__getitem__))
            if model.byte_fallback
            else None
        )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.silent = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        strip_prefix = model.add_prefix or model.squeeze_spaces
        self.prefixed = np.array(
            [
                strip_prefix and piece.text.startswith(SPACE_MARKER)
                for piece in model.pieces
            ]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of piece IDs.

        Two bytes that are never adjacent in any piece force a token boundary. The lattice is split into short
        segments at these boundaries, and each distinct segment is searched only once.
        """
        data, text_offsets = byte_view(
            pa.array(map(self.normalize, texts), pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        paths = self._shortest_paths(segments.dictionary).take(segments.indices)
        ids = paths.values.to_numpy()
        offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        if self.byte_ids is None:
            ids, offsets = self._fuse_unknowns(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode lists of piece IDs to text. Null and out-of-range IDs decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        non_control_indices = np.flatnonzero(~self.silent[ids])
        ends = np.searchsorted(
            non_control_indices,
            np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        ids = ids[non_control_indices]
        data, offsets = byte_view(self.surfaces.take(ids))
        return [
            (
                _text(
                    data[
                        offsets[start] + self.prefixed[ids[start]] : offsets[end]
                    ].tobytes()
                )
                if start < end
                else ""
            )
            for start, end in pairwise([0, *ends.tolist()])
        ]

    def _shortest_paths(self, segments: pa.Array) -> pa.ListArray:
        """Return the piece IDs along the shortest path through each segment's lattice.

        Nodes are positions in a segment, so position order is topological, and all segments are processed together.
        One state per node is sufficient because the merge filter accepts only one incoming piece.
        """
        data, byte_offsets = byte_view(segments)
        # Terminate each segment with a sentinel byte that is invalid in UTF-8, giving it its own final node.
        data = np.insert(data, byte_offsets[1:], 0xFF)
        offsets = byte_offsets + np.arange(len(byte_offsets))
        distances = np.full(len(data), np.inf)
        backpointers = np.full(len(data), -1, np.int32)
        distances[offsets[:-1]], best_labels = 0, np.full(
            len(data), self.fallback, np.int32
        )
        for starts, ends, labels in self._arcs_by_position(data, offsets):
            costs = distances[starts] + self.weights[labels]
            improved = np.flatnonzero(costs < distances[ends])
            if self.filter:
                improved = improved[
                    self.filter.accepts(best_labels[starts[improved]], labels[improved])
                ]
            ends = ends[improved]
            distances[ends], backpointers[ends], best_labels[ends] = (
                costs[improved],
                starts[improved],
                labels[improved],
            )

        on_path = np.zeros(len(data), bool)
        nodes = offsets[1:] - 1
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes], nodes = True, backpointers[nodes]
        ends = np.flatnonzero(on_path)
        return self._write(data, offsets, backpointers[ends], ends, best_labels[ends])

    def _arcs_by_position(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield the starts, ends and labels of the trie and fallback arcs, one segment position at a time."""
        boundaries = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_starts = boundaries[data[boundaries] != 0xFF]
        matches = list(self.trie.matches(data, char_starts))
        next_boundary = np.zeros(len(data), np.int32)
        next_boundary[boundaries[:-1]] = boundaries[1:]
        is_piece = np.zeros(len(data), bool)
        for starts, ends, _ in matches[:4]:
            is_piece[starts[ends == next_boundary[starts]]] = True
        oov_starts = char_starts[~is_piece[char_starts]]
        matches.append(
            (
                oov_starts,
                next_boundary[oov_starts],
                np.full(len(oov_starts), self.fallback, np.int32),
            )
        )

        arcs = [np.concatenate(part) for part in zip(*matches, strict=True)]
        sizes = np.diff(offsets)
        positions = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )[arcs[0]]
        order = np.argsort(positions, kind="stable")
        for start, end in pairwise(
            np.unique(counts_to_offsets(np.bincount(positions))).tolist()
        ):
            yield [part[order[start:end]] for part in arcs]

    def _write(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        labels: np.ndarray,
    ) -> pa.ListArray:
        """Convert the paths' arcs to piece IDs. Fallback arcs emit byte IDs or the unknown piece."""
        output_ids = np.full(len(data), -1, np.int32)
        is_fallback = labels == self.fallback
        output_ids[starts] = np.where(is_fallback, self.unknown, labels)
        if self.byte_ids is not None:
            fallback_positions = concat_ranges(
                starts[is_fallback], (ends - starts)[is_fallback]
            )
            output_ids[fallback_positions] = self.byte_ids[data[fallback_positions]]
        positions = np.flatnonzero(output_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), output_ids[positions]
        )

    def _fuse_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces within each text into one. Used when byte fallback is disabled."""
        is_repeat = np.zeros(len(ids) + 1, bool)
        is_repeat[1:-1] = (ids[:-1] == self.unknown) & (ids[1:] == self.unknown)
        is_repeat[offsets] = False
        keep_indices = np.flatnonzero(~is_repeat[:-1])
        return ids[keep_indices], np.searchsorted(keep_indices, offsets)


def _get_surface_bytes(model: PieceModel, text: str, kind: PieceType) -> bytes:
    if kind == PieceType.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_surface}
        .get(kind, text.replace(SPACE_MARKER, " "))
        .encode()
    )


def _text(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
