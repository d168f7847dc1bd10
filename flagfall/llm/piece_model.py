"""Parse the pieces, scores and normalizer settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np

from flagfall.llm import varints

# Protobuf field numbers for the model, piece, trainer spec and normalizer spec messages, in that order.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_REWRITES = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
# Size in bytes of each fixed-width wire type.
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    A piece's id is its index in ``pieces``. Scores are merge priorities if ``is_bpe``, otherwise log probabilities.
    """

    pieces: list[Piece]
    is_bpe: bool
    byte_fallback: bool
    unknown_surface: str
    rewrites: dict[str, str]
    add_prefix: bool
    squeeze_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting unsupported features that would silently change its token ids."""
    fields = list(_iter_protobuf_fields(model_bytes))
    sections = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(sections.get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [
        _parse_piece(dict(_iter_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    unsupported = {
        "no unknown piece": not any(
            piece.kind == PieceType.UNKNOWN for piece in pieces
        ),
        "whole words or characters as pieces": trainer.get(_ALGORITHM, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
        "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "rules for denormalizing": denormalizer.get(_REWRITES),
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot compile a model with {found[0]}")
    return PieceModel(
        pieces,
        is_bpe=trainer.get(_ALGORITHM) == _BPE,
        byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        rewrites=(
            dict(_parse_normalization_rules(normalizer[_REWRITES]))
            if normalizer.get(_REWRITES)
            else {}
        ),
        add_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = varints.decode(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_WIDTHS:
            size = _FIXED_WIDTHS[wire_type]
        else:
            size, offset = varints.decode(message, offset)
        if wire_type == 0:
            yield field_number, size
        else:
            yield field_number, message[offset : offset + size]
            offset += size


def _parse_normalization_rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield ``(source, replacement)`` rules, which are stored as a double-array trie followed by the replacements."""
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
    replacements = charsmap[4 + trie_size :]
    nodes = np.arange(len(units))
    labels = units & 0x800000FF
    bases = (nodes ^ ((units >> 10) << ((units & 0x200) >> 6))).tolist()
    children: dict[int, list[tuple[int, int]]] = {}
    for node in np.flatnonzero((labels > 0) & (labels < 256)).tolist():
        children.setdefault(node ^ int(labels[node]), []).append(
            (node, int(labels[node]))
        )
    stack = [(0, b"")]
    while stack:
        node, source = stack.pop()
        if units[node] & 0x100:
            start = int(units[bases[node]] & 0x7FFFFFFF)
            yield source.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (child, source + bytes([label]))
            for child, label in children.get(bases[node], ())
        ]
