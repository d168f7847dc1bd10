"""Tokenize a batch of texts and hash its words and n-grams to 64 bits, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flagfall.llm.tasks import byte_view

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span in eight-byte chunks, vectorized across all spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail = mix64(
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail + offsets.astype(np.uint64) * _GOLDEN_RATIO),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words. Return an empty array if there are too few words."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, size):
        ngram_hashes = ngram_hashes * _GOLDEN_RATIO + hashes[offset : offset + count]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class WordSpans:
    """The words of a batch of texts, as spans of ``data``. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, text_offsets = byte_view(pc.ascii_lower(texts))
    return _mask_to_word_spans(
        data, text_offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def plain_words(texts: pa.Array) -> WordSpans:
    """Tokenize into lowercase alphanumeric words, ignoring case, whitespace and punctuation."""
    data, text_offsets = byte_view(_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # Non-ASCII delimiters: Latin-1 symbols (U+0080-00BF) and punctuation (U+2000-207F).
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punctuation = np.flatnonzero(data[:-2] == 0xE2)
    punctuation = punctuation[data[punctuation + 1] <= 0x81]
    word_mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return _mask_to_word_spans(data, text_offsets, word_mask)


def _lower(texts: pa.Array) -> pa.Array:
    try:
        return pc.utf8_lower(texts)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pc.utf8_lower(
            pa.array([(text or b"").decode(errors="replace") for text in raw])
        )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _mask_to_word_spans(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:])
    return WordSpans(
        data, starts, ends + 1 - starts, np.searchsorted(starts, text_offsets)
    )
