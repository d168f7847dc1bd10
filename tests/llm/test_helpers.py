"""Tests for the utilities shared by the operators."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import varints
from flagfall.llm.components import connected_components
from flagfall.llm.linear import SparseMatrix, fit_cumulative_link
from flagfall.llm.runs import iter_sorted_runs
from flagfall.llm.tasks import SLICE_BYTES, iter_slices
from flagfall.llm.words import WordSpans, plain_words, split_on_whitespace
from flagfall.session import create_local_df
from flagfall.sources.workspace import Workspace
from tests.compare import collect_sorted_tuples


def decode_word_spans(words: WordSpans) -> list[list[bytes]]:
    spans = [
        words.data[start : start + size].tobytes()
        for start, size in zip(words.starts, words.lengths, strict=True)
    ]
    return [spans[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aaaAbÉ\x00\x1c\u00a0🙂 \t\n\x0b\r", max_size=60),
        min_size=1,
    )
)
def test_words_match_bytes_split_and_hash_without_collisions(texts):
    words = split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [(text or "").encode().lower().split() for text in texts]
    assert decode_word_spans(words) == expected

    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes(), strict=True)))
    )


def test_plain_words_normalizes_case_punctuation_and_invalid_utf8():
    # The last text is deliberately not valid UTF-8.
    raw = pa.array(["“ÉTÉ”—chaud,\u00a0¿2x?".encode(), None, b"ok \xff"]).view(
        pa.string()
    )
    assert decode_word_spans(plain_words(raw)) == [
        ["été".encode(), b"chaud", b"2x"],
        [],
        [b"ok", "\ufffd".encode()],
    ]


def test_slices_preserve_all_rows_and_have_bounded_size():
    texts = pa.array(
        ["x" * size for size in [10, 3 * SLICE_BYTES, *[SLICE_BYTES // 4] * 12]]
        + [None]
    )
    parts = [part for (part,) in iter_slices([texts])]
    assert pa.concat_arrays(parts) == texts
    assert max(map(len, parts)) <= 5


@given(st.lists(st.integers(0, 2**64)))
def test_varints_round_trip(numbers):
    assert list(varints.decode_all(b"".join(map(varints.encode, numbers)))) == numbers


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 8), min_size=1, max_size=60).map(sorted),
    st.integers(1, 7),
    st.integers(1, 5),
)
def test_unsplit_run_contains_all_rows_for_its_key(keys, batch_rows, max_buffered_rows):
    batches = iter(pa.table({"key": keys}).to_batches(batch_rows))
    segments = [
        (runs.rows["key"][start].as_py(), size, is_partial)
        for runs in iter_sorted_runs(batches, ["key"], max_buffered_rows)
        for start, size, is_partial in zip(
            runs.starts, runs.sizes, runs.cut, strict=True
        )
    ]
    assert [key for key, size, _ in segments for _ in range(size)] == keys
    assert all(
        is_partial or (size == Counter(keys)[key] and keys[0] < key < keys[-1])
        for key, size, is_partial in segments
    )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(path),
        *((999, leaf) for leaf in range(5, 300)),
        (2, 2),
        (3, None),
        (1, 4),
        (4, 1),
    ]
    with Workspace(spark, "test") as workspace:
        actual = collect_sorted_tuples(
            connected_components(
                create_local_df(spark, edges, "a long, b long"), workspace
            )
        )
    members = {1: [4], 5: [*range(6, 300), 999], 1000: range(1001, 1100)}
    assert actual == [
        (node, component_id)
        for component_id, nodes in members.items()
        for node in nodes
    ]


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    labels = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = SparseMatrix(
        len(inputs), *np.indices(inputs.shape).reshape(2, -1), inputs.ravel()
    )

    model = fit_cumulative_link(
        features, labels, np.ones(len(labels)), np.full(3, -np.inf), 0, 0
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert (
        fit_cumulative_link(
            features, labels, np.ones(len(labels)), np.zeros(3), 0, 0
        ).weights[1]
        == 0
    )
