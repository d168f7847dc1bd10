"""Parity tests between the transducer and SentencePiece, using a public model and small synthetic models."""

import os
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from flagfall.llm import varints
from flagfall.llm.piece_model import PieceType, parse_model
from flagfall.llm.tokenization import (
    DEFAULT_MODEL,
    decode_texts,
    encode_texts,
    load_transducer,
)
from flagfall.llm.transducer import Transducer
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return varints.encode(field_number * 8 + 2) + varints.encode(len(value)) + value
    if isinstance(value, float):
        return varints.encode(field_number * 8 + 5) + struct.pack("<f", value)
    return varints.encode(field_number * 8) + varints.encode(value)


def make_unigram_model(
    normalizer: bytes, *extra_pieces: tuple[str, PieceType]
) -> bytes:
    """Build a serialized unigram model with a synthetic vocabulary and random scores."""
    rng = random.Random(0)
    normal_pieces = [
        (text, PieceType.NORMAL)
        for text in "▁ a b c f i é ab bc abc ca ▁a ▁ab cé fi bcab".split()
    ]
    pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, -rng.uniform(1, 9))
            + encode_protobuf_field(3, piece_type),
        )
        for text, piece_type in [
            ("<unk>", PieceType.UNKNOWN),
            ("<s>", PieceType.CONTROL),
            *extra_pieces,
            *normal_pieces,
        ]
    )
    return (
        b"".join(pieces)
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, 1)
            + encode_protobuf_field(35, len(extra_pieces) == 256),
        )
        + encode_protobuf_field(3, normalizer)
    )


@cache
def pair(name: str) -> tuple[Transducer, SentencePieceProcessor]:
    if name == "bpe":
        model_proto = (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).read_bytes()
    elif name == "unigram with bytes":
        model_proto = make_unigram_model(
            encode_protobuf_field(4, 0),
            *((f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256)),
        )
    else:
        options = {
            "add_dummy_prefix": True,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": True,
        }
        model_proto = make_unigram_model(
            SentencePieceNormalizer(
                rule_name="nmt_nfkc", **options
            ).serialized_normalizer_spec()
        )
    return Transducer(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.mark.parametrize(
    "name", ["bpe", "unigram with bytes", "unigram with rewriting"]
)
@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("aabbcc   \n\té\u0301eﬁＡ①▁🙂=.01"), min_size=1, max_size=5
    )
)
def test_encode_and_decode_match_sentencepiece(name, texts):
    transducer, reference = pair(name)
    ids = transducer.encode(texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert transducer.decode(ids) == [
        reference.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]


def test_encode_matches_sentencepiece_on_documents_repeats_and_concatenated_pieces(
    sample_folder,
):
    transducer, reference = pair("bpe")
    rng = random.Random(0)
    pieces = reference.id_to_piece(list(range(259, 32_000)))
    texts = pq.read_table(f"{sample_folder}/documents.parquet")["text"].to_pylist()[
        :300
    ]
    texts += [
        f"{pattern * repeats}x"
        for pattern in (" ", "a", "-", "ab")
        for repeats in range(70)
    ]
    texts += ["".join(rng.choices(pieces, k=5)) for _ in range(3000)]
    assert transducer.encode(texts).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 400) | st.integers(0, 31_999), min_size=1))
def test_decode_matches_sentencepiece_on_arbitrary_ids(ids):
    transducer, reference = pair("bpe")
    assert transducer.decode(pa.array([ids])) == [reference.decode(ids)]


def test_documents_round_trip_on_spark(spark):
    transducer = load_transducer(
        spark, (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL).as_uri()
    )
    encoded_df = encode_texts(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]), transducer
    )
    actual = collect_sorted_tuples(
        decode_texts(encoded_df, transducer), "doc_id", "text", "n_tokens", "lossless"
    )
    expected = [
        (doc_id, text or "", len(pair("bpe")[1].encode(text or "")), True)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(
        [*expected, (1, "a b", 2, False)], key=repr
    )


def test_null_and_out_of_range_ids_decode_as_unknown():
    assert pair("bpe")[0].decode(pa.array([None, [], [None, -1, 10**6]])) == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(make_unigram_model(b"", ("<sep>", PieceType.USER_DEFINED)))
