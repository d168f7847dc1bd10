"""Encode documents to SentencePiece token IDs and decode them using a compiled ``Transducer``."""

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.piece_model import parse_model
from flagfall.llm.tasks import as_bytes, make_arrow_udf, map_slices
from flagfall.llm.transducer import Transducer
from flagfall.sources.files import HadoopFileSystem

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger slices are more efficient because repeated words are tokenized only once per slice.
_SLICE_BYTES = 1 << 20


def load_transducer(spark: SparkSession, path: str | None = None) -> Transducer:
    """Load and compile a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    A path without a scheme is local to the driver. Executors never open the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    return Transducer(
        parse_model(
            HadoopFileSystem(spark, path).read_file(path)
            if ":/" in path
            else Path(path).read_bytes()
        )
    )


def encode_texts(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id, token_ids, n_tokens, lossless``.

    The full text is encoded without BOS or EOS tokens, then decoded: ``lossless`` is true if the round trip
    reproduces the input. It is false if normalization changed the text or it contains a literal ``▁``. Null
    text is treated as empty and yields no tokens. Rows are encoded independently, so null and duplicate document
    IDs are preserved. Other columns are ignored.
    """
    encode = partial(
        _encode_batch, docs.sparkSession.sparkContext.broadcast(transducer)
    )
    schema = "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), encode, schema, _SLICE_BYTES
    )


def decode_texts(encoded: DataFrame, transducer: Transducer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    A null list decodes to an empty string, and each invalid UTF-8 byte becomes U+FFFD.
    """
    spark = encoded.sparkSession
    broadcast_transducer = spark.sparkContext.broadcast(transducer)
    decode_udf = make_arrow_udf(
        spark, lambda ids: broadcast_transducer.value.decode(ids), "string"
    )
    return encoded.withColumn("text", decode_udf("token_ids"))


def _encode_batch(transducer: Broadcast, doc_ids: pa.Array, texts: pa.Array) -> tuple:
    raw = as_bytes(texts)
    ids = transducer.value.encode([text.decode(errors="replace") for text in raw])
    lossless = [
        text.encode() == original
        for text, original in zip(transducer.value.decode(ids), raw, strict=True)
    ]
    return doc_ids, ids, ids.value_lengths(), lossless
