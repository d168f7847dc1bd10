"""Corpus preprocessing pipeline: toxicity filtering, line dedup, near-dedup, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory, which also contains
``labels`` and ``benchmark``. Every stage except the last preserves its input columns. Empty input produces empty
output; each stage documents how it handles nulls and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm import decontamination, line_dedup, near_dedup, tokenization, toxicity
from flagfall.llm.queries import load_benchmark_items, train_toxicity_model
from flagfall.sources.extracts import Extracts
from flagfall.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Rows are scored independently; null text counts as empty."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    The first occurrence of each line is kept; otherwise a text with ten copies would be removed entirely. Documents
    that lose all their words are dropped. Duplicate rows count as one document, and null or empty text is unchanged.
    """
    cleaned = line_dedup.drop_repeated_lines(docs, keep_first=True)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no words or no id are not clustered."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows are checked independently; rows with null text are kept."""
    return decontamination.decontaminate(docs, load_benchmark_items(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, token_ids, n_tokens, lossless``. Null or empty text yields no token ids."""
    return tokenization.encode_texts(docs, tokenization.load_transducer(spark))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared workspace and reading it back.

    Each output is deleted once the next is written, so at most two exist at a time and only the final one remains.
    """
    workspace = Workspace(spark, "corpus")
    previous_path = None
    docs = Extracts(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = workspace.path(name)
        result.write.parquet(path)
        if previous_path:
            workspace.remove(previous_path)
        docs = spark.read.schema(result.schema).parquet(path)
        previous_path = path
    return docs
