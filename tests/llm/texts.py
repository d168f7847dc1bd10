"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.session import create_local_df

# Names that the operators use for their own columns, and one that needs quoting.
CLASHING_COLUMNS = (
    "_bitmap _doc_id _kept _number _part _row _shift _text_hash component_id count first grade host kept key main "
    "n_words prediction rows scan score shard slot template text_hash token_ids odd.name"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate deterministic random text. Different seeds are unlikely to produce the same word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo"), k=4))
        for _ in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )


LONG_TEXT = "\n".join(prose(seed, 1000) for seed in range(1000, 1080))
# Null and empty texts, duplicate rows and IDs, null IDs, special characters, and a text longer than one slice.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, prose(-4, 30)),
    (-4, prose(-4, 30)),
    (-5, "one id"),
    (-5, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (-6, "É\u00a0é \x00 İ 🙂\u2028x\x1cy"),
    (-7, LONG_TEXT),
    (-(2**63), "x" * 20_000),
]
