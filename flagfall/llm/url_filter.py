"""Allow or block pages by URL using explicit rules, falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalizes
to URLs that are not yet on any allowlist or blocklist.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.linear import CumulativeLinkModel, SparseMatrix, fit_cumulative_link
from flagfall.llm.tasks import byte_view, make_arrow_udf
from flagfall.llm.words import hash_spans, concat_ranges

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
# Host and path features each hash into a separate range of this many buckets.
NUM_HASH_BUCKETS = 1 << 16
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}")
        if self.host != self.host.lower():
            raise ValueError("the host of a rule must be in lower case")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the unnormalized path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def fit_url_model(
    labelled: DataFrame, max_examples: int = 10_000, l2: float = 0.05
) -> CumulativeLinkModel:
    """Train the classifier on a DataFrame with ``url`` and boolean ``blocked`` columns.

    At most ``max_examples`` distinct examples are sampled by hash. Rows with a null URL or label are ignored.
    Unless both classes are present, the returned model allows every URL.
    """
    valid = labelled.filter(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    examples = valid.select(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        F.col("blocked").cast("int"),
    )
    sample = (
        examples.distinct()
        .orderBy(F.xxhash64("host", "path"), "host", "path", "blocked")
        .limit(max_examples)
    )
    hosts, paths, labels = (column.combine_chunks() for column in sample.toArrow())
    weights = np.zeros(2 * NUM_HASH_BUCKETS, np.float32)
    if len(labels.unique()) < 2:
        return CumulativeLinkModel(weights, np.array([np.inf]))
    ngrams = _build_ngram_features(hosts, paths)
    buckets, columns = np.unique(ngrams.columns, return_inverse=True)
    features = SparseMatrix(ngrams.n_rows, ngrams.rows, columns, ngrams.values)
    link = fit_cumulative_link(
        features,
        labels.to_numpy(),
        np.ones(len(labels)),
        np.full(len(buckets), -np.inf),
        0,
        l2,
    )
    weights[buckets] = link.weights
    return CumulativeLinkModel(weights, link.thresholds)


def classify_urls(
    pages: DataFrame,
    model: CumulativeLinkModel,
    rules: Sequence[UrlRule] = (),
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace the columns ``host, path, block_probability, rule, verdict`` without a shuffle.

    The longest matching rule sets the verdict; ties go to the longer host, then to block rules.
    If no rule matches, ``rule`` is null and the model's prediction is used. A null URL, or one without ``://``, has
    an empty host and path and gets the baseline score. Rows are classified independently.
    """
    host, path = F.col("host"), F.col("path")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    score_udf = make_arrow_udf(
        pages.sparkSession,
        lambda *parts: model.exceedance(_build_ngram_features(*parts))[:, 0],
        "double",
    )
    model_verdict = F.when(
        F.col("block_probability") >= min_probability, BLOCK
    ).otherwise(ALLOW)
    decision_cols = {
        "rule": F.coalesce(
            *(F.when(rule.fits(host, path), rule.name) for rule in ranked),
            F.lit(None).cast("string"),
        ),
        "verdict": F.coalesce(
            *(F.when(rule.fits(host, path), rule.verdict) for rule in ranked),
            model_verdict,
        ),
    }
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumn("block_probability", score_udf(host, path)).withColumns(
        decision_cols
    )


def _build_ngram_features(hosts: pa.Array, paths: pa.Array) -> SparseMatrix:
    """Build hashed code point n-gram features. Host and path are each length-normalized so neither dominates."""
    rows, columns, values = [], [], []
    for field_index, texts in enumerate((hosts, paths)):
        data, byte_offsets = byte_view(pc.ascii_lower(texts))
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        row_offsets = np.searchsorted(char_starts, byte_offsets)
        for size in NGRAM_SIZES:
            counts = np.maximum(np.diff(row_offsets) - size + 1, 0)
            starts = concat_ranges(row_offsets[:-1], counts)
            hashes = hash_spans(
                data,
                char_starts[starts],
                char_starts[starts + size] - char_starts[starts],
            )
            rows.append(np.repeat(np.arange(len(texts)), counts))
            columns.append(
                (hashes % np.uint64(NUM_HASH_BUCKETS)).astype(np.int64)
                + field_index * NUM_HASH_BUCKETS
            )
            values.append((len(NGRAM_SIZES) * counts[rows[-1]]) ** -0.5)
    return SparseMatrix(len(hosts), *map(np.concatenate, (rows, columns, values)))
