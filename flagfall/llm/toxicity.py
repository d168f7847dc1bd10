"""Score toxicity severity with cumulative-link ordinal regression on hashed words and word stems.

Spark counts terms in a labelled sample and selects *cues* as features: terms significantly more frequent in toxic
documents. Weights are non-negative, so no word can offset an abusive term, and a text without cues gets the
minimum score. Counts are normalized by the square root of the document length, so an isolated cue has little effect
in a long text while an abusive passage is still detected.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.linear import CumulativeLinkModel, SparseMatrix, fit_cumulative_link
from flagfall.llm.tasks import make_arrow_udf, map_slices
from flagfall.llm.words import WordSpans, hash_spans, counts_to_offsets, plain_words
from flagfall.operators.combine import broadcast_if_small, union_all
from flagfall.session import checkpoint

MAX_GRADES = 16
# Prefix lengths used as stems. Training finds the length that covers an abusive word's inflections in each language.
STEM_BYTES = range(4, 9)
_SHORT_WORDS, _TYPICAL_WORDS = 50, 300


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings.

    At most ``examples_per_grade`` labelled documents per grade are sampled by ID hash and reweighted to the
    original class distribution. The model is trained only on their counts of at most ``max_cues`` cues.
    A cue must be at least ``min_lift`` times as common in toxic documents as in clean ones, with a G statistic
    of at least ``min_evidence`` (10.8 corresponds to p = 0.001). A term can also qualify based only on documents
    that use it at least once per 300 words, so that isolated occurrences in long clean texts do not mask it.
    """

    examples_per_grade: int = 12_000
    max_cues: int = 4096
    min_lift: float = 4
    min_evidence: float = 10.8
    l1: float = 0.2
    l2: float = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model with weights for the hashed ``cues`` and thresholds between adjacent ``grades``."""

    cues: np.ndarray
    grades: np.ndarray
    link: CumulativeLinkModel

    def predict(self, texts: pa.Array) -> pa.StructArray:
        exceedance_probs = self.link.exceedance(
            _build_feature_matrix(*_count_cues(self.cues, texts))
        )
        tail_probs = np.hstack([np.ones((len(texts), 1)), exceedance_probs])
        grade_probs = -np.diff(tail_probs, axis=1, append=0)
        fields = {
            "severity": grade_probs @ self.grades,
            "toxic_probability": np.minimum(
                grade_probs[:, self.grades > 0].sum(axis=1), 1
            ),
            "grade": self.grades[(exceedance_probs >= 0.5).sum(axis=1)],
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    severe_from: int | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents labelled in ``grades`` (``doc_id, grade``), where 0 is clean and higher is more toxic.

    For binary labels, ``severe_from`` adds a severity level: top-grade documents with at least that many words
    matching a positively weighted cue of the initial model move up one grade, and the model is refitted.

    Null or negative grades and null IDs are ignored, duplicate IDs take their highest grade, and texts are
    deduplicated. If the training data has only one grade, the model always predicts it; with none, it predicts 0.
    """
    sample, grade_counts = _sample_by_grade(docs, grades, training.examples_per_grade)
    cues = _select_cues(sample, training)
    schema = "n_words long, cues array<int>, counts array<int>"
    labels, n_words, cue_indices, counts = _collect_sample_features(
        sample, partial(_count_cues, cues), schema
    )
    features = _build_feature_matrix(n_words.to_numpy(), cue_indices, counts)
    labels = labels.to_numpy()

    levels, ranks, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    totals = np.array([grade_counts[level] for level in levels], float)
    sample_weights = (totals / sample_counts * len(labels) / max(totals.sum(), 1))[
        ranks
    ]
    lower_bounds = np.zeros(len(cues))
    link = fit_cumulative_link(
        features, ranks, sample_weights, lower_bounds, training.l1, training.l2
    )
    if severe_from is not None and len(levels) > 1:
        _, n_abusive = _collect_sample_features(
            sample, partial(_count_abusive_words, cues[link.weights > 0]), "uses long"
        )
        is_severe = (labels == levels[-1]) & (n_abusive.to_numpy() >= severe_from)
        levels, ranks = np.unique(labels + is_severe, return_inverse=True)
        link = fit_cumulative_link(
            features, ranks, sample_weights, lower_bounds, training.l1, training.l2
        )
    return ToxicityModel(cues, levels if len(levels) else np.zeros(1, np.int32), link)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Score each row without a shuffle, returning ``doc_id``, the expected ``severity``, the ``toxic_probability``
    of a grade above 0, the median ``grade`` and a ``toxic`` flag.

    The full text is scored. Null or empty text has no cues and gets the baseline score. Rows are scored
    independently, so null and duplicate IDs are preserved. Other columns are ignored.
    """
    scored = docs.select(
        "doc_id", _prediction_column(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")
    return scored.withColumn("toxic", F.col("toxic_probability") >= min_probability)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, min_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag as toxic, preserving all columns."""
    return docs.filter(
        _prediction_column(docs, model)["toxic_probability"] < min_probability
    )


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return_type = "struct<severity double, toxic_probability double, grade int>"
    return make_arrow_udf(docs.sparkSession, model.predict, return_type)("text")


def _sample_by_grade(
    docs: DataFrame, grades: DataFrame, max_per_grade: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a stratified sample (``text_hash, grade, text``) and the number of IDs per grade before sampling."""
    valid_grades = grades.select("doc_id", F.col("grade").cast("int")).filter(
        "doc_id IS NOT NULL AND grade >= 0"
    )
    max_grades = valid_grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    labels = checkpoint(
        max_grades.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    grade_counts = dict(labels.groupBy("grade").count().take(MAX_GRADES + 1))
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"there may be at most {MAX_GRADES} grades")
    grade_samples = (
        labels.filter(F.col("grade") == grade)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_grade)
        for grade in grade_counts
    )
    sampled_ids = broadcast_if_small(
        checkpoint(union_all([labels.limit(0), *grade_samples]))
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_ids, "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    # Enforce the sample size limit even if one ID maps to many texts.
    sample = checkpoint(
        texts.select(F.xxhash64("text").alias("text_hash"), "grade", "text")
    )
    lowest_hashes = (
        sample.select("text_hash")
        .orderBy("text_hash")
        .limit(max_per_grade * len(grade_counts))
    )
    return (
        sample.filter(
            F.col("text_hash")
            <= F.lit(lowest_hashes.agg(F.max("text_hash")).first()[0])
        ),
        grade_counts,
    )


def _collect_sample_features(
    sample: DataFrame, featurize: Callable[[pa.Array], Sequence], schema: str
) -> list[pa.Array]:
    """Collect the sample's grades and the columns ``featurize`` computes from its texts, in deterministic order."""
    schema = f"text_hash long, grade int, {schema}"
    features = map_slices(
        sample,
        lambda hashes, grades, texts: (hashes, grades, *featurize(texts)),
        schema,
    )
    return [
        column.combine_chunks()
        for column in features.toArrow().sort_by("text_hash").drop_columns("text_hash")
    ]


def _select_cues(sample: DataFrame, training: TrainingConfig) -> np.ndarray:
    """Select the terms most overrepresented in toxic documents, as measured by the G statistic."""
    n_toxic, n_total = sample.agg(F.count_if(F.col("grade") > 0), F.count("*")).first()
    if not 0 < n_toxic < n_total:
        return np.zeros(0, np.int64)
    schema = "term long, toxic long, clean long, dense_toxic long, dense_clean long"
    prior = n_toxic / n_total
    partial_counts = map_slices(
        sample.select("grade", "text"), _count_document_frequencies, schema
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )

    def g_contribution(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    def g_statistic(toxic: Column, clean: Column) -> Column:
        statistic = sum(
            g_contribution(n_pos, (n_pos + n_neg) * prior)
            + g_contribution(n_neg, (n_pos + n_neg) * (1 - prior))
            for n_pos, n_neg in (
                (toxic, clean),
                (n_toxic - toxic, n_total - n_toxic - clean),
            )
        )
        return F.when(
            toxic / n_toxic >= training.min_lift * clean / (n_total - n_toxic),
            statistic,
        )

    score = F.greatest(
        g_statistic(F.col("toxic"), F.col("clean")),
        g_statistic(F.col("dense_toxic"), F.col("dense_clean")),
    )
    significant_terms = counts.select("term", score.alias("evidence")).filter(
        F.col("evidence") >= training.min_evidence
    )
    top_terms = significant_terms.orderBy(F.desc("evidence"), "term").limit(
        training.max_cues
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _extract_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and of each stem shorter than its word."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for size in STEM_BYTES:
        word_indices.append(longer_words := np.flatnonzero(words.lengths > size))
        hashes.append(
            ~hash_spans(
                words.data, words.starts[longer_words], np.full(len(longer_words), size)
            )
        )
    return np.concatenate(word_indices), np.concatenate(hashes).view(np.int64)


def _count_document_frequencies(grades: pa.Array, texts: pa.Array) -> tuple:
    """Count the toxic and clean documents containing each term, both overall and at high term frequency."""
    words = plain_words(texts)
    word_indices, terms = _extract_terms(words)
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    flat_indices, term_counts = np.unique_counts(
        term_indices * len(texts) + words.rows[word_indices]
    )
    term_indices, rows = np.divmod(flat_indices, len(texts))
    is_toxic = grades.to_numpy()[rows] > 0
    is_dense = term_counts * _TYPICAL_WORDS >= words.counts[rows]
    masks = is_toxic, ~is_toxic, is_dense & is_toxic, is_dense & ~is_toxic
    return unique_terms, *(
        np.bincount(term_indices[mask], minlength=len(unique_terms)) for mask in masks
    )


def _find_cues(cues: np.ndarray, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and cue index of every cue occurrence."""
    word_indices, terms = _extract_terms(words)
    cue_indices = pc.index_in(terms, pa.array(cues)).fill_null(-1).to_numpy()
    return word_indices[cue_indices >= 0], cue_indices[cue_indices >= 0]


def _count_abusive_words(cues: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    """Count the words in each text that match a cue. A word counts once even if several of its stems match."""
    words = plain_words(texts)
    word_indices, _ = _find_cues(cues, words)
    return [np.bincount(words.rows[np.unique(word_indices)], minlength=len(texts))]


def _count_cues(
    cues: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return each text's word count, matched cue indices and per-cue occurrence counts."""
    words = plain_words(texts)
    word_indices, cue_indices = _find_cues(cues, words)
    flat_indices, counts = np.unique_counts(
        words.rows[word_indices] * len(cues) + cue_indices
    )
    rows, cue_indices = np.divmod(flat_indices, max(len(cues), 1))
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    return (
        words.counts,
        pa.ListArray.from_arrays(offsets, cue_indices),
        pa.ListArray.from_arrays(offsets, counts),
    )


def _build_feature_matrix(
    n_words: np.ndarray, cue_indices: pa.ListArray, counts: pa.ListArray
) -> SparseMatrix:
    rows = cue_indices.value_parent_indices().to_numpy()
    values = np.log1p(
        counts.flatten().to_numpy()
        / np.sqrt((n_words[rows] + _SHORT_WORDS) / _TYPICAL_WORDS)
    )
    return SparseMatrix(len(n_words), rows, cue_indices.flatten().to_numpy(), values)
