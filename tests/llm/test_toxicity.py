import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.llm.queries import SEVERE_THRESHOLD, train_toxicity_model
from flagfall.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from flagfall.session import create_local_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose

GRADES_SCHEMA = "doc_id long, grade int"
# Synthetic placeholder insults, keyed by severity grade.
INSULTS = {1: ["grumbix", "snork", "blarp"], 3: ["zogwart", "vexnob"]}


def make_graded_text(seed: int) -> tuple[str, int]:
    rng = random.Random(seed)
    grade = (0, 0, 0, 1, 3)[seed % 5]
    insults = rng.choices(INSULTS[grade], k=2) if grade else []
    return (
        " ".join(
            [
                prose(seed, rng.randint(5, 200)),
                *(f"{word.title()}!" for word in insults),
            ]
        ),
        grade,
    )


def test_learns_ordinal_grades_from_bounded_sample(spark):
    labelled_texts = {doc_id: make_graded_text(doc_id) for doc_id in range(900)}
    docs = make_documents_df(
        spark,
        [
            *((doc_id, text) for doc_id, (text, _) in labelled_texts.items()),
            *EDGE_CASE_ROWS,
        ],
    )
    grades = [
        *((doc_id, labelled_texts[doc_id][1]) for doc_id in range(600)),
        (None, 1),
        (-1, None),
        (4, 0),
        (5000, 7),
    ]
    model = fit_toxicity(
        docs,
        create_local_df(spark, grades, GRADES_SCHEMA),
        training=TrainingConfig(examples_per_grade=100),
    )
    scores = collect_sorted_tuples(
        score_toxicity(docs, model), "doc_id", "severity", "grade", "toxic"
    )

    assert list(model.grades) == [0, 1, 3] and np.diff(model.link.thresholds) > 0
    assert len(scores) == len(labelled_texts) + len(EDGE_CASE_ROWS)
    for doc_id, severity, grade, toxic in scores:
        expected = labelled_texts[doc_id][1] if doc_id in labelled_texts else 0
        assert (severity, grade, toxic) == (
            pytest.approx(expected, abs=0.5),
            expected,
            expected > 0,
        )

    clean_df = drop_toxic(docs, model)
    assert clean_df.columns == docs.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (doc_id,) for doc_id, *_, toxic in scores if not toxic
    ]


def test_severity_counts_toxic_words_and_detects_abusive_passage_in_long_text(spark):
    # Inflections of a synthetic insult. Each contains several stems that signal toxicity.
    inflections = [
        f"grumbix{suffix}" for suffix in ("es", "ing", "ery", "ish", "ed", "ful")
    ]
    labelled_texts = {
        doc_id: " ".join([prose(doc_id, 60), *inflections[: (0, 0, 3, 6)[doc_id % 4]]])
        for doc_id in range(200)
    }
    unlabelled_texts = {
        1000: f"{prose(1000, 10_000)} {' '.join(inflections * 5)}",
        1001: f"{prose(1001, 10_000)} {inflections[0]}",
        1002: f"{prose(1002, 60)} grumbixoid grumbixest grumbixly",
    }
    docs = make_documents_df(
        spark, [*labelled_texts.items(), *unlabelled_texts.items()]
    )
    model = fit_toxicity(
        docs,
        create_local_df(
            spark,
            [(doc_id, doc_id % 4 // 2) for doc_id in labelled_texts],
            GRADES_SCHEMA,
        ),
        5,
    )

    grades = dict(collect_sorted_tuples(score_toxicity(docs, model), "doc_id", "grade"))
    assert [grades[doc_id] for doc_id in labelled_texts] == [0, 0, 1, 2] * 50
    assert [grades[doc_id] > 0 for doc_id in unlabelled_texts] == [True, False, True]


@pytest.mark.parametrize(
    ("grades", "severity"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)]
)
def test_model_is_constant_with_fewer_than_two_grades(spark, grades, severity):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(
        docs, create_local_df(spark, grades, GRADES_SCHEMA), SEVERE_THRESHOLD
    )
    assert (
        collect_sorted_tuples(score_toxicity(docs, model), "severity", "toxic")
        == [(severity, severity > 0)] * 2
    )


def test_predicts_held_out_labels(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    labels = labels.select(
        "doc_id",
        F.col("toxic").alias("grade"),
        (F.col("doc_id") % 4 == 0).alias("held_out"),
    )
    model = fit_toxicity(docs, labels.filter("NOT held_out"), SEVERE_THRESHOLD)

    scored_df = (
        score_toxicity(docs, model)
        .drop("grade")
        .join(labels.filter("held_out"), "doc_id")
    )
    flag_rates = dict(
        collect_sorted_tuples(
            scored_df.groupBy("grade").agg(F.avg(F.col("toxic").cast("int")))
        )
    )
    assert list(model.grades) == [0, 1, 2]
    assert flag_rates[1] > 0.93 and flag_rates[0] < 0.01


def test_model_trained_on_small_sample_generalizes_to_larger_corpus(
    spark, sample_folder
):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{folder}/{name}.parquet")
        for name in ("documents", "labels")
    )
    scored_df = score_toxicity(
        docs, train_toxicity_model(spark, sample_folder)
    ).withColumnRenamed("toxic", "flagged")
    flag_rates = dict(
        collect_sorted_tuples(
            scored_df.join(labels, "doc_id")
            .groupBy("toxic")
            .agg(F.avg(F.col("flagged").cast("int")))
        )
    )
    assert flag_rates[1] > 0.8 and flag_rates[0] < 0.01
