import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from flagfall.llm import queries
from flagfall.llm.decontamination import (
    K1,
    B,
    LeakSearchConfig,
    split_question_answer,
    build_bm25_postings,
    decontaminate,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from flagfall.llm.wand import BlockMaxIndex
from flagfall.session import create_local_df
from tests.compare import assert_close, query_arrow_table, collect_sorted_tuples
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
)


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.8])
def test_index_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    term_probs = 0.9 / np.arange(1, 301) ** 0.7
    impacts = (rng.random((203, 300)) < term_probs) * rng.random((203, 300))
    impacts /= impacts.sum(axis=1, keepdims=True)
    query_matrix = rng.random((900, 300)) < 2 * term_probs
    query_matrix[:50] |= impacts[:50] > 0
    query_matrix[60] = False

    entries, terms = impacts.nonzero()
    index = BlockMaxIndex(terms.astype(np.uint64), entries, impacts[entries, terms])
    rows, words = np.tile(query_matrix.nonzero(), 2)
    term_ids = index.term_numbers(words.astype(np.uint64))
    hits = sorted(index.search(rows[term_ids >= 0], term_ids[term_ids >= 0], threshold))

    scores = query_matrix @ impacts.T
    assert [hit[:2] for hit in hits] == list(
        zip(*(scores >= threshold).nonzero(), strict=True)
    )
    assert np.allclose([hit[2] for hit in hits], scores[scores >= threshold])


def test_impacts_are_bm25_weights_normalized_per_segment(spark):
    segments = {(1, 0): [7, 7, 8], (2, 0): [7, 9, 9], (2, 1): [5, 6]}
    items = create_local_df(
        spark, [(1, [7, 7, 8]), (2, [7, 9, 9, 5, 6])], "item long, words array<long>"
    )
    expected = []
    for key, words in segments.items():
        weights = {}
        for term, count in sorted(Counter(words).items()):
            doc_freq = sum(term in segment for segment in segments.values())
            length_norm = K1 * (1 - B + B * len(words) / (8 / 3))
            weights[term] = (
                math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
                * count
                / (count + length_norm)
            )
        expected += [
            (*key, len(words), term, weight / sum(weights.values()))
            for term, weight in weights.items()
        ]
    assert_close(
        collect_sorted_tuples(build_bm25_postings(items, segment_words=3)), expected
    )


def test_finds_leaks_at_any_offset_without_false_positives(spark):
    question = prose(1, 30)
    answer = prose(2, 10)
    essay = prose(3, 300)
    items = [
        *[(1, question, answer)] * 2,
        (None, essay, None),
        (3, "too short", "really"),
        (4, None, None),
    ]
    items = with_clashing_columns(
        create_local_df(spark, items, "item_id long, question string, answer string")
    )
    contaminated_rows = [
        *(
            (offset, f"{prose(50, offset)} {question} {answer} {prose(51, 70)}")
            for offset in range(140)
        ),
        (200, f"{LONG_TEXT} {question.upper().replace(' ', ',  ')}?\n“{answer}”"),
        (201, question),
        (202, f"{question.replace(question.split()[15], 'changed')} {answer}"),
        (None, f"{prose(52, 33)} {essay}"),
    ]
    reordered_text = " ".join(sorted(f"{question} {answer}".split()))
    clean_rows = [
        (200, answer),
        (300, reordered_text),
        (301, "too short really"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, contaminated_rows + clean_rows)
    leaks = find_leaks(docs, items)

    assert collect_sorted_tuples(
        leaks, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        (None, None, 1, 0),
        *((doc_id, 1, 1, 1) for doc_id in [*range(140), 200]),
        (201, 1, 1, 0),
        (202, 1, 29 / 30, 1),
    ]
    assert collect_sorted_tuples(
        find_leaks(docs, items, replace(LeakSearchConfig(), index_words=100))
    ) == collect_sorted_tuples(leaks)
    flag_counts = Counter(
        collect_sorted_tuples(flag_contaminated(docs, leaks), "contaminated")
    )
    assert flag_counts == {(True,): len(contaminated_rows), (False,): len(clean_rows)}
    multi_pass_df = decontaminate(docs, items, LeakSearchConfig(index_words=10))
    for clean_df in (
        drop_contaminated(docs, leaks),
        decontaminate(docs, items),
        multi_pass_df,
    ):
        assert clean_df.columns == docs.columns and Counter(
            collect_sorted_tuples(clean_df, "doc_id", "text")
        ) == Counter(clean_rows)


def test_drops_long_excerpts_and_keeps_short_overlaps_in_single_scan(spark, capsys):
    essay = prose(3, 600).split()
    items = split_question_answer(
        create_local_df(spark, [(1, " ".join(essay))], "item_id long, text string")
    )
    excerpts = [
        (
            start,
            " ".join(
                [prose(50, start % 70), *essay[start : start + 64], prose(51, 90)]
            ),
        )
        for start in range(0, 530, 7)
    ]
    clean_df = decontaminate(
        make_documents_df(spark, [*excerpts, (1000, " ".join(essay[60:100]))]), items
    )

    assert collect_sorted_tuples(clean_df, "doc_id") == [(1000,)]
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("EvalPython") == 1 and "Exchange" not in plan


def test_split_question_answer_uses_trailing_words_as_answer(spark):
    items = create_local_df(
        spark,
        [(1, " a b\nc d e f g h"), (2, "a"), (3, None)],
        "item_id long, text string",
    )
    assert collect_sorted_tuples(split_question_answer(items)) == [
        (1, "a b c d e f", "g h"),
        (2, "a", ""),
        (3, "", ""),
    ]


def test_report_flags_documents_containing_benchmark_items(spark, sample_folder):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    expected = set(
        query_arrow_table(sample_folder, exact_match_sql)["doc_id"].to_pylist()
    )
    report = queries.contamination_report(spark, sample_folder)
    flagged = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(report.filter("contaminated"), "doc_id")
    }
    assert expected and expected <= flagged and len(flagged) <= 1.2 * len(expected)
