from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.definitions import load_sql_definition
from flagfall.llm.line_dedup import (
    apply_bitmaps,
    decode_bitmap,
    drop_repeated_lines,
    encode_bitmap,
    build_keep_bitmaps,
)
from tests.compare import assert_same_rows, query_arrow_table, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose

# One line appears in most documents so that it spans several range partitions. Two others are at and just below
# the document frequency threshold.
ROWS = [
    *((i, f"{prose(i, 3)}\n Share THIS\t\n\nshare this\nÉ") for i in range(300)),
    *((1000 + i, "in ten\nown line " + str(i)) for i in range(10)),
    *((2000 + i, "in nine\nin nine\né") for i in [0, *range(9)]),
    (None, "\nshare this\r"),
    (3000, "share this"),
    *EDGE_CASE_ROWS,
]


def brute_force_line_dedup(rows: list[tuple], keep_first: bool) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        for position, line in enumerate((text or "").encode().split(b"\n")):
            occurrences_by_line[line.strip().lower()].append((doc_id, text, position))
    repeated = [
        occurrences
        for key, occurrences in occurrences_by_line.items()
        if key and len({occurrence[:2] for occurrence in occurrences}) >= 10
    ]
    dropped = {
        occurrence
        for occurrences in repeated
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, text, position) not in dropped
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("keep_first", [False, True])
def test_bitmap_dedup_matches_brute_force(spark, keep_first):
    docs = make_documents_df(spark, ROWS)
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, keep_first=keep_first))
    assert sorted(
        collect_sorted_tuples(deduped_df, "doc_id", "kept.*"), key=repr
    ) == sorted(brute_force_line_dedup(ROWS, keep_first), key=repr)


def test_drops_only_documents_emptied_by_line_dedup(spark, capsys):
    docs = make_documents_df(spark, [(1, "a\nb"), (2, "A\n \n"), (3, None), (4, "")])
    deduped_df = drop_repeated_lines(docs, min_documents=2)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "_kept") == [
        (1, "b", "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]
    deduped_df.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


@given(st.sets(st.integers(0, 499)))
def test_bitmaps_round_trip(dropped):
    assert decode_bitmap(encode_bitmap(sorted(dropped)), 500) == [
        line not in dropped for line in range(500)
    ]


def test_bitmap_encodes_long_run_compactly():
    assert len(encode_bitmap(list(range(50_000, 150_000)))) == 6


def test_report_matches_reference_sql(spark, sample_folder):
    expected = query_arrow_table(
        sample_folder, load_sql_definition("repeated_line_report")
    )
    assert_same_rows(queries.repeated_line_report(spark, sample_folder), expected)
