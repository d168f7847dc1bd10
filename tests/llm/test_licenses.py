import pytest
from hypothesis import given
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.definitions import load_sql_definition
from flagfall.llm.license_terms import (
    LicenseCategory,
    evaluate_expression,
    parse_leading_expression,
)
from flagfall.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, collect_dicts, query_arrow_table
from tests.llm.texts import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df


@pytest.mark.parametrize(
    ("expression", "terms", "follow"),
    [
        ("MIT", LicenseCategory.PERMISSIVE, "mit"),
        ("GPL-3.0-or-later OR Apache-2.0", LicenseCategory.PERMISSIVE, "apache-2"),
        ("MIT OR CC0-1.0 AND GPL-2.0+", LicenseCategory.PERMISSIVE, "mit"),
        ("(MIT OR CC0-1.0) AND GPL-2.0+", LicenseCategory.COPYLEFT, "cc0 gpl-2"),
        (
            "MIT and GPL-2.0-only WITH Classpath-exception-2.0",
            LicenseCategory.WEAK_COPYLEFT,
            "gpl-2 mit",
        ),
        ("GPL-2.0 WITH Unheard-of-exception", LicenseCategory.COPYLEFT, "gpl-2"),
        (
            "CC-BY-NC-SA-4.0 OR LicenseRef-House",
            LicenseCategory.UNKNOWN,
            "licenseref-house",
        ),
        ("BSD-3-Clause and (prose goes on", LicenseCategory.PERMISSIVE, "bsd-3-clause"),
        ("MIT. Or not", LicenseCategory.PERMISSIVE, "mit"),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000,
            LicenseCategory.PERMISSIVE,
            "isc",
            id="deeply nested",
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, terms, follow):
    grant = evaluate_expression(parse_leading_expression(expression))
    assert (grant.terms, sorted(grant.follow)) == (terms, follow.split())


@given(
    st.lists(
        st.sampled_from(["mit", "mit", "gpl", "gpl", "and", "or", "(", ")"]),
        max_size=14,
    )
)
def test_parsed_prefix_is_well_formed_and_matches_boolean_evaluation(tokens):
    prefix = parse_leading_expression(" ".join(tokens))
    assert prefix == tokens[: len(prefix)]
    if prefix:
        assert (
            evaluate_expression(prefix).terms == LicenseCategory.PERMISSIVE
        ) == eval(" ".join(prefix), {"mit": True, "gpl": False})


def test_detects_and_combines_notices_and_spdx_tags_at_any_offset(spark):
    texts = [
        "Released UNDER the\nMIT-License.",
        "résumé: cc by nc cc_by_nc-sa; acc by nc, cc by ncé",
        "é // SPDX-License-Identifier: (CC-BY-NC-4.0 OR MIT) AND MPL-2.0\nAll rights reserved",
        "Under the GNU General Public License, version 3, or the Apache License, Version 2.0",
        "SPDX-License-Identifier: ) spdx license identifier",
        LONG_TEXT + " cc by sa",
    ]
    rows = collect_dicts(
        scan_licenses(make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    )
    findings = {
        row["doc_id"]: [
            (finding["word"], *finding["labels"]) for finding in row["findings"]
        ]
        for row in rows
    }
    classifications = {
        row["doc_id"]: (row["expression"], row["terms"], row["restriction"])
        for row in rows
    }

    assert [findings[i] for i in range(len(texts))] == [
        [(1, "mit"), (3, "mit")],
        [(1, "cc-by-nc"), (4, "cc-by-nc-sa"), (4, "cc-by-nc")],
        [(1, "cc-by-nc", "mit", "mpl-2"), (4, "cc-by-nc"), (15, "all-rights-reserved")],
        [(2, "gpl-3"), (2, "gpl"), (10, "apache-2")],
        [],
        [(80_000, "cc-by-sa")],
    ]
    assert classifications[2] == (
        "( ( cc-by-nc-4.0 or mit ) and mpl-2.0 ) and all-rights-reserved",
        "proprietary",
        1,
    )
    assert classifications[3][:2] == ("gpl-3 or apache-2", "permissive")
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    assert {classifications[doc_id] for doc_id, _ in EDGE_CASE_ROWS} == {
        (None, None, 0)
    }


def test_report_matches_reference_sql(spark, sample_folder):
    expected = query_arrow_table(
        sample_folder, load_sql_definition("base_license_notices")
    )
    report = queries.license_report(spark, sample_folder).toArrow()
    assert_same_rows(report.select(expected.column_names), expected)
    for row in report.to_pylist():
        assert (
            set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            and 0 <= row["score"] <= 1
        )
