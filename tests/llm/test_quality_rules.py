import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.llm import queries
from flagfall.llm.definitions import load_sql_definition
from flagfall.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
)
from flagfall.session import create_local_df
from tests.compare import assert_same_rows, query_arrow_table, collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, prose


def brute_force_text_stats(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(byte in b"#*$%&|<>" for byte in data)
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_stats_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "A\t",
        "é#",
        " \n",
        "|\r\n",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=i))) for i in range(150)),
        (150, "a " * 6),
        *EDGE_CASE_ROWS,
    ]
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = collect_sorted_tuples(
        evaluate_rules(make_documents_df(spark, rows)), "doc_id", *metric_cols
    )
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_text_stats(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(spark):
    lines = [prose(seed, 3) for seed in range(20)]
    cases = {
        "": prose(1, 50),
        "too_few_words,under_fifty_words": prose(1, 9),
        "under_fifty_words": prose(1, 10),
        "repeated_passages": f"{prose(1, 50)} {prose(1, 6)}",
        "too_many_symbols": prose(1, 50) + "#" * 13,
        "repeated_lines": "\nagain\n".join(lines),
        "odd_word_length": " ".join(word * 2 for word in prose(1, 50).split()),
        "mostly_capitals": prose(1, 50).upper(),
        "mostly_digits": " ".join(map(str, range(100, 150))),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "...\n".join(lines),
    }
    evaluated_df = apply_policy(
        evaluate_rules(make_documents_df(spark, list(enumerate(cases.values())))),
        STRICT_POLICY,
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, failed_rules in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(evaluated_df, "doc_id", "failed_rules", "kept")
        == expected
    )


def test_ablations_require_only_failure_bits_and_word_counts(spark):
    short_bit = RULE_BITS["too_few_words"]
    repeats_bit = RULE_BITS["repeated_passages"]
    symbols_bit = RULE_BITS["too_many_symbols"]
    rows = [
        (0, 100),
        (symbols_bit, 50),
        (short_bit, 3),
        (short_bit, 4),
        (short_bit | repeats_bit, 9),
        (repeats_bit | symbols_bit, 70),
    ]
    rule_results_df = create_local_df(spark, rows, "failure_bits long, n_words long")
    assert collect_sorted_tuples(
        compute_rule_ablations(rule_results_df, [BASE_POLICY])
    ) == [
        ("base-1", "repeated_passages", 2, 2, 3, 70, short_bit),
        ("base-1", "too_few_words", 3, 2, 4, 7, repeats_bit),
    ]
    with pytest.raises(ValueError):
        QualityPolicy("next", ("unheard_of",))


def test_quality_filter_computes_stats_once_without_udfs_or_shuffle(
    spark, sample_folder, capsys
):
    queries.quality_report(spark, sample_folder).filter("kept").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("array_remove") == 1
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_report_matches_reference_sql_and_labels(spark, sample_folder):
    expected = query_arrow_table(
        sample_folder, load_sql_definition("base_quality_measures")
    )
    report = queries.quality_report(spark, sample_folder)
    assert_same_rows(report.select(expected.column_names), expected)

    labelled_df = report.join(
        spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id"
    ).filter("NOT base_failed")
    pass_rates = dict(
        collect_sorted_tuples(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
