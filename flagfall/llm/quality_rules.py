"""Heuristic document quality rules, with failures recorded as a bitmask.

The texts are scanned once to compute metrics and set one bit per failed rule. A policy is a mask over those bits,
so evaluating another policy or ablating a rule only reads the rule results. Everything runs in Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.columns import let

WINDOW_WORDS = 5
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Failure condition for each rule. A rule's position determines its bit in stored results, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "too_many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines > 3 AND 100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 50 * word_chars",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "under_fifty_words": "n_words < 50",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if not self.rules or not set(self.rules) <= RULES.keys():
            raise ValueError(f"a policy needs one or more of the rules {list(RULES)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "too_many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "mostly_digits",
        "mostly_bullets",
        "trailing_off",
    ),
)
STRICT_POLICY = QualityPolicy("strict-1", (*STANDARD_POLICY.rules, "under_fifty_words"))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, text metrics and ``failure_bits`` for every row, without a shuffle.

    Words are split on ASCII whitespace, and blank lines are not counted. ``n_dup_lines`` counts lines that duplicate
    an earlier line; ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text. A null
    or empty text gets 0 for every metric and fails for too few words. Rows are evaluated independently, so null and
    duplicate ids pass through. Other columns are ignored.
    """
    # Emit the metrics from a generator so the optimizer cannot inline them into later filters and recompute them.
    metrics = docs.select(
        "doc_id", F.inline(F.array(_text_metrics(F.coalesce("text", F.lit("")))))
    )
    bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", sum(bits, F.lit(0).cast("long")))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the policy's comma-separated ``failed_rules``."""
    failed_rules = (
        F.when(F.col("failure_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    )
    return rule_results.withColumns(
        {
            "kept": policy.keeps(),
            "policy": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those kept with and without it.

    ``words_regained`` counts the words in documents that fail only this rule. ``fails_with_bits`` is a bitmask of the
    policy's other rules that fail together with it on any document. Empty input produces no rows.
    """
    pattern_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(RULE_BITS[name]).cast("long").alias("bit"),
            policy.failures().alias("failures"),
        )
        for policy in policies
        for name in policy.rules
    ]
    fails_rule = F.col("failures").bitwiseAND(F.col("bit")) != 0
    other_failures = F.col("failures").bitwiseAND(F.bitwise_not("bit"))

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    return (
        pattern_counts.select("documents", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", F.col("failures") == 0).alias("n_kept"),
            sum_if("documents", other_failures == 0).alias("n_kept_without"),
            sum_if("words", fails_rule & (other_failures == 0)).alias("words_regained"),
            F.bit_or(F.when(fails_rule, other_failures).otherwise(0)).alias(
                "fails_with_bits"
            ),
        )
    )


def _text_metrics(text: Column) -> Column:
    def count_chars(character_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS,
                let(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.substring(line, 1, 2).isin("- ", "* ", "• ")
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(WINDOW_WORDS))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a repeated n-gram. The n-grams are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    indexed_ngrams = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
