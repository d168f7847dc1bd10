"""Detect SPDX tags and license notices in documents and resolve their combined license terms.

An Aho-Corasick automaton matches all phrases in a single pass over the text, regardless of the number of
phrases. Each document's findings are combined into one license expression, which is then evaluated.
"""

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.license_terms import (
    LicenseCategory,
    evaluate_expression,
    parse_leading_expression,
    extract_license_labels,
)
from flagfall.llm.tasks import as_bytes, make_arrow_udf

# Maps license notice phrases to license labels.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "apache 2 0 license": "apache-2",
    "apache license 2 0": "apache-2",
    "apache license version 2": "apache-2",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "under the isc license": "isc",
    "under the mit license": "mit",
}
SPDX_TAG = "spdx license identifier"
# Two notices are alternatives if they are at most this many words apart and one of those words is "or".
CHOICE_WINDOW_WORDS = 8

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPDX_VALUE_PATTERN = re.compile(rb"[ \t]*:([ \t().:+0-9A-Za-z-]*)")
_NORMALIZATION_TABLE = b"".join(
    bytes([byte]).lower() if _WORD_PATTERN.match(bytes([byte])) else b" "
    for byte in range(256)
)
_SCAN_SCHEMA = """struct<
    n_words long, findings array<struct<word long, phrase string, labels array<string>>>,
    expression string, terms string, follow array<string>, restriction double>"""


class _Finding(NamedTuple):
    word: int
    phrase: str
    tokens: list[str]

    @property
    def end(self) -> int:
        return self.word + self.phrase.count(" ") + 1


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan ``docs`` for licenses without a shuffle, returning one row per input row with these columns:

    - ``doc_id`` and ``n_words``, where a word is a run of digits, ASCII letters or non-ASCII characters;
    - ``findings``: every notice and parseable SPDX tag, including overlapping matches, with its zero-based
      starting ``word`` index, ``phrase`` and license ``labels``;
    - ``expression``: the findings combined into one expression, using the longest notice where they overlap;
    - ``terms`` (the effective category), ``follow`` (the licenses to comply with) and ``restriction`` (0 to 1).

    With no findings, as for null or empty text, ``expression`` and ``terms`` are null and ``restriction`` is 0.
    Rows are scanned independently, so null and duplicate IDs pass through. Other columns are ignored.
    """
    phrases = {
        b" ".join(
            phrase.encode().translate(_NORMALIZATION_TABLE).split()
        ).decode(): label
        for phrase, label in notices.items()
    }
    if "" in phrases or any(
        parse_leading_expression(label) != [label] for label in phrases.values()
    ):
        raise ValueError("a notice needs a word, and a label like cc-by-nc")
    scan_udf = make_arrow_udf(
        docs.sparkSession, partial(_scan_batch, tuple(phrases.items())), _SCAN_SCHEMA
    )
    return docs.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )


@lru_cache(maxsize=4)
def _build_automaton(notices: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    """Build an automaton over UTF-8 bytes decoded as Latin-1. Phrases are space-padded to match whole words only."""
    automaton = ahocorasick.Automaton()
    for phrase, label in (*notices, (SPDX_TAG, None)):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_batch(notices: tuple[tuple[str, str], ...], texts: pa.Array) -> list[tuple]:
    return list(map(partial(_scan_text, _build_automaton(notices)), as_bytes(texts)))


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
    findings, tag_indices = [], []
    position = words_before = 0
    for end, (phrase, label) in automaton.iter(normalized_text):
        position, words_before = end, words_before + normalized_text.count(
            " ", position, end
        )
        word_index = words_before - phrase.count(" ") - 1
        if label is None:
            tag_indices.append(word_index)
        else:
            findings.append(_Finding(word_index, phrase, [label]))
    findings = sorted(
        [*findings, *_parse_spdx_tags(text, tag_indices)],
        key=lambda finding: (finding.word, -finding.end),
    )
    if not findings:
        return len(words), [], None, None, [], 0.0
    tokens = _combine_findings(findings, words)
    resolved = evaluate_expression(tokens)
    finding_rows = [
        (finding.word, finding.phrase, extract_license_labels(finding.tokens))
        for finding in findings
    ]
    restriction = resolved.terms / max(LicenseCategory)
    return (
        len(words),
        finding_rows,
        " ".join(tokens),
        resolved.terms.name.lower(),
        sorted(resolved.follow),
        restriction,
    )


def _parse_spdx_tags(text: bytes, tag_indices: list[int]) -> Iterator[_Finding]:
    """Parse the SPDX tags at the given word indices. Uses the raw text because normalization strips punctuation."""
    raw_words = _WORD_PATTERN.finditer(text)
    consumed = 0
    spans = []
    for word_index in tag_indices:
        first, *_, last = islice(
            raw_words,
            word_index - consumed,
            word_index - consumed + len(SPDX_TAG.split()),
        )
        spans.append((first.start(), last.end()))
        consumed = word_index + len(SPDX_TAG.split())
    for word_index, (_, end), (limit, _) in zip(
        tag_indices, spans, [*spans[1:], (len(text), None)], strict=False
    ):
        if (match := _SPDX_VALUE_PATTERN.match(text, end, limit)) and (
            tokens := parse_leading_expression(match[1].decode())
        ):
            yield _Finding(word_index, SPDX_TAG, tokens)


def _combine_findings(findings: list[_Finding], words: list[bytes]) -> list[str]:
    """Combine findings into distinct clauses joined by ``and``. A clause may list alternatives joined by ``or``."""
    clauses: list[list[str]] = []
    end = 0
    for finding in findings:
        if finding.word < end:
            continue
        if (
            clauses
            and finding.word - end <= CHOICE_WINDOW_WORDS
            and b"or" in words[end : finding.word]
        ):
            clauses[-1] += ["or", *finding.tokens]
        else:
            clauses.append(list(finding.tokens))
        # Skip past an SPDX tag's expression, since its identifiers may also match notice phrases.
        end = finding.end + (
            len(_WORD_PATTERN.findall(" ".join(finding.tokens).encode()))
            if finding.phrase == SPDX_TAG
            else 0
        )
    distinct = list(dict.fromkeys(map(tuple, clauses)))
    parenthesized = (
        ("(", *clause, ")") if len(distinct) > 1 and "or" in clause else clause
        for clause in distinct
    )
    return [token for clause in parenthesized for token in ("and", *clause)][1:]
