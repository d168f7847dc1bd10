"""Classify licenses, and parse and evaluate SPDX-style license expressions."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5
    PROPRIETARY = 6


# License labels or label prefixes by category. The longest match takes precedence.
LICENSE_FAMILIES = {
    LicenseCategory.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    LicenseCategory.PERMISSIVE: (
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "python",
        "zlib",
    ),
    LicenseCategory.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseCategory.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseCategory.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    LicenseCategory.PROPRIETARY: ("all-rights-reserved", "proprietary"),
}
# Exceptions that let other works link to a copyleft work without inheriting its license.
LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

TOKEN_PATTERN = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in LICENSE_FAMILIES.items()
    for family in families
}


@dataclass(frozen=True)
class ResolvedLicense:
    """An expression's effective category (``terms``) and the licenses to comply with (``follow``)."""

    terms: LicenseCategory
    follow: frozenset[str]


def label(identifier: str) -> str:
    """Normalize an identifier to a short label: ``Apache-2.0`` to ``apache-2``, ``CC-BY-NC-4.0`` to ``cc-by-nc``."""
    name = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower(), count=1)
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc") else name


def classify_license(license_label: str) -> LicenseCategory:
    parts = license_label.split("-", 4)
    families = ("-".join(parts[:count]) for count in range(len(parts), 0, -1))
    return next(
        (
            _CATEGORY_BY_FAMILY[family]
            for family in families
            if family in _CATEGORY_BY_FAMILY
        ),
        LicenseCategory.UNKNOWN,
    )


def parse_leading_expression(text: str) -> list[str]:
    """Tokenize the longest well-formed expression at the start of ``text``, ignoring any trailing text."""
    tokens: list[str] = []
    valid_length = depth = position = 0
    expects_operand = True
    for match in TOKEN_PATTERN.finditer(text := text.lower()):
        token, prev_tokens = match[0], tokens[-2:]
        if expects_operand:
            is_valid = token not in (")", *_PRECEDENCE) and (
                token != "(" or prev_tokens[-1:] != ["with"]
            )
        else:
            is_valid = token in ("and", "or") or (token == ")" and depth > 0)
            is_valid |= (
                token == "with" and prev_tokens[-1] != ")" and prev_tokens[0] != "with"
            )
        if not is_valid or text[position : match.start()].strip():
            break
        tokens.append(token)
        position = match.end()
        depth = depth + (token == "(") - (token == ")")
        expects_operand = token in ("(", *_PRECEDENCE)
        if not expects_operand and not depth:
            valid_length = len(tokens)
    return tokens[:valid_length]


def extract_license_labels(tokens: list[str]) -> list[str]:
    """Return the license labels in an expression, excluding ``with`` exceptions."""
    pairs = zip(["", *tokens], tokens, strict=False)
    return [
        label(token)
        for prev_token, token in pairs
        if prev_token != "with" and token not in ("(", ")", *_PRECEDENCE)
    ]


def to_postfix(tokens: Iterable[str]) -> Iterator[str]:
    """Convert a well-formed expression to postfix using shunting-yard. Precedence is ``with`` > ``and`` > ``or``."""
    operator_stack: list[str] = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)


def evaluate_expression(tokens: Iterable[str]) -> ResolvedLicense:
    """Resolve a license expression to its effective category and applicable licenses.

    ``or`` picks the less restrictive operand (the left on a tie), ``and`` requires both, and ``with`` reduces
    copyleft to weak copyleft if it names a linking exception.
    """
    stack: list[ResolvedLicense] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(
                ResolvedLicense(
                    classify_license(label(token)), frozenset([label(token)])
                )
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "or":
            stack.append(right if right.terms < left.terms else left)
        elif token == "and":
            stack.append(
                ResolvedLicense(
                    max(left.terms, right.terms), left.follow | right.follow
                )
            )
        elif left.terms == LicenseCategory.COPYLEFT and any(
            name.startswith(LINKING_EXCEPTIONS) for name in right.follow
        ):
            stack.append(ResolvedLicense(LicenseCategory.WEAK_COPYLEFT, left.follow))
        else:
            stack.append(left)
    return stack.pop()
