"""Extract personal data in well-known formats, candidate identifiers, and their context patterns from text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNT_KIND = "identifier"
KINDS = (*BASE_KINDS, LEARNT_KIND)

# Patterns for the base kinds. Emails are matched from the @, because matching from the local part takes quadratic time.
_EMAIL_NAME_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_TOKEN_WITH_DIGIT_PATTERN = re.compile(
    r"(?<![\w-])[A-Za-z_-]*+[0-9][\w-]*+(?:[./][0-9][\w-]*+)*", re.ASCII
)
_IDENTIFIER_LENGTHS = range(6, 129)
_IDENTIFIER_DIGITS = 4

_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 60


class Span(NamedTuple):
    """A labelled text range in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each base kind's leftmost non-overlapping matches that pass validation, sorted by start, then kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def mentions(text: str) -> list[Span]:
    """Return the base spans, plus any tokens outside them that meet the identifier length and digit requirements."""
    spans = find_base_spans(text)
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\x01" * (end - start)
    for match in _TOKEN_WITH_DIGIT_PATTERN.finditer(text):
        is_candidate = (
            len(match[0]) in _IDENTIFIER_LENGTHS
            and len(_extract_digits(match[0])) >= _IDENTIFIER_DIGITS
        )
        if is_candidate and not any(covered[match.start() : match.end()]):
            spans.append(Span(LEARNT_KIND, *match.span()))
    return sorted(spans, key=lambda span: span.start)


def context_patterns(text: str, span: Span) -> list[str]:
    """Return patterns of the one or two words before a span and the two after it, with ``_`` as its placeholder."""
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].rpartition(
        "\n"
    )[2]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS].partition("\n")[0]
    left = _CONTEXT_WORD_PATTERN.findall(before.lower())
    right = _CONTEXT_WORD_PATTERN.findall(after.lower())
    patterns = [[*left[-n_words:], "_"] for n_words in (1, 2) if len(left) >= n_words]
    if len(right) >= 2:
        patterns.append(["_", *right[:2]])
    return [" ".join(pattern) for pattern in patterns]


def _find_emails(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_NAME_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15
