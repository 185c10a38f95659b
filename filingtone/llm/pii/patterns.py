"""Strict patterns that identify PII by format alone, and looser patterns that find candidates for the classifier.

Every pattern runs in linear time in the text length, for any input.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AFTER_BREAK = re.compile(f"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

_DIGITS = tuple("0123456789")
_AT = r"(?: ?[@＠] ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"
_EMAIL_MARKERS = ("@", "＠", "at]", "at)", "at}", " at ")
# (kind, prefilter markers, pattern). Every lowercased match contains a marker; group 1 captures the candidate.
_CANDIDATE_PATTERNS = [
    (kind, markers, re.compile(pattern))
    for kind, markers, pattern in (
        (
            "email",
            _EMAIL_MARKERS,
            rf"(?i)(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+)+)",
        ),
        (
            "ip",
            _DIGITS,
            r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,5}){2,5})",
        ),
        ("ip", (":",), r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?!\w)"),
        (
            "card",
            _DIGITS,
            r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ ./-][0-9]{4,6}){2,3})(?![0-9]))",
        ),
        (
            "phone",
            _DIGITS,
            r"(?<![\w+(])(\+?\(?[0-9](?:\)?[ ./-]?\(?[0-9]){6,15})(?![0-9])",
        ),
        (
            "national_id",
            _DIGITS,
            r"(?<![0-9])(?=([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9]))",
        ),
        (
            "iban",
            _DIGITS,
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        ),
        ("secret", ("=", ":"), r"""[=:] ?["']?([^\s"',;]{6,}+)"""),
        ("secret", _DIGITS, r"(?a)(?<![\w-])(?=[\w-]{16})([A-Za-z_-]*+[0-9][\w-]*+)"),
    )
]


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return _NOT_DIGITS.sub("", value)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the final check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an alphanumeric IBAN, which is 1 when its two check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def is_octet(digits: str) -> bool:
    """Return whether a digit string of any length represents a value of at most 255."""
    return len(significant := digits.lstrip("0")) <= 3 and int(significant or 0) <= 255


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost email matches. Each must begin at the start of a local part or right after the previous match."""
    position = 0
    while match := _EMAIL.match(text, position) or _EMAIL_AFTER_BREAK.search(
        text, position
    ):
        yield match
        position = match.end()


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield email, IPv4, Luhn-valid card and international phone spans, leftmost and non-overlapping per kind."""
    if "@" in text:
        yield from (Span("email", *match.span()) for match in _find_emails(text))
    if not any(map(text.__contains__, _DIGITS)):
        return
    for match in _IP.finditer(text):
        if all(map(is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if (
            13 <= len(digits := extract_digits(match[0])) <= 19
            and luhn_remainder(digits) == 0
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidates(text: str) -> list[Span]:
    """Return all candidate PII spans. Candidates may overlap, and most are false positives."""
    lowercase_text = text.lower()
    candidates = {
        Span(kind, *match.span(1))
        for kind, markers, pattern in _CANDIDATE_PATTERNS
        if any(map(lowercase_text.__contains__, markers))
        for match in pattern.finditer(text)
    }
    return sorted(candidates)
