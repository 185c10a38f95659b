"""Format and context features for classifying candidate PII spans."""

import math
import re
from collections import Counter

from filingtone.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_octet,
    luhn_remainder,
)

CONTEXT_CHARS = 40

# Cue words that indicate each kind of PII, followed by those that indicate a false positive.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "tarjeta", "carte"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id"),
    "iban": ("iban", "account", "konto", "cuenta", "compte"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "token",
        "secret",
        "api_key",
        "apikey",
        "access_key",
        "bearer",
        "passwort",
    ),
}
HARMLESS_CUES = (
    "order",
    "invoice",
    "ticket",
    "serial",
    "part",
    "model",
    "isbn",
    "version",
    "build",
    "release",
    "section",
    "commit",
    "checksum",
    "sha256",
    "uuid",
    "date",
    "timestamp",
    "total",
    "price",
    "population",
)
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "xoxb-", "sk_live_")
COMMON_TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "de",
    "es",
    "fr",
    "uk",
)

_CUE_PATTERNS = {
    kind: re.compile(rf"(?i)(?<![^\W_])(?:{'|'.join(words)})(?![^\W_])")
    for kind, words in (CUES | {None: HARMLESS_CUES}).items()
}
_GROUPS = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b|(?:(?:19|20)\d\d\W?){2,}$"
)
_ACCOUNT = re.compile("[A-Z0-9]{15,34}")
_HEX = re.compile("[0-9a-fA-F]+")
_ASSIGNMENT = re.compile(r"""[=:] ?["']?\Z""")
_RUNS_IN = re.compile(r"(?:\w[.,/-]?|[0-9]\)? )\Z")
_RUNS_ON = re.compile(r"[.,/:-]?\w| [0-9]")


def _cue_distance(kind: str | None, left_context: str) -> int:
    return min(
        (
            len(left_context) - match.end()
            for match in _CUE_PATTERNS[kind].finditer(left_context)
        ),
        default=CONTEXT_CHARS,
    )


def _format_features(value: str) -> list[float]:
    digits = extract_digits(value)
    groups = _GROUPS.findall(value) or [""]
    char_counts = Counter(value)
    group_lengths = list(map(len, groups))
    alphanumeric = "".join(groups)
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in char_counts.values()),
        *(char_counts[character] for character in " .-/:@"),
        sum(char_counts[bracket] for bracket in "([{"),
        len(groups),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        int(digits[0]) if digits else -1,
        value.startswith("+"),
        value.startswith(KEY_PREFIXES),
        groups[-1].lower() in COMMON_TOP_LEVEL_DOMAINS,
        13 <= len(digits) <= 19 and luhn_remainder(digits) == 0,
        bool(_ACCOUNT.fullmatch(alphanumeric)) and iban_remainder(alphanumeric) == 1,
        len(groups) == 4 and alphanumeric == digits and all(map(is_octet, groups)),
        bool(_DATE.match(value)),
        bool(_HEX.fullmatch(alphanumeric)),
    ]


def extract_features(text: str, span: Span) -> list[float]:
    """Build the feature vector for a candidate span."""
    left_context = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    right_context = text[span.end : span.end + 2]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(text[span.start : span.end]),
        _cue_distance(span.kind, left_context),
        _cue_distance(None, left_context),
        bool(_ASSIGNMENT.search(left_context)),
        bool(_RUNS_IN.search(left_context)),
        bool(_RUNS_ON.match(right_context)),
    ]
