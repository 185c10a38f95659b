"""Training example generation for an unlabelled corpus.

Strict matches in the corpus are treated as positives, and random PII values and hard negatives are inserted into its
sentences. All values in this module are synthetic.
"""

import random
import string
from collections.abc import Iterator, Sequence

from filingtone.llm.pii.features import (
    COMMON_TOP_LEVEL_DOMAINS,
    CONTEXT_CHARS,
    CUES,
    HARMLESS_CUES,
    KEY_PREFIXES,
)
from filingtone.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
    find_strict_spans,
)

HARMLESS = "harmless"

# Template placeholders and their possible values. A question mark expands to a random word.
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "!": "!#$%&*+-_",
    "$": [str(octet) for octet in range(256)],
    "<": [f"{month:02}" for month in range(1, 13)],
    "~": COMMON_TOP_LEVEL_DOMAINS,
}
# Templates for values that are PII in any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "? [at] ? [dot] ~",
        "? (at) ? (dot) ?",
        "?.?(at)?.~",
        "?{at}?{dot}?{dot}?",
        "? at ? dot ~",
        "?## @ ?.~",
        "?ü?@?.?",
        "?＠?.~",
        "?.##@?#.?.~",
    ),
    "ip": (
        "$[.]$[.]$[.]$",
        "$.$.$[.]$",
        "$.$.$.$",
        "2001:&&&:&&&&:&&&&:&&&&:&&&:&&&&:&&&&",
        "2a0#:&&&&:&&::&&&&",
    ),
    "card": (
        "4###.####.####.####",
        "5###/####/####/####",
        "5### #### #### ####",
        "37##.######.#####",
        "4" + "#" * 15,
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "1-%##-%##-####",
        "0% ## ## ## ##",
        "0%## #######",
        "0%#/########",
        "00%# %## ### ###",
        "0%# #### ####",
        "+%# %##/#######",
        "+1 (%##) %##-####",
    ),
    "national_id": ("%##-##-####",),
    "iban": (
        "DE00 #### #### #### #### ##",
        "GB00 ^^^^ #### #### #### ##",
        "ES00" + "#" * 20,
        "FR00" + "#" * 23,
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in KEY_PREFIXES
    ),
}
# Templates for values that are PII only when preceded by a cue word for their kind.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%## ### ###", "%##-####", "0%#########"),
    "national_id": ("%########", "%## ## ####"),
    "secret": (
        "&" * 16,
        "&" * 24,
        "&" * 32,
        "&" * 40,
        "&" * 64,
        "*" * 10,
        "*" * 22,
        "*" * 44,
        "?###",
        "^?!?#",
    ),
}
# Dates, times, versions, amounts, codes, links and plain words.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-<-<",
    "<.<.19##",
    "</</20##",
    "19##-20##",
    "20## 20## 20## 20##",
    "<:<:<",
    "#.#.#",
    "#.##.####.###",
    "#.#.#.#.#",
    "%.###.###",
    "%# ### ###",
    "%##.###.###",
    "%#####.##",
    "#.#######",
    "%######",
    "1############",
    "978-#-###-#####-#",
    "978##########",
    "# # # # # # # #",
    "%# %# %# %#",
    "####-####-####",
    "%" + "#" * 15,
    "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&",
    "AB##^^^^^^^^^^",
    "https://?.~/?/#####",
    "?_?_20##_v#",
    "?-?-?-##",
    "??",
    "??#?",
    "? @ #.##",
    "? at ? dot ?",
    "? at ?.?",
    "? at www.?.~",
)
_CUE_SEPARATORS = (" ", " ", ": ", ": ", "=", ' = "', '": "', " is ", " no. ")


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(character: str) -> str:
        if character == "?":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice(_PLACEHOLDER_VALUES.get(character, character))

    return "".join(map(expand_placeholder, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _generate_mention(rng: random.Random) -> tuple[str, str, str]:
    """Generate a random mention and return its kind, its value and the prefix text that precedes the value."""
    kind = rng.choice(KINDS)
    random_word = _fill_template("?", rng)
    if rng.random() < 0.55:
        template = rng.choice(_AMBIGUOUS_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
        kind = HARMLESS
        cues = ["", random_word, rng.choice(HARMLESS_CUES)]
    else:
        template = rng.choice(
            _UNAMBIGUOUS_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES.get(kind, ())
        )
        cues = [
            rng.choice(CUES[kind]),
            *(["", random_word] if template in _UNAMBIGUOUS_TEMPLATES[kind] else []),
        ]
    cue = rng.choice(cues)
    return (
        kind,
        _with_check_digits(kind, _fill_template(template, rng)),
        cue and cue + rng.choice(_CUE_SEPARATORS),
    )


def bootstrap_examples(
    texts: Sequence[str], n_mentions: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its strict matches, then ``n_mentions`` excerpts with a synthetic value inserted."""
    rng = random.Random(0)
    yield from ((text, list(find_strict_spans(text))) for text in texts)
    for _ in range(n_mentions):
        source_text, (kind, value, prefix) = rng.choice(
            texts or [""]
        ), _generate_mention(rng)
        offset = source_text.find(" ", rng.randint(0, len(source_text))) + 1
        left_context = source_text[max(0, offset - CONTEXT_CHARS) : offset] + prefix
        suffix = '" ' if prefix.endswith('"') else rng.choice([" ", " ", ", ", "\n"])
        text = (
            left_context + value + suffix + source_text[offset : offset + CONTEXT_CHARS]
        )
        yield text, [Span(kind, len(left_context), len(left_context) + len(value))]
