"""Text normalization, tokenization and readability metrics.

*Words* are produced by removing punctuation, lowercasing and splitting on whitespace. *Tokens* are the words
left after stop word removal; all tone scores are computed from tokens.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from filingtone.functions.arrays import let

SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# English stop words, in alphabetical order. Forms with apostrophes are omitted because normalization strips them.
STOP_WORDS = tuple("""
    a about above after again against ain all am an and any are aren as at be because been before being
    below between both but by can couldn d did didn do does doesn doing don down during each few for from
    further had hadn has hasn have haven having he her here hers herself him himself his how i if in into
    is isn it its itself just ll m ma me mightn more most mustn my myself needn no nor not now o of off on
    once only or other our ours ourselves out over own re s same shan she should shouldn so some such t
    than that the their theirs them themselves then there these they this those through to too under until
    up ve very was wasn we were weren what when where which while who whom why will with won wouldn y you
    your yours yourself yourselves
    """.split())

# Contractions that count as two words; each splits after its third letter.
FUSED_WORDS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# The ASCII character class comes first and is enumerated because Java matches it several times faster than
# ranges, negations and unions of Unicode properties.
_ALLOWED_CHARACTERS = rf"[{ascii_letters}{digits}_ ]+|\p{{L}}+|\p{{N}}+|{SPACE}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_replace(text, rf"^{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def collapse_spaces(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{SPACE}(?:{SPACE}++|(?<! ))", " "))


def normalize(text: Column | str) -> Column:
    """Lowercase text, keeping only letters, numbers, underscores and whitespace: ``Re-file`` becomes ``refile``."""
    return lower(array_join(regexp_extract_all(text, lit(_ALLOWED_CHARACTERS), 0), ""))


def _split_tokens(text: Column | str, contractions: Collection[str]) -> Column:
    """Normalize text and split it on whitespace and within ``contractions``. The result may contain empty strings."""

    def split_contractions(normalized: Column) -> Column:
        has_contraction = reduce(
            or_, [normalized.contains(word) for word in contractions], lit(False)
        )
        first_letters = "".join(sorted({word[0] for word in FUSED_WORDS}))
        pattern = f"(?=[{first_letters}])(?<!{_NOT_SPACE})(?=(?:{'|'.join(contractions)})(?!{_NOT_SPACE}))..."
        return when(
            has_contraction, regexp_replace(normalized, pattern, "$0 ")
        ).otherwise(normalized)

    return split(let(normalize(text), split_contractions), SPACE)


def words(text: Column | str) -> Column:
    """Split text into words, preserving order and duplicates."""
    return array_remove(_split_tokens(text, FUSED_WORDS), "")


def tokens(text: Column | str, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Tokenize text and remove stop words, preserving order and duplicates."""
    # Drop contractions made of two stop words without splitting them, so most texts skip the contraction regex.
    stop_contractions = [
        word
        for word in FUSED_WORDS
        if word[:3] in stop_words and word[3:] in stop_words
    ]
    raw_tokens = _split_tokens(
        text, [word for word in FUSED_WORDS if word not in stop_contractions]
    )
    return F.filter(
        raw_tokens, lambda token: ~token.isin("", *stop_words, *stop_contractions)
    )


def syllable_count(word: Column | str) -> Column:
    """Estimate a word's syllable count as its number of vowel groups, with a minimum of one."""
    return greatest(regexp_count(word, lit("[aeiouy]+")), lit(1))


def sentence_count(text: Column | str) -> Column:
    """Count sentences with at least one word. A sentence ends at ``.``, ``?`` or ``!`` followed by whitespace."""
    sentences = split(text, f"[.?!]{SPACE}")
    return size(
        F.filter(sentences, lambda sentence: sentence.rlike(f"[{WORD_CHARACTERS}]"))
    ).cast("long")


def reading_ease(n_words: Column, n_sentences: Column, n_syllables: Column) -> Column:
    """Compute the Flesch reading ease score, without rounding or clipping."""
    return 206.835 - 1.015 * n_words / n_sentences - 84.6 * n_syllables / n_words


def fog_index(n_words: Column, n_sentences: Column, n_complex: Column) -> Column:
    """Compute the Gunning fog index, the estimated years of education needed to understand a text."""
    return 0.4 * (n_words / n_sentences + 100 * n_complex / n_words)
