"""Company name normalization for lookup and matching."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper

from filingtone.functions.cells import blank_to_null

# Names are truncated for lookup at a parenthesized note, a state tag, a comma, a period or one of these words.
_SUFFIX_PATTERNS = (r"\([^)]*\)", "/[A-Z]{2}", ",", r"\.")
_SUFFIX_WORDS = ("US MARKET AGGREGATE", "THE")


def clean_name(name: Column | str, whole_words: bool = False) -> Column:
    """Truncate a name at its first legal suffix, state tag or note, if any.

    Unless ``whole_words`` is set, suffix words also match as substrings, so ``SOUTHERN CO`` becomes ``SOU``.
    """
    word_patterns = [rf"\b{word}\b" if whole_words else word for word in _SUFFIX_WORDS]
    suffix_pattern = "|".join([*_SUFFIX_PATTERNS, *word_patterns])
    return regexp_replace(name, rf"(?s)^([^\n]+?)(?:{suffix_pattern}).*", "$1")


def registry_name(name: Column | str) -> Column:
    """Trim and uppercase a name, returning null if the result is empty."""
    return blank_to_null(upper(trim(name)))


def search_name(name: Column | str, whole_words: bool = False) -> Column:
    """Build the search term used to look up a company in the registry."""
    return registry_name(clean_name(name, whole_words))


def folded_name(name: Column | str) -> Column:
    """Uppercase a name and remove non-alphanumeric characters, returning null if the result is empty."""
    return blank_to_null(regexp_replace(upper(name), r"[^\p{L}\p{N}]", ""))
