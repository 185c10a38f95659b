"""Shared DuckDB SQL expression builders and subqueries."""

from collections.abc import Iterable
from html.entities import html5, name2codepoint

from filingtone.functions.text import FUSED_WORDS, STOP_WORDS

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing every ``@`` with that name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)


def cik(raw_cik: str) -> str:
    """Return SQL that normalizes a raw CIK, yielding null if it is invalid."""
    numeric_cik = f"try_cast(split_part(trim({raw_cik}, ' '), '.', 1) AS HUGEINT)"
    is_valid = rf"regexp_full_match({raw_cik}, ' *\d+(\.\d+)? *') AND {numeric_cik} BETWEEN 1 AND 9999999999"
    return f"(CASE WHEN {is_valid} THEN {numeric_cik}::VARCHAR END)"


def iso_date(text: str) -> str:
    """Return SQL that parses a yyyy-mm-dd date, yielding null if it is invalid."""
    return rf"(CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END)"


def strip_to_null(text: str) -> str:
    """Return SQL that trims whitespace and converts empty strings to null."""
    return f"nullif(regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '')"


def words(text: str) -> str:
    """Return SQL that normalizes text and splits it into a list of words."""
    normalized = rf"lower(regexp_replace(regexp_replace({text}, '{WHITESPACE_PATTERN}+', ' ', 'g'), '[^\p{{L}}\p{{N}}_ ]', '', 'g'))"
    word_parts = f"CASE WHEN w IN ({sql_literals(FUSED_WORDS)}) THEN [w[:3], w[4:]] WHEN w = '' THEN [] ELSE [w] END"
    return f"flatten(list_transform(string_split({normalized}, ' '), lambda w: {word_parts}))"


def tokens(text: str) -> str:
    """Return SQL that tokenizes text and removes stop words."""
    return f"list_filter({words(text)}, lambda w: NOT list_contains([{sql_literals(STOP_WORDS)}], w))"


def syllables(word: str) -> str:
    """Return SQL that estimates a word's syllable count from its vowel groups, with a minimum of one."""
    return f"greatest(1, len(regexp_extract_all({word}, '[aeiouy]+')))"


def plain_text(html: str) -> str:
    """Return SQL that converts HTML to plain text. Named entity decoding is limited to the HTML 4 set."""
    entities = [f"{name};" for name in name2codepoint]
    entity_map = f"MAP([{sql_literals('&' + name for name in entities)}], [{sql_literals(html5[name] for name in entities)}])"
    cp1252_chars = sql_literals(
        bytes([byte]).decode("cp1252", errors="ignore") or chr(byte)
        for byte in range(128, 160)
    )
    codepoint = (
        r"(CASE WHEN regexp_full_match(p, '&#\d+;') THEN try_cast(p[3:-2] AS INTEGER) "
        "WHEN regexp_full_match(p, '(?i)&#x[0-9a-f]+;') THEN try_cast('0x' || p[4:-2] AS INTEGER) END)"
    )
    decoded = f"""CASE WHEN {codepoint} BETWEEN 128 AND 159 THEN [{cp1252_chars}][{codepoint} - 127]
        WHEN {codepoint} BETWEEN 1 AND 1114111 AND {codepoint} NOT BETWEEN 55296 AND 57343 THEN chr({codepoint})
        ELSE coalesce({entity_map}[p], p) END"""
    markup_pattern = r"(?s)<(?i:script\b.*?</script\s*)>|<(?i:style\b.*?</style\s*)>|<!--.*?-->|<[A-Za-z/!?][^>]*>"
    fragments = rf"regexp_extract_all(regexp_replace({html}, '{markup_pattern}', ' ', 'g'), '&#?\w+;|[^&]+|&')"
    joined = f"coalesce(array_to_string(list_transform({fragments}, lambda p: {decoded}), ''), '')"
    return f"trim(regexp_replace({joined}, '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"


KEYED_CASES_SQL = f"SELECT *, {cik('cik_extracted')} AS cik FROM bankruptcy_cases WHERE cik IS NOT NULL"


def days_to_case(table_alias: str) -> str:
    """Return a correlated subquery for the days from ``filing_date`` to the company's next bankruptcy, or null."""
    return f"""(SELECT min(c.date_filed - {table_alias}.filing_date)::INTEGER FROM ({KEYED_CASES_SQL}) c
        WHERE c.cik = {table_alias}.cik AND c.date_filed > {table_alias}.filing_date)"""
