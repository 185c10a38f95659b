"""Parse a raw submission into its header, embedded documents and item headings.

All expressions operate within a single row, so a multi-megabyte submission is never duplicated per document
or per heading.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_size,
    coalesce,
    element_at,
    exists,
    get,
    instr,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from filingtone.functions.arrays import drop_last, let
from filingtone.functions.cells import blank_to_null
from filingtone.functions.text import SPACE, WORD_CHARACTERS, strip
from filingtone.layout import SECTIONS

MAIN_TYPE = "10-K"
ALL_ITEMS = tuple(
    f"item{number}{suffix}" for number in range(1, 17) for suffix in ("", "a", "b", "c")
)

_OPEN = "<DOCUMENT>"
_CLOSE = "</DOCUMENT>"
_TYPE = "<TYPE>"

# Java lookbehind is only code-point aware if the pattern contains a character above U+FFFF, so include one.
_WORD_CHARACTER = f"[{WORD_CHARACTERS}\U00010000]"


def header(submission: Column | str) -> Column:
    """Return the text before the first embedded document."""
    return substring_index(submission, _OPEN, 1)


def header_field(header_text: Column | str, label: str) -> Column:
    """Return the trimmed value of the first header line starting with ``label``, or null if missing or empty."""
    return blank_to_null(
        strip(
            regexp_extract(header_text, rf"(?dm)^[{SPACE}&&[^\n]]*+\Q{label}\E(.*)", 1)
        )
    )


def documents(submission: Column | str) -> Column:
    """Extract the contents of a submission's complete ``<DOCUMENT>`` blocks, in order."""
    closed_blocks = F.filter(
        drop_last(split(submission, _CLOSE)), lambda block: block.contains(_OPEN)
    )
    return transform(
        closed_blocks, lambda block: substr(block, instr(block, _OPEN) + len(_OPEN))
    )


def document_type(document: Column | str) -> Column:
    """Return the trimmed rest of the line after the first ``<TYPE>`` tag, or null if missing or empty."""
    start = instr(document, _TYPE)
    rest_of_line = substring_index(substr(document, start + len(_TYPE)), "\n", 1)
    return when(start > 0, blank_to_null(strip(rest_of_line)))


def is_annual_report(document: Column) -> Column:
    """Check whether an embedded document is the 10-K rather than an exhibit."""
    return document_type(document).eqNullSafe(MAIN_TYPE)


def main_document(submission: Column | str) -> Column:
    """Return a submission's last 10-K document, or null if there is none."""
    return try_element_at(F.filter(documents(submission), is_annual_report), lit(-1))


def defect(submission: Column | str) -> Column:
    """Return ``no_documents`` or ``no_main_document`` if a submission can't be split into sections, else null."""

    def get_error_code(blocks: Column) -> Column:
        is_missing_report = ~exists(blocks, is_annual_report)
        return when(array_size(blocks) == 0, "no_documents").when(
            is_missing_report, "no_main_document"
        )

    return let(documents(submission), get_error_code)


def passages(document: Column | str, items: Sequence[str] = SECTIONS) -> Column:
    """Split a document before each heading in ``items``, returning ``array<struct<section_name, heading, text>>``.

    Each text includes its heading, so concatenating them reproduces the document. The passage before the first
    heading has a null ``section_name``.
    """
    label_pattern = "|".join(item.removeprefix("item") for item in items)
    space_pattern = f"(?:{SPACE}|&#160;|&nbsp;)"
    heading_pattern = f"(?i)item(?<!{_WORD_CHARACTER}item){space_pattern}*+(?:{label_pattern})(?!{_WORD_CHARACTER})"

    def build_passage(text: Column, heading: Column) -> Column:
        name = blank_to_null(regexp_replace(lower(heading), space_pattern, ""))
        return struct(
            name.alias("section_name"), heading.alias("heading"), text.alias("text")
        )

    return transform(
        split(document, f"(?={heading_pattern})"),
        lambda text: let(
            regexp_extract(text, f"^{heading_pattern}", 0),
            lambda heading: build_passage(text, heading),
        ),
    )


def _last_positions(names: Column) -> Column:
    """Return the 1-based position of the last occurrence of each non-null name, sorted ascending."""

    def find_positions(reversed_names: Column) -> Column:
        distinct_names = array_distinct(array_compact(reversed_names))
        return transform(
            distinct_names,
            lambda name: size(reversed_names)
            + 1
            - array_position(reversed_names, name),
        )

    return sort_array(let(reverse(names), find_positions)).cast("array<int>")


def section_slices(document: Column | str, items: Sequence[str] = SECTIONS) -> Column:
    """Extract a document's sections in order, as ``array<struct<section_name, html>>``.

    Each section starts after the last occurrence of its heading, to skip the table of contents, and ends at
    the next section's heading.
    """

    def build_sections(parts: Column) -> Column:
        def build_section(start: Column, next_start: Column) -> Column:
            first_part = element_at(parts, start)
            n_parts = coalesce(next_start, size(parts) + 1) - start
            text = array_join(F.slice(parts["text"], start, n_parts), "")
            html = substr(text, length(first_part["heading"]) + 1)
            return struct(
                first_part["section_name"].alias("section_name"), html.alias("html")
            )

        return let(
            _last_positions(parts["section_name"]),
            lambda starts: transform(
                starts, lambda start, i: build_section(start, get(starts, i + 1))
            ),
        )

    return let(passages(document, items), build_sections)
