"""Convert HTML to plain text. The input may be a fragment that starts or ends in the middle of a tag."""

from functools import reduce
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    conv,
    decode,
    instr,
    lit,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from filingtone.functions.arrays import let, lookup_constant
from filingtone.functions.text import collapse_spaces, strip

# An unterminated tag is treated as text through end of input. The last group captures it to avoid rescanning.
_TAG = r"<[A-Za-z/!?][^>]*+>|(<[A-Za-z/!?][^>]*+)"
_MARKUP = rf"(?is)<(?:(script|style)(?![^\s/>]).*?</\1\s*>|!--.*?-->)|{_TAG}"
_LINK = r"(?is)\A(?>.*?<a(?=[\s>]))[^>]*+>(.*?)</a\s*>"

# Comments, scripts and styles opened after their last closing delimiter are treated as ordinary tags. Each pattern
# skips to that delimiter, then matches later opening tags so that its capture groups form an ordinary tag.
_OPENING_TAG = "(?i)<(?:!--|script|style)"
_UNCLOSED_TAG_PATTERNS = (
    r"(?s)(\A.*-->)|(<!)-{2,}+([^>]*+>)|(<!--[^>]*+)",
    *(
        rf"(?is)(\A.*</{name}\s*>)|(<s){name[1:]}(?=[\s/>])([^>]*+>)|(<{name}(?=[\s/])[^>]*+)"
        for name in ("script", "style")
    ),
)
_OPENING_TAG_THRESHOLD = 16

_DECIMAL_ENTITY = r"^#0*(\d{1,7})\z"
_HEX_ENTITY = r"^#[xX]0*(\p{XDigit}{1,6})\z"


def _decode_windows_1252(code: int) -> str:
    return bytes([code]).decode("cp1252", errors="ignore") or chr(code)


# HTML interprets code points 128 to 159 as Windows-1252, not as control characters.
_WINDOWS_CODES = range(128, 160)
_WINDOWS_CHARACTERS = "".join(map(_decode_windows_1252, _WINDOWS_CODES))

_NAMED_ENTITIES = {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")
}


def _decode_code_point(code: Column) -> Column:
    is_cp1252 = code.between(_WINDOWS_CODES[0], _WINDOWS_CODES[-1])
    is_unicode = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    utf32_with_bom = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    cp1252_char = substr(lit(_WINDOWS_CHARACTERS), code - _WINDOWS_CODES[0] + 1, lit(1))
    return when(is_cp1252, cp1252_char).when(
        is_unicode, decode(utf32_with_bom, "UTF-32")
    )


def _decode_entity(entity: Column) -> Column:
    """Decode the text between ``&`` and ``;``, returning null if the entity is unknown or invalid."""
    code = coalesce(
        regexp_extract(entity, _DECIMAL_ENTITY, 1).try_cast("int"),
        conv(regexp_extract(entity, _HEX_ENTITY, 1), 16, 10).try_cast("int"),
    )
    named_value = lookup_constant(_NAMED_ENTITIES, "string", entity)
    return when(entity.startswith("#"), let(code, _decode_code_point)).otherwise(
        named_value
    )


def decode_entities(text: Column | str) -> Column:
    """Decode named and numeric entities in one pass (``&amp;lt;`` becomes ``&lt;``), preserving unknown ones."""

    def decode_segment(segment: Column) -> Column:
        end = instr(segment, ";")
        decoded = concat(
            _decode_entity(substring_index(segment, ";", 1)), substr(segment, end + 1)
        )
        return coalesce(when(end > 0, decoded), concat(lit("&"), segment))

    segments = transform(
        split(text, "&"), lambda s, i: when(i == 0, s).otherwise(decode_segment(s))
    )
    return array_join(segments, "")


def _sanitize_unclosed_tags(html: Column) -> Column:
    """Rewrite unclosed tags, preserving visible text. Each scans to end of input, so many would take quadratic time."""
    sanitized = reduce(
        lambda text, pattern: regexp_replace(text, pattern, "$1$2$3$4"),
        _UNCLOSED_TAG_PATTERNS,
        html,
    )
    return when(
        regexp_count(html, lit(_OPENING_TAG)) > _OPENING_TAG_THRESHOLD, sanitized
    ).otherwise(html)


def plain_text(html: Column | str) -> Column:
    """Extract visible text as a single line, treating tags, comments, scripts and styles as whitespace."""
    html = _sanitize_unclosed_tags(col(html) if isinstance(html, str) else html)
    return collapse_spaces(decode_entities(regexp_replace(html, _MARKUP, "$2 ")))


def first_link_text(html: Column) -> Column:
    """Return the trimmed text of a page's first link, or null if there is none."""
    return when(
        html.rlike(_LINK),
        strip(regexp_replace(regexp_extract(html, _LINK, 1), _TAG, "$1")),
    )
