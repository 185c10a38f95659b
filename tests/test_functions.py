"""Tests for column expressions against manually computed expected values."""

from collections import Counter
import random
import re
import time
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, length, lit
from pyspark.sql.types import DoubleType, IntegerType

from filingtone.functions import arrays, cells, keys, markup, names, submissions, text
from tests.samples import REPORT, document


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that applies a column function to input strings and collects the results."""
    return lambda column_fn, inputs: [
        row[0]
        for row in table("x string", *((x,) for x in inputs))
        .select(column_fn(col("x")))
        .collect()
    ]


CASES = {
    "canonical_cik": (
        keys.canonical_cik,
        {
            "320193.0": "320193",
            " 0000320193 ": "320193",
            "000000000009999999999": "9999999999",
            **dict.fromkeys(
                [
                    "0",
                    "12345678901",
                    "-1",
                    "1e3",
                    "1.",
                    "1\n",
                    "n.d.",
                    keys.NO_MATCH_SENTENCE,
                    None,
                ]
            ),
        },
    ),
    "index_file_name": (keys.index_file_name, {"320193": "CIK0000320193.json"}),
    "submission_file_path": (
        lambda x: keys.submission_file_path(lit("7"), x),
        {"1-20-3": "7/1203/1-20-3.txt"},
    ),
    "batch_label": (
        lambda x: keys.batch_label("panel.csv", datetime(2025, 4, 5, 9, 7), x),
        {"0": "panel_5_9_7_0"},
    ),
    "clean_name": (
        names.clean_name,
        {
            "Acme inc.": "Acme inc",
            "ACME CORP /DE/": "ACME CORP ",
            "ACME (OLD) CORP": "ACME ",
            "ACME (OLD CORP": "ACME (OLD CORP",
            "ACME US MARKET AGGREGATE": "ACME ",
            "ACME, INC.\nAND SONS": "ACME",
            "ACME\nAND SONS, INC.": "ACME\nAND SONS, INC.",
            "SHOP.COM INC": "SHOP",
            "SOUTHERN CO": "SOU",
            "Southern Co": "Southern Co",
            "THE ACME INC": "THE ACME INC",
        },
    ),
    "clean_name_by_words": (
        lambda x: names.clean_name(x, True),
        {"SOUTHERN CO THE": "SOUTHERN CO "},
    ),
    "search_name": (names.search_name, {" straße, inc": "STRASSE", " , inc": None}),
    "folded_name": (names.folded_name, {"Café & Co. 2": "CAFÉCO2", "...": None}),
    "amount": (
        cells.amount,
        {" -12.50 ": -12.5, **dict.fromkeys(["n.d.", "1e3", "+1", ".5", "NaN", ""])},
    ),
    "whole_number": (
        lambda x: cells.cast_cell(x, IntegerType()),
        {"12.0": 12, "-3": -3, **dict.fromkeys(["12.5", "99999999999", "x", ""])},
    ),
    "float": (
        lambda x: cells.cast_cell(x, DoubleType()),
        {"1e-05": 0.00001, "inf": float("inf"), "1d": None},
    ),
    "iso_date": (
        cells.iso_date,
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2020-2-3": None},
    ),
    "compact_date": (
        cells.compact_date,
        {"20200229": date(2020, 2, 29), "2020-02-29": None, "00000000": None},
    ),
    "words": (
        text.words,
        {"We cannot\u00a0go": ["we", "can", "not", "go"], " ": [], None: None},
    ),
    "tokens": (
        text.tokens,
        {
            "Don't re-file: $1,200.50 café_x": ["dont", "refile", "120050", "café_x"],
            "gonna\ngonna cannot gimme wannabe": [
                "gon",
                "na",
                "gon",
                "na",
                "gim",
                "wannabe",
            ],
            "Loss could follow loss": ["loss", "could", "follow", "loss"],
            "The and of...": [],
        },
    ),
    "tokens_with_own_stop_words": (
        lambda x: text.tokens(x, ["not"]),
        {"I cannot": ["i", "can"]},
    ),
    "syllable_count": (text.syllable_count, {"beautiful": 3, "2020": 1, "rhythm": 1}),
    "sentence_count": (
        text.sentence_count,
        {"Mr. Smith owes $1.5. ... Why?": 3, "...": 0},
    ),
    "plain_text": (
        markup.plain_text,
        {
            "<b>R</b>isk&nbsp; \n factors ": "R isk factors",
            "a<SCRIPT>x<y</script >b<style>p{}</style>c<!-- <p> -->d": "a b c d",
            'ef="x">1 < 2 > 0 <p cl': 'ef="x">1 < 2 > 0 <p cl',
            "&amp;lt; &lt;b&gt; &eacute; &checkmark;": "&lt; <b> é ✓",
            "&#147;&#x1F4C9;&#X41;&#00066;&#xFEFF;": "“📉AB\ufeff",
            "R&D &zzq; &#0; &#xD800; &#1114112; &#16 &; &": "R&D &zzq; &#0; &#xD800; &#1114112; &#16 &; &",
            None: None,
        },
    ),
    "first_link_text": (
        markup.first_link_text,
        {
            "<abbr>x</abbr><A href=y> <b>0</b>7\n</A><a>8</a>": "07",
            "<a></a>": "",
            "<article><a>7": None,
        },
    ),
    "main_document": (
        submissions.main_document,
        {
            document("old")
            + document("new", "10-K \r")
            + document("exhibit", "EX-21"): "\n<TYPE>10-K \r\nnew\n",
            document("amended", "10-K/A"): None,
            "<DOCUMENT>\n<TYPE>10-K\ncut off": None,
        },
    ),
    "defect": (
        submissions.defect,
        {
            document(""): None,
            "": "no_documents",
            document("", "EX"): "no_main_document",
            None: None,
        },
    ),
    "section_slices": (
        submissions.section_slices,
        {
            "cover Item 1 a ITEM\n7 b Item 2 c": [
                ("item1", " a "),
                ("item7", " b Item 2 c"),
            ],
            "Item 1 a Item 7 b, see Item 1.": [("item7", " b, see "), ("item1", ".")],
            "Item 1 see Item 7 a Item 7 b": [
                ("item1", " see Item 7 a "),
                ("item7", " b"),
            ],
            "Item 1B Item 10 Items 1 Item <b>7</b> éitem 7 𝐀item 7 item 7²": [],
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_known_values(apply, name):
    column_fn, expected = CASES[name]
    assert dict(zip(expected, apply(column_fn, expected), strict=True)) == expected


def test_long_repetitions_do_not_overflow_regex_stack(apply):
    assert apply(submissions.section_slices, ["Item" + " &nbsp;" * 50_000 + "7 x"]) == [
        [("item7", " x")]
    ]
    assert apply(markup.plain_text, ["a" + "<p> " * 50_000 + "b"]) == ["a b"]
    assert apply(lambda x: length(text.strip(x)), ["a" + " " * 200_000 + "b "]) == [
        200_002
    ]


@pytest.mark.parametrize(
    ("unit", "visible"),
    [
        ("<!-- a >b", " b"),
        ("<script>b", " b"),
        ("<STYLE x>b", " b"),
        ("<!--b",) * 2,
        ("<a<script b",) * 2,
    ],
)
def test_large_unclosed_markup_is_parsed_within_time_limit(apply, unit, visible):
    n = 2_000_000 // len(unit)
    start_time = time.monotonic()
    assert apply(markup.plain_text, ["<!-- x > y -->" + unit * n]) == [
        (visible * n).strip()
    ]
    assert apply(markup.first_link_text, ["<a>" * 50_000 + unit * n]) == [None]
    assert time.monotonic() - start_time < 30


def test_plain_text_matches_reference_regex_with_many_opening_tags(apply):
    rng = random.Random(1)
    fragments = [
        "<!--",
        "<!--",
        "-",
        "-->",
        "<script",
        "<Style",
        "</script>",
        "</style >",
        "<",
        ">",
        ">",
        " ",
        "x",
        "/",
    ]
    texts = [
        "".join(
            rng.choices(
                fragments, weights=[rng.random() ** 3 for _ in fragments], k=150
            )
        )
        for _ in range(1500)
    ]
    reference_regex = re.compile(
        r"(?is)<(?:(script|style)(?![^\s/>]).*?</\1\s*>|!--.*?-->|[a-z/!?][^>]*>)"
    )
    assert apply(markup.plain_text, texts) == [
        " ".join(reference_regex.sub(" ", raw_text).split()) for raw_text in texts
    ]


def test_batch_label_drops_last_four_characters_of_any_file_name(apply):
    assert apply(
        lambda x: keys.batch_label("panel2024", datetime(2025, 4, 5, 9, 7), x), ["0"]
    ) == ["panel_5_9_7_0"]


def _reference_tokens(raw_text: str) -> list[str]:
    cleaned_text = "".join(
        c if c.isalnum() or c == "_" else " " if c.isspace() else "" for c in raw_text
    )
    split_words = (
        [word[:3], word[3:]] if word in text.FUSED_WORDS else [word]
        for word in cleaned_text.lower().split()
    )
    return [
        word for parts in split_words for word in parts if word not in text.STOP_WORDS
    ]


def _texts_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=12).map("".join),
        min_size=30,
        max_size=30,
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    _texts_strategy(
        "can",
        "not",
        "GON",
        "na",
        "the",
        "Loss",
        " ",
        "\n",
        "\u00a0",
        "-",
        "'",
        "É",
        "\u0301",
        "²",
        "𝐀",
        "📉",
    )
)
def test_tokens_and_term_counts_match_python_reference(apply, texts):
    expected = [_reference_tokens(raw_text) for raw_text in texts]
    assert apply(text.tokens, texts) == expected
    counts = apply(lambda x: arrays.term_counts(text.tokens(x)), texts)
    assert counts == [sorted(Counter(tokens).items()) for tokens in expected]


@settings(max_examples=8, deadline=None, database=None)
@given(
    _texts_strategy(
        "Item", "item 7", " ", "&nbsp;", "1", "A", "9", "<b>", "é", "📉", REPORT
    )
)
def test_concatenated_passages_equal_original_document(apply, texts):
    assert (
        apply(lambda x: array_join(submissions.passages(x)["text"], ""), texts) == texts
    )
