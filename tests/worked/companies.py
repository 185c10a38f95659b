"""Test data for companies with inconsistently formatted names and keys, plus one submission and one section."""

from filingtone.functions.keys import NO_MATCH_SENTENCE
from tests.samples import NOON, delivery, document, raw_filing_row, panel_row

TABLES = {
    "bankruptcy_cases": [
        (1, "Acme, Inc.", None, None, 11),
        (2, "SOUTHERN X", None, None, 7),
        (3, " .", None, None, 7),
    ],
    # The last three columns are total assets for 2020, 2019 and 2018.
    "wide_financials": [
        (2, "7", "Acme, Inc.", None, None, None, "9", "n.d.", None),
        (1, "7.0", "Bolt /DE/", None, None, None, "n.s.", None, "-1.5"),
        (3, "007", "Northwint Trader", None, None, None, "8", None, "2"),
        (4, "n.d.", None, None, None, None, "1", "1", "1"),
    ],
    "company_directory": [
        ("ACME INC", "0000000010"),
        (" acme inc", "0000000009"),
        ("BOLT", "0000000009"),
        ("BOLT", "0000000100"),
        ("NORTHWIND TRADERS", "0000000005"),
        ("NORTHWIND TRADERS CO", "0000000006"),
        ("", "0000000005"),
        ("", "0000000006"),
    ],
    "lookup_pages": [
        (1, "a", NOON, '<abbr>1</abbr><A href="2"> <b>0007</b> </A><a>8</a>'),
        (2, "b", NOON, f"<a>{NO_MATCH_SENTENCE}</a>"),
        (3, "c", NOON, "<p>Error</p>"),
        (4, "d", NOON, None),
    ],
    "company_panel": [
        panel_row(3, "7", 2020, 5.0),
        panel_row(2, "07.0", 2020),
        panel_row(1, "7", None, 1.0),
    ],
    "raw_filings": [
        raw_filing_row(
            1,
            7,
            1,
            document("a")
            + document("b", "EX-21")
            + document("c")
            + "<DOCUMENT>\n<TYPE>10-K\ncut off",
        ),
        raw_filing_row(2, 7, 1, None),
    ],
    "section_texts": [
        delivery(1, 1, "The economy is bad. We lost 3.5 million! ... Why?"),
        delivery(2, 2, "?"),
    ],
}

EXPECTED = {
    "clean_company_names": (
        "true",
        "clean_name search_name n_rows",
        [
            ("Acme", "ACME", 2),
            ("SOU", "SOU", 1),
            (" ", None, 1),
            ("Bolt ", "BOLT", 1),
            ("Northwint Trader", "NORTHWINT TRADER", 1),
        ],
    ),
    "lookup_page_ids": (
        "true",
        "lookup_id cik outcome",
        [
            (1, "7", "found"),
            (2, None, "no_match"),
            (3, None, "no_link"),
            (4, None, "no_page"),
        ],
    ),
    "company_identity_groups": (
        "true",
        "cik group_cik group_size",
        [("9", "9", 3), ("10", "9", 3), ("100", "9", 3), ("5", "5", 1), ("6", "6", 1)],
    ),
    "fuzzy_name_matches": ("true", "row_id cik distance", [(3, "5", 2)]),
    "panel_first_rows": (
        "true",
        "cik fiscal_year row_id ricavi n_rows",
        [("7", 2020, 2, None, 2)],
    ),
    "pivot_first": (
        "true",
        "cik fiscal_year totale_attivo",
        [("7", 2020, 9.0), ("7", 2018, -1.5)],
    ),
    "split_documents": (
        "true",
        "doc_pos doc_type n_chars is_main",
        [(0, "10-K", 14, False), (1, "EX-21", 15, False), (2, "10-K", 14, True)],
    ),
    "sentence_readability": (
        "true",
        "n_words n_sentences n_syllables n_complex reading_ease fog_index",
        [(9, 3, 13, 1, 206.835 - 1.015 * 3 - 84.6 * 13 / 9, 0.4 * (3 + 100 / 9))],
    ),
}
